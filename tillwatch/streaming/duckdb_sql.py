"""DuckDB reference queries for the final output of each streaming job with exact results.

The queries read each table in full, through a view of the same name. The tests compare the jobs
against them after splitting the tables into batches and interrupting the jobs mid-run.
"""

from __future__ import annotations

from tillwatch.operators.duckdb_sql import (
    tree_margins,
    with_linear_margins,
    with_serving_features,
)
from tillwatch.sources.duckdb_sql import (
    ACCEPTED_REQUESTS,
    FEATURE_RECORDS,
    RESULT_MESSAGES,
    TRANSACTION_MESSAGES,
    VERDICTS,
    json_fields,
    push_messages,
    with_parsed_times,
)

_TRANS_NUM_SCHEMA = {"trans_num": "string"}
_ALERTS = push_messages("alert_messages", _TRANS_NUM_SCHEMA)
_IS_SERVABLE = """
trans_year + dob_year + amt + merchant + category + gender + city + state + job IS NOT NULL"""

INGESTED_HISTORY = f"""
SELECT request_id, received_at, trans_date_trans_time, trans_num, cc_num, merchant, amt,
       trans_session, false AS is_fraud
FROM ({ACCEPTED_REQUESTS})"""

LATEST_DOCUMENT = f"""
SELECT * EXCLUDE (cc_num) FROM ({INGESTED_HISTORY})
ORDER BY received_at DESC, request_id DESC LIMIT 1"""

DERIVED_FEATURES = f"""
SELECT message_id, trans_num, amt, merchant, category, gender, city, state, job, trans_year,
       trans_month, trans_day, trans_hour, transaction_day_of_week, dob_year, dob_month, dob_day,
       age, gender_encoded, transaction_month, transaction_day, amt_zscore, unusual_amount,
       uncommon_merchant, late_night_transaction
FROM ({with_serving_features(TRANSACTION_MESSAGES)}) WHERE {_IS_SERVABLE}"""

SCORED_RECORDS = f"""
SELECT message_id, record_no, {json_fields("record", _TRANS_NUM_SCHEMA)}, margin,
       (margin > 0)::INT AS predictions
FROM ({FEATURE_RECORDS})
JOIN ({tree_margins(FEATURE_RECORDS, "message_id, record_no")}) USING (message_id, record_no)"""

ROUTED_RESULTS = f"""
SELECT unnest(CASE predictions WHEN 0 THEN ['results'] WHEN 1 THEN ['results', 'alerts']
                               ELSE ['quarantine'] END) AS destination,
       message_id, publish_time, data
FROM ({RESULT_MESSAGES})"""

LIVE_LINEAR_SCORES = f"""
SELECT message_id, model_name, trans_num, margin, (margin > 0)::INT AS prediction
FROM ({with_linear_margins(TRANSACTION_MESSAGES)}) WHERE amt IS NOT NULL"""

ALERT_MAILS = f"""
SELECT message_id, publish_time, 'Fraud Alert' AS subject,
       if(coalesce(data, '') = '', 'No data received', text) AS mail_text
FROM ({_ALERTS})"""

FLAGGED_STORE = f"""
SELECT doc_id, trans_num, amt, trans_session, d.is_fraud OR named AS is_fraud,
       named AND NOT d.is_fraud AS changed
FROM (SELECT *, coalesce(trans_num IN (SELECT trans_num FROM ({_ALERTS})), false) AS named
      FROM stored_transactions) d"""

_POSTED_RECORDS = f"""
SELECT request_id, to_json(r) AS record
FROM ({with_serving_features(with_parsed_times(ACCEPTED_REQUESTS))}) r WHERE {_IS_SERVABLE}"""

SCORED_HISTORY = f"""
SELECT request_id, trans_num, trans_session, margin, (margin > 0)::INT AS predictions,
       coalesce(margin > 0, false) AS alerted,
       if(trans_num IS NULL, alerted, bool_or(alerted) OVER (PARTITION BY trans_num)) AS is_fraud
FROM ({ACCEPTED_REQUESTS})
LEFT JOIN ({tree_margins(_POSTED_RECORDS, "request_id")}) USING (request_id)"""

MAILED_HISTORY = f"""
SELECT request_id, trans_num, trans_session, alerted AS mailed,
       is_fraud AND trans_num IS NOT NULL AS is_fraud
FROM ({SCORED_HISTORY})"""

HOURLY_ALERT_RATES = f"""
SELECT date_trunc('hour', publish_time) AS hour_start, count(*) AS verdicts,
       count(*) FILTER (predictions = 1) AS alerts, avg(predictions) AS alert_rate,
       coalesce(sum(amt) FILTER (predictions = 1), 0) AS alerted_amount
FROM ({VERDICTS}) GROUP BY 1"""

REFRESHED_STATISTICS = f"""
SELECT if(grouping(merchant) = 1, 'all', 'merchant') AS scope, merchant, count(*) AS transactions,
       count(*) FILTER (live) AS added, avg(amt) AS amt_mean, stddev_samp(amt) AS amt_stddev,
       if(grouping(merchant) = 1, NULL, (count(*) < 10)::INT) AS uncommon_merchant
FROM (SELECT merchant, amt, false AS live FROM card_transactions
      UNION ALL
      SELECT merchant, amt, true FROM ({TRANSACTION_MESSAGES}) WHERE object IS NOT NULL)
GROUP BY ROLLUP (merchant) HAVING grouping(merchant) = 1 OR merchant IS NOT NULL"""

HISTORY_WITH_VERDICTS = f"""
SELECT request_id, trans_num, r.amt, count(message_id) AS verdicts,
       coalesce(bool_or(predictions = 1), false) AS is_fraud
FROM ({ACCEPTED_REQUESTS}) r LEFT JOIN ({VERDICTS}) USING (trans_num) GROUP BY ALL"""

MATCHED_REQUESTS = f"""
SELECT request_id, r.trans_num, message_id, predictions::INT AS predictions,
       (epoch_us(publish_time) - epoch_us(received_at)) // 1000 AS delay_ms
FROM ({ACCEPTED_REQUESTS}) r
LEFT JOIN ({VERDICTS}) v ON v.trans_num = r.trans_num
                        AND publish_time BETWEEN received_at AND received_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY publish_time, message_id) = 1"""

FLAGGED_SNAPSHOTS = f"""
SELECT scope, cc_num, request_id, received_at, trans_num, amt,
       coalesce(trans_num IN (SELECT trans_num FROM ({VERDICTS}) WHERE predictions = 1),
                false) AS is_fraud
FROM (SELECT *, unnest(['all', 'card']) AS scope FROM ({ACCEPTED_REQUESTS}))
WHERE scope = 'all' OR cc_num IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY if(scope = 'card', cc_num, NULL)
                           ORDER BY received_at DESC, request_id DESC) = 1"""

CURRENT_CARD_VELOCITY = f"""
SELECT cc_num, last_payment, count(*) AS payments,
       count(*) FILTER (age < 3600) AS payments_hour,
       coalesce(sum(amt) FILTER (age < 3600), 0) AS spent_hour,
       count(*) FILTER (age < 86400) AS payments_day,
       coalesce(sum(amt) FILTER (age < 86400), 0) AS spent_day
FROM (SELECT *, max(trans_date_trans_time) OVER (PARTITION BY cc_num) AS last_payment,
             epoch(last_payment) - epoch(trans_date_trans_time) AS age
      FROM ({TRANSACTION_MESSAGES})
      WHERE cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL)
GROUP BY ALL"""
