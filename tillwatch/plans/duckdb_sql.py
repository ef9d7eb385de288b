"""DuckDB SQL reference queries for the exact batch jobs, over views named after the tables.

The tests compare each job's output with the result of its reference query.
"""

from __future__ import annotations

from tillwatch.operators.duckdb_sql import (
    STORED_CODES,
    frequency_code,
    label_counts,
    encoder_classes,
    tree_margins,
    with_flags,
    with_linear_margins,
    with_serving_features,
)
from tillwatch.schemas import (
    FLAGS,
    LABEL_COLUMNS,
    PAYMENT_SCHEMA,
    SCORING_COLUMNS,
    TRANSACTION_SCHEMA,
)
from tillwatch.sources.duckdb_sql import (
    ACCEPTED_REQUESTS,
    FEATURE_MESSAGES,
    FEATURE_RECORDS,
    VALID_EXPORT_LINES,
    REQUESTS,
    RESULT_MESSAGES,
    TRANSACTION_MESSAGES,
    VERDICTS,
    json_fields,
    push_messages,
    try_parse_timestamp,
    session_of_day,
)

_STRING_COLUMNS = [
    name for name, dtype in TRANSACTION_SCHEMA.items() if dtype == "string"
]
_HISTORY = "SELECT * FROM card_transactions"
_FLAGGED = with_flags(_HISTORY)
_SERVED = with_serving_features(_HISTORY)
_USABLE = "amt IS NOT NULL AND is_fraud IN (0, 1)"
_FRAUD_COUNTS = """
count(*) AS transactions, count(*) FILTER (is_fraud IN (0, 1)) AS labelled,
count(*) FILTER (is_fraud = 1) AS frauds, frauds / nullif(labelled, 0) AS fraud_rate"""
_IS_LATEST = "row_number() OVER (PARTITION BY trans_num ORDER BY publish_time DESC, message_id DESC) = 1"


def _expand_template(template: str, names, separator: str = ", ") -> str:
    return separator.join(template.replace("@", name) for name in names)


LOADED_EXPORTS = VALID_EXPORT_LINES

MERGED_TRANSACTIONS = f"""
WITH target AS (
    SELECT * FROM card_transactions WHERE trans_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY id DESC) = 1
), source AS (
    SELECT * FROM ({VALID_EXPORT_LINES}) WHERE trans_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY line_id DESC) = 1
)
SELECT trans_num, if(t.id IS NULL, 'inserted', 'updated') AS action, line_id,
       s.trans_date_trans_time, s.cc_num, s.merchant, s.amt, s.is_fraud,
       t.id IS NOT NULL AND s.is_fraud IS DISTINCT FROM t.is_fraud AS label_changed
FROM source s LEFT JOIN target t USING (trans_num)
UNION ALL
SELECT trans_num, 'kept', NULL, trans_date_trans_time, cc_num, merchant, amt, is_fraud, false
FROM target ANTI JOIN source USING (trans_num)"""

_CLEANED_STRINGS = _expand_template(
    """nullif(regexp_replace("@", '^ +| +$', '', 'g'), '') AS "@" """, _STRING_COLUMNS
)

CLEAN_TRANSACTIONS = f"""
SELECT * FROM (SELECT * REPLACE ({_CLEANED_STRINGS}) FROM card_transactions)
WHERE trans_date_trans_time IS NOT NULL AND {_USABLE}
QUALIFY trans_num IS NULL OR id = max(id) OVER (PARTITION BY trans_num)"""

_VALUE_COUNTS = """
SELECT '@' AS column_name, count(*) - count("@") AS nulls, count(DISTINCT "@") AS distinct_values,
       (SELECT coalesce(max(n), 0) FROM (SELECT count("@") AS n FROM card_transactions
                                         GROUP BY "@")) AS top_value_rows"""
_TEXT_PROFILE = f"""{_VALUE_COUNTS}, count(*) FILTER ("@" = '') AS empty_values,
       count(*) FILTER ("@" LIKE ' %' OR "@" LIKE '% ') AS padded_values FROM card_transactions"""
_OTHER_PROFILE = f"""{_VALUE_COUNTS}, NULL::BIGINT AS empty_values,
       NULL::BIGINT AS padded_values FROM card_transactions"""

COLUMN_PROFILE = " UNION ALL ".join(
    (_TEXT_PROFILE if name in _STRING_COLUMNS else _OTHER_PROFILE).replace("@", name)
    for name in TRANSACTION_SCHEMA
)

DECODED_MESSAGES = f"""
SELECT message_id, publish_time, deliveries,
       CASE WHEN coalesce(data, '') = '' THEN 'empty' WHEN bytes IS NULL THEN 'bad_base64'
            WHEN text IS NULL THEN 'bad_utf8' WHEN object IS NULL THEN 'bad_json'
            ELSE 'ok' END AS status,
       {_expand_template('"@"', PAYMENT_SCHEMA)}
FROM ({TRANSACTION_MESSAGES})"""

_AUDITED_FIELDS = {
    "trans_num": "string",
    **dict.fromkeys(("trans_date_trans_time", "dob", "cc_num"), "bigint"),
    "merchant": "int",
    **dict.fromkeys(("amt", "amt_zscore"), "double"),
    **dict.fromkeys(FLAGS, "int"),
}

UNPACKED_FEATURE_RECORDS = f"""
SELECT * REPLACE (epoch_ms(trans_date_trans_time) AS trans_date_trans_time,
                  epoch_ms(dob)::DATE AS dob)
FROM (SELECT message_id, coalesce(record_no, -1) AS record_no, len(elements)::INT AS records,
             {json_fields("record", _AUDITED_FIELDS)}
      FROM ({FEATURE_MESSAGES}) LEFT JOIN ({FEATURE_RECORDS}) USING (message_id))"""

REJECTED_REQUESTS = f"""
WITH requests AS ({REQUESTS})
SELECT request_id, received_at, body,
       if(object IS NULL, 'Not a JSON object', 'No date_time in the body') AS reason, trans_num,
       EXISTS (FROM requests a WHERE a.accepted AND a.trans_num = r.trans_num) AS recovered
FROM requests r WHERE NOT accepted"""

_ALERT_FIELDS = {
    "trans_num": "string",
    "amt": "double",
    **dict.fromkeys(LABEL_COLUMNS, "int"),
}
_ALERT_LABELS = ", ".join(
    f"if(a.{name} >= 0, {encoder_classes(name)}[a.{name} + 1], NULL) AS {name}"
    for name in LABEL_COLUMNS
)

READABLE_ALERTS = f"""
SELECT trans_num, count(*) OVER (PARTITION BY trans_num) AS alerts,
       min(publish_time) OVER (PARTITION BY trans_num) AS first_alert, amt, {_ALERT_LABELS}
FROM ({push_messages("alert_messages", _ALERT_FIELDS)}) a
WHERE trans_num IS NOT NULL QUALIFY {_IS_LATEST}"""

_VERSIONS = f"""
SELECT 'stored' AS origin, doc_id AS source_id, stored_at, trans_date_trans_time, trans_num,
       merchant, amt, trans_session, is_fraud
FROM stored_transactions
UNION ALL
SELECT 'request', request_id, received_at, trans_date_trans_time, trans_num,
       merchant, amt, trans_session, false
FROM ({ACCEPTED_REQUESTS})"""

APPENDED_HISTORY = f"""
SELECT origin, source_id, stored_at, {try_parse_timestamp("trans_date_trans_time")}::DATE AS trans_date,
       trans_num, amt, trans_session, is_fraud
FROM ({_VERSIONS})"""

UPSERTED_HISTORY = f"""
SELECT origin, source_id, trans_num, stored_at, merchant, amt, trans_session,
       count(*) OVER same AS versions, bool_or(is_fraud) OVER same AS is_fraud
FROM ({_VERSIONS})
WINDOW same AS (PARTITION BY trans_num, if(trans_num IS NULL, origin || source_id, NULL))
QUALIFY row_number() OVER (same ORDER BY stored_at DESC, origin, source_id DESC) = 1"""

LATEST_PER_CARD = """
SELECT cc_num, doc_id, stored_at, trans_num, merchant, amt, is_fraud,
       count(*) OVER card AS documents, count(*) FILTER (is_fraud) OVER card AS flagged
FROM stored_transactions WHERE cc_num IS NOT NULL
WINDOW card AS (PARTITION BY cc_num)
QUALIFY row_number() OVER (card ORDER BY stored_at DESC, doc_id DESC) = 1"""

_BATCH_FEATURES = """
year(trans_date_trans_time)::INT AS trans_year, month(trans_date_trans_time)::INT AS trans_month,
day(trans_date_trans_time)::INT AS trans_day, hour(trans_date_trans_time)::INT AS trans_hour,
(dayofweek(trans_date_trans_time) + 1)::INT AS trans_day_of_week,
year(dob)::INT AS dob_year, month(dob)::INT AS dob_month, day(dob)::INT AS dob_day,
2025 - dob_year AS age, if(gender = 'M', 1, 0) AS gender_encoded"""

FEATURE_TABLE = f"""
SELECT id, amt, {_BATCH_FEATURES}, amt_zscore,
       unusual_amount, uncommon_merchant, late_night_transaction, 5 AS time_duration, is_fraud
FROM ({_FLAGGED})"""

FEATURE_MATRIX = f"""
SELECT id, amt, unusual_amount, uncommon_merchant, late_night_transaction, is_fraud
FROM ({_FLAGGED}) WHERE {_USABLE}"""

SCORING_RECORDS = f"SELECT {_expand_template('@', SCORING_COLUMNS)} FROM ({_SERVED})"

POINT_IN_TIME_FEATURES = """
SELECT id, past_amounts, past_mean, past_stddev,
       (amt - past_mean) / nullif(past_stddev, 0) AS amt_zscore,
       coalesce(amt > past_mean + 3 * past_stddev, false)::INT AS unusual_amount,
       past_merchant_rows, coalesce(past_merchant_rows < 10, false)::INT AS uncommon_merchant
FROM (
    SELECT id, amt, count(amt) OVER past AS past_amounts, avg(amt) OVER past AS past_mean,
           stddev_samp(amt) OVER past AS past_stddev,
           if(merchant IS NULL, NULL, count(*) OVER merchant_past) AS past_merchant_rows
    FROM card_transactions WHERE trans_date_trans_time IS NOT NULL
    WINDOW past AS (ORDER BY epoch_us(trans_date_trans_time)
                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           merchant_past AS (PARTITION BY merchant ORDER BY epoch_us(trans_date_trans_time)
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

CARD_VELOCITY = """
WITH timed AS (
    SELECT *, floor(epoch(trans_date_trans_time))::BIGINT AS second FROM card_transactions
), pairs AS (
    SELECT t.id, t.second - e.second AS ago, e.amt
    FROM timed t
    LEFT JOIN timed e ON e.cc_num = t.cc_num AND t.second - e.second BETWEEN 1 AND 86400
    WHERE t.cc_num IS NOT NULL AND t.second IS NOT NULL
)
SELECT id, v.* EXCLUDE (id), is_fraud
FROM card_transactions LEFT JOIN (
    SELECT id, count(*) FILTER (ago <= 3600) AS payments_last_hour,
           coalesce(sum(amt) FILTER (ago <= 3600), 0) AS amount_last_hour,
           count(ago) AS payments_last_day, coalesce(sum(amt), 0) AS amount_last_day,
           min(ago) AS seconds_since_previous
    FROM pairs GROUP BY id) v USING (id)"""

_INDEXED_COLUMNS = (
    "city state gender merchant category first last street job trans_num".split()
)
_FREQUENCY_CODES = ", ".join(
    f'{frequency_code(name)} AS "{name}"' for name in _INDEXED_COLUMNS
)

LABELS_BY_FREQUENCY = f"SELECT id, {_FREQUENCY_CODES} FROM card_transactions t"

_HISTORY_AND_EXPORTS = f"""
SELECT 'history' AS origin, id AS source_id, * FROM card_transactions
UNION ALL SELECT 'export', * EXCLUDE (file_name) FROM ({VALID_EXPORT_LINES})"""

CODED_FEATURE_TABLE = f"""
SELECT origin, source_id, {_expand_template('"@"', [name for name in TRANSACTION_SCHEMA if name not in _STRING_COLUMNS])},
       trans_year, trans_month, trans_day, dob_year, dob_month, dob_day, trans_hour,
       trans_day_of_week, uncommon_merchant, gender_encoded, age,
       (SELECT avg(amt) FROM card_transactions) AS amt_mean,
       (SELECT stddev_samp(amt) FROM card_transactions) AS amt_stddev, amt_zscore,
       5 AS time_duration, trans_day_of_week AS transaction_day_of_week, unusual_amount,
       late_night_transaction, {_FREQUENCY_CODES}
FROM (SELECT *, {_BATCH_FEATURES} FROM ({with_flags(_HISTORY_AND_EXPORTS)})) t"""

_SEEN_LABELS = _expand_template(
    """SELECT '@' AS column_name, "@" AS label FROM payments""",
    LABEL_COLUMNS,
    " UNION ",
)

EXTENDED_ENCODERS = f"""
WITH payments AS (
    SELECT {_expand_template("@", LABEL_COLUMNS)} FROM card_transactions
    UNION ALL SELECT {_expand_template("@", LABEL_COLUMNS)} FROM ({TRANSACTION_MESSAGES})
)
SELECT *, false AS added FROM ({STORED_CODES})
UNION ALL
SELECT column_name, label,
       len(classes) + row_number() OVER (PARTITION BY column_name ORDER BY label) - 1, true
FROM ({_SEEN_LABELS}) JOIN label_encoders USING (column_name)
WHERE NOT list_contains(classes, label)"""

FITTED_ENCODERS = f"""
SELECT column_name, label, row_number() OVER (PARTITION BY column_name ORDER BY label) - 1 AS code,
       transactions, stored.code AS stored_code
FROM ({label_counts(LABEL_COLUMNS)}) LEFT JOIN ({STORED_CODES}) stored USING (column_name, label)"""

_SCALED = """
(@ - avg(@) OVER ()) / nullif(stddev_samp(@) OVER (), 0) AS @_standard,
(@ - min(@) OVER ()) / nullif(max(@) OVER () - min(@) OVER (), 0) AS @_minmax"""

SCALED_INPUTS = f"""
SELECT id, {_expand_template(_SCALED, ["amt", "city_pop", "age"])}
FROM (SELECT id, amt, city_pop::DOUBLE AS city_pop, 2025 - year(dob) AS age
      FROM card_transactions)"""

MERCHANT_COUNTS = """
SELECT merchant, count(*) AS transactions,
       (merchant IS NOT NULL AND count(*) < 10)::INT AS uncommon_merchant
FROM card_transactions GROUP BY merchant"""

AMOUNT_STATISTICS = f"""
SELECT count(*) AS transactions, count(amt) AS amounts, avg(amt) AS amt_mean,
       stddev_samp(amt) AS amt_stddev, amt_mean + 3 * amt_stddev AS unusual_above,
       count(*) FILTER (unusual_amount = 1) AS unusual,
       count(*) FILTER (unusual_amount = 1 AND is_fraud = 1) AS unusual_frauds
FROM ({_FLAGGED})"""

FRAUDULENT_TRANSACTIONS = "SELECT * FROM card_transactions WHERE is_fraud = 1"

STATE_SUMMARY = """
SELECT state, count(cc_num) AS cardholders, count(merchant) AS merchants,
       sum(is_fraud)::BIGINT AS fraudulent_transactions
FROM card_transactions GROUP BY state"""

FRAUD_RATE_BY_FLAGS = f"""
SELECT *, fraud_rate / nullif(sum(frauds) OVER () / sum(labelled) OVER (), 0) AS lift
FROM (SELECT unusual_amount, uncommon_merchant, late_night_transaction, {_FRAUD_COUNTS}
      FROM ({_FLAGGED}) GROUP BY 1, 2, 3)"""

FRAUD_BY_SESSION_AND_WEEKDAY = f"""
SELECT (dayofweek(trans_date_trans_time) + 1)::INT AS trans_day_of_week,
       {session_of_day("trans_date_trans_time")} AS trans_session, {_FRAUD_COUNTS},
       coalesce(sum(amt) FILTER (is_fraud = 1), 0) AS fraud_amount
FROM card_transactions GROUP BY 1, 2"""

FRAUD_BY_AGE_AND_GENDER = f"""
SELECT (floor((2025 - year(dob)) / 10) * 10)::INT AS age_decade,
       if(gender = 'M', 1, 0) AS gender_encoded, {_FRAUD_COUNTS}, count(DISTINCT cc_num) AS cards,
       count(DISTINCT cc_num) FILTER (is_fraud = 1) AS defrauded_cards
FROM card_transactions GROUP BY 1, 2"""

TOP_FRAUD_MERCHANTS = f"""
SELECT state, row_number() OVER (PARTITION BY state ORDER BY frauds DESC, merchant)::INT AS place,
       merchant, transactions, frauds,
       frauds / sum(frauds) OVER (PARTITION BY state) AS state_share, uncommon_merchant
FROM (SELECT state, merchant, uncommon_merchant, {_FRAUD_COUNTS} FROM ({_FLAGGED})
      WHERE state IS NOT NULL AND merchant IS NOT NULL GROUP BY 1, 2, 3)
WHERE frauds > 0 QUALIFY place <= 5"""

_DELIVERY_COUNTS = """
SELECT '@_messages' AS topic, publish_time::DATE AS publish_date, message_id,
       coalesce(data = '', true) AS is_empty, count(*) AS copies
FROM @_messages GROUP BY ALL"""

TOPIC_DELIVERIES = f"""
SELECT topic, publish_date, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
       count(*) FILTER (copies > 1) AS redelivered, max(copies) AS max_deliveries,
       count(*) FILTER (is_empty) AS empty_messages
FROM ({_expand_template(_DELIVERY_COUNTS, ["raw", "feature", "result", "alert"], " UNION ALL ")}) GROUP BY 1, 2"""

UNSEEN_LABELS = f"""
SELECT column_name, label, count(*) AS messages, min(publish_time) AS first_published,
       max(publish_time) AS last_published
FROM (UNPIVOT ({TRANSACTION_MESSAGES}) ON {_expand_template("@", LABEL_COLUMNS)}
      INTO NAME column_name VALUE label)
ANTI JOIN ({STORED_CODES}) USING (column_name, label) GROUP BY 1, 2"""

_FEATURE_DEFINITIONS = {
    "day_of_week": (
        "dayofweek(trans_date_trans_time) + 1",
        "isodow(trans_date_trans_time) - 1",
    ),
    "gender_encoded": ("if(gender = 'M', 1, 0)", "if(gender = 'F', 0, 1)"),
    "amt_zscore": ("amt_zscore", "NULL"),
    "unusual_amount": ("unusual_amount", "0"),
    "uncommon_merchant": ("uncommon_merchant", "1"),
    **{
        name: (
            frequency_code(name),
            f"list_position({encoder_classes(name)}, {name}) - 1",
        )
        for name in LABEL_COLUMNS
    },
}

TRAINING_SERVING_SKEW = f"WITH flagged AS ({_FLAGGED})" + " UNION ALL ".join(
    f"""SELECT '{feature}' AS feature, count(*) AS transactions,
               count(*) FILTER (({batch}) IS DISTINCT FROM ({online})) AS differing
        FROM flagged t""" for feature, (batch, online) in _FEATURE_DEFINITIONS.items()
)

_BY_FEATURE = """
ON amt, unusual_amount, uncommon_merchant, late_night_transaction INTO NAME feature VALUE value"""

FEATURE_DRIFT = f"""
SELECT publish_date, feature, live_rows, live_mean, training_mean,
       (live_mean - training_mean) / nullif(deviation, 0) AS shift
FROM (SELECT publish_time::DATE AS publish_date, feature, count(*) AS live_rows,
             avg(value) AS live_mean
      FROM (UNPIVOT (FROM ({with_flags(TRANSACTION_MESSAGES)}) WHERE amt IS NOT NULL) {_BY_FEATURE})
      GROUP BY ALL)
LEFT JOIN (SELECT feature, avg(value) AS training_mean, stddev_samp(value) AS deviation
           FROM (UNPIVOT (FROM ({_FLAGGED}) WHERE amt IS NOT NULL) {_BY_FEATURE})
           GROUP BY ALL) USING (feature)"""

_FEATURE_BINS = """
unnest(['amount', 'hour', 'category', 'state']) AS feature,
unnest([floor(log2(if(amt > 0, amt, NULL)))::VARCHAR, hour(trans_date_trans_time)::VARCHAR,
        category, state]) AS band"""

INPUT_STABILITY = f"""
WITH live AS (
    SELECT publish_time::DATE AS publish_date, {_FEATURE_BINS}
    FROM ({TRANSACTION_MESSAGES}) WHERE object IS NOT NULL
), counts AS (
    SELECT publish_date, feature, band, sum(is_live) AS live, sum(1 - is_live) AS usual
    FROM (SELECT *, 1 AS is_live FROM live
          UNION ALL
          SELECT publish_date, {_FEATURE_BINS}, 0
          FROM card_transactions, (SELECT DISTINCT publish_date FROM live))
    GROUP BY ALL
), shares AS (
    SELECT *, greatest(live / sum(live) OVER day, 1e-4) AS p,
           if(sum(usual) OVER day = 0, NULL, greatest(usual / sum(usual) OVER day, 1e-4)) AS q
    FROM counts WINDOW day AS (PARTITION BY publish_date, feature)
)
SELECT publish_date, feature, sum(live)::BIGINT AS live_rows,
       sum((p - q) * ln(p / q)) AS stability_index
FROM shares GROUP BY ALL"""

_REJECTED_MESSAGES = f"""
SELECT *, CASE WHEN trans_date_trans_time IS NULL THEN 'no readable time'
               WHEN dob IS NULL THEN 'no readable dob' WHEN amt IS NULL THEN 'no numeric amt'
               {_expand_template("WHEN @ IS NULL THEN 'unknown @'", LABEL_COLUMNS, " ")} END AS reason
FROM ({with_serving_features(TRANSACTION_MESSAGES)})
WHERE object IS NOT NULL AND reason IS NOT NULL"""
_REJECTED_RECORDS = (
    f"SELECT message_id, to_json(r) AS record FROM ({_REJECTED_MESSAGES}) r"
)

REFUSED_MESSAGE_SCORES = f"""
SELECT message_id, trans_num, reason, margin, (margin > 0)::INT AS predictions
FROM ({_REJECTED_MESSAGES}) JOIN ({tree_margins(_REJECTED_RECORDS, "message_id")}) USING (message_id)"""

TREE_SCORES = f"""
SELECT id, trans_num, margin, 1 / (1 + exp(-margin)) AS probability,
       (margin > 0)::INT AS predictions
FROM ({tree_margins(f"SELECT id, to_json(r) AS record FROM ({SCORING_RECORDS}) r", "id")})
JOIN card_transactions USING (id)"""

LINEAR_SCORES = f"""
SELECT id, model_name, margin, (margin > 0)::INT AS prediction
FROM ({with_linear_margins(_HISTORY)})"""

LINEAR_MODEL_COMPARISON = f"""
WITH cases AS (FROM ({with_linear_margins(_HISTORY)}) WHERE {_USABLE})
SELECT m.model_name,
       count(*) FILTER (is_fraud = 0 AND margin <= 0) AS tn,
       count(*) FILTER (is_fraud = 0 AND margin > 0) AS fp,
       count(*) FILTER (is_fraud = 1 AND margin <= 0) AS fn,
       count(*) FILTER (is_fraud = 1 AND margin > 0) AS tp,
       (tp + tn) / nullif(count(margin), 0) AS accuracy,
       (SELECT avg((sign(f.margin - h.margin) + 1) / 2) FROM cases f JOIN cases h USING (model_name)
        WHERE f.model_name = m.model_name AND f.is_fraud = 1 AND h.is_fraud = 0) AS auc
FROM linear_models m LEFT JOIN cases USING (model_name) GROUP BY m.model_name"""

SERVED_MODEL_CHALLENGES = f"""
SELECT model_name, count(*) AS cases,
       count(*) FILTER (outcome = [1, 0, 1]) AS frauds_gained,
       count(*) FILTER (outcome = [1, 1, 0]) AS frauds_lost,
       count(*) FILTER (outcome = [0, 1, 0]) AS false_alerts_spared,
       count(*) FILTER (outcome = [0, 0, 1]) AS false_alerts_added,
       sum(gain) / nullif(sqrt(sum(abs(gain))), 0) AS mcnemar_z
FROM (SELECT model_name, [is_fraud, predictions, prediction] AS outcome,
             (prediction = is_fraud)::INT - (predictions = is_fraud)::INT AS gain
      FROM card_transactions JOIN ({TREE_SCORES}) USING (id) JOIN ({LINEAR_SCORES}) USING (id)
      WHERE {_USABLE})
GROUP BY model_name"""

_LABELLED_PREDICTIONS = f"""
SELECT t.*, predictions FROM card_transactions t
JOIN (FROM ({VERDICTS}) QUALIFY {_IS_LATEST}) USING (trans_num) WHERE is_fraud IN (0, 1)"""

SCORED_CASES = f"""
SELECT t.*, probability AS score FROM card_transactions t
JOIN (FROM ({RESULT_MESSAGES}) WHERE probability IS NOT NULL QUALIFY {_IS_LATEST}) USING (trans_num)
WHERE is_fraud IN (0, 1)"""

CONFUSION_MATRIX = f"""
SELECT is_fraud, count(*) FILTER (predictions = 0) AS pred_0,
       count(*) FILTER (predictions = 1) AS pred_1
FROM ({_LABELLED_PREDICTIONS}) GROUP BY is_fraud"""

CLASSIFICATION_REPORT = f"""
SELECT label, count(*) FILTER (is_fraud = label) AS support,
       count(*) FILTER (predictions = label) AS predicted,
       count(*) FILTER (is_fraud = label AND predictions = label) AS correct,
       correct / nullif(predicted, 0) AS "precision", correct / nullif(support, 0) AS recall,
       2 * correct / nullif(support + predicted, 0) AS f1,
       avg((is_fraud = predictions)::INT) AS accuracy
FROM (VALUES (0), (1)) classes (label) LEFT JOIN ({_LABELLED_PREDICTIONS}) ON true GROUP BY label"""

ACCURACY_BY_MONTH_AND_CATEGORY = f"""
SELECT date_trunc('month', trans_date_trans_time)::DATE AS month_start, category, count(*) AS cases,
       count(*) FILTER (is_fraud = 1) AS frauds,
       count(*) FILTER (is_fraud = 1 AND predictions = 1) AS caught,
       avg((is_fraud = predictions)::INT) AS accuracy, avg(1 - is_fraud) AS baseline_accuracy,
       caught / nullif(frauds, 0) AS recall,
       coalesce(sum(amt) FILTER (is_fraud = 1 AND predictions = 0), 0) AS missed_amount
FROM ({_LABELLED_PREDICTIONS}) GROUP BY 1, 2"""

AREA_UNDER_ROC = f"""
WITH cases AS ({SCORED_CASES})
SELECT count(*) FILTER (is_fraud = 1) AS positives, count(*) FILTER (is_fraud = 0) AS negatives,
       (SELECT avg((sign(f.score - h.score) + 1) / 2) FROM cases f, cases h
        WHERE f.is_fraud = 1 AND h.is_fraud = 0) AS auc
FROM cases"""

ROC_CURVE = f"""
SELECT DISTINCT score AS threshold, (sum(is_fraud) OVER above)::BIGINT AS tp,
       (sum(1 - is_fraud) OVER above)::BIGINT AS fp, tp / nullif(sum(is_fraud) OVER (), 0) AS tpr,
       fp / nullif(sum(1 - is_fraud) OVER (), 0) AS fpr, tp / (tp + fp) AS "precision"
FROM ({SCORED_CASES}) WINDOW above AS (ORDER BY score DESC)"""

BEST_ALERT_THRESHOLDS = f"""
SELECT *, 2 * tp / (2 * tp + fp + fn) AS f1
FROM (SELECT category, score AS threshold, (sum(is_fraud) OVER above)::BIGINT AS tp,
             (sum(1 - is_fraud) OVER above)::BIGINT AS fp,
             (sum(is_fraud) OVER (PARTITION BY category))::BIGINT - tp AS fn
      FROM ({SCORED_CASES}) WINDOW above AS (PARTITION BY category ORDER BY score DESC))
WHERE tp + fn > 0
QUALIFY row_number() OVER (PARTITION BY category ORDER BY f1 DESC, threshold DESC) = 1"""

CHEAPEST_ALERT_THRESHOLDS = f"""
SELECT *, round(caught_amount - alerts * alert_cost, 2) AS saving
FROM (SELECT unnest([1, 10, 100]::DOUBLE[]) AS alert_cost),
     (SELECT score AS threshold, count(*) OVER above AS alerts,
             coalesce(sum(amt * is_fraud) OVER above, 0) AS caught_amount
      FROM ({SCORED_CASES}) WINDOW above AS (ORDER BY score DESC))
QUALIFY row_number() OVER (PARTITION BY alert_cost ORDER BY saving DESC, threshold DESC) = 1"""

CALIBRATION_BANDS = f"""
SELECT least(floor(p * 10), 9) / 10 AS band_start, count(*) AS cases,
       sum(is_fraud)::BIGINT AS frauds, avg(p) AS mean_probability, avg(is_fraud) AS fraud_rate,
       avg((p - is_fraud) ** 2) AS brier
FROM (SELECT is_fraud, greatest(least(score, 1), 0) AS p FROM ({SCORED_CASES})) GROUP BY 1"""

_HAS_CARD_AND_TIME = "cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL"

FRAUD_EPISODES = f"""
SELECT cc_num, episode, min(time) AS first_fraud, max(time) AS last_fraud, count(*) AS frauds,
       coalesce(sum(amt), 0) AS amount,
       coalesce(sum(amt) FILTER (NOT starts), 0) AS avoidable_amount
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY cc_num ORDER BY time, id) AS episode
FROM (SELECT id, cc_num, amt, trans_date_trans_time AS time,
             coalesce(time::DATE - lag(time::DATE) OVER card > 3, true) AS starts
      FROM card_transactions WHERE is_fraud = 1 AND {_HAS_CARD_AND_TIME}
      WINDOW card AS (PARTITION BY cc_num ORDER BY trans_date_trans_time, id)))
GROUP BY ALL"""

COMMON_POINTS_OF_PURCHASE = f"""
WITH payments AS (
    SELECT *, trans_date_trans_time AS time,
           min(trans_date_trans_time) FILTER (is_fraud = 1) OVER (PARTITION BY cc_num) AS onset
    FROM card_transactions WHERE {_HAS_CARD_AND_TIME}
), merchants AS (
    SELECT merchant, count(DISTINCT cc_num) AS cards,
           count(DISTINCT cc_num) FILTER (onset <= time + INTERVAL 30 DAYS) AS defrauded_cards
    FROM payments WHERE is_fraud = 0 AND merchant IS NOT NULL AND coalesce(time < onset, true)
    GROUP BY merchant
)
SELECT m.*, cards * rate AS expected_cards,
       (defrauded_cards - expected_cards) / nullif(sqrt(cards * rate * (1 - rate)), 0) AS z_score
FROM merchants m, (SELECT sum(defrauded_cards) / sum(cards) AS rate FROM merchants)"""

DAILY_CARD_PRECISION = f"""
SELECT day, count(*) AS cards, count(*) FILTER (defrauded) AS defrauded_cards,
       count(*) FILTER (place <= 10) AS checked,
       count(*) FILTER (place <= 10 AND defrauded) AS found,
       found / checked AS "precision", found / nullif(defrauded_cards, 0) AS recall
FROM (SELECT trans_date_trans_time::DATE AS day, bool_or(is_fraud = 1) AS defrauded,
             row_number() OVER (PARTITION BY day ORDER BY max(score) DESC, cc_num) AS place
      FROM ({SCORED_CASES}) WHERE {_HAS_CARD_AND_TIME} GROUP BY day, cc_num)
GROUP BY day"""
