"""DuckDB SQL reference implementations of features and scoring, used to validate the Spark jobs.

The queries favor simplicity, using unpartitioned windows and cross joins. They are intended for
small datasets and share no logic with the Spark code.
"""

from __future__ import annotations

from collections.abc import Sequence

from tillwatch.schemas import LABEL_COLUMNS
from tillwatch.sources.duckdb_sql import json_field

STORED_CODES = """
SELECT column_name, unnest(classes) AS label, generate_subscripts(classes, 1) - 1 AS code
FROM label_encoders"""


def encoder_classes(column: str) -> str:
    return f"(SELECT classes FROM label_encoders WHERE column_name = '{column}')"


def label_counts(columns: Sequence[str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, "{name}" AS label, count(*) AS transactions
        FROM card_transactions WHERE "{name}" IS NOT NULL GROUP BY ALL"""
        for name in columns
    )


def frequency_code(column: str) -> str:
    """Build a subquery for the frequency-ranked code of ``column`` in the transaction row ``t``."""
    return f"""(
    SELECT code
    FROM (SELECT label, row_number() OVER (ORDER BY transactions DESC, label) - 1 AS code
          FROM ({label_counts([column])}))
    WHERE label = t."{column}")"""


def with_flags(payments_sql: str) -> str:
    """Build a query adding the z-score and three flags, using statistics from the full history."""
    return f"""
    SELECT p.*, (amt - mean) / nullif(deviation, 0) AS amt_zscore,
           coalesce(deviation > 0 AND amt > mean + 3 * deviation, false)::INT AS unusual_amount,
           (p.merchant IS NOT NULL AND coalesce(merchant_rows, 0) < 10)::INT AS uncommon_merchant,
           coalesce(hour(trans_date_trans_time) < 6 OR hour(trans_date_trans_time) > 20,
                    false)::INT AS late_night_transaction
    FROM ({payments_sql}) p
    LEFT JOIN (SELECT merchant, count(*) AS merchant_rows FROM card_transactions GROUP BY ALL) m
           ON m.merchant = p.merchant
    JOIN (SELECT avg(amt) AS mean, stddev_samp(amt) AS deviation FROM card_transactions) ON true"""


def with_serving_features(payments_sql: str) -> str:
    encoded_cols = ", ".join(
        f"(list_position({encoder_classes(name)}, f.{name}) - 1)::INT AS {name}"
        for name in LABEL_COLUMNS
    )
    return f"""
    SELECT * REPLACE ({encoded_cols}),
           year(trans_date_trans_time)::INT AS trans_year,
           month(trans_date_trans_time)::INT AS trans_month, trans_month AS transaction_month,
           day(trans_date_trans_time)::INT AS trans_day, trans_day AS transaction_day,
           hour(trans_date_trans_time)::INT AS trans_hour,
           (isodow(trans_date_trans_time) - 1)::INT AS transaction_day_of_week,
           year(dob)::INT AS dob_year, month(dob)::INT AS dob_month, day(dob)::INT AS dob_day,
           2025 - dob_year AS age, if(f.gender = 'F', 0, 1) AS gender_encoded, 5 AS time_duration
    FROM ({with_flags(payments_sql)}) f"""


def with_linear_margins(payments_sql: str) -> str:
    return f"""
    SELECT *, intercept + w_amt * amt + w_unusual_amount * unusual_amount
              + w_uncommon_merchant * uncommon_merchant
              + w_late_night_transaction * late_night_transaction AS margin
    FROM ({with_flags(payments_sql)}), linear_models"""


def tree_margins(records_sql: str, key: str) -> str:
    """Build a query for ``margin`` per ``key`` by traversing the trees for each JSON ``record``."""
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (
        SELECT {key}, feature,
               if(feature = 'time_duration', 5,
                  {json_field("record", "feature", "double")}) AS value
        FROM ({records_sql}), (SELECT DISTINCT unnest(nodes).feature AS feature FROM model_trees)
    ), nodes AS MATERIALIZED (
        SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, max_depth := 2)
        FROM model_trees
    ), walk AS (
        SELECT DISTINCT {key}, tree_id, 0 AS node FROM inputs, model_trees WHERE feature IS NULL
        UNION ALL
        SELECT {key}, tree_id,
               CASE WHEN value IS NULL THEN missing WHEN value < threshold THEN below
                    ELSE not_below END
        FROM walk JOIN nodes USING (tree_id, node) JOIN inputs USING ({key}, feature)
    )
    SELECT {key}, sum(leaf) AS margin FROM walk JOIN nodes USING (tree_id, node) GROUP BY ALL"""
