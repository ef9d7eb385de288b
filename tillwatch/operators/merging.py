"""Merge exported corrections into the labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.latest import latest_per_key
from tillwatch.operators.lookup import Lookup, join_lookups
from tillwatch.schemas import TRANSACTION_SCHEMA
from tillwatch.workspace import materialize


def merge_transactions(history: DataFrame, exports: DataFrame) -> DataFrame:
    """Upsert exports into the history, returning one row per transaction number.

    The latest export line takes precedence, falling back to the latest history row. ``action`` is
    'inserted', 'updated' or 'kept', ``line_id`` identifies the selected export line, and
    ``label_changed`` flags updates that change the label. Rows with a null transaction number are
    dropped. Deduplicating both sides and matching them takes a single shuffle.
    """
    versions = history.select(*TRANSACTION_SCHEMA).unionByName(
        exports.select(*TRANSACTION_SCHEMA, "line_id"), allowMissingColumns=True
    )
    from_history = F.col("line_id").isNull()
    merged = latest_per_key(
        versions.where(F.col("trans_num").isNotNull()),
        ["trans_num"],
        ["line_id", "id"],
        before=F.max(F.when(from_history, F.struct("id", "is_fraud"))),
    )
    action = (
        F.when(from_history, "kept")
        .when(F.col("before").isNull(), "inserted")
        .otherwise("updated")
    )
    same_label = F.col("is_fraud").eqNullSafe(F.col("before.is_fraud"))
    return merged.select(
        *TRANSACTION_SCHEMA,
        action.alias("action"),
        "line_id",
        ((action == "updated") & ~same_label).alias("label_changed"),
    )


def combine_with_exports(history: DataFrame, exports: DataFrame) -> DataFrame:
    """Combine the history and the exports into a training dataset.

    The latest export line for a transaction number replaces all rows with that number. All other
    rows are retained, including duplicates and rows with a null number; only the exports are
    deduplicated and materialized. Export lines get a negative ``id`` to distinguish them from
    history rows.
    """
    has_trans_num = F.col("trans_num").isNotNull()
    export_lines = exports.select(*TRANSACTION_SCHEMA, "line_id")
    latest = materialize(
        latest_per_key(export_lines.where(has_trans_num), ["trans_num"], ["line_id"])
    )
    export_keys = Lookup(latest.select("trans_num"), "trans_num")
    new_rows = latest.unionByName(export_lines.where(~has_trans_num)).withColumn(
        "id", F.bitwise_not("line_id")
    )
    unmatched_history = join_lookups(
        history, export_keys, spread_by="id", how="left_anti"
    )
    return unmatched_history.select(*TRANSACTION_SCHEMA).union(
        new_rows.select(*TRANSACTION_SCHEMA)
    )
