"""Ingestion and cleaning of the labelled transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.merging import merge_transactions
from tillwatch.operators.quality import (
    column_profile,
    clean_string_columns,
    with_removal_reason,
)
from tillwatch.schemas import TIME, TRANSACTION_SCHEMA
from tillwatch.sinks.tables import save_table, save_tables
from tillwatch.sources.csv_exports import ingest_exports, read_export_lines
from tillwatch.sources.tables import read_table
from tillwatch.workspace import resolve_output_folder


def load_transaction_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Load CSV exports into a typed table and quarantine lines that do not match the schema.

    Reads the ``export_lines`` table, or the files at ``csv_path``. Writes ``exports``, split into
    valid rows and quarantined lines, and returns the valid rows. Duplicate lines are kept.
    """
    folder = resolve_output_folder(spark, output_dir)
    return ingest_exports(
        read_export_lines(spark, data_dir, csv_path), f"{folder}/exports"
    )


def merge_exports_into_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert CSV exports into the history, inserting new transactions and applying corrections.

    An exported line replaces the entire row with the same transaction number. Writes ``exports``
    (including quarantined lines), ``without_trans_num`` (rows from either source with a null key)
    and a new version of ``transactions``. The previous version stays current until the new one is
    fully written.
    """
    folder = resolve_output_folder(spark, output_dir)
    history = read_table(spark, data_dir, "card_transactions")
    lines = read_table(spark, data_dir, "export_lines", spread=True)
    exports = ingest_exports(lines, f"{folder}/exports")
    combined = history.unionByName(exports, allowMissingColumns=True)
    saved = save_tables(
        folder,
        without_trans_num=combined.where(F.col("trans_num").isNull()),
        transactions=merge_transactions(history, exports),
    )
    return saved["transactions"].select(
        "trans_num",
        "action",
        "line_id",
        TIME,
        "cc_num",
        "merchant",
        "amt",
        "is_fraud",
        "label_changed",
    )


def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean string columns, filter out rows missing a timestamp, amount or label, and deduplicate.

    Writes ``transactions`` in one pass: valid rows to the ``outcome=clean`` partition, and the rest
    to ``outcome=removed`` with their removal reason. Returns the valid rows, one per transaction.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/transactions"
    transactions = read_table(spark, data_dir, "card_transactions")
    validated = with_removal_reason(clean_string_columns(transactions))
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("removed")
    saved = save_table(validated.withColumn("outcome", outcome), path, ["outcome"])
    return saved.where(F.col("outcome") == "clean").select(*TRANSACTION_SCHEMA)


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each history column for nulls, distinct values, skew and strings needing cleanup."""
    return column_profile(read_table(spark, data_dir, "card_transactions", spread=True))
