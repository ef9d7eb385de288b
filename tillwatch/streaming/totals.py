"""Running aggregate tables. Each micro-batch is aggregated separately and merged into the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import sum_where
from tillwatch.functions.times import hour_start
from tillwatch.operators.lookup import build_key_or_null_filter
from tillwatch.operators.statistics import (
    PROFILE_KEY,
    is_uncommon_merchant,
    merged_moments,
    compute_profile,
    sample_stddev,
)
from tillwatch.operators.summaries import STATE_TOTALS, summarise_states
from tillwatch.parallel import run_concurrently
from tillwatch.schemas import to_ddl
from tillwatch.sinks.tables import (
    SEED_BATCH_ID,
    SnapshotTable,
    UpsertTable,
    append_tables,
)
from tillwatch.sources.csv_exports import (
    get_rejected_lines,
    get_valid_lines,
    parse_export_lines,
    stream_export_files,
)
from tillwatch.sources.messages import decode_results, decode_transactions, is_decoded
from tillwatch.sources.tables import Pace, read_table, stream_table
from tillwatch.streaming.batches import cached, await_queries, start_foreach_batch
from tillwatch.streaming.redeliveries import deduplicate_deliveries
from tillwatch.workspace import resolve_output_folder

_HOURLY_COLUMN_TYPES = {
    "hour_start": "timestamp_ntz",
    "verdicts": "bigint",
    "alerts": "bigint",
    "alerted_amount": "double",
}

_STATE_SUMMARY_COLUMN_TYPES = {
    "state": "string",
    **dict.fromkeys(STATE_TOTALS, "bigint"),
}


def hourly_alert_rate_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Monitor the served model by aggregating verdicts, alerts and alerted amount per publish hour.

    Maintains the ``hourly`` table. Windows never close, so a late message still updates its own hour.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    hourly_table = UpsertTable(
        spark, f"{output_folder}/hourly", ["hour_start"], to_ddl(_HOURLY_COLUMN_TYPES)
    )
    is_alert = F.col("predictions") == 1

    def process_batch(verdicts: DataFrame, batch_id: int) -> None:
        batch_totals = verdicts.groupBy(
            hour_start(F.col("publish_time")).alias("hour_start")
        ).agg(
            F.count("*").alias("verdicts"),
            F.count_if(is_alert).alias("alerts"),
            sum_where(is_alert, F.col("amt")).alias("alerted_amount"),
        )
        hourly_table.upsert(
            _merge_totals(
                hourly_table.find(batch_totals, batch_id), batch_totals, "hour_start"
            ),
            batch_id,
        )

    messages = stream_table(spark, data_dir, "result_messages", pace)
    results = decode_results(messages, "predictions", "amt")
    verdicts = results.where(F.col("predictions").isNotNull()).drop("data")
    await_queries(
        start_foreach_batch(
            verdicts,
            deduplicate_deliveries(spark, process_batch, output_folder),
            output_folder,
            pace,
        )
    )
    return hourly_table.read().selectExpr(
        "hour_start",
        "verdicts",
        "alerts",
        "alerts / verdicts AS alert_rate",
        "alerted_amount",
    )


def refresh_statistics_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update merchant counts and amount statistics from live transactions, without refitting.

    The ``statistics`` table is seeded from historical transactions, and each batch upserts the
    merchants it contains. ``FeatureStatistics.load`` can read the table at any time.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    statistics_table = UpsertTable(spark, f"{output_folder}/statistics", PROFILE_KEY)
    seed_profile = compute_profile(
        read_table(spark, data_dir, "card_transactions"), amounts_per_merchant=True
    )
    statistics_table.upsert(
        seed_profile.withColumn("added", F.lit(0).cast("bigint")), SEED_BATCH_ID
    )
    is_overall = F.col("scope") == "all"

    def process_batch(payments: DataFrame, batch_id: int) -> None:
        batch_profile = compute_profile(payments, amounts_per_merchant=True)
        stored_profile = statistics_table.find(
            batch_profile, batch_id, only=build_key_or_null_filter(payments, "merchant")
        )
        combined = stored_profile.unionByName(
            batch_profile.withColumn("added", F.col("transactions"))
        )
        merged_profile = combined.groupBy(*PROFILE_KEY).agg(
            *merged_moments(), F.sum("added").alias("added")
        )
        statistics_table.upsert(merged_profile, batch_id)

    messages = stream_table(spark, data_dir, "raw_messages", pace)
    payments = (
        decode_transactions(messages, ["merchant", "amt"])
        .where(is_decoded())
        .drop("data")
    )
    await_queries(
        start_foreach_batch(
            payments,
            deduplicate_deliveries(spark, process_batch, output_folder),
            output_folder,
            pace,
        )
    )
    is_uncommon = F.when(
        ~is_overall, is_uncommon_merchant(F.col("merchant"), F.col("transactions"))
    )
    return statistics_table.read().select(
        *PROFILE_KEY,
        "transactions",
        "added",
        "amt_mean",
        sample_stddev().alias("amt_stddev"),
        is_uncommon.alias("uncommon_merchant"),
    )


def state_summary_from_files_stream(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update the per-state fraud summary as CSV export files land in a folder.

    Overwrites the ``state_summary`` table after each batch and appends rejected lines to ``quarantine``.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    summary_table = SnapshotTable(
        spark, f"{output_folder}/state_summary", to_ddl(_STATE_SUMMARY_COLUMN_TYPES)
    )

    def process_batch(parsed: DataFrame, batch_id: int) -> None:
        with cached(parsed):
            updated = _merge_totals(
                summary_table.read(batch_id),
                summarise_states(get_valid_lines(parsed)),
                "state",
            )
            run_concurrently(
                spark,
                lambda: summary_table.replace(updated, batch_id),
                lambda: append_tables(
                    output_folder, batch_id, quarantine=get_rejected_lines(parsed)
                ),
            )

    parsed = parse_export_lines(stream_export_files(spark, csv_dir, pace)).select(
        "file_name", "line", "reason", "state", "cc_num", "merchant", "is_fraud"
    )
    await_queries(start_foreach_batch(parsed, process_batch, output_folder, pace))
    return summary_table.read()


def _merge_totals(
    stored_totals: DataFrame, batch_totals: DataFrame, key: str
) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in batch_totals.columns if name != key
    )
    return stored_totals.unionByName(batch_totals).groupBy(key).agg(*sum_exprs)
