"""Per-card transaction velocity, updated incrementally from the live stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import sum_where
from tillwatch.operators.lookup import Lookup, join_lookups
from tillwatch.parallel import run_concurrently
from tillwatch.schemas import TIME
from tillwatch.sinks.tables import UpsertTable, append_tables
from tillwatch.sources.messages import (
    decode_transactions,
    is_decoded,
    get_quarantined_messages,
    get_valid_messages,
)
from tillwatch.sources.tables import Pace, stream_table
from tillwatch.streaming.batches import cached, await_queries, start_foreach_batch
from tillwatch.streaming.redeliveries import deduplicate_deliveries
from tillwatch.workspace import resolve_output_folder

_CARD_VELOCITY_SCHEMA = (
    "cc_num bigint, last_payment timestamp_ntz, payments bigint, payments_hour bigint, "
    "spent_hour double, payments_day bigint, spent_day double, "
    "last_day array<struct<time: timestamp_ntz, paid: bigint, spent: double>>"
)


def card_velocity_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each card's payment count and spend over the hour and day ending at its latest payment.

    Late messages are counted by event time. Each row of ``cards`` stores per-second totals for its
    trailing 24 hours, so state stays bounded even for hot keys and no older data is needed. Messages
    without a parseable timestamp or a card number are quarantined in ``set_aside``.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    cards_table = UpsertTable(
        spark, f"{output_folder}/cards", ["cc_num"], _CARD_VELOCITY_SCHEMA
    )

    def update_cards(payments: DataFrame, batch_id: int) -> None:
        batch_totals = payments.groupBy("cc_num", F.col(TIME).alias("time")).agg(
            F.count("*").alias("paid"),
            F.coalesce(F.sum("amt"), F.lit(0.0)).alias("spent"),
        )
        with cached(cards_table.find(payments, batch_id)) as stored, cached(
            _merge_card_totals(stored, batch_totals)
        ) as card_totals:
            per_second_totals = batch_totals.union(
                stored.select("cc_num", F.inline("last_day"))
            )
            cards_table.upsert(
                _compute_card_velocity(per_second_totals, card_totals), batch_id
            )

    def process_batch(validated: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: update_cards(get_valid_messages(validated), batch_id),
            lambda: append_tables(
                output_folder, batch_id, set_aside=get_quarantined_messages(validated)
            ),
        )

    rejection_reason = (
        F.when(~is_decoded(), F.col("status"))
        .when(F.col(TIME).isNull(), "no readable time")
        .when(F.col("cc_num").isNull(), "no cc_num")
    )
    messages = stream_table(spark, data_dir, "raw_messages", pace)
    validated = decode_transactions(messages, [TIME, "cc_num", "amt"]).withColumns(
        {
            "reason": rejection_reason,
            "data": F.when(rejection_reason.isNotNull(), F.col("data")),
        }
    )
    await_queries(
        start_foreach_batch(
            validated,
            deduplicate_deliveries(spark, process_batch, output_folder),
            output_folder,
            pace,
        )
    )
    return cards_table.read().drop("last_day")


def _merge_card_totals(stored: DataFrame, batch_totals: DataFrame) -> DataFrame:
    combined = stored.select("cc_num", "last_payment", "payments").union(
        batch_totals.drop("spent")
    )
    return combined.groupBy("cc_num").agg(
        F.max("last_payment").alias("last_payment"), F.sum("payments").alias("payments")
    )


def _compute_card_velocity(
    per_second_totals: DataFrame, card_totals: DataFrame
) -> DataFrame:
    """Build ``_CARD_VELOCITY_SCHEMA`` rows from each card's overall and per-second payment totals."""
    age = F.col("last_payment") - F.col("time")
    in_last_hour = age < F.expr("INTERVAL 1 HOUR")
    card_columns = card_totals.columns
    return (
        join_lookups(per_second_totals, Lookup(card_totals, "cc_num"), spread_by="time")
        .where(age < F.expr("INTERVAL 24 HOURS"))
        .groupBy(*card_columns, "time")
        .agg(F.sum("paid").alias("paid"), F.sum("spent").alias("spent"))
        .groupBy(*card_columns)
        .agg(
            sum_where(in_last_hour, F.col("paid")).alias("payments_hour"),
            sum_where(in_last_hour, F.col("spent")).alias("spent_hour"),
            F.sum("paid").alias("payments_day"),
            F.sum("spent").alias("spent_day"),
            F.sort_array(F.collect_list(F.struct("time", "paid", "spent"))).alias(
                "last_day"
            ),
        )
    )
