"""Card-level views for investigators: fraud episodes, points of compromise and top-k precision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import flag
from tillwatch.operators.lookup import Lookup, join_lookups
from tillwatch.plans.evaluation import load_labelled_scores
from tillwatch.schemas import TIME
from tillwatch.sources.tables import read_table
from tillwatch.workspace import materialize


def fraud_episodes(
    spark: SparkSession, data_dir: str, quiet_days: int = 3
) -> DataFrame:
    """Sessionize each card's fraudulent transactions into episodes, with their time span and loss.

    An episode ends after ``quiet_days`` calendar days without fraud. ``avoidable_amount`` is the
    loss that blocking the card after the episode's first fraud would have prevented.
    """
    payments = _filter_with_card_and_time(
        read_table(spark, data_dir, "card_transactions")
    )
    frauds = payments.where("is_fraud = 1").fillna({"amt": 0.0})
    daily_frauds = frauds.groupBy("cc_num", F.col(TIME).cast("date").alias("day")).agg(
        F.min(F.struct(TIME, "id", "amt")).alias("first"),
        F.max(TIME).alias("last_time"),
        F.count("*").alias("frauds"),
        F.sum("amt").alias("amount"),
    )
    # Pre-aggregation limits each window partition to one row per day, regardless of fraud volume.
    card_window = Window.partitionBy("cc_num").orderBy("day")
    is_new_episode = flag(
        F.datediff("day", F.lag("day").over(card_window)) > quiet_days
    )
    episodes = daily_frauds.withColumn(
        "episode", F.sum(is_new_episode).over(card_window) + 1
    )
    return episodes.groupBy("cc_num", "episode").agg(
        F.min("first")[TIME].alias("first_fraud"),
        F.max("last_time").alias("last_fraud"),
        F.sum("frauds").alias("frauds"),
        F.sum("amount").alias("amount"),
        (F.sum("amount") - F.min("first").amt).alias("avoidable_amount"),
    )


def common_points_of_purchase(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Find possibly compromised merchants, where cards were used shortly before their first fraud.

    ``cards`` counts the cards with a legitimate payment at the merchant before any fraud.
    ``defrauded_cards`` counts those whose first fraud followed within ``within_days`` days.
    ``z_score`` compares that count with the count expected from the rate across all merchants.
    """
    payments = _filter_with_card_and_time(
        read_table(spark, data_dir, "card_transactions")
    )
    first_frauds = (
        payments.where("is_fraud = 1").groupBy("cc_num").agg(F.min(TIME).alias("onset"))
    )
    legitimate = payments.where("is_fraud = 0 AND merchant IS NOT NULL")
    payment_time = F.col(TIME)
    first_fraud_time = F.col("onset")
    has_fraud_in_window = first_fraud_time <= payment_time + F.make_dt_interval(
        F.lit(within_days)
    )
    merchant_counts = materialize(
        join_lookups(
            legitimate, Lookup(materialize(first_frauds), "cc_num"), spread_by="id"
        )
        .where(first_fraud_time.isNull() | (payment_time < first_fraud_time))
        .groupBy("merchant", "cc_num")
        .agg(F.bool_or(has_fraud_in_window).alias("defrauded"))
        .groupBy("merchant")
        .agg(
            F.count("*").alias("cards"),
            F.count_if("defrauded").alias("defrauded_cards"),
        )
    )
    base_rate = (
        merchant_counts.agg(F.sum("defrauded_cards") / F.sum("cards")).first()[0] or 0.0
    )
    expected = F.col("cards") * base_rate
    z_score = F.try_divide(
        F.col("defrauded_cards") - expected, F.sqrt(expected * (1 - base_rate))
    )
    return merchant_counts.withColumns({"expected_cards": expected, "z_score": z_score})


def daily_card_precision(
    spark: SparkSession, data_dir: str, cards_per_day: int = 10
) -> DataFrame:
    """Compute daily precision and recall for the ``cards_per_day`` highest-scoring cards.

    A card's score is the maximum published probability of its payments that day. Ties are broken by
    lowest card number. ``precision`` is the fraction of ``checked`` cards that were defrauded.
    """
    card_scores = materialize(
        _filter_with_card_and_time(load_labelled_scores(spark, data_dir))
        .groupBy(F.col(TIME).cast("date").alias("day"), "cc_num")
        .agg(F.max("score").alias("score"), F.max("is_fraud").alias("is_fraud"))
    )
    # Spark applies the rank limit per task before the shuffle, avoiding skew on high-volume days.
    rank_window = Window.partitionBy("day").orderBy(F.desc("score"), "cc_num")
    ranked = card_scores.withColumn("place", F.row_number().over(rank_window))
    top_k_counts = (
        ranked.where(F.col("place") <= cards_per_day)
        .groupBy("day")
        .agg(F.count("*").alias("checked"), F.sum("is_fraud").alias("found"))
    )
    daily_totals = card_scores.groupBy("day").agg(
        F.count("*").alias("cards"), F.sum("is_fraud").alias("defrauded_cards")
    )
    return daily_totals.join(top_k_counts, "day").selectExpr(
        "*",
        "found / checked AS precision",
        "try_divide(found, defrauded_cards) AS recall",
    )


def _filter_with_card_and_time(transactions: DataFrame) -> DataFrame:
    return transactions.where(F.col("cc_num").isNotNull() & F.col(TIME).isNotNull())
