"""Fraud reports by location, time and demographic. Strings match exactly and duplicates count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.features import DEFAULT_AS_OF_YEAR, age, batch_features
from tillwatch.functions.numbers import sum_where
from tillwatch.functions.times import session_of_day
from tillwatch.operators.statistics import FeatureStatistics, is_uncommon_merchant
from tillwatch.operators.summaries import fraud_counts, fraud_rate, summarise_states
from tillwatch.schemas import FLAGS, TIME
from tillwatch.sources.tables import read_table
from tillwatch.workspace import materialize

_COUNT_COLUMNS = ("transactions", "labelled", "frauds")


def fraud_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraudulent transactions for investigation, with all columns unchanged."""
    return read_table(spark, data_dir, "card_transactions").where(
        F.col("is_fraud") == 1
    )


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null cards, non-null merchants and fraudulent transactions per state.

    ``cardholders`` and ``merchants`` count rows; ``approx_state_cardholders`` has distinct counts.
    """
    return summarise_states(read_table(spark, data_dir, "card_transactions"))


def fraud_rate_by_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and lift for each combination of the three flags."""
    transactions = read_table(spark, data_dir, "card_transactions")
    flagged = FeatureStatistics.fit(transactions).with_flags(transactions, "id")
    counts = materialize(flagged.groupBy(*FLAGS).agg(*fraud_counts()))
    overall_rate = counts.agg(F.try_divide(F.sum("frauds"), F.sum("labelled"))).scalar()
    rates = counts.select("*", fraud_rate())
    return rates.withColumn("lift", F.try_divide(F.col("fraud_rate"), overall_rate))


def fraud_by_session_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud counts, rate and amount by weekday (Sunday = 1) and time-of-day session."""
    dimensions = {
        "trans_day_of_week": F.dayofweek(TIME),
        "trans_session": session_of_day(F.col(TIME)),
    }
    fraud_amount = sum_where(F.col("is_fraud") == 1, F.col("amt")).alias("fraud_amount")
    transactions = read_table(spark, data_dir, "card_transactions").withColumns(
        dimensions
    )
    counts = transactions.groupBy(*dimensions).agg(*fraud_counts(), fraud_amount)
    return counts.select(*dimensions, *_COUNT_COLUMNS, fraud_rate(), "fraud_amount")


def fraud_by_age_and_gender(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Count transactions, distinct cards and defrauded cards by age decade and gender."""
    dimensions = {
        "age_decade": (F.floor(age(as_of_year) / 10) * 10).cast("int"),
        "gender_encoded": batch_features()["gender_encoded"],
    }
    transactions = read_table(spark, data_dir, "card_transactions").withColumns(
        dimensions
    )
    # Pre-aggregating by card gives both distinct counts from one shuffle of far fewer rows.
    card_counts = transactions.groupBy(*dimensions, "cc_num").agg(*fraud_counts())
    counts = card_counts.groupBy(*dimensions).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.count("cc_num").alias("cards"),
        F.count(F.when(F.col("frauds") > 0, F.col("cc_num"))).alias("defrauded_cards"),
    )
    return counts.select(
        *dimensions, *_COUNT_COLUMNS, fraud_rate(), "cards", "defrauded_cards"
    )


def top_fraud_merchants_per_state(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return each state's top ``places`` merchants by fraud count, flagging the uncommon ones.

    ``state_share`` is the merchant's fraction of the state's frauds. Ties are broken by name.
    """
    transactions = read_table(spark, data_dir, "card_transactions")
    with_merchant = transactions.where(F.col("merchant").isNotNull())
    counts = materialize(
        with_merchant.groupBy("state", "merchant").agg(*fraud_counts())
    )
    with_fraud = counts.where(F.col("state").isNotNull() & (F.col("frauds") > 0))

    # Spark applies the rank limit per task before the shuffle, avoiding skew on large states.
    rank_window = Window.partitionBy("state").orderBy(F.desc("frauds"), "merchant")
    ranked = with_fraud.withColumn("place", F.row_number().over(rank_window))
    state_totals = with_fraud.groupBy("state").agg(
        F.sum("frauds").alias("state_frauds")
    )
    merchant_totals = counts.groupBy("merchant").agg(
        F.sum("transactions").alias("merchant_rows")
    )
    top_merchants = ranked.where(F.col("place") <= places).join(state_totals, "state")
    return top_merchants.join(merchant_totals, "merchant").select(
        "state",
        "place",
        "merchant",
        "transactions",
        "frauds",
        (F.col("frauds") / F.col("state_frauds")).alias("state_share"),
        is_uncommon_merchant(F.col("merchant"), F.col("merchant_rows")).alias(
            "uncommon_merchant"
        ),
    )
