"""Online pipeline monitoring: deliveries, unseen labels, training-serving skew and drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.features import batch_features, online_features
from tillwatch.functions.payloads import is_empty
from tillwatch.operators.encoding import LabelCodes, codes_by_frequency, label_counts
from tillwatch.operators.lookup import Lookup, join_lookups
from tillwatch.operators.statistics import FeatureStatistics
from tillwatch.schemas import LABEL_COLUMNS, MODEL_INPUTS, TIME, TOPICS
from tillwatch.sources.messages import (
    decode_transactions,
    is_decoded,
    drop_redeliveries,
)
from tillwatch.sources.tables import read_table
from tillwatch.workspace import materialize

# Lower bound on bin fractions. Keeps the PSI logarithm finite when a bin is empty on either side.
_MIN_BIN_FRACTION = 1e-4


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered and empty messages per topic and day."""
    topic_dfs = (
        read_table(spark, data_dir, topic).select(
            F.lit(topic).alias("topic"),
            F.col("publish_time").cast("date").alias("publish_date"),
            "message_id",
            is_empty(F.col("data")).alias("is_empty"),
        )
        for topic in TOPICS
    )
    deliveries = reduce(DataFrame.unionByName, topic_dfs)
    messages = deliveries.groupBy(*deliveries.columns).agg(F.count("*").alias("copies"))
    return messages.groupBy("topic", "publish_date").agg(
        F.sum("copies").alias("deliveries"),
        F.count("*").alias("messages"),
        F.count_if(F.col("copies") > 1).alias("redelivered"),
        F.max("copies").alias("max_deliveries"),
        F.count_if("is_empty").alias("empty_messages"),
    )


def unseen_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels in live messages that are missing from the stored encoders.

    The feature job rejects messages with unseen labels, so this indicates when to refit.
    """
    keys = ("column_name", "label")
    known_labels = Lookup(LabelCodes.stored(spark, data_dir).rows.select(*keys), *keys)
    deliveries = read_table(spark, data_dir, "raw_messages", spread=True)
    payments = decode_transactions(deliveries, LABEL_COLUMNS)
    labels = payments.unpivot(
        ["message_id", "publish_time"], list(LABEL_COLUMNS), *keys
    )
    # Unseen labels are rare, so it is cheaper to deduplicate redeliveries after the anti join.
    unseen = join_lookups(
        labels.where(F.col("label").isNotNull()),
        known_labels,
        spread_by="message_id",
        how="left_anti",
    ).distinct()
    return unseen.groupBy(*keys).agg(
        F.count("*").alias("messages"),
        F.min("publish_time").alias("first_published"),
        F.max("publish_time").alias("last_published"),
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feature, the rows whose values differ between training and stateless serving.

    A stateless service processes each message in isolation: the z-score is always null, no amount
    is unusual and every merchant is uncommon. It also encodes weekdays, genders and labels
    differently.
    """
    transactions = read_table(spark, data_dir, "card_transactions")
    stored_codes = LabelCodes.stored(spark, data_dir).rows.withColumnRenamed(
        "code", "stored_code"
    )
    statistics = FeatureStatistics.fit(transactions)
    batch = batch_features()
    online = online_features()
    feature_pairs = {
        "day_of_week": (batch["trans_day_of_week"], online["transaction_day_of_week"]),
        "gender_encoded": (batch["gender_encoded"], online["gender_encoded"]),
        "amt_zscore": (F.col("amt_zscore"), None),
        "unusual_amount": (F.col("unusual_amount"), 0),
        "uncommon_merchant": (F.col("uncommon_merchant"), 1),
    }
    feature_mismatches = statistics.with_flags(transactions, "id").agg(
        *(
            F.count_if(~training_value.eqNullSafe(serving_value)).alias(name)
            for name, (training_value, serving_value) in feature_pairs.items()
        ),
        *(F.lit(0).alias(name) for name in LABEL_COLUMNS),
    )
    # Compare codes once per distinct label, weighted by the label's row count.
    code_mismatches = (
        codes_by_frequency(label_counts(transactions, LABEL_COLUMNS))
        .join(stored_codes, ["column_name", "label"], "left")
        .where(~F.col("code").eqNullSafe(F.col("stored_code")))
        .selectExpr("column_name AS feature", "transactions AS differing")
    )
    mismatches = feature_mismatches.unpivot(
        [], None, "feature", "differing"
    ).unionByName(code_mismatches)
    return mismatches.groupBy("feature").agg(
        F.lit(statistics.transactions).cast("bigint").alias("transactions"),
        F.sum("differing").alias("differing"),
    )


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of live model inputs from the history, to indicate when to refit.

    ``shift`` is the difference in means divided by the history's sample standard deviation.
    """
    transactions = read_table(spark, data_dir, "card_transactions")
    statistics = FeatureStatistics.fit(transactions)
    has_amount = F.col("amt").isNotNull()
    training_moments = statistics.with_flags(transactions.where(has_amount), "id").agg(
        *(
            F.array(F.avg(name), F.stddev_samp(name)).alias(name)
            for name in MODEL_INPUTS
        )
    )

    deliveries = read_table(spark, data_dir, "raw_messages", spread=True)
    payments = decode_transactions(deliveries, [TIME, "merchant", "amt"]).where(
        has_amount
    )
    live_features = statistics.with_flags(
        drop_redeliveries(payments.drop("data")), "message_id"
    )
    daily_means = live_features.groupBy(
        F.col("publish_time").cast("date").alias("publish_date")
    ).agg(
        F.count("*").alias("live_rows"),
        *(F.avg(name).alias(name) for name in MODEL_INPUTS),
    )

    comparisons = []
    for name, moments in training_moments.collect()[0].asDict().items():
        mean, stddev = (F.lit(value).cast("double") for value in moments)
        comparisons.append(
            F.struct(
                F.lit(name).alias("feature"),
                "live_rows",
                F.col(name).alias("live_mean"),
                mean.alias("training_mean"),
                F.try_divide(F.col(name) - mean, stddev).alias("shift"),
            )
        )
    return daily_means.select("publish_date", F.inline(F.array(*comparisons)))


def live_input_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily population stability index (PSI) of amount, hour, category and state.

    The history is the baseline. Unlike a mean, ``stability_index`` also detects changes in a
    distribution's shape. For a day with enough messages, a value below 0.1 is commonly considered
    stable, and one above 0.25 a reason to retrain.
    """
    transactions = read_table(spark, data_dir, "card_transactions")
    baseline_fraction = F.try_divide("count", F.lit(transactions.count())).alias(
        "usual"
    )
    baseline = materialize(
        _count_by_bin(transactions).select("feature", "band", baseline_fraction)
    )

    deliveries = read_table(spark, data_dir, "raw_messages", spread=True)
    payments = decode_transactions(deliveries, [TIME, "amt", "category", "state"])
    live_payments = drop_redeliveries(payments.where(is_decoded()).drop("data"))
    publish_date = F.col("publish_time").cast("date").alias("publish_date")
    bin_counts = materialize(_count_by_bin(live_payments, publish_date))
    keys = ["publish_date", "feature"]
    totals = bin_counts.groupBy(*keys).agg(F.sum("count").alias("live_rows"))

    # Compute the PSI as if every live bin were empty, then correct for the bins observed that day.
    empty_bin_term = _psi_term(F.lit(0.0), F.col("usual"))
    all_empty_psi = baseline.groupBy("feature").agg(
        F.sum(empty_bin_term).alias("all_empty")
    )
    correction = (
        _psi_term(F.col("count") / F.col("live_rows"), F.col("usual")) - empty_bin_term
    )
    return (
        bin_counts.join(totals, keys)
        .join(baseline, ["feature", "band"], "left")
        .groupBy(*keys, "live_rows")
        .agg(F.sum(correction).alias("correction"))
        .join(all_empty_psi, "feature", "left")
        .selectExpr(*keys, "live_rows", "all_empty + correction AS stability_index")
    )


def _count_by_bin(payments: DataFrame, *keys: Column) -> DataFrame:
    """Count rows by ``keys``, ``feature`` and bin (``band``). Amounts use log2 bins."""
    bin_exprs = {
        "amount": F.floor(F.log2(F.when(F.col("amt") > 0, F.col("amt")))),
        "hour": F.hour(TIME),
        "category": F.col("category"),
        "state": F.col("state"),
    }
    # Wrap each bin in a single-element array to make it a null-safe join key.
    feature_bins = (
        F.struct(F.lit(name), F.array(expr.cast("string")))
        for name, expr in bin_exprs.items()
    )
    unpivoted = payments.select(
        *keys, F.inline(F.array(*feature_bins)).alias("feature", "band")
    )
    return unpivoted.groupBy(*unpivoted.columns).count()


def _psi_term(actual: Column, expected: Column) -> Column:
    actual, expected = (
        F.greatest(fraction, F.lit(_MIN_BIN_FRACTION))
        for fraction in (actual, expected)
    )
    return (actual - expected) * F.ln(actual / expected)
