"""Derive features from the labelled history, and fit the encoders and statistics for serving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.features import DEFAULT_AS_OF_YEAR, age, batch_features
from tillwatch.operators.encoding import (
    LabelCodes,
    codes_by_alphabet,
    codes_by_frequency,
    label_counts,
)
from tillwatch.operators.features import build_training_examples, with_serving_features
from tillwatch.operators.point_in_time import with_past_features
from tillwatch.operators.scaling import fit_scaling, with_scaled_features
from tillwatch.operators.splitting import (
    DEFAULT_SEED,
    DEFAULT_TEST_FRACTION,
    assign_split,
)
from tillwatch.operators.statistics import (
    FeatureStatistics,
    is_uncommon_merchant,
    compute_profile,
    sample_stddev,
    unusual_amount_threshold,
)
from tillwatch.operators.velocity import VELOCITY_FEATURES, with_card_velocity
from tillwatch.schemas import FLAGS, LABEL_COLUMNS, MODEL_INPUTS, SCORING_COLUMNS
from tillwatch.sinks.tables import save_table, save_tables
from tillwatch.sources.tables import read_table
from tillwatch.workspace import resolve_output_folder

TEXT_COLUMNS = (
    "city",
    "state",
    "gender",
    "merchant",
    "category",
    "first",
    "last",
    "street",
    "job",
    "trans_num",
)

BATCH_FEATURES = (
    "trans_year",
    "trans_month",
    "trans_day",
    "trans_hour",
    "trans_day_of_week",
    "dob_year",
    "dob_month",
    "dob_day",
    "age",
    "gender_encoded",
    "amt_zscore",
    *FLAGS,
    "time_duration",
)


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
) -> DataFrame:
    """Add the time, cardholder, amount and merchant training features to every transaction.

    Writes all transaction columns and their features to the ``features`` table.
    """
    transactions = read_table(spark, data_dir, "card_transactions")
    flagged = FeatureStatistics.fit(transactions).with_flags(transactions, "id")
    features = flagged.withColumns(batch_features(as_of_year))
    saved = save_table(features, f"{resolve_output_folder(spark, output_dir)}/features")
    return saved.select("id", "amt", *BATCH_FEATURES, "is_fraud")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training matrix: the amount, three flags and label of every usable transaction."""
    examples = build_training_examples(read_table(spark, data_dir, "card_transactions"))
    return examples.select("id", *MODEL_INPUTS, "is_fraud")


def scoring_records(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Build the served model's 33-column input for every transaction, matching online serving."""
    return load_history_with_serving_features(spark, data_dir, as_of_year).select(
        *SCORING_COLUMNS
    )


def load_history_with_serving_features(
    spark: SparkSession, data_dir: str, as_of_year: int
) -> DataFrame:
    """Load the transaction history, add the serving features and apply the stored encoders."""
    transactions = read_table(spark, data_dir, "card_transactions")
    encoders = LabelCodes.stored(spark, data_dir)
    statistics = FeatureStatistics.fit(transactions)
    return with_serving_features(transactions, statistics, encoders, "id", as_of_year)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive amount and merchant features from earlier transactions only, to avoid data leakage."""
    return with_past_features(read_table(spark, data_dir, "card_transactions")).select(
        "id",
        "past_amounts",
        "past_mean",
        "past_stddev",
        "amt_zscore",
        "unusual_amount",
        "past_merchant_rows",
        "uncommon_merchant",
    )


def card_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card's transaction count and spend in the hour and day before each payment."""
    transactions = read_table(spark, data_dir, "card_transactions")
    return with_card_velocity(transactions).select("id", *VELOCITY_FEATURES, "is_fraud")


def index_labels_by_frequency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode the ten string columns by descending frequency, starting at 0.

    Writes ``label_codes``, which ``LabelCodes.load`` can read to encode other data the same way.
    """
    transactions = read_table(spark, data_dir, "card_transactions").select(
        "id", *TEXT_COLUMNS
    )
    codes = codes_by_frequency(label_counts(transactions, TEXT_COLUMNS))
    saved = save_table(codes, f"{resolve_output_folder(spark, output_dir)}/label_codes")
    return LabelCodes(saved).encode(transactions, TEXT_COLUMNS, "id")


def fit_label_encoders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the six alphabetical serving encoders, and return each label's fitted and stored codes.

    Writes ``fitted_encoders`` for ``LabelCodes.load``. The stored encoders are not modified,
    because the served model depends on their codes.
    """
    counts = label_counts(
        read_table(spark, data_dir, "card_transactions"), LABEL_COLUMNS
    )
    stored_codes = LabelCodes.stored(spark, data_dir).rows.select(
        "column_name", "label", F.col("code").cast("bigint").alias("stored_code")
    )
    comparison = codes_by_alphabet(counts).join(
        stored_codes, ["column_name", "label"], "left"
    )
    return save_table(
        comparison.select(
            "column_name", "label", "code", "transactions", "stored_code"
        ),
        f"{resolve_output_folder(spark, output_dir)}/fitted_encoders",
    )


def scale_numeric_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
) -> DataFrame:
    """Standardise and min-max normalise the amount, city population and cardholder age.

    Writes the fitted parameters to ``scaling``, so that ``with_scaled_features`` can apply them to
    other data.
    """
    input_cols = ("amt", "city_pop", "age")
    transactions = read_table(spark, data_dir, "card_transactions")
    inputs = transactions.withColumn("age", age(as_of_year)).select("id", *input_cols)
    scaling_params = save_table(
        fit_scaling(inputs, input_cols),
        f"{resolve_output_folder(spark, output_dir)}/scaling",
    )
    return with_scaled_features(inputs, scaling_params).drop(*input_cols)


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a reproducible random split of the history to the ``train`` and ``test`` tables."""
    transactions = read_table(spark, data_dir, "card_transactions")
    with_split = transactions.withColumn("split", assign_split("id", test_share, seed))
    splits = {
        name: with_split.where(F.col("split") == name) for name in ("train", "test")
    }
    saved = save_tables(resolve_output_folder(spark, output_dir), **splits)
    return saved["train"].unionByName(saved["test"]).select("id", "is_fraud", "split")


def merchant_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each merchant's transaction count and uncommon-merchant flag to ``merchant_counts``."""
    transactions = read_table(spark, data_dir, "card_transactions")
    counts = transactions.groupBy("merchant").agg(F.count("*").alias("transactions"))
    is_uncommon = is_uncommon_merchant(F.col("merchant"), F.col("transactions"))
    return save_table(
        counts.withColumn("uncommon_merchant", is_uncommon),
        f"{resolve_output_folder(spark, output_dir)}/merchant_counts",
    )


def amount_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save ``amount_stats``, and count the rows and frauds with an unusual amount."""
    transactions = read_table(spark, data_dir, "card_transactions")
    overall_profile = compute_profile(transactions).where(F.col("scope") == "all")
    stats_row = overall_profile.select("amt_mean", sample_stddev()).collect()[0]
    mean, stddev = (F.lit(value).cast("double") for value in stats_row)
    is_unusual = F.col("amt") > unusual_amount_threshold(mean, stddev)
    statistics = transactions.agg(
        F.count("*").alias("transactions"),
        F.count("amt").alias("amounts"),
        mean.alias("amt_mean"),
        stddev.alias("amt_stddev"),
        unusual_amount_threshold(mean, stddev).alias("unusual_above"),
        F.count_if(is_unusual).alias("unusual"),
        F.count_if(is_unusual & (F.col("is_fraud") == 1)).alias("unusual_frauds"),
    )
    return save_table(
        statistics, f"{resolve_output_folder(spark, output_dir)}/amount_stats"
    )
