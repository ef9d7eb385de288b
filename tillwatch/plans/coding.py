"""Label-encode new data with previously fitted encoders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.features import DEFAULT_AS_OF_YEAR, batch_features
from tillwatch.models.releases import publish_release, load_release_artifacts
from tillwatch.operators.encoding import LabelCodes, codes_by_frequency, label_counts
from tillwatch.operators.statistics import FeatureStatistics
from tillwatch.parallel import run_concurrently
from tillwatch.plans.features import TEXT_COLUMNS
from tillwatch.schemas import LABEL_COLUMNS, TRANSACTION_SCHEMA
from tillwatch.sinks.folders import Folder
from tillwatch.sinks.tables import save_table
from tillwatch.sources.csv_exports import ingest_exports, read_export_lines
from tillwatch.sources.messages import decode_transactions
from tillwatch.sources.tables import read_table
from tillwatch.workspace import materialize, resolve_output_folder

_ENCODED_COLUMNS = (
    *(name for name in TRANSACTION_SCHEMA if name not in TEXT_COLUMNS),
    "trans_year",
    "trans_month",
    "trans_day",
    "dob_year",
    "dob_month",
    "dob_day",
    "trans_hour",
    "trans_day_of_week",
    "uncommon_merchant",
    "gender_encoded",
    "age",
    "amt_mean",
    "amt_stddev",
    "amt_zscore",
    "time_duration",
    "transaction_day_of_week",
    "unusual_amount",
    "late_night_transaction",
    *TEXT_COLUMNS,
)


def build_coded_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
) -> DataFrame:
    """Build the training table of features and ten label-encoded columns for history and exports.

    Fits ``label_codes`` and ``statistics`` on the history only and saves them. Both
    ``coded_history`` and ``coded_exports`` are then written using those saved artifacts.
    """
    output_path = resolve_output_folder(spark, output_dir)
    history = read_table(spark, data_dir, "card_transactions")

    def fit_encoders() -> None:
        LabelCodes(codes_by_frequency(label_counts(history, TEXT_COLUMNS))).save(
            f"{output_path}/label_codes"
        )

    run_concurrently(
        spark,
        fit_encoders,
        lambda: FeatureStatistics.fit(history, f"{output_path}/statistics"),
    )
    encoded_history, encoded_exports = run_concurrently(
        spark,
        lambda: save_table(
            _encode_features(history, output_path, "history", "id", as_of_year),
            f"{output_path}/coded_history",
        ),
        lambda: code_exports(
            spark, data_dir, output_path, output_path, csv_path, as_of_year
        ),
    )
    return encoded_history.union(encoded_exports)


def code_exports(
    spark: SparkSession,
    data_dir: str,
    fitted_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
) -> DataFrame:
    """Add features to CSV exports and label-encode them using only the artifacts in ``fitted_dir``.

    Writes ``exports``, its quarantine and ``coded_exports``. Unseen labels are encoded as null.
    """
    output_path = resolve_output_folder(spark, output_dir)
    exports = ingest_exports(
        read_export_lines(spark, data_dir, csv_path), f"{output_path}/exports"
    )
    encoded_exports = _encode_features(
        exports, fitted_dir, "export", "line_id", as_of_year
    )
    return save_table(encoded_exports, f"{output_path}/coded_exports")


def extend_label_encoders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Add unseen labels to the encoders, preserving the existing codes that the model depends on.

    Labels come from the history and the parseable raw messages. The encoders and model are loaded
    from ``release_dir`` if given, otherwise from ``data_dir``. Publishes a new ``release`` version
    that lets the online jobs accept messages they previously rejected for an unseen label.
    """
    history = read_table(spark, data_dir, "card_transactions")
    messages = read_table(spark, data_dir, "raw_messages", spread=True)
    live_transactions = decode_transactions(messages, LABEL_COLUMNS)
    observed_counts = label_counts(
        history.unionByName(live_transactions, allowMissingColumns=True), LABEL_COLUMNS
    )
    if release_dir:
        statistics, encoders = load_release_artifacts(spark, release_dir)
    else:
        statistics = FeatureStatistics.fit(history)
        encoders = LabelCodes.stored(spark, data_dir)
    extended_codes = materialize(encoders.extended(observed_counts))
    trees = read_table(spark, release_dir or data_dir, "model_trees")
    releases = Folder(spark, f"{resolve_output_folder(spark, output_dir)}/release")
    publish_release(
        releases, lambda path: trees, statistics, LabelCodes(extended_codes)
    )
    return extended_codes


def _encode_features(
    df: DataFrame, fitted_dir: str, origin: str, id_col: str, as_of_year: int
) -> DataFrame:
    statistics = FeatureStatistics.load(df.sparkSession, f"{fitted_dir}/statistics")
    encoders = LabelCodes.load(df.sparkSession, f"{fitted_dir}/label_codes")
    features = batch_features(as_of_year)
    features |= {
        "transaction_day_of_week": features["trans_day_of_week"],
        "amt_mean": statistics.mean,
        "amt_stddev": statistics.stddev,
    }
    enriched = statistics.with_flags(df, id_col).withColumns(features)
    return encoders.encode(enriched, TEXT_COLUMNS, id_col).select(
        F.lit(origin).alias("origin"),
        F.col(id_col).alias("source_id"),
        *_ENCODED_COLUMNS,
    )
