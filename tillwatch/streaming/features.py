"""Streaming feature job that transforms transaction messages into feature records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.features import DEFAULT_AS_OF_YEAR
from tillwatch.models.releases import load_release_artifacts
from tillwatch.operators.encoding import LabelCodes
from tillwatch.operators.features import serving_rejection_reason, with_serving_features
from tillwatch.operators.statistics import FeatureStatistics
from tillwatch.schemas import (
    FLAGS,
    LABEL_COLUMNS,
    MESSAGE_SCHEMA,
    TABLE_SCHEMAS,
    to_ddl,
)
from tillwatch.sinks.messages import to_messages, feature_payload, feature_record
from tillwatch.sinks.tables import AppendTable, append_tables
from tillwatch.sources.messages import (
    TRANSACTION_PAYLOAD_SCHEMA,
    decode_feature_messages,
    decode_transactions,
    is_decoded,
)
from tillwatch.sources.tables import Pace, read_table, stream_table
from tillwatch.streaming.batches import cached, await_queries, start_foreach_batch
from tillwatch.streaming.redeliveries import deduplicate_deliveries
from tillwatch.workspace import resolve_output_folder

_REPORTED_FIELDS = {
    "trans_num": "string",
    "amt": "double",
    **dict.fromkeys(LABEL_COLUMNS, "int"),
    **dict.fromkeys(("trans_year", "trans_month", "trans_day", "trans_hour"), "int"),
    "transaction_day_of_week": "int",
    **dict.fromkeys(
        ("dob_year", "dob_month", "dob_day", "age", "gender_encoded"), "int"
    ),
    **dict.fromkeys(("transaction_month", "transaction_day"), "int"),
    "amt_zscore": "double",
    **dict.fromkeys(FLAGS, "int"),
}


def derive_features_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    release_dir: str | None = None,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
) -> DataFrame:
    """Run the feature job on the raw messages and return the published feature records."""
    folder = resolve_output_folder(spark, output_dir)
    statistics, encoders = load_serving_artifacts(spark, data_dir, folder, release_dir)
    messages = stream_table(spark, data_dir, "raw_messages", pace)
    await_queries(
        start_feature_job(messages, statistics, encoders, folder, pace, as_of_year)
    )
    topic = AppendTable(
        spark, f"{folder}/feature_messages", to_ddl(TABLE_SCHEMAS["feature_messages"])
    )
    published = decode_feature_messages(topic.read(), _REPORTED_FIELDS)
    return published.select("message_id", F.inline("records"))


def load_serving_artifacts(
    spark: SparkSession, data_dir: str, folder: str, release_dir: str | None = None
) -> tuple[FeatureStatistics, LabelCodes]:
    """Load the feature statistics and encoders, from ``release_dir`` if provided.

    Without a release, the stored encoders are used, and statistics are fitted on the transaction
    history on the first run and saved in ``folder``. Restarts reuse the saved statistics, even if
    the history has grown since.
    """
    if release_dir:
        return load_release_artifacts(spark, release_dir)
    encoders = LabelCodes.stored(spark, data_dir)
    return load_or_fit_statistics(spark, data_dir, folder), encoders


def load_or_fit_statistics(
    spark: SparkSession, data_dir: str, folder: str
) -> FeatureStatistics:
    """Load ``statistics`` from ``folder``, or fit them on the transaction history if missing."""
    path = f"{folder}/statistics"
    try:
        return FeatureStatistics.load(spark, path)
    except FileNotFoundError:
        return FeatureStatistics.fit(
            read_table(spark, data_dir, "card_transactions"), path
        )


def start_feature_job(
    messages: DataFrame,
    statistics: FeatureStatistics,
    encoders: LabelCodes,
    folder: str,
    pace: Pace = Pace(),
    as_of_year: int = DEFAULT_AS_OF_YEAR,
) -> StreamingQuery:
    """Start a query that derives features from a stream of transaction messages.

    Each valid message is published to the ``feature_messages`` topic as a single-record JSON array.
    Messages that cannot be decoded, lack a timestamp, birth date or amount, or have an unknown
    label are written to ``quarantine``.
    """

    def process_batch(new_messages: DataFrame, batch_id: int) -> None:
        transactions = decode_transactions(new_messages, TRANSACTION_PAYLOAD_SCHEMA)
        enriched = with_serving_features(
            transactions, statistics, encoders, "message_id", as_of_year
        )
        reason = F.when(is_decoded(), serving_rejection_reason()).otherwise(
            F.col("status")
        )
        is_valid = F.col("reason").isNull()
        validated = enriched.withColumn("reason", reason).select(
            "message_id",
            "publish_time",
            "reason",
            F.when(~is_valid, F.col("data")).alias("data"),
            F.when(
                is_valid, feature_payload(F.array(F.struct(*feature_record())))
            ).alias("record"),
        )
        with cached(validated):
            append_tables(
                folder,
                batch_id,
                feature_messages=to_messages(
                    validated.where(is_valid), F.col("record")
                ),
                quarantine=validated.where(~is_valid).select(*MESSAGE_SCHEMA, "reason"),
            )

    dedup_handler = deduplicate_deliveries(messages.sparkSession, process_batch, folder)
    return start_foreach_batch(messages, dedup_handler, folder, pace)
