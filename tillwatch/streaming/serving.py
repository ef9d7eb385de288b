"""Serve trained MLlib models on the live stream, with support for hot-swapping them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.models import classifiers
from tillwatch.models.registry import ModelRegistry
from tillwatch.operators.features import build_training_examples
from tillwatch.operators.merging import combine_with_exports
from tillwatch.operators.statistics import FeatureStatistics
from tillwatch.schemas import FLAGS, to_ddl
from tillwatch.sinks.tables import AppendTable, append_tables
from tillwatch.sources.csv_exports import (
    get_rejected_lines,
    get_valid_lines,
    parse_export_lines,
)
from tillwatch.sources.messages import (
    decode_for_flags,
    get_quarantined_messages,
    get_valid_messages,
)
from tillwatch.sources.tables import Pace, read_table, stream_table
from tillwatch.streaming.batches import cached, await_queries, start_foreach_batch
from tillwatch.streaming.redeliveries import deduplicate_deliveries
from tillwatch.workspace import resolve_output_folder

_SCORE_COLUMN_TYPES = {
    "message_id": "bigint",
    "trans_num": "string",
    "amt": "double",
    **dict.fromkeys(FLAGS, "int"),
    "probability": "double",
    "margin": "double",
    "prediction": "int",
    "model_version": "int",
}


def train_save_and_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Train a random forest, save it with its statistics, and serve it from the saved artifacts.

    The model is trained once and saved to ``model``; restarts skip straight to serving.
    """
    folder = resolve_output_folder(spark, output_dir)
    history = read_table(spark, data_dir, "card_transactions")
    train_release(history, ModelRegistry(spark, f"{folder}/model"), version=0)
    scores = serve_saved_model(spark, data_dir, f"{folder}/model", folder, pace)
    return scores.drop("margin", "model_version")


def serve_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score the raw messages using only the artifacts in ``model_dir`` and return the scores.

    Support vector classifiers output a ``margin``; all other models output a ``probability``.
    """
    folder = resolve_output_folder(spark, output_dir)
    messages = stream_table(spark, data_dir, "raw_messages", pace)
    await_queries(start_scorer(messages, ModelRegistry(spark, model_dir), folder, pace))
    return read_scores(spark, folder)


def swap_model_while_serving_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Retrain as labelled exports arrive and hot-swap each new model into the scorer.

    Retraining and scoring are separate queries that share only the ``model`` folder, so training
    never blocks scoring. Returns the scores, each with the ``model_version`` that produced it.
    """
    folder = resolve_output_folder(spark, output_dir)
    history = read_table(spark, data_dir, "card_transactions")
    exports = stream_table(spark, data_dir, "export_lines", pace)
    messages = stream_table(spark, data_dir, "raw_messages", pace)
    await_queries(*start_retrainer_and_scorer(history, exports, messages, folder, pace))
    return read_scores(spark, folder)


def start_retrainer_and_scorer(
    history: DataFrame,
    exports: DataFrame,
    messages: DataFrame,
    folder: str,
    pace: Pace = Pace(),
) -> tuple[StreamingQuery, StreamingQuery]:
    """Train version 0 on ``history``, then start and return the retraining and scoring queries."""
    registry = ModelRegistry(history.sparkSession, f"{folder}/model")
    train_release(history, registry, version=0)
    retraining_query = start_retrainer(
        exports, history, registry, f"{folder}/retraining", pace
    )
    return retraining_query, start_scorer(messages, registry, folder, pace)


def train_release(
    transactions: DataFrame, registry: ModelRegistry, version: int
) -> None:
    """Fit statistics and a random forest on all usable rows and publish them as ``version``.

    Does nothing if that version is already published.
    """
    if registry.has(version):
        return
    statistics = FeatureStatistics.fit(transactions)
    examples = build_training_examples(transactions, statistics)
    registry.publish(
        classifiers.fit(classifiers.random_forest(), examples), statistics, version
    )


def start_scorer(
    messages: DataFrame, registry: ModelRegistry, folder: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a query that scores transaction messages and appends to the ``scores`` table.

    Each batch uses the latest model in the registry, along with that model's own statistics.
    Messages that cannot be scored are written to ``quarantine``.
    """
    registry.newest()

    def process_batch(transactions: DataFrame, batch_id: int) -> None:
        release = registry.newest()
        features = release.statistics.with_flags(
            get_valid_messages(transactions), "message_id"
        )
        inputs = features.select("message_id", "trans_num", "amt", *FLAGS)
        scores = classifiers.predict(release.model, inputs)
        append_tables(
            folder,
            batch_id,
            scores=scores.withColumn("model_version", F.lit(release.version)),
            quarantine=get_quarantined_messages(transactions),
        )

    dedup_handler = deduplicate_deliveries(messages.sparkSession, process_batch, folder)
    return start_foreach_batch(decode_for_flags(messages), dedup_handler, folder, pace)


def start_retrainer(
    exports: DataFrame,
    history: DataFrame,
    registry: ModelRegistry,
    folder: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a query that publishes a new model after each batch containing a valid export line.

    Each model is trained on the full ``history`` and all exports so far, so label corrections take
    effect. Valid lines are written to ``exports`` and invalid lines to ``quarantine``.
    """
    exports_table = AppendTable(history.sparkSession, f"{folder}/exports")

    def process_batch(parsed: DataFrame, batch_id: int) -> None:
        with cached(parsed):
            append_tables(
                folder,
                batch_id,
                exports=get_valid_lines(parsed),
                quarantine=get_rejected_lines(parsed),
            )
        if not exports_table.read_batch(batch_id).isEmpty():
            train_release(
                combine_with_exports(history, exports_table.read()),
                registry,
                version=batch_id + 1,
            )

    return start_foreach_batch(parse_export_lines(exports), process_batch, folder, pace)


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current contents of the ``scores`` table in ``folder``."""
    return AppendTable(spark, f"{folder}/scores", to_ddl(_SCORE_COLUMN_TYPES)).read()
