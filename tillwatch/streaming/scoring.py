"""Streaming prediction, result routing and shadow scoring with linear models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.json_fields import json_object_texts, json_with_fields
from tillwatch.functions.payloads import base64_text, is_empty
from tillwatch.models.linear import score_with_models, load_linear_models
from tillwatch.models.trees import TreeModel
from tillwatch.operators.once import with_column_once
from tillwatch.schemas import MESSAGE_SCHEMA, to_ddl
from tillwatch.sinks.messages import to_messages
from tillwatch.sinks.tables import AppendTable, append_tables
from tillwatch.sources.messages import (
    decode_for_flags,
    decode_model_inputs,
    decode_results,
    explode_model_records,
    get_quarantined_messages,
    get_valid_messages,
)
from tillwatch.sources.tables import Pace, stream_table
from tillwatch.streaming.batches import cached, await_queries, start_foreach_batch
from tillwatch.streaming.features import load_or_fit_statistics
from tillwatch.streaming.redeliveries import deduplicate_deliveries
from tillwatch.workspace import resolve_output_folder

_TREE_SCORE_COLUMN_TYPES = {
    "message_id": "bigint",
    "record_no": "int",
    "trans_num": "string",
    "margin": "double",
    "predictions": "int",
}

_LINEAR_SCORE_COLUMN_TYPES = {
    "message_id": "bigint",
    "model_name": "string",
    "trans_num": "string",
    "margin": "double",
    "prediction": "int",
}


def score_messages_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    release_dir: str | None = None,
) -> DataFrame:
    """Run the predictor on the feature messages and return the score for each record.

    Loads ``model_trees`` from ``release_dir`` if provided, otherwise from ``data_dir``. If the
    model is missing, the job fails before reading any messages.
    """
    model = TreeModel.stored(spark, release_dir or data_dir)
    folder = resolve_output_folder(spark, output_dir)
    messages = stream_table(spark, data_dir, "feature_messages", pace)
    await_queries(start_predictor(messages, model, folder, pace))
    return AppendTable(
        spark, f"{folder}/scores", to_ddl(_TREE_SCORE_COLUMN_TYPES)
    ).read()


def start_predictor(
    messages: DataFrame, model: TreeModel, folder: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a query that scores feature messages and appends to the ``scores`` table.

    Each full record is also published with its prediction to the ``result_messages`` topic, and to
    ``alert_messages`` if predicted as fraud. Undecodable messages are written to ``quarantine``.
    """

    def process_batch(new_messages: DataFrame, batch_id: int) -> None:
        with cached(_decode_records(new_messages, model)) as decoded:
            records = explode_model_records(
                decoded.select("message_id", "publish_time", "records")
            )
            with cached(_add_result_columns(model.score(records))) as scored:
                results = to_messages(scored, F.col("result"), "result_id")
                fraud_predictions = scored.where("predictions = 1")
                append_tables(
                    folder,
                    batch_id,
                    scores=scored.select(*_TREE_SCORE_COLUMN_TYPES),
                    result_messages=results,
                    alert_messages=to_messages(
                        fraud_predictions, base64_text(F.col("result")), "result_id"
                    ),
                    quarantine=get_quarantined_messages(decoded),
                )

    dedup_handler = deduplicate_deliveries(messages.sparkSession, process_batch, folder)
    return start_foreach_batch(messages, dedup_handler, folder, pace)


def route_results_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    alerting_class: int = 1,
) -> DataFrame:
    """Route all predictions to ``results``, and those of ``alerting_class`` to ``alerts`` as well.

    Messages without a prediction are written to ``quarantine``. Returns the union of all three
    tables.
    """
    if alerting_class not in (0, 1):
        raise ValueError(f"alerting_class must be 0 or 1, not {alerting_class!r}")
    folder = resolve_output_folder(spark, output_dir)
    prediction = F.col("predictions")
    routes = {
        "results": prediction.isNotNull(),
        "alerts": prediction == alerting_class,
        "quarantine": prediction.isNull(),
    }

    def process_batch(results: DataFrame, batch_id: int) -> None:
        outputs = {
            name: results.where(condition).select(*MESSAGE_SCHEMA)
            for name, condition in routes.items()
        }
        append_tables(folder, batch_id, **outputs)

    predictions = decode_results(
        stream_table(spark, data_dir, "result_messages", pace), "predictions"
    )
    await_queries(
        start_foreach_batch(
            predictions,
            deduplicate_deliveries(spark, process_batch, folder),
            folder,
            pace,
        )
    )
    output_dfs = (
        AppendTable(spark, f"{folder}/{name}", to_ddl(MESSAGE_SCHEMA))
        .read()
        .select(F.lit(name).alias("destination"), "*")
        for name in routes
    )
    return reduce(DataFrame.union, output_dfs)


def linear_score_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score live transactions with all stored linear models to compare candidate models.

    Writes and returns ``scores``. Messages without a numeric amount are written to ``quarantine``.
    """
    models = load_linear_models(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    statistics = load_or_fit_statistics(spark, data_dir, folder)

    def process_batch(transactions: DataFrame, batch_id: int) -> None:
        features = statistics.with_flags(get_valid_messages(transactions), "message_id")
        scores = score_with_models(features, models).select(*_LINEAR_SCORE_COLUMN_TYPES)
        append_tables(
            folder,
            batch_id,
            scores=scores,
            quarantine=get_quarantined_messages(transactions),
        )

    transactions = decode_for_flags(stream_table(spark, data_dir, "raw_messages", pace))
    await_queries(
        start_foreach_batch(
            transactions,
            deduplicate_deliveries(spark, process_batch, folder),
            folder,
            pace,
        )
    )
    return AppendTable(
        spark, f"{folder}/scores", to_ddl(_LINEAR_SCORE_COLUMN_TYPES)
    ).read()


def _decode_records(messages: DataFrame, model: TreeModel) -> DataFrame:
    """Decode each message into ``records``, keeping each record's raw JSON in its ``sent`` field.

    Undecodable messages keep their ``data`` and get a rejection ``reason`` instead.
    """
    decoded = decode_model_inputs(messages, model.features)
    decoded = with_column_once(decoded, "texts", json_object_texts("text"))
    is_malformed = F.col("records").isNull()
    reason = (
        F.when(is_empty(F.col("data")), "empty")
        .when(F.col("text").isNull(), "bad_utf8")
        .when(is_malformed, "bad_json")
    )
    records_with_json = F.transform(
        "records", lambda record, index: record.withField("sent", F.get("texts", index))
    )
    return decoded.select(
        "message_id",
        "publish_time",
        F.when(is_malformed, F.col("data")).alias("data"),
        reason.alias("reason"),
        records_with_json.alias("records"),
    )


def _add_result_columns(scored: DataFrame) -> DataFrame:
    """Add a JSON ``result`` and a deterministic ``result_id`` to each record."""
    prediction_fields = {
        name: F.col(name) for name in ("time_duration", "probability", "predictions")
    }
    # Nearly all messages have a single record, which reuses the message ID. Additional records get
    # negative IDs to avoid colliding with another message's ID.
    extra_record_id = F.xxhash64("message_id", "record_no").bitwiseOR(F.lit(-(2**63)))
    return scored.select(
        *_TREE_SCORE_COLUMN_TYPES,
        "publish_time",
        F.when(F.col("record_no") == 0, F.col("message_id"))
        .otherwise(extra_record_id)
        .alias("result_id"),
        json_with_fields("sent", **prediction_fields).alias("result"),
    )
