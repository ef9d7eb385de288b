"""Batch scoring with stored models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.features import DEFAULT_AS_OF_YEAR
from tillwatch.models.explanations import with_contributions
from tillwatch.models.foreign import score_with_model_file
from tillwatch.models.linear import score_with_models, load_linear_models
from tillwatch.models.trees import TreeModel
from tillwatch.operators.encoding import LabelCodes
from tillwatch.operators.features import serving_rejection_reason, with_serving_features
from tillwatch.operators.statistics import FeatureStatistics
from tillwatch.plans.features import load_history_with_serving_features
from tillwatch.schemas import SCORING_COLUMNS
from tillwatch.sinks.tables import save_table
from tillwatch.sources.messages import (
    TRANSACTION_PAYLOAD_SCHEMA,
    decode_model_inputs,
    decode_transactions,
    is_decoded,
    explode_model_records,
    drop_redeliveries,
)
from tillwatch.sources.tables import read_table
from tillwatch.workspace import materialize, resolve_output_folder

# The scoring columns as they are named in feature message payloads.
PAYLOAD_SCORING_COLUMNS = tuple(
    "Id" if name == "id" else name for name in SCORING_COLUMNS
)


def score_table_with_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
) -> DataFrame:
    """Score the full history with the stored boosted trees and write the ``scores`` table.

    Every row is scored, since the trees route null inputs and unseen labels to a default branch.
    """
    model = TreeModel.stored(spark, data_dir)
    scored = model.score(
        load_history_with_serving_features(spark, data_dir, as_of_year)
    )
    return save_table(
        scored.select("id", "trans_num", "margin", "probability", "predictions"),
        f"{resolve_output_folder(spark, output_dir)}/scores",
    )


def score_table_with_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction with each stored linear classifier. Null amounts give null scores."""
    models = load_linear_models(spark, data_dir)
    transactions = read_table(spark, data_dir, "card_transactions")
    flagged = FeatureStatistics.fit(transactions).with_flags(transactions, "id")
    return score_with_models(flagged, models).select(
        "id", "model_name", "margin", "prediction"
    )


def score_with_foreign_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    output_dir: str | None = None,
    inputs: Sequence[str] = PAYLOAD_SCORING_COLUMNS,
) -> DataFrame:
    """Score archived feature records with an externally trained ONNX or pickled model.

    ``inputs`` names the fields passed to the model. Writes one row per record to ``scores``;
    redeliveries are deduplicated, and undecodable messages produce no rows. Falls back to the
    stored boosted trees if ``model_path`` is not set.
    """
    if model_path is None:
        model = TreeModel.stored(spark, data_dir)
        scored = model.score(_read_archived_records(spark, data_dir, model.features))
    else:
        records = _read_archived_records(spark, data_dir, inputs)
        scored = score_with_model_file(records, model_path, inputs)
    return save_table(
        scored.select(
            "message_id", "record_no", "trans_num", "probability", "predictions"
        ),
        f"{resolve_output_folder(spark, output_dir)}/scores",
    )


def score_refused_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
) -> DataFrame:
    """Backfill predictions for decodable messages that the feature job rejects.

    The online pipeline does not score messages with an unseen label or a missing field, so fraud
    could go undetected. Here the trees treat those inputs as missing values. Writes ``scores``,
    including each rejection ``reason``.
    """
    model = TreeModel.stored(spark, data_dir)
    encoders = LabelCodes.stored(spark, data_dir)
    statistics = FeatureStatistics.fit(read_table(spark, data_dir, "card_transactions"))
    messages = drop_redeliveries(read_table(spark, data_dir, "raw_messages"))
    payments = decode_transactions(messages, TRANSACTION_PAYLOAD_SCHEMA).where(
        is_decoded()
    )
    records = with_serving_features(
        payments, statistics, encoders, "message_id", as_of_year
    )
    rejected = records.withColumn("reason", serving_rejection_reason()).dropna(
        subset="reason"
    )
    return save_table(
        model.score(rejected).select(
            "message_id", "trans_num", "reason", "margin", "predictions"
        ),
        f"{resolve_output_folder(spark, output_dir)}/scores",
    )


def explain_alerts(spark: SparkSession, data_dir: str, reasons: int = 3) -> DataFrame:
    """Return the top contributing features for each record the serving tree model flags as fraud.

    ``contribution`` is what a feature added to the margin, relative to the average record.
    """
    model = TreeModel.stored(spark, data_dir)
    scored = model.with_leaves(
        model.score(_read_archived_records(spark, data_dir, model.features))
    )
    record_columns = ("message_id", "record_no", "trans_num", "margin")
    population = materialize(scored.select(*record_columns, "predictions", "leaves"))
    alerts = with_contributions(population.where("predictions = 1"), population, model)
    top_contributions = F.posexplode(F.slice("contributions", 1, reasons)).alias(
        "position", "reason"
    )
    return alerts.select(*record_columns, top_contributions).selectExpr(
        *record_columns,
        "position + 1 AS place",
        "reason.feature",
        "reason.contribution",
    )


def _read_archived_records(
    spark: SparkSession, data_dir: str, inputs: Sequence[str]
) -> DataFrame:
    """Read archived feature messages as one row per record, with the given ``inputs`` columns."""
    messages = drop_redeliveries(read_table(spark, data_dir, "feature_messages"))
    return explode_model_records(
        decode_model_inputs(messages, inputs).select("message_id", "records")
    )
