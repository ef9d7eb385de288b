"""Serve new categorical labels by releasing refitted encoders with a retrained tree model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.features import DEFAULT_AS_OF_YEAR, is_labelled
from tillwatch.models.releases import load_release_artifacts, train_and_release
from tillwatch.models.trees import TreeModel
from tillwatch.operators.encoding import LabelCodes, codes_by_alphabet, label_counts
from tillwatch.operators.features import serving_rejection_reason, with_serving_features
from tillwatch.operators.statistics import FeatureStatistics
from tillwatch.schemas import FLAGS, LABEL_COLUMNS, RAW_PAYMENT_SCHEMA, to_ddl
from tillwatch.sinks.folders import Folder
from tillwatch.sinks.tables import AppendTable, SnapshotTable, append_tables
from tillwatch.sources.messages import (
    decode_transactions,
    is_decoded,
    get_quarantined_messages,
    get_valid_messages,
)
from tillwatch.sources.tables import Pace, read_table, stream_table
from tillwatch.streaming.batches import cached, await_queries, start_foreach_batch
from tillwatch.streaming.redeliveries import deduplicate_deliveries
from tillwatch.workspace import resolve_output_folder

_INPUT_COLUMN_TYPES = {
    "message_id": "bigint",
    "trans_num": "string",
    **dict.fromkeys((*LABEL_COLUMNS, *FLAGS), "int"),
}
_SCORE_COLUMN_TYPES = {
    **_INPUT_COLUMN_TYPES,
    "probability": "double",
    "prediction": "int",
}


def refit_encoders_and_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    iterations: int = 30,
    max_depth: int = 4,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
) -> DataFrame:
    """Refit the encoders, retrain the tree model on the new encodings, then release and serve both.

    The new ``encoders`` cover the labels in the history and in the stored encoders, in alphabetical
    order. They and the ``release`` are created once; restarts skip straight to serving. Returns the
    scores, with ``newly_served`` marking messages that the stored encoders would have rejected.
    """
    folder = resolve_output_folder(spark, output_dir)
    encoder_table = SnapshotTable(spark, f"{folder}/encoders")
    releases = Folder(spark, f"{folder}/release")
    if not releases.numbers("version"):
        history = read_table(spark, data_dir, "card_transactions")
        encodings = encoder_table.replace(
            _merge_label_encodings(history, LabelCodes.stored(spark, data_dir))
        )
        labelled = history.where(is_labelled())
        statistics = FeatureStatistics.fit(history)
        train_and_release(
            releases,
            labelled,
            statistics,
            LabelCodes(encodings),
            iterations,
            max_depth,
            as_of_year,
        )
    release_dir = f"{releases.path}/version={releases.newest_version()}"
    scores = serve_release(spark, data_dir, release_dir, folder, pace, as_of_year)

    # Decode using only the newly added labels, so all existing labels decode to null.
    scores_with_struct = scores.withColumn("score", F.struct("*"))
    decoded = LabelCodes(encoder_table.read().where("added")).decode(
        scores_with_struct, LABEL_COLUMNS, "message_id"
    )
    has_new_label = F.coalesce(*LABEL_COLUMNS).isNotNull().alias("newly_served")
    return decoded.select("score.*", has_new_label).select(
        *_INPUT_COLUMN_TYPES, "newly_served", "probability", "prediction"
    )


def serve_release(
    spark: SparkSession,
    data_dir: str,
    release_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    as_of_year: int = DEFAULT_AS_OF_YEAR,
) -> DataFrame:
    """Score the raw messages using only the artifacts in ``release_dir`` and return the scores.

    Scores are written to ``scores``, and invalid messages to ``quarantine`` with a reason.
    """
    model = TreeModel.stored(spark, release_dir)
    statistics, encoders = load_release_artifacts(spark, release_dir)
    folder = resolve_output_folder(spark, output_dir)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        transactions = decode_transactions(messages, RAW_PAYMENT_SCHEMA)
        records = with_serving_features(
            transactions, statistics, encoders, "message_id", as_of_year
        )
        reason = F.when(is_decoded(), serving_rejection_reason()).otherwise(
            F.col("status")
        )
        with cached(records.withColumn("reason", reason)) as validated:
            scores = model.score(get_valid_messages(validated)).select(
                *(
                    F.col(name).cast(data_type)
                    for name, data_type in _INPUT_COLUMN_TYPES.items()
                ),
                "probability",
                F.col("predictions").alias("prediction"),
            )
            append_tables(
                folder,
                batch_id,
                scores=scores,
                quarantine=get_quarantined_messages(validated),
            )

    messages = stream_table(spark, data_dir, "raw_messages", pace)
    await_queries(
        start_foreach_batch(
            messages, deduplicate_deliveries(spark, process_batch, folder), folder, pace
        )
    )
    return AppendTable(spark, f"{folder}/scores", to_ddl(_SCORE_COLUMN_TYPES)).read()


def _merge_label_encodings(
    history: DataFrame, stored_encoders: LabelCodes
) -> DataFrame:
    """Encode labels from both inputs alphabetically, marking history-only labels as ``added``."""
    labels = label_counts(history, LABEL_COLUMNS).join(
        stored_encoders.rows.where(F.col("label").isNotNull()),
        ["column_name", "label"],
        "full",
    )
    return codes_by_alphabet(
        labels.withColumn("added", F.col("code").isNull()).drop("code")
    )
