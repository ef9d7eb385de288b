"""Document stores for the online pipeline: latest-document snapshots and fraud-flagged history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.latest import latest_per_key
from tillwatch.operators.lookup import Lookup, build_key_or_null_filter, join_lookups
from tillwatch.schemas import DOCUMENT_SCHEMA, Fields, to_ddl
from tillwatch.sinks.tables import SnapshotTable, UpsertTable
from tillwatch.streaming.batches import cached


class LatestDocumentStore:
    """A table that holds only the most recently received document."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, to_ddl(DOCUMENT_SCHEMA))

    def offer(self, documents: DataFrame, batch_id: int) -> None:
        """Replace the stored document if a newer one, or a fraud-flagged version of it, arrives."""
        candidates = self._table.read(before=batch_id).unionByName(
            documents.select(*DOCUMENT_SCHEMA)
        )
        # Find the latest request using just two columns, so only that document is read in full.
        (latest_request_id,) = candidates.agg(
            F.max(F.struct("received_at", "request_id")).request_id
        ).first()
        latest_rows = candidates.where(F.col("request_id") == latest_request_id)
        self._table.replace(
            latest_rows.orderBy(F.desc("is_fraud")).limit(1), version=batch_id
        )

    def read(self) -> DataFrame:
        return self._table.read()


class LatestSnapshotStore:
    """A table of the latest received document per ``card``; a null key holds the global latest."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark, path, ["card"], to_ddl({"card": "bigint", **DOCUMENT_SCHEMA})
        )

    def offer(self, documents: DataFrame, batch_id: int) -> DataFrame:
        """Upsert newer documents or flagged versions of stored ones, and return those written."""
        snapshot_keys = F.array_distinct(F.array(F.lit(None), "cc_num"))
        incoming = documents.select(
            F.explode(snapshot_keys).alias("card"), *DOCUMENT_SCHEMA
        )
        existing = self._table.find(
            incoming, batch_id, only=build_key_or_null_filter(incoming, "card")
        )
        candidates = incoming.unionByName(existing.withColumn("old", F.lit(True)), True)
        latest_rows = latest_per_key(
            candidates, ["card"], ["received_at", "request_id", "is_fraud", "old"]
        )
        self._table.upsert(
            latest_rows.where(F.col("old").isNull()).drop("old"), batch_id
        )
        return self._table.read_batch(batch_id).drop("card").distinct()

    def read(self) -> DataFrame:
        return self._table.read()


class FlaggedHistoryStore:
    """The ``history`` table, where a fraud prediction flags every document with its ``trans_num``.

    Flagged transaction numbers are also persisted in ``fraud_marks``, so a document that arrives
    after its prediction is flagged on insert. Flags are never cleared, so each document is
    rewritten at most once.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: Fields = DOCUMENT_SCHEMA
    ):
        self._columns = list(schema)
        self._documents = UpsertTable(
            spark,
            f"{folder}/history",
            ["request_id"],
            to_ddl(schema),
            search_by="trans_num",
        )
        self._marks = UpsertTable(
            spark, f"{folder}/fraud_marks", ["trans_num"], "trans_num string"
        )

    def update(
        self, new_documents: DataFrame, fraud_predictions: DataFrame, batch_id: int
    ) -> DataFrame:
        """Upsert ``new_documents``, flag fraud by ``trans_num``, and return the rows written."""
        self._marks.upsert(
            fraud_predictions.select("trans_num").dropna().distinct(), batch_id
        )
        new_fraud_keys = self._marks.read_batch(batch_id)
        matched_documents = self._documents.find(new_fraud_keys, batch_id)
        newly_flagged = matched_documents.where(~F.col("is_fraud")).withColumn(
            "is_fraud", F.lit(True)
        )

        new_documents = new_documents.select(self._columns)
        existing_fraud_keys = self._marks.find(new_documents, batch_id)
        fraud_keys = (
            existing_fraud_keys.union(new_fraud_keys)
            .distinct()
            .withColumn("marked", F.lit(True))
        )
        with cached(fraud_keys):
            joined = join_lookups(
                new_documents, Lookup(fraud_keys, "trans_num"), spread_by="request_id"
            )
            new_rows = joined.withColumn(
                "is_fraud", F.col("is_fraud") | F.col("marked").isNotNull()
            )
            self._documents.upsert(
                new_rows.select(self._columns).unionByName(newly_flagged), batch_id
            )
        return self._documents.read_batch(batch_id)

    def read(self) -> DataFrame:
        return self._documents.read()
