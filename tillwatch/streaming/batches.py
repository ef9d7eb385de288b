"""Helpers for processing a stream's micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.sources.tables import Pace
from tillwatch.workspace import counted

BatchHandler = Callable[[DataFrame, int], None]

# Lets Spark coalesce a small cached batch into one partition, producing one file per output.
_COALESCE_CACHED_ROWS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def start_foreach_batch(
    stream: DataFrame, handler: BatchHandler, folder: str, trigger: Pace
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, batch_id)``, resuming from the checkpoint in ``folder``."""

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        # The batch uses the query's cloned session, so the caller's settings are unaffected.
        rows.sparkSession.conf.set(_COALESCE_CACHED_ROWS, True)
        handler(rows, batch_id)

    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger.trigger())
        .start()
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails or the wait is interrupted, stop them all."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context so that multiple outputs can reuse them.

    The cache is populated eagerly, since concurrent writers would otherwise each compute the rows.
    """
    with counted(rows):
        yield rows
