"""Join the request stream to the verdict stream, regardless of which side arrives first.

Spark's stream-stream outer join requires watermarks, which drop late rows and delay the newest
unmatched ones. Instead, both streams feed one query, which stores each side in a table and updates
its earlier output when the other side arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import millis_between
from tillwatch.operators.lookup import Lookup, build_key_filter, join_lookups
from tillwatch.operators.running import join_next_event
from tillwatch.parallel import run_concurrently
from tillwatch.schemas import MESSAGE_SCHEMA, REQUEST_SCHEMA, to_ddl
from tillwatch.sinks.tables import AppendTable, UpsertTable
from tillwatch.sources.messages import decode_results, drop_redeliveries
from tillwatch.sources.requests import (
    get_accepted_documents,
    is_accepted,
    parse_requests,
)
from tillwatch.sources.tables import Pace, stream_table
from tillwatch.streaming.batches import cached, await_queries, start_foreach_batch
from tillwatch.streaming.redeliveries import deduplicate_deliveries
from tillwatch.streaming.stores import FlaggedHistoryStore
from tillwatch.workspace import materialize, resolve_output_folder

_VERDICT_COLUMN_TYPES = {
    "trans_num": "string",
    "publish_time": "timestamp_ntz",
    "message_id": "bigint",
    "predictions": "int",
}

_REQUEST_COLUMN_TYPES = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "trans_num": "string",
}

_MATCH_COLUMN_TYPES = {
    **_REQUEST_COLUMN_TYPES,
    **_VERDICT_COLUMN_TYPES,
    "delay_ms": "bigint",
    "answered": "boolean",
}


def history_with_verdicts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest requests and update their fraud status, retaining verdicts that arrive before their request.

    A request is written to ``history`` immediately and flagged by any earlier or later fraud verdict
    for its ``trans_num``. Verdicts are stored in ``verdicts``; the result includes a count per request.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    history_store = FlaggedHistoryStore(spark, output_folder)
    verdicts_table = AppendTable(
        spark, f"{output_folder}/verdicts", to_ddl(_VERDICT_COLUMN_TYPES)
    )
    append_new_verdicts = deduplicate_deliveries(
        spark, verdicts_table.append, output_folder
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        documents = get_accepted_documents(parse_requests(_select_requests(events)))
        with cached(documents), cached(_select_verdicts(events)) as verdicts:
            run_concurrently(
                spark,
                lambda: append_new_verdicts(verdicts, batch_id),
                lambda: history_store.update(
                    documents, verdicts.where("predictions = 1"), batch_id
                ),
            )

    await_queries(
        start_foreach_batch(
            _read_request_and_result_streams(spark, data_dir, pace),
            process_batch,
            output_folder,
            pace,
        )
    )

    verdict_counts = materialize(
        verdicts_table.read().groupBy("trans_num").agg(F.count("*").alias("verdicts"))
    )
    history_with_counts = join_lookups(
        history_store.read(),
        Lookup(verdict_counts, "trans_num"),
        spread_by="request_id",
    )
    return history_with_counts.fillna({"verdicts": 0}).select(
        "request_id", "trans_num", "amt", "verdicts", "is_fraud"
    )


def match_requests_to_results_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    within_minutes: int = 60,
) -> DataFrame:
    """Match each request to its earliest verdict within ``within_minutes`` to measure scoring latency.

    Every accepted request is written to ``matches`` in its first batch, whether or not it is ``answered``.
    The row is updated when a late verdict arrives, or one published before the current match.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    verdicts_table = UpsertTable(
        spark,
        f"{output_folder}/verdicts",
        ["message_id"],
        to_ddl(_VERDICT_COLUMN_TYPES),
        "trans_num",
    )
    matches_table = UpsertTable(
        spark,
        f"{output_folder}/matches",
        ["request_id"],
        to_ddl(_MATCH_COLUMN_TYPES),
        "trans_num",
    )
    max_delay = F.make_dt_interval(mins=F.lit(within_minutes))

    def process_batch(events: DataFrame, batch_id: int) -> None:
        parsed = parse_requests(_select_requests(events), ["trans_num"])
        with cached(
            parsed.where(is_accepted()).select(*_REQUEST_COLUMN_TYPES)
        ) as requests:
            verdicts_table.upsert(drop_redeliveries(_select_verdicts(events)), batch_id)
            verdicts = verdicts_table.read_batch(batch_id)
            request_filter = _build_candidate_filter(
                verdicts, "publish_time", "received_at", "request_id", max_delay
            )
            verdict_filter = _build_candidate_filter(
                requests, "received_at", "publish_time", "message_id", max_delay
            )
            stored_matches = matches_table.find(verdicts, batch_id, only=request_filter)
            stored_verdicts = verdicts_table.find(
                requests, batch_id, only=verdict_filter
            )
            candidates = stored_matches.unionByName(requests, allowMissingColumns=True)
            matches_table.upsert(
                _compute_match_updates(
                    candidates, stored_verdicts.unionByName(verdicts), max_delay
                ),
                batch_id,
            )

    await_queries(
        start_foreach_batch(
            _read_request_and_result_streams(spark, data_dir, pace),
            process_batch,
            output_folder,
            pace,
        )
    )
    return matches_table.read().select(
        "request_id", "trans_num", "message_id", "predictions", "delay_ms"
    )


def _read_request_and_result_streams(
    spark: SparkSession, data_dir: str, pace: Pace
) -> DataFrame:
    requests = stream_table(spark, data_dir, "inlet_requests", pace)
    results = stream_table(spark, data_dir, "result_messages", pace)
    return requests.unionByName(results, allowMissingColumns=True)


def _select_requests(events: DataFrame) -> DataFrame:
    return events.where(F.col("request_id").isNotNull()).select(*REQUEST_SCHEMA)


def _select_verdicts(events: DataFrame) -> DataFrame:
    """Decode the verdicts in ``events``, dropping any with a null ``trans_num`` or other verdict column."""
    messages = events.where(F.col("message_id").isNotNull()).select(*MESSAGE_SCHEMA)
    return (
        decode_results(messages, "trans_num", "predictions")
        .select(*_VERDICT_COLUMN_TYPES)
        .dropna()
    )


def _build_candidate_filter(
    batch_rows: DataFrame,
    batch_time_col: str,
    stored_time_col: str,
    stored_id_col: str,
    margin: Column,
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for stored rows matching the batch's ``trans_num`` keys and time range, padded by ``margin``.

    The time predicate is pushed down to the Parquet scan, so files outside the range are skipped.
    """
    key_filter = build_key_filter(batch_rows, "trans_num", stored_id_col)

    def filter_candidates(stored: DataFrame) -> DataFrame:
        time_range = batch_rows.agg(
            F.min(batch_time_col).cast("string"), F.max(batch_time_col).cast("string")
        ).collect()[0]
        min_time, max_time = (
            F.lit(bound).cast("timestamp_ntz") for bound in time_range
        )
        return key_filter(
            stored.where(
                F.col(stored_time_col).between(min_time - margin, max_time + margin)
            )
        )

    return filter_candidates


def _compute_match_updates(
    requests: DataFrame, verdicts: DataFrame, max_delay: Column
) -> DataFrame:
    """Return match rows for new requests and for existing ones that gain a first or earlier verdict."""
    request_order = ("received_at", "request_id")
    verdict_order = ("publish_time", "message_id")
    joined = join_next_event(
        requests, verdicts, "trans_num", request_order, verdict_order
    )
    in_window = F.col("event.publish_time") <= F.col("received_at") + max_delay
    candidate_verdict = F.when(in_window, F.col("event"))
    is_answered = F.col("answered")
    is_better_match = ~is_answered | (
        candidate_verdict < F.struct("publish_time", "message_id", "predictions")
    )
    changed = joined.where(is_answered.isNull() | (in_window & is_better_match))
    return (
        changed.select(*_REQUEST_COLUMN_TYPES, candidate_verdict.alias("verdict"))
        .select(*_REQUEST_COLUMN_TYPES, "verdict.*")
        .withColumns(
            {
                "delay_ms": millis_between(F.col("received_at"), F.col("publish_time")),
                "answered": F.col("message_id").isNotNull(),
            }
        )
    )
