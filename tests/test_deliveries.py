"""Tests for transaction deduplication, long-running streaming queries and Kafka record conversion."""

import time
from datetime import datetime

import pytest

from tests.support import (
    StreamingSource,
    pushed,
    run_sql,
    stopping_at,
    write_tables,
    read_output_rows,
)
from tillwatch.sources.duckdb_sql import TRANSACTION_MESSAGES
from tillwatch.sources.tables import Pace, stream_table
from tillwatch.streaming import kafka
from tillwatch.streaming.alerts import start_mailer
from tillwatch.streaming.dedup import dedup_transactions_stream


@pytest.mark.parametrize("forget_after", [None, "30 days"])
def test_emits_each_transaction_exactly_once_across_restarts(
    spark, awkward_data, tmp_path, forget_after
):
    source = StreamingSource(awkward_data, tmp_path / "data", ["raw_messages"])

    def run_dedup():
        trigger = Pace(max_files=1)
        return dedup_transactions_stream(
            spark, source.path, str(tmp_path), trigger, forget_after
        )

    source.deliver(files=1)
    initial_rows = run_dedup().collect()
    source.deliver()
    with stopping_at("set_aside/batch=2"):
        run_dedup()
    deduped_rows = run_dedup().collect()

    sql = (
        f"SELECT trans_num, message_id, publish_time, amt FROM ({TRANSACTION_MESSAGES})"
    )
    messages = {tuple(row.values()) for row in run_sql(sql, awkward_data).to_pylist()}
    assert set(initial_rows) < set(deduped_rows) < messages
    assert sorted(row.trans_num for row in deduped_rows) == sorted(
        {m[0] for m in messages} - {None}
    )
    quarantined_ids = [
        row["message_id"] for row in read_output_rows(tmp_path / "set_aside")
    ]
    assert sorted(quarantined_ids) == sorted(m[1] for m in messages if m[0] is None)


def test_emits_duplicate_after_state_expires(spark, tmp_path):
    topic_dir = tmp_path / "raw_messages.parquet"
    output_dir = f"{tmp_path}/out"
    for n, trans_num in enumerate(["first", "second", "first"]):
        message = {
            "message_id": n,
            "publish_time": 0,
            "data": pushed({"trans_num": trans_num}),
        }
        (topic_dir / str(n)).mkdir(parents=True)
        write_tables(topic_dir / str(n), raw_messages=[message])
        deduped_df = dedup_transactions_stream(
            spark, str(tmp_path), output_dir, forget_after="1 second"
        )
        time.sleep(1)
    assert deduped_df.count() == 3


def test_running_query_picks_up_new_files(spark, awkward_data, tmp_path):
    source = StreamingSource(
        awkward_data, tmp_path / "data", ["alert_messages"], files=2
    )
    source.deliver(files=1)
    trigger = Pace(interval="100 milliseconds")
    alerts = stream_table(spark, source.path, "alert_messages", trigger)
    mailer = start_mailer(alerts, str(tmp_path), trigger)
    try:
        mailer.processAllAvailable()
        initial_rows = read_output_rows(tmp_path / "outbox")
        source.deliver()
        mailer.processAllAvailable()
    finally:
        mailer.stop()
    messages = run_sql("SELECT DISTINCT message_id FROM alert_messages", awkward_data)
    assert (
        0
        < len(initial_rows)
        < len(read_output_rows(tmp_path / "outbox"))
        == len(messages)
    )


def test_kafka_message_ids_are_unique_and_survive_round_trip(spark):
    records = spark.range(4).selectExpr(
        "int(id % 2) AS partition",
        "id div 2 AS offset",
        "TIMESTAMP '2024-03-10 02:30:00.001Z' AS timestamp",
        "binary('é') AS value",
        "CAST(NULL AS array<struct<key: string, value: binary>>) AS headers",
    )
    messages = kafka.from_kafka_records(records, "result_messages")
    assert len({row.message_id for row in messages.collect()}) == 4
    assert {row[1:] for row in messages.collect()} == {
        (datetime(2024, 3, 10, 2, 30, 0, 1000), "é")
    }

    republished = kafka.to_kafka_records(messages).selectExpr(
        "*", "7 AS partition", "7L AS offset", "current_timestamp() AS timestamp"
    )
    assert (
        kafka.from_kafka_records(republished, "result_messages").collect()
        == messages.collect()
    )
