"""Tests for job side outputs: quarantined rows reconcile with the input and messages round-trip."""

import base64
import csv
import json
from collections import Counter
from datetime import datetime
from itertools import chain

import pytest

from tests.support import (
    StreamingSource,
    assert_same_rows,
    run_sql,
    read_table_rows,
    write_tables,
    read_output_rows,
)
from tillwatch.plans import duckdb_sql as sql
from tillwatch.plans import features, ingestion, messages
from tillwatch.schemas import PAYMENT_SCHEMA, TIME, TRANSACTION_SCHEMA
from tillwatch.session import session_settings
from tillwatch.sources.csv_exports import HEADER_PREFIX, read_export_files
from tillwatch.streaming import alerts, end_to_end, inlet, scoring
from tillwatch.streaming import features as live_features


def index_by_key(rows, key_col, value_col):
    assert len({row[key_col] for row in rows}) == len(rows)
    return {row[key_col]: row[value_col] for row in rows}


def read_payloads(data_dir, topic):
    return {row["message_id"]: row["data"] for row in read_table_rows(data_dir, topic)}


def test_valid_quarantined_and_skipped_lines_reconcile_with_input(
    spark, awkward_data, tmp_path
):
    valid_rows = ingestion.load_transaction_csv(
        spark, awkward_data, str(tmp_path)
    ).collect()
    lines = index_by_key(
        read_table_rows(awkward_data, "export_lines"), "line_id", "line"
    )
    for row in valid_rows:
        del lines[row.line_id]
    invalid_lines = {
        n: line
        for n, line in lines.items()
        if line and not line.startswith(HEADER_PREFIX)
    }
    quarantine = read_output_rows(tmp_path / "exports/version=0/status=quarantined")
    assert index_by_key(quarantine, "line_id", "line") == invalid_lines
    assert all(
        row["file_name"] and row["reason"] not in (None, "invalid")
        for row in quarantine
    )


def test_csv_load_parses_valid_lines_and_records_quarantine_reasons(spark, tmp_path):
    invalid_fields = [
        ("zip", "2147483648"),
        ("amt", "1e3"),
        ("lat", "9" * 400),
        ("dob", "2023-02-29"),
    ]
    invalid_fields += [(TIME, "2024-03-10 24:00:00"), ("cc_num", " 7")]
    valid_row = {
        "id": 0,
        TIME: datetime(2024, 3, 10, 2, 30),
        "job": 'a "b", c\\',
        "amt": -0.5,
    }
    with open(tmp_path / "export.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, list(TRANSACTION_SCHEMA))
        writer.writerow({**{name: name for name in TRANSACTION_SCHEMA}, "id": ""})
        writer.writerows([valid_row, *({name: text} for name, text in invalid_fields)])
        file.write("1,2,3\n")
    loaded_df = ingestion.load_transaction_csv(
        spark, "", str(tmp_path), f"{tmp_path}/export.csv"
    )
    (row,) = loaded_df.select(*TRANSACTION_SCHEMA).collect()
    assert row.asDict() == dict.fromkeys(TRANSACTION_SCHEMA) | valid_row
    reasons = [
        row["reason"]
        for row in read_output_rows(tmp_path / "exports/version=0/status=quarantined")
    ]
    assert sorted(reasons) == [
        *sorted(f"invalid {name}" for name, _ in invalid_fields),
        "not 23 fields",
    ]


def test_line_ids_are_independent_of_input_partitioning(spark, tmp_path):
    lines = [f"line {number}" for number in range(3_000)]
    (tmp_path / "a.csv").write_text("\n".join(lines[:1_000]))
    (tmp_path / "b.csv").write_text("\n".join(lines[1_000:]))
    for partition_size in ("128m", "2k"):
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": partition_size}
        ):
            lines_df = read_export_files(spark, str(tmp_path)).select("line_id", "line")
            assert sorted(lines_df.collect()) == list(enumerate(lines))
            assert lines_df.where("line = 'line 2345'").first().line_id == 2345


def test_cleaning_accounts_for_every_row_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    clean = (
        ingestion.clean_transactions(spark, awkward_data, str(tmp_path))
        .toArrow()
        .to_pylist()
    )
    removed = read_output_rows(tmp_path / "transactions/version=0/outcome=removed")
    input_rows = read_table_rows(awkward_data, "card_transactions")
    assert sorted(row["id"] for row in clean + removed) == [
        row["id"] for row in input_rows
    ]
    assert {row["reason"] for row in removed} == {
        "no time",
        "no amount",
        "no label",
        "superseded",
    }
    rerun_df = ingestion.clean_transactions(
        spark, write_tables(tmp_path, card_transactions=clean)
    )
    assert_same_rows(rerun_df.toArrow().to_pylist(), clean)


def test_split_is_unbiased_complete_and_independent_of_file_layout(
    spark, medium_data, tmp_path
):
    split = features.split_train_test(spark, medium_data, str(tmp_path)).toPandas()
    months = {
        row["id"]: str(row[TIME])[:7]
        for row in read_table_rows(medium_data, "card_transactions")
    }
    assert sorted(split.id) == sorted(months)
    by_label = split.groupby("is_fraud", dropna=False)
    by_month = split.groupby(split.id.map(months))
    for _, rows in chain([("all", split)], by_label, by_month):
        assert (
            abs((rows.split == "test").sum() - 0.2 * len(rows))
            <= 2 * len(rows) ** 0.5 + 1
        )
    assert {row["id"] for row in read_output_rows(tmp_path / "test")} == set(
        split.id[split.split == "test"]
    )

    shuffled_source = StreamingSource(
        medium_data, tmp_path / "shuffled", ["card_transactions"]
    )
    shuffled_source.deliver()
    shuffled_split = features.split_train_test(spark, shuffled_source.path).toPandas()
    assert dict(zip(shuffled_split.id, shuffled_split.split)) == dict(
        zip(split.id, split.split)
    )


def test_published_transactions_round_trip_without_duplicates(
    spark, awkward_data, tmp_path
):
    messages.publish_transaction_messages(spark, awkward_data, str(tmp_path))
    published = messages.publish_transaction_messages(
        spark, awkward_data, str(tmp_path)
    ).collect()
    rows = read_table_rows(awkward_data, "card_transactions")
    assert len(published) == len(rows)
    for message in published:
        row = rows[message.id]
        times = {name: row[name] and str(row[name]) for name in (TIME, "dob")}
        payload = json.loads(base64.b64decode(message.data, validate=True))
        assert payload == {
            "Id": row["id"],
            **{name: row[name] for name in PAYMENT_SCHEMA},
            **times,
        }
        assert message.message_key == row["trans_num"]


def test_feature_messages_contain_scoring_records_in_order(spark, awkward_data):
    messages_df = messages.publish_feature_messages(
        spark, awkward_data, records_per_message=7
    )
    batches = [json.loads(message.data) for message in sorted(messages_df.collect())]
    assert {len(batch) for batch in batches[:-1]} == {7}
    records = [{**record, "id": record["Id"]} for batch in batches for record in batch]
    expected = run_sql(f"{sql.SCORING_RECORDS} ORDER BY id", awkward_data).drop(
        "time_duration"
    )
    assert [
        {name: record[name] for name in expected.column_names} for record in records
    ] == [pytest.approx(record) for record in expected.to_pylist()]


def test_inlet_publishes_or_rejects_every_body_unchanged(spark, awkward_data, tmp_path):
    history = inlet.ingest_requests_stream(spark, awkward_data, str(tmp_path)).collect()
    published = index_by_key(
        read_output_rows(tmp_path / "raw_messages"), "message_id", "data"
    )
    bodies = {n: base64.b64decode(data).decode() for n, data in published.items()}
    rejected = index_by_key(
        read_output_rows(tmp_path / "rejected"), "request_id", "body"
    )
    assert set(bodies) == {row.request_id for row in history} and not set(bodies) & set(
        rejected
    )
    requests = read_table_rows(awkward_data, "inlet_requests")
    assert bodies | rejected == index_by_key(requests, "request_id", "body")
    (latest,) = read_output_rows(tmp_path / "latest")
    assert (
        latest["request_id"]
        == max((row.received_at, row.request_id) for row in history)[1]
    )


def test_feature_job_publishes_or_quarantines_every_message(
    spark, awkward_data, tmp_path
):
    live_features.derive_features_stream(spark, awkward_data, str(tmp_path))
    published = index_by_key(
        read_output_rows(tmp_path / "feature_messages"), "message_id", "data"
    )
    reasons = index_by_key(
        read_output_rows(tmp_path / "quarantine"), "message_id", "reason"
    )
    assert sorted([*published, *reasons]) == sorted(
        read_payloads(awkward_data, "raw_messages")
    )
    assert {"bad_base64", "no readable time", "unknown merchant"} <= set(
        reasons.values()
    )
    for (record,) in map(json.loads, published.values()):
        assert set(PAYMENT_SCHEMA) <= set(record) and record["merch_lat"] is None


def test_scoring_publishes_full_records_and_fraud_alerts(spark, awkward_data, tmp_path):
    scores = scoring.score_messages_stream(spark, awkward_data, str(tmp_path)).collect()
    input_payloads = read_payloads(awkward_data, "feature_messages")

    def build_expected_record(score):
        payload = json.loads(input_payloads[score.message_id])
        record = payload[score.record_no] if isinstance(payload, list) else payload
        return {**record, "time_duration": 5, "predictions": score.predictions}

    def canonicalize(records):
        return Counter(
            json.dumps(row | {"probability": 0}, sort_keys=True) for row in records
        )

    results = index_by_key(
        read_output_rows(tmp_path / "result_messages"), "message_id", "data"
    )
    assert canonicalize(map(json.loads, results.values())) == canonicalize(
        map(build_expected_record, scores)
    )
    alert_payloads = index_by_key(
        read_output_rows(tmp_path / "alert_messages"), "message_id", "data"
    )
    frauds = {
        n: text for n, text in results.items() if json.loads(text)["predictions"] == 1
    }
    assert {
        n: base64.b64decode(data).decode() for n, data in alert_payloads.items()
    } == frauds
    quarantine = index_by_key(
        read_output_rows(tmp_path / "quarantine"), "message_id", "data"
    )
    assert quarantine and quarantine.items() <= input_payloads.items()
    assert not set(quarantine) & {score.message_id for score in scores}


def test_status_updater_counts_updates_and_quarantines_invalid_alerts(
    spark, awkward_data, tmp_path
):
    store_df = alerts.flag_stored_fraud_stream(spark, awkward_data, str(tmp_path))
    (update,) = read_output_rows(tmp_path / "updates")
    assert update["documents"] == store_df.where("changed").count() > 0
    reasons = index_by_key(
        read_output_rows(tmp_path / "set_aside"), "message_id", "reason"
    )
    assert {"bad_base64", "no trans_num", "no such document"} <= set(reasons.values())


def test_online_pipeline_accounts_for_every_request(spark, awkward_data, tmp_path):
    history = end_to_end.detect_fraud_end_to_end(
        spark, awkward_data, str(tmp_path)
    ).collect()
    results = index_by_key(
        read_output_rows(tmp_path / "result_messages"), "message_id", "data"
    )
    predictions = {n: json.loads(text)["predictions"] for n, text in results.items()}
    unscorable = index_by_key(
        read_output_rows(tmp_path / "unscorable"), "request_id", "reason"
    )
    assert predictions | dict.fromkeys(unscorable) == {
        r.request_id: r.predictions for r in history
    }
    emails = index_by_key(
        read_output_rows(tmp_path / "outbox"), "message_id", "mail_text"
    )
    assert emails == {
        row.request_id: results[row.request_id] for row in history if row.alerted
    }
    rejected = read_output_rows(tmp_path / "rejected")
    assert len(history) + len(rejected) == len(
        read_table_rows(awkward_data, "inlet_requests")
    )
    (latest,) = read_output_rows(tmp_path / "latest")
    assert (latest["request_id"], latest["is_fraud"]) in {
        (r[0], r.is_fraud) for r in history
    }
