"""Tests for strict JSON parsing of malformed and unusual but valid payloads (all synthetic)."""

import json
import random

from pyspark.sql import functions as F

from tests.support import evaluate, pushed, write_tables, read_output_rows
from tillwatch.functions import json_fields
from tillwatch.plans import messages
from tillwatch.schemas import TIME
from tillwatch.streaming import alerts, inlet, scoring

VALID_OBJECT = f'{{"trans_num":"a","{TIME}":"now"}}'

# Each payload tries to close a JSON wrapper that the parser may add around it.
INJECTION_PAYLOADS = [
    VALID_OBJECT + '],"x":[1',
    VALID_OBJECT + '],"ended":true} junk',
    VALID_OBJECT + ']],"x":[[1',
    VALID_OBJECT + '],[{"_seal":"forged"}]]} junk',
    VALID_OBJECT + ']],"items":[[' + VALID_OBJECT,
    VALID_OBJECT + "],[" + VALID_OBJECT,
]
DUPLICATE_NESTED_KEY = f'{{"trans_num":"b","{TIME}":"now","merchant":{{"a":1,"a":2}}}}'
OVERFLOW = f'{{"trans_num":"c","{TIME}":1e999,"amt":-1e999}}'
PAYLOADS = [*INJECTION_PAYLOADS, DUPLICATE_NESTED_KEY, OVERFLOW]


def topic(encode):
    return [
        {"message_id": n, "publish_time": 0, "data": encode(p)}
        for n, p in enumerate(PAYLOADS)
    ]


def test_decoding_marks_injection_payloads_as_bad_json(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_messages=topic(pushed))
    decoded_df = messages.decode_push_messages(spark, data_dir)
    rows = (
        decoded_df.orderBy("message_id")
        .select("status", "trans_num", "merchant", "amt")
        .collect()
    )
    assert rows == len(INJECTION_PAYLOADS) * [("bad_json", None, None, None)] + [
        ("ok", "b", None, None),
        ("ok", "c", None, None),
    ]


def test_unpacking_returns_nulls_for_injection_payloads(spark, tmp_path):
    data_dir = write_tables(tmp_path, feature_messages=topic(str.encode))
    unpacked_df = messages.unpack_feature_records(spark, data_dir).orderBy("message_id")
    rows = unpacked_df.select("records", "trans_num").collect()
    assert rows == len(INJECTION_PAYLOADS) * [(None, None)] + [(1, "b"), (1, "c")]


def test_ingestion_rejects_invalid_payloads_with_reason(spark, tmp_path):
    requests = [
        {"request_id": n, "received_at": 0, "body": p} for n, p in enumerate(PAYLOADS)
    ]
    data_dir = write_tables(tmp_path, inlet_requests=requests)
    accepted_df = inlet.ingest_requests_stream(spark, data_dir, f"{tmp_path}/out")
    assert [row.trans_num for row in accepted_df.collect()] == ["b"]
    reasons = {
        row["body"]: row["reason"]
        for row in read_output_rows(tmp_path / "out/rejected")
    }
    assert reasons == dict.fromkeys(INJECTION_PAYLOADS, "Not a JSON object") | {
        OVERFLOW: "No date_time in the body"
    }


def test_fraud_flagging_ignores_injection_payloads(spark, tmp_path):
    documents = [
        {"doc_id": n, "trans_num": name, "is_fraud": False}
        for n, name in enumerate("abc")
    ]
    data_dir = write_tables(
        tmp_path, stored_transactions=documents, alert_messages=topic(pushed)
    )
    store_df = alerts.flag_stored_fraud_stream(spark, data_dir).select(
        "trans_num", "is_fraud"
    )
    assert dict(store_df.collect()) == {"a": False, "b": True, "c": True}


def test_parsing_fuzzed_payloads_matches_python_json(spark):
    rng = random.Random(7)
    valid_json = '{"text": "a\\"}\\\\", "n": 12, "x": [1.5e3, {"text": null, "y": {}}], "z": true}'
    tokens = [
        *'{}[]",:\\ 1-.e\n\t\0~',
        '"n"',
        '"text"',
        "]]",
        "],[",
        '"items":',
        "1e999",
        "null",
    ]

    def mutate_payload():
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            pos = rng.choice([0, len(text), *range(len(text))])
            text = (
                text[:pos]
                + rng.choice(["", *tokens])
                + text[pos + rng.choice([0, 0, 1, 4]) :]
            )
        return text

    def parse_expected_fields(text):
        try:
            value = json.loads(text)
        except ValueError:
            return None
        if not isinstance(value, dict):
            return None
        text, number = value.get("text"), value.get("n")
        is_number = type(number) in (int, float) and abs(number) < float("inf")
        return text if isinstance(text, str) else None, (
            float(number) if is_number else None
        )

    texts = [mutate_payload() for _ in range(5_000)]
    expected = list(map(parse_expected_fields, texts))
    assert 500 < expected.count(None) < 4_500
    parsed = json_fields.json_object("x", {"text": "string", "n": "double"})
    assert dict(zip(texts, evaluate(spark, parsed, "string", texts))) == dict(
        zip(texts, expected)
    )


def test_json_with_fields_overwrites_existing_keys(spark):
    payload = r'{"verdict":0,"a":1,"s":"[~\"12]","o":{"verdict":["~",2]},"a":"7","n":null,"verdict":9}'
    (text,) = evaluate(
        spark, json_fields.json_with_fields("x", verdict=F.lit(1)), "string", [payload]
    )
    assert (
        text == r'{"s":"[~\"12]","o":{"verdict":["~",2]},"a":"7","n":null,"verdict":1}'
    )


def test_scoring_overwrites_sender_supplied_prediction(spark, tmp_path):
    record = b'[{"time_duration":9,"predictions":0,"amt":3}]'
    data_dir = write_tables(
        tmp_path,
        feature_messages=[{"message_id": 0, "publish_time": 0, "data": record}],
        model_trees=[{"tree_id": 0, "nodes": [{"leaf": 100.0}]}],
    )
    scoring.score_messages_stream(spark, data_dir, f"{tmp_path}/out")
    (result,) = read_output_rows(tmp_path / "out/result_messages")
    assert (
        result["data"]
        == '{"amt":3,"time_duration":5,"probability":1.0,"predictions":1}'
    )
