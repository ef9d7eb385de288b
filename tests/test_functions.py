"""Edge-case tests for column expressions. All malformed payloads are synthetic."""

import json
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.awkward import (
    INVALID_JSON_OBJECTS,
    INVALID_BASE64,
    TEXTS,
    INVALID_TIMESTAMPS,
)
from tests.support import evaluate, pushed
from tillwatch.functions import features, json_fields, numbers, payloads, times
from tillwatch.schemas import TIME

FIELDS = {"text": "string", "amount": "double", "small": "int", "large": "bigint"}


def timestamps_at_hours(*hours):
    return [datetime(2024, 3, 10, hour, 59) for hour in hours]


def test_late_night_flag_covers_9pm_to_6am(spark):
    timestamps = [*timestamps_at_hours(0, 2, 5, 6, 20, 21), None]
    flags = evaluate(spark, features.late_night(), "timestamp_ntz", timestamps, TIME)
    assert flags == [1, 1, 1, 0, 0, 1, 0]


def test_session_of_day_uses_six_hour_buckets(spark):
    timestamps = [*timestamps_at_hours(0, 5, 6, 11, 12, 17, 18, 23), None]
    sessions = evaluate(
        spark, times.session_of_day(F.col("x")), "timestamp_ntz", timestamps
    )
    assert sessions == 2 * ["late_night"] + 2 * ["morning"] + 2 * ["afternoon"] + 3 * [
        "evening"
    ]


def test_batch_and_online_features_encode_gender_and_weekday_differently(spark):
    batch = features.batch_features()
    online = features.online_features()
    genders = ("string", ["M", "F", None, "m"], "gender")
    assert evaluate(spark, batch["gender_encoded"], *genders) == [1, 0, 0, 0]
    assert evaluate(spark, online["gender_encoded"], *genders) == [1, 0, 1, 1]
    monday_and_sunday = (
        "timestamp_ntz",
        [datetime(2024, 1, 1), datetime(2024, 1, 7)],
        TIME,
    )
    assert evaluate(spark, batch["trans_day_of_week"], *monday_and_sunday) == [2, 1]
    assert evaluate(spark, online["transaction_day_of_week"], *monday_and_sunday) == [
        0,
        6,
    ]


def test_age_uses_given_or_current_year(spark):
    birth_dates = ("date", [date(2000, 12, 31), date(2058, 1, 1), None], "dob")
    assert evaluate(spark, features.age(2025), *birth_dates) == [25, -33, None]
    this_year = datetime.now(timezone.utc).year
    assert (
        evaluate(spark, features.age(features.CURRENT_YEAR), *birth_dates)[0]
        == this_year - 2000
    )


def test_parses_only_valid_timestamps(spark):
    valid_texts = ["2024-03-10 02:30:00", "2024-03-10T02:30:00", "2024-03-10 02:30:00Z"]
    parsed = evaluate(
        spark,
        times.readable_time(F.col("x")),
        "string",
        valid_texts + INVALID_TIMESTAMPS,
    )
    assert parsed == 3 * [datetime(2024, 3, 10, 2, 30)] + len(INVALID_TIMESTAMPS) * [
        None
    ]


def test_epoch_millis_round_trip(spark):
    millis = [0, -1, -86_400_001, 1_710_037_800_123, None]
    round_trip = times.to_epoch_millis(times.from_epoch_millis(F.col("x")))
    assert evaluate(spark, round_trip, "bigint", [*millis, 2**62]) == [*millis, None]


def test_base64_is_standard_padded_and_single_line(spark):
    texts = [*TEXTS, "long " * 500]
    encoded = evaluate(spark, payloads.base64_text(F.col("x")), "string", texts)
    assert encoded == [pushed(text) for text in texts]
    decode = payloads.utf8_text(payloads.base64_bytes(F.col("x")))
    invalid = [*INVALID_BASE64, pushed(b"\xff")]
    assert evaluate(spark, decode, "string", encoded + invalid) == texts + len(
        invalid
    ) * [None]


@pytest.mark.parametrize(
    "name, expected",
    [
        (
            "text",
            {
                '"12"': "12",
                '"true"': "true",
                '"{}"': "{}",
                '"\\u00e9\\n"': "é\n",
                '""': "",
            },
        ),
        ("amount", {"12": 12.0, "-0.5": -0.5, "1e2": 100.0}),
        ("small", {"12": 12, "7.0": 7, "7.5": None, "2147483648": None}),
        ("large", {"12": 12, "9999000000000001": 9_999_000_000_000_001, "1e19": None}),
    ],
)
def test_json_type_mismatch_nulls_only_affected_field(spark, name, expected):
    expected = (
        dict.fromkeys(["12", '"12"', "true", "null", "[1]", '{"a": 1}']) | expected
    )
    texts = [f'{{"{name}": {value}, "next": 1}}' for value in expected]
    parsed = json_fields.json_object("x", {**FIELDS, "next": "int"})
    objects = evaluate(spark, parsed, "string", texts)
    assert [(row[name], row["next"]) for row in objects] == [
        (v, 1) for v in expected.values()
    ]


def test_json_object_is_null_unless_input_is_single_valid_object(spark):
    texts = [
        *INVALID_JSON_OBJECTS,
        None,
        "",
        '{"small": 1',
        '{"small": 1} x',
        "{},{}",
        '{"amount": NaN}',
    ]
    assert set(
        evaluate(spark, json_fields.json_object("x", FIELDS), "string", texts)
    ) == {None}


def test_json_objects_parses_bare_object_as_single_element_array(spark):
    texts = ["{}", " [{}, {}]", "[]", "[{}, 1]", "[[{}]]", "[{}] []"]
    lengths = evaluate(
        spark, F.array_size(json_fields.json_objects("x", FIELDS)), "string", texts
    )
    assert lengths == [1, 2, 0, None, None, None]


def test_json_with_fields_preserves_other_fields(spark):
    extended = json_fields.json_with_fields("x", verdict=F.lit(1), note=F.lit(None))
    texts = evaluate(spark, extended, "string", ["{ }", '{"a": {"b": "}"} }\n'])
    added = {"verdict": 1, "note": None}
    assert list(map(json.loads, texts)) == [added, {"a": {"b": "}"}, **added}]


def test_log_loss_is_finite_for_extreme_margins(spark):
    losses = evaluate(
        spark, numbers.log_loss(F.col("x"), F.lit(1)), "double", [-1e6, 0.0, 1e6]
    )
    assert losses == pytest.approx([1e6, 0.6931471805599453, 0])
