"""Small test cases with hand-computed expected results. All cards and payments are synthetic."""

import json
import math
from datetime import date, datetime, timedelta

import pytest

from tests.support import pushed, write_tables, read_output_rows
from tillwatch.plans import evaluation, features, investigations, monitoring, scoring
from tillwatch.schemas import LABEL_COLUMNS, MODEL_INPUTS, TIME
from tillwatch.sinks.tables import SnapshotTable
from tillwatch.sources.tables import Pace
from tillwatch.streaming import inlet, services, snapshots, velocity

# The served model predicts fraud for amounts of 100 or more. Its encoders have one class, 'x'.
STUMP = {"feature": "amt", "threshold": 100.0, "below": 1, "not_below": 2, "missing": 1}
SERVING_TABLES = {
    "model_trees": [{"tree_id": 0, "nodes": [STUMP, {"leaf": -1.0}, {"leaf": 1.0}]}],
    "label_encoders": [
        {"column_name": name, "classes": ["x"]} for name in LABEL_COLUMNS
    ],
}


def make_timestamp(day, hour=0, second=0):
    return datetime(2024, 1, day, hour) + timedelta(seconds=second)


def make_history(column_names, *rows):
    columns = [TIME if name == "time" else name for name in column_names.split()]
    return [
        {"id": n, "trans_num": f"t{n}", **dict(zip(columns, r))}
        for n, r in enumerate(rows)
    ]


def topic(payloads):
    return [
        {"message_id": n, "publish_time": make_timestamp(9), "data": p}
        for n, p in enumerate(payloads)
    ]


def sent(**fields):
    return {
        TIME: str(make_timestamp(9)),
        "dob": "1990-01-01",
        **dict.fromkeys(LABEL_COLUMNS, "x"),
        **fields,
    }


def make_requests(*bodies):
    return [
        {"request_id": n, "received_at": make_timestamp(9, n), "body": json.dumps(body)}
        for n, body in enumerate(bodies)
    ]


@pytest.fixture
def scored_data(tmp_path):
    payments = make_history(
        "cc_num time amt is_fraud",
        (1, make_timestamp(1), 100.0, 1),
        (2, make_timestamp(1), 50.0, 0),
        (3, make_timestamp(1), 15.0, 1),
        (3, make_timestamp(2), 70.0, 0),
    )
    scores = enumerate([0.9, 0.7, 0.4, 0.2])
    results = topic(
        json.dumps({"trans_num": f"t{n}", "probability": p}) for n, p in scores
    )
    return write_tables(tmp_path, card_transactions=payments, result_messages=results)


def test_higher_alert_cost_selects_higher_threshold(spark, scored_data):
    thresholds_df = evaluation.cheapest_alert_threshold(
        spark, scored_data, alert_costs=[1, 10]
    )
    assert sorted(thresholds_df.collect()) == [
        (1, 0.4, 3, 115, 112),
        (10, 0.9, 1, 100, 90),
    ]


def test_calibration_with_two_bins(spark, scored_data):
    low, high = sorted(
        evaluation.probability_calibration(spark, scored_data, bands=2).collect()
    )
    assert low == pytest.approx((0, 2, 1, 0.3, 0.5, (0.36 + 0.04) / 2))
    assert high == pytest.approx((0.5, 2, 1, 0.8, 0.5, (0.01 + 0.49) / 2))


def test_daily_precision_and_recall_for_top_two_cards(spark, scored_data):
    daily_df = investigations.daily_card_precision(spark, scored_data, cards_per_day=2)
    assert sorted(daily_df.collect()) == [
        (date(2024, 1, 1), 3, 2, 2, 1, 0.5, 0.5),
        (date(2024, 1, 2), 1, 0, 1, 0, 0, None),
    ]


def test_fraud_episode_ends_when_gap_exceeds_three_days(spark, tmp_path):
    frauds = [
        (1, make_timestamp(day), amount, 1)
        for day, amount in [(1, 10.0), (4, 20.0), (8, 40.0)]
    ]
    payments = make_history(
        "cc_num time amt is_fraud", *frauds, (1, make_timestamp(6), 80.0, 0)
    )
    data_dir = write_tables(tmp_path, card_transactions=payments)
    assert sorted(investigations.fraud_episodes(spark, data_dir).collect()) == [
        (1, 1, make_timestamp(1), make_timestamp(4), 2, 30, 20),
        (1, 2, make_timestamp(8), make_timestamp(8), 1, 40, 0),
    ]


def test_common_point_of_purchase_has_highest_score(spark, tmp_path):
    purchases = [
        (card, make_timestamp(1), merchant, 0)
        for card, merchant in enumerate(["leak", "leak", "safe", "safe"])
    ]
    later_purchases = [
        (0, make_timestamp(5), "thief", 1),
        (1, make_timestamp(5), "thief", 1),
        (0, make_timestamp(6), "safe", 0),
    ]
    payments = make_history(
        "cc_num time merchant is_fraud", *purchases, *later_purchases
    )
    data_dir = write_tables(tmp_path, card_transactions=payments)
    assert sorted(
        investigations.common_points_of_purchase(spark, data_dir).collect()
    ) == [
        ("leak", 2, 2, 1, pytest.approx(math.sqrt(2))),
        ("safe", 2, 0, 1, pytest.approx(-math.sqrt(2))),
    ]


def test_velocity_windows_span_exactly_one_hour_and_one_day(spark, tmp_path):
    times = [
        make_timestamp(1),
        make_timestamp(1, 1),
        make_timestamp(1, 1, 1),
        make_timestamp(2, 0, 1),
        make_timestamp(9),
    ]
    payments = make_history(
        "cc_num time amt", *((1, time, 2.0**n) for n, time in enumerate(times))
    )
    data_dir = write_tables(tmp_path, card_transactions=payments)
    result = features.card_velocity_features(spark, data_dir)
    assert [row[1:-1] for row in sorted(result.collect())] == [
        (0, 0, 0, 0, None),
        (1, 1, 1, 1, 3600),
        (1, 2, 2, 3, 1),
        (0, 0, 2, 6, 82_800),
        (0, 0, 0, 0, None),
    ]


def test_streaming_velocity_windows_end_at_latest_payment(spark, tmp_path):
    times = [
        make_timestamp(3),
        make_timestamp(3),
        make_timestamp(2, 23, 1),
        make_timestamp(2, 23),
        make_timestamp(2, 0, 1),
        make_timestamp(2),
    ]
    payloads = (
        pushed({TIME: str(time), "cc_num": 1, "amt": 2**n})
        for n, time in enumerate(times)
    )
    data_dir = write_tables(
        tmp_path,
        raw_messages=topic([*payloads, pushed({TIME: str(make_timestamp(4))})]),
    )
    velocity_df = velocity.card_velocity_stream(spark, data_dir, f"{tmp_path}/out")
    assert velocity_df.collect() == [(1, make_timestamp(3), 6, 3, 7, 5, 31)]
    assert [row["reason"] for row in read_output_rows(tmp_path / "out/set_aside")] == [
        "no cc_num"
    ]


def test_lower_threshold_challenger_adds_three_true_positives_and_one_false_positive(
    spark, tmp_path
):
    payments = make_history(
        "amt is_fraud", (10.0, 0), (60.0, 0), *3 * [(60.0, 1)], (200.0, 1)
    )
    weights = {f"w_{name}": float(name == "amt") for name in MODEL_INPUTS}
    candidates = [{"model_name": "over 50", "intercept": -50.0, **weights}]
    data_dir = write_tables(
        tmp_path, card_transactions=payments, linear_models=candidates, **SERVING_TABLES
    )
    comparison_df = evaluation.challenge_served_model(spark, data_dir)
    assert comparison_df.collect() == [("over 50", 6, 3, 0, 0, 1, 1)]


def test_backfill_scores_only_rejected_messages(spark, tmp_path):
    payloads = map(pushed, [sent(amt=500), sent(amt=500, job="new"), sent(), "prose"])
    data_dir = write_tables(
        tmp_path, card_transactions=[], raw_messages=topic(payloads), **SERVING_TABLES
    )
    scored_df = scoring.score_refused_messages(spark, data_dir).select(
        "message_id", "reason", "predictions"
    )
    assert sorted(scored_df.collect()) == [
        (1, "unknown job", 1),
        (2, "no numeric amt", 0),
    ]


def test_stability_index_of_a_shift_from_half_to_three_quarters(spark, tmp_path):
    payments = make_history(
        "time amt category state",
        (make_timestamp(1), 5.0, "x", "A"),
        (make_timestamp(1), 6.0, "x", "B"),
    )
    live_messages = topic(pushed(sent(amt=7, state=state)) for state in "AAAB")
    data_dir = write_tables(
        tmp_path, card_transactions=payments, raw_messages=live_messages
    )
    psi_df = monitoring.live_input_stability(spark, data_dir).select(
        "feature", "stability_index"
    )
    expected = {"amount": 0, "hour": 0, "category": 0, "state": 0.25 * math.log(3)}
    assert dict(psi_df.collect()) == pytest.approx(expected)


def test_separate_services_flag_history_and_latest_document(spark, tmp_path):
    requests = make_requests(
        *(sent(trans_num=n, amt=amt) for n, amt in [("a", 500), ("b", 5), ("a", 5)])
    )
    data_dir = write_tables(
        tmp_path, card_transactions=[], inlet_requests=requests, **SERVING_TABLES
    )
    history_df = services.detect_fraud_through_topics(
        spark, data_dir, f"{tmp_path}/out"
    )
    outcomes = [(row.mailed, row.is_fraud) for row in sorted(history_df.collect())]
    assert outcomes == [(True, True), (False, False), (False, True)]
    latest_df = SnapshotTable(spark, f"{tmp_path}/out/status/latest").read()
    assert latest_df.select("request_id", "is_fraud").collect() == [(2, True)]


def test_fraud_flag_does_not_carry_over_when_snapshot_is_replaced(spark, tmp_path):
    requests = make_requests(
        *(sent(trans_num=n, cc_num=card) for n, card in zip("abc", [1, 1, 2]))
    )
    results = topic(
        json.dumps({"trans_num": trans_num, "predictions": 1.0}) for trans_num in "ac"
    )
    data_dir = write_tables(tmp_path, inlet_requests=requests, result_messages=results)
    flagged_df = snapshots.flag_latest_snapshot_stream(spark, data_dir)
    assert sorted(
        flagged_df.select("scope", "cc_num", "trans_num", "is_fraud").collect()
    ) == [
        ("all", 2, "c", True),
        ("card", 1, "b", False),
        ("card", 2, "c", True),
    ]


def test_small_micro_batch_from_large_source_writes_one_file_per_output(
    spark, tmp_path
):
    source_dir = tmp_path / "inlet_requests.parquet"
    bulk_df = spark.range(1, 40_000).selectExpr(
        "id AS request_id",
        "localtimestamp() AS received_at",
        "sha2(string(id), 512) AS body",
    )
    bulk_df.coalesce(1).write.parquet(f"{source_dir}/first")
    (source_dir / "second").mkdir()
    write_tables(source_dir / "second", inlet_requests=make_requests(sent()))
    inlet.ingest_requests_stream(
        spark, str(tmp_path), f"{tmp_path}/out", Pace(max_files=1)
    )
    assert len(list(tmp_path.glob("out/*/batch=1/*.parquet"))) == 3
