"""Test shared operators against brute-force results on skewed data (one key has 1/3 of rows)."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tillwatch.operators import encoding, metrics, running
from tillwatch.operators.latest import latest_per_key
from tillwatch.operators.lookup import Lookup, join_lookups
from tillwatch.operators.point_in_time import with_past_features
from tillwatch.operators.statistics import FeatureStatistics
from tillwatch.schemas import TIME
from tillwatch.sources.tables import create_small_dataframe

NUM_ROWS = 30_000


def make_skewed_df(spark, hot_key="0"):
    return spark.range(NUM_ROWS).selectExpr(
        "id", f"int(IF(id % 3 = 0, {hot_key}, id)) AS key"
    )


def make_even_key_lookup(spark):
    return Lookup(
        spark.range(0, NUM_ROWS, 2).selectExpr("id AS key", "-id AS value"), "key"
    )


def max_partition_share(df):
    sizes = Counter(
        df.select(F.spark_partition_id(), "*").toArrow().column(0).to_pylist()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    facts_df = make_skewed_df(spark)
    lookup = make_even_key_lookup(spark)
    joined_df = join_lookups(facts_df, lookup, spread_by="id", how=how)
    assert Counter(joined_df.collect()) == Counter(
        facts_df.join(lookup.rows, "key", how).collect()
    )


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_salted_lookup_distributes_hot_key_across_partitions(spark, as_if_large, hot):
    joined_df = join_lookups(
        make_skewed_df(spark, hot), make_even_key_lookup(spark), spread_by="id"
    )
    assert max_partition_share(joined_df) < 0.25


def test_only_small_lookups_are_broadcast(spark):
    small = make_even_key_lookup(spark)
    large = Lookup(small.rows, "key", size=2**40)
    assert "SortMergeJoin" not in get_physical_plan(
        join_lookups(make_skewed_df(spark), small, spread_by="id")
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookups(make_skewed_df(spark), large, spread_by=None)
    )


def test_lookup_size_includes_array_and_struct_contents(spark):
    def get_size(value_expr):
        return Lookup(
            spark.range(1).selectExpr("id", f"{value_expr} AS value"), "id"
        ).size

    assert (
        get_size("sequence(1L, 1000L)")
        == get_size("CAST(NULL AS array<bigint>)") + 8000
    )
    assert (
        get_size("struct(array(repeat('é', 500)))")
        == get_size("struct(array(''))") + 1000
    )


def test_running_sums_distribute_hot_key_across_partitions(spark, as_if_large):
    df = make_skewed_df(spark)
    hot_ids = range(0, NUM_ROWS, 3)
    sums_df = running.with_preceding_sums(
        df, ["key"], [F.asc("id")], {"before": "id"}, {"total": "id"}
    )
    assert max_partition_share(sums_df) < 0.2
    *prefix_sums, total = accumulate(hot_ids, initial=0)
    for row in sums_df.collect():
        expected = (prefix_sums[row.id // 3], total) if row.key == 0 else (0, row.id)
        assert (row.before, row.total) == expected


def test_past_features_distribute_hot_timestamp_and_exclude_ties(spark, as_if_large):
    offset_expr = f"IF(key = 0, {NUM_ROWS // 2}, key)"
    time_expr = (
        f"timestampadd(SECOND, {offset_expr}, TIMESTAMP_NTZ '2024-01-01') AS {TIME}"
    )
    transactions_df = make_skewed_df(spark).selectExpr(
        "*", time_expr, "'m' AS merchant", "0.1D AS amt"
    )
    features_df = with_past_features(transactions_df)
    assert max_partition_share(features_df) < 0.25
    hot_key_df = features_df.where("key = 0").select(
        "past_amounts", "past_merchant_rows", "past_stddev"
    )
    assert hot_key_df.distinct().collect() == [(NUM_ROWS // 3, NUM_ROWS // 3, 0.0)]


def test_join_next_event_matches_earliest_event_at_or_after_row(spark, as_if_large):
    rng = random.Random(3)

    def make_timeline(length):
        return [
            (rng.choice(["hot", "a", None]), rng.randrange(25), n)
            for n in range(length)
        ]

    requests = make_timeline(300)
    events = make_timeline(60)
    joined_df = running.join_next_event(
        create_small_dataframe(
            spark, requests, {"key": "string", "asked_at": "int", "row": "int"}
        ),
        create_small_dataframe(
            spark, events, {"key": "string", "at": "int", "number": "int"}
        ),
        "key",
        ("asked_at", "row"),
        ("at", "number"),
    )
    expected = {
        row_id: min(
            ((ts, n) for k, ts, n in events if key and k == key and ts >= request_ts),
            default=None,
        )
        for key, request_ts, row_id in requests
    }
    assert dict(joined_df.select("row", "event").collect()) == expected


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [("a", 1, "old"), ("a", 2, None), (None, 5, "keyless")]
    df = create_small_dataframe(
        spark, rows, {"key": "string", "at": "int", "value": "string"}
    )
    latest_df = latest_per_key(df, ["key"], ["at"], versions=F.count("*"))
    assert set(latest_df.collect()) == {("a", 2, None, 2), (None, 5, "keyless", 1)}


@pytest.mark.parametrize(
    "rank, order",
    [
        (encoding.codes_by_frequency, "frequencyDesc"),
        (encoding.codes_by_alphabet, "alphabetAsc"),
    ],
)
def test_label_codes_match_string_indexer_and_round_trip(
    spark, as_if_large, tmp_path, rank, order
):
    df = spark.range(3_000).selectExpr(
        "id", "IF(id % 3 = 0, 'hot', hex(id * id % 97)) AS job"
    )
    encoding.LabelCodes(rank(encoding.label_counts(df, ["job"]))).save(str(tmp_path))
    codes = encoding.LabelCodes.load(spark, str(tmp_path))
    encoded_df = codes.encode(df, ["job"], "id").withColumn(
        "job", F.col("job").cast("int")
    )
    indexer = StringIndexer(
        inputCol="job", outputCol="code", stringOrderType=order
    ).fit(df)
    assert dict(encoded_df.collect()) == dict(
        indexer.transform(df).drop("job").collect()
    )
    assert dict(codes.decode(encoded_df, ["job"], "id").collect()) == dict(df.collect())


def test_area_under_roc_matches_mllib(spark, as_if_large):
    label_expr = "int(hash(id) % 9000 > 8000 - key) AS is_fraud"
    scores_df = make_skewed_df(spark).selectExpr(label_expr, "key / 7 AS score")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="is_fraud"
    )
    expected = evaluator.setNumBins(0).evaluate(scores_df)
    assert metrics.area_under_roc(scores_df).first().auc == pytest.approx(expected)


def make_payments(spark, merchants_and_amounts):
    rows = [(n, *payment, None) for n, payment in enumerate(merchants_and_amounts)]
    schema = {"id": "int", "merchant": "string", "amt": "double", TIME: "timestamp_ntz"}
    return create_small_dataframe(spark, rows, schema)


def collect_flags(spark, history, incoming):
    statistics = FeatureStatistics.fit(make_payments(spark, history))
    return (
        statistics.with_flags(make_payments(spark, incoming), "id")
        .orderBy("id")
        .collect()
    )


def test_merchant_with_fewer_than_ten_rows_is_uncommon(spark):
    history = 9 * [("nine", 1.0)] + 10 * [("ten", 1.0)] + [(None, 1.0)]
    incoming = [(merchant, 1.0) for merchant in ("nine", "ten", "Ten", None)]
    assert [
        row.uncommon_merchant for row in collect_flags(spark, history, incoming)
    ] == [1, 0, 1, 0]


def test_amount_is_unusual_only_when_z_score_exceeds_three(spark):
    history = [("m", amount) for amount in (8.0, 10.0, 12.0)]
    incoming = [("m", amount) for amount in (16.0, 16.01, -90.0, None)]
    assert [row.unusual_amount for row in collect_flags(spark, history, incoming)] == [
        0,
        1,
        0,
        0,
    ]


@pytest.mark.parametrize("amounts", [[0.1], 7 * [0.1], [None]])
def test_z_score_is_null_when_amounts_have_no_variance(spark, amounts):
    (row,) = collect_flags(spark, [("m", amount) for amount in amounts], [("m", 0.1)])
    assert (row.amt_zscore, row.unusual_amount) == (None, 0)
