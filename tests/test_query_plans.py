"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from tests.support import get_physical_plan
from tillwatch.models.trees import TreeModel
from tillwatch.operators import lookup
from tillwatch.plans import features, investigations, messages, reports
from tillwatch.schemas import TIME

SHUFFLE_PATTERN = r"(?m)^\(\d+\) Exchange$"


def test_label_filter_is_pushed_down_to_scan(spark, small_data):
    assert "EqualTo(is_fraud,1)" in get_physical_plan(
        reports.fraud_only(spark, small_data)
    )


def test_feature_matrix_prunes_columns_and_avoids_shuffle(spark, small_data):
    plan = get_physical_plan(features.feature_matrix(spark, small_data))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "id",
        TIME,
        "merchant",
        "amt",
        "is_fraud",
    ]
    assert not re.search(SHUFFLE_PATTERN, plan)


def test_stored_tree_scoring_avoids_shuffle_and_python_udfs(spark, small_data):
    records_df = features.scoring_records(spark, small_data)
    plan = get_physical_plan(TreeModel.stored(spark, small_data).score(records_df))
    assert not re.search(SHUFFLE_PATTERN, plan) and "EvalPython" not in plan


def test_point_in_time_features_shuffle_once(spark, small_data):
    plan = get_physical_plan(features.point_in_time_features(spark, small_data))
    assert len(re.findall(SHUFFLE_PATTERN, plan)) == 1 and "SinglePartition" not in plan


def test_large_label_lookups_detect_hot_keys_from_counts(
    spark, as_if_large, small_data, monkeypatch
):
    monkeypatch.delattr(lookup, "_sampled_hot_keys")
    plan = get_physical_plan(features.index_labels_by_frequency(spark, small_data))
    assert plan.count("card_transactions.parquet") == 1 and "_salt" in plan


def test_lookups_share_one_broadcast_budget(spark):
    facts_df = spark.range(9).selectExpr("id AS a", "id AS b", "id AS c")
    half_limit = lookup.DEFAULT_BROADCAST_LIMIT // 2
    lookups = [
        lookup.Lookup(spark.range(5).toDF(name), name, size=half_limit)
        for name in "abc"
    ]
    plan = get_physical_plan(
        lookup.join_lookups(facts_df, *lookups, spread_by=None, how="inner")
    )
    joins = re.findall(r"(?m)^\(\d+\) (\w+Join)", plan)
    assert joins == ["BroadcastHashJoin", "BroadcastHashJoin", "SortMergeJoin"]


def test_filtering_decoded_fields_does_not_reparse_json(spark, small_data):
    records_df = messages.unpack_feature_records(spark, small_data)
    filtered_df = records_df.where("amt > 1 AND records > 0 AND merchant IS NOT NULL")
    assert get_physical_plan(filtered_df).count("from_json") == get_physical_plan(
        records_df
    ).count("from_json")


@pytest.mark.parametrize(
    "job", [reports.top_fraud_merchants_per_state, investigations.daily_card_precision]
)
def test_rankings_apply_partial_limit_before_shuffle(
    spark, as_if_large, small_data, job
):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(job(spark, small_data))
    )
