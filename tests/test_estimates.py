"""Tests that approximate aggregations stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import pairwise_auc, run_sql, read_table_rows, write_tables
from tillwatch.plans import estimates
from tillwatch.plans.duckdb_sql import SCORED_CASES
from tillwatch.schemas import TIME


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    """Generate more distinct merchants, cards, amounts and scores than the sketches can store exactly."""
    rng = random.Random(5)
    rows = [
        {
            "id": n,
            "trans_num": str(n),
            "cc_num": rng.randrange(10**6),
            "merchant": str(rng.choice([0, int(rng.paretovariate(0.4)), -n])),
            "state": rng.choice("AAB"),
            "amt": rng.lognormvariate(3, 2),
            "is_fraud": int(rng.random() < 0.02),
        }
        for n in range(90_000)
    ]
    # Concentrate the scores in a range too narrow for fixed bins to resolve.
    scores = [0.5 + 1e-9 * rng.gauss(row["is_fraud"], 1) for row in rows[:20_000]]
    results = [
        {
            "message_id": n,
            "publish_time": 0,
            "data": f'{{"trans_num":"{n}","probability":{score}}}',
        }
        for n, score in enumerate(scores)
    ]
    data_dir = tmp_path_factory.mktemp("crowded")
    return write_tables(data_dir, card_transactions=rows, result_messages=results)


@pytest.fixture(params=["crowded_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data):
    exact = run_sql(
        """SELECT if(grouping(state) = 1, 'all', 'state'), state, count(*), count(DISTINCT cc_num),
                  count(DISTINCT merchant), count(DISTINCT cc_num) FILTER (is_fraud = 1)
           FROM card_transactions GROUP BY ROLLUP (state)""",
        data,
    )
    rows = [tuple(row.values()) for row in exact.to_pylist()]
    estimated = estimates.approx_state_cardholders(spark, data).collect()
    assert {row[:3]: row[3:] for row in estimated} == {
        row[:3]: pytest.approx(row[3:], rel=0.05) for row in rows
    }


def test_distinct_counts_ignore_duplicates_and_row_order(spark, crowded_data, tmp_path):
    rows = read_table_rows(crowded_data, "card_transactions")
    duplicated_dir = write_tables(tmp_path, card_transactions=rows[::-3] + rows)
    before, after = (
        set(
            estimates.approx_state_cardholders(spark, data_dir)
            .drop("transactions")
            .collect()
        )
        for data_dir in (crowded_data, duplicated_dir)
    )
    assert before == after


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data):
    groups = defaultdict(list)
    for row in read_table_rows(data, "card_transactions"):
        if row["amt"] is not None:
            groups[row["category"], row["is_fraud"]].append(row["amt"])
    estimated = estimates.approx_amount_quantiles(spark, data).collect()
    assert {row[:2]: row.amounts for row in estimated} == {
        k: len(v) for k, v in groups.items()
    }
    for row in estimated:
        amounts = sorted(groups[row[:2]])
        tolerance = 0.0005 * row.amounts + 1
        for quantile, value in zip((0.5, 0.9, 0.99, 0.999), row[3:]):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.amounts
                <= max_rank + tolerance
            )


def test_finds_all_heavy_hitters_and_excludes_infrequent_merchants(spark, data):
    merchant_rows = [
        row
        for row in read_table_rows(data, "card_transactions")
        if row["merchant"] is not None
    ]
    estimated = estimates.approx_heavy_merchants(spark, data).collect()
    fraud_rows = [row for row in merchant_rows if row["is_fraud"] == 1]
    for population, rows in {"all": merchant_rows, "fraud": fraud_rows}.items():
        counts = Counter(row["merchant"] for row in rows)
        heavy_hitters = {
            row.merchant: row for row in estimated if row.population == population
        }
        assert {name for name in counts if counts[name] >= 0.005 * len(rows)} <= set(
            heavy_hitters
        )
        for name, row in heavy_hitters.items():
            assert row.total == len(rows) and counts[name] >= 0.004 * len(rows)
            assert abs(row.estimated_rows - counts[name]) <= 0.001 * len(rows)


def test_monthly_auc_is_within_tolerance(spark, data):
    by_month = f"""SELECT date_trunc('month', {TIME})::DATE, list(is_fraud), list(score)
                   FROM ({SCORED_CASES}) GROUP BY 1"""
    expected = {}
    for month, labels, scores in map(dict.values, run_sql(by_month, data).to_pylist()):
        auc = pairwise_auc(labels, scores) if set(labels) == {0, 1} else None
        expected[month] = (
            labels.count(1),
            labels.count(0),
            pytest.approx(auc, abs=0.002),
        )
    estimated = estimates.approx_auc_by_month(spark, data).collect()
    assert {row.month_start: row[1:] for row in estimated} == expected
