"""Test exact deduplication against SQL and pure-Python reference implementations."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_IDS, make_documents, lowercase_ascii
from tests.support import assert_matches_sql, get_physical_plan
from tillwatch.llm import queries
from tillwatch.llm.exact_dedup import find_exact_duplicates

# A third of the rows share the same text; others differ only in case, accents or whitespace.
VARIANTS = ["été", "ÉTÉ", "éTé", "a b", "a  b", "A B", "", None]
ROWS = [(n, f"Text {n % 200}" if n % 3 else "hot") for n in range(900)]
ROWS += list(enumerate(VARIANTS, start=-4))


def expected_groups(choose):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[lowercase_ascii(text)].append(doc_id)
    return sorted(
        (n, choose(ids), len(ids), n == choose(ids))
        for ids in groups.values()
        for n in ids
    )


def test_query_matches_sql_and_avoids_python_udfs(spark, medium_data):
    groups = queries.exact_copy_groups(spark, medium_data)
    assert_matches_sql(groups, queries.EXACT_DEDUP_SQL, medium_data)
    assert not any(
        keyword in get_physical_plan(groups)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )


@pytest.mark.parametrize("partitions, fan_in, choose", [(70, 4, max), (5, 2, min)])
def test_groups_are_independent_of_partitioning_and_fan_in(
    spark, partitions, fan_in, choose
):
    docs = make_documents(spark, ROWS, partitions)
    groups = find_exact_duplicates(
        docs, keep_largest=choose is max, fan_in=fan_in, run_length=100
    )
    assert sorted(groups.drop("digest").collect()) == expected_groups(choose)


def test_hash_collisions_do_not_merge_different_texts(spark):
    groups = find_exact_duplicates(
        make_documents(spark, ROWS), digest=lambda text: F.lit(b"alike")
    )
    assert sorted(groups.drop("digest").collect()) == expected_groups(min)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = sorted(
        find_exact_duplicates(odd_docs, keep_largest=True).drop("digest").collect()
    )
    assert [row.doc_id for row in rows] == EDGE_CASE_IDS
    assert rows[0] == (-(2**63), 2**63 - 1, 2, False)
    assert [row for row in rows if row.doc_id == 1004] == 2 * [(1004, 1004, 2, True)]
    assert find_exact_duplicates(no_docs).collect() == []
