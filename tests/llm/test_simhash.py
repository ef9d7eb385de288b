"""Tests for SimHash clustering against a brute-force, all-pairs reference implementation."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    lowercase_ascii,
    reference_components,
    make_df,
    split_words,
)
from tests.support import read_table_rows
from tillwatch.llm import queries
from tillwatch.llm.components import EDGES_SCHEMA, connected_components
from tillwatch.llm.simhash import find_near_duplicates, link_fingerprints


def reference_fingerprint(text):
    words = split_words(lowercase_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def expected_components(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


def test_query_matches_all_pairs_reference(spark, small_data):
    docs = read_table_rows(small_data, "documents")
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in docs}
    components = expected_components(fingerprints, 3)
    expected = [
        (n, f"{fingerprints[n]:016x}", components[n], components[n] == n)
        for n in sorted(fingerprints)
    ]
    assert sorted(queries.near_copy_groups(spark, small_data).collect()) == expected


@pytest.mark.parametrize("distance, max_bucket", [(3, 2048), (3, 8), (1, 2), (4, 40)])
def test_oversized_buckets_preserve_connectivity(spark, distance, max_bucket):
    rng, values = random.Random(distance), set()
    for bits in (range(64), range(64), range(32), range(50, 64)):
        value = rng.getrandbits(64)
        for _ in range(50):
            value ^= sum(
                1 << bit for bit in rng.sample(bits, distance + rng.choice([0, 0, 1]))
            )
            values.add(value)
    fingerprints = dict(enumerate(rng.sample(sorted(values), len(values))))
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    fingerprints_df = make_df(spark, signed_rows, "node bigint, fingerprint bigint")
    edges_df = link_fingerprints(fingerprints_df, distance, max_bucket)
    assert reference_components(
        fingerprints, edges_df.collect()
    ) == expected_components(fingerprints, distance)


def test_connected_components_on_long_paths_and_skewed_star_graph(spark, either_join):
    nodes = random.Random(0).sample(range(-300, 300), 600)
    edges = [
        *pairwise(nodes[:200]),
        *pairwise(sorted(nodes[200:300])),
        (nodes[300], nodes[300]),
    ]
    edges += 2 * [(nodes[301], leaf) for leaf in nodes[302:]]
    actual = dict(
        connected_components(
            make_df(spark, edges, EDGES_SCHEMA).repartition(8)
        ).collect()
    )
    assert actual == {
        n: c for n, c in reference_components(nodes, edges).items() if n != c
    }


def test_identical_texts_do_not_skew_partitions(spark, as_if_large):
    docs = make_documents(spark, ((n, "one and the same text") for n in range(4000)))
    counts = (
        find_near_duplicates(docs)
        .groupBy(F.spark_partition_id(), "component_id")
        .count()
        .collect()
    )
    assert {row.component_id for row in counts} == {0}
    assert (
        sum(row["count"] for row in counts)
        == 4000
        > 2 * max(row["count"] for row in counts)
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    fingerprints = {row[0]: reference_fingerprint(row[1]) for row in EDGE_CASE_ROWS[1:]}
    components = expected_components(fingerprints, 3)
    actual = [
        (n, value % 2**64, c)
        for n, value, c, _ in find_near_duplicates(odd_docs).collect()
    ]
    assert sorted(actual) == sorted(
        (n, fingerprints[n], components[n]) for n, *_ in EDGE_CASE_ROWS[1:]
    )
    assert components[1001] == components[2**63 - 1] == -(2**63)
    assert find_near_duplicates(no_docs).collect() == []
