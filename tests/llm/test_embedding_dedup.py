"""Test NN-descent against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import CONFLICTING_COLUMNS, reference_components, make_df
from tillwatch.llm.embedding_dedup import (
    NNDescentConfig,
    _NeighbourSearch,
    find_near_duplicate_vectors,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.fixture(scope="module")
def vectors():
    """Generate singletons, pairs, a tight and a loose cluster, a chain, and many exact duplicates."""
    rng = np.random.default_rng(1)
    base = rng.standard_normal((900, 48))

    def add_noise(centres, scale):
        return centres + scale * rng.standard_normal(centres.shape)

    angles = np.linspace(0, 3, 12)[:, None]
    chain = np.cos(angles) * base[-4] + np.sin(angles) * base[-5]
    clusters = [
        add_noise(base[[-1] * 150], 0.1),
        add_noise(base[[-2] * 100], 0.3),
        base[[-1] * 400],
    ]
    return rng.permutation(
        np.vstack([base, add_noise(base[:100], 0.35), chain, *clusters])
    )


def brute_force_groups(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )
    components = reference_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return adjacency.sum(axis=1), np.array(list(components.values()))


def run_search(spark, vectors, config):
    df = make_df(
        spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    ).repartition(3)
    return find_near_duplicate_vectors(df, 0.9, config).toPandas().sort_values("vec_id")


def test_finds_all_edges_and_components(spark, vectors):
    result, (degrees, component_ids) = run_search(
        spark, vectors, NNDescentConfig(tile=64)
    ), brute_force_groups(vectors)
    assert (result.component_id == component_ids).all()
    assert (result.n_links <= degrees).all() and (
        result.n_links == degrees
    ).mean() > 0.99
    assert (result.kept == (result.vec_id == component_ids)).all()


def test_counts_dense_cluster_edges_without_enumerating_pairs(
    spark, monkeypatch, either_join
):
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(48)
    noise = np.repeat([0.05, 0.4, 99], [600, 20, 100])[:, None]
    vectors = centre + noise * rng.standard_normal((720, 48))
    graphs, original_run = [], _NeighbourSearch.run
    monkeypatch.setattr(
        _NeighbourSearch,
        "run",
        lambda self: graphs.append(original_run(self)) or graphs[0],
    )
    result, (degrees, component_ids) = run_search(
        spark, vectors, NNDescentConfig(tile=64)
    ), brute_force_groups(vectors)
    assert (result.n_links == degrees).all() and (
        result.component_id == component_ids
    ).all()
    assert 0 < graphs[0][0].agg(F.sum("links")).first()[0] < degrees.sum() / 10


def test_descent_improves_single_tree_recall_and_audit_measures_it(spark, vectors):
    # The audit only covers searched edges, so exclude the exact duplicates and their clique.
    distinct = np.unique(vectors[brute_force_groups(vectors)[0] < 200], axis=0)
    degrees, _ = brute_force_groups(distinct)
    sparse_options = {
        "trees": 1,
        "tile": 16,
        "audit_size": 2000,
        "tolerance": 0.05,
        "min_recall": 0.9,
    }
    with pytest.warns(UserWarning, match="recall"):
        initial = run_search(
            spark, distinct, NNDescentConfig(**sparse_options, max_rounds=0)
        )
    recalls = initial.n_links.sum() / degrees.sum(), (initial.n_links / degrees).mean()
    assert initial.audited_recall.iloc[0] == pytest.approx(min(recalls))
    assert initial.audited_recall.iloc[0] < 0.3
    refined = run_search(spark, distinct, NNDescentConfig(**sparse_options))
    assert (
        refined.n_links.sum() / degrees.sum() >= refined.audited_recall.iloc[0] >= 0.9
    )


def test_audit_sample_grows_when_edges_are_rare(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((2000, 48))
    vectors[:400:20] = vectors[1:400:20] + 0.3 * rng.standard_normal((20, 48))
    with pytest.warns(UserWarning, match="recall"):
        result = run_search(
            spark,
            vectors,
            NNDescentConfig(trees=1, tile=16, audit_size=20, max_rounds=0),
        )
    recall = result.n_links.sum() / brute_force_groups(vectors)[0].sum()
    assert 0 < recall < 0.9 and result.audited_recall.iloc[0] == pytest.approx(
        recall, abs=0.05
    )


def test_recall_is_null_without_audited_edges(spark):
    result = run_search(spark, np.eye(8), NNDescentConfig())
    assert result.kept.all() and result.audited_recall.isna().all()


def test_hot_vector_duplicates_are_spread_across_partitions(spark, as_if_large):
    groups = find_near_duplicate_vectors(
        make_df(spark, [(n, [3.0, 4.0]) for n in range(4000)], EMBEDDINGS_SCHEMA)
    )
    counts = (
        groups.groupBy(F.spark_partition_id(), "n_links", "component_id")
        .count()
        .collect()
    )
    assert {(row.n_links, row.component_id) for row in counts} == {(3999, 0)}
    assert (
        sum(row["count"] for row in counts)
        == 4000
        > 2 * max(row["count"] for row in counts)
    )


def test_handles_edge_cases_and_empty_input(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    parallel = [[3.0, 4.0], [3.0, 4.0], [3e300, 4e300], [3e-300, 4e-300]]
    near_threshold = [[-1.0, 0.0], [-0.9001, 0.4356], [-0.8999, -0.4361]]
    rows = list(enumerate([*invalid, *parallel, [3.0, 4.0, 0.0], *near_threshold]))
    df = make_df(spark, [*rows, (None, [3.0, 4.0]), rows[7]], EMBEDDINGS_SCHEMA)
    df = df.withColumns(dict.fromkeys((*CONFLICTING_COLUMNS, "vector"), F.lit("mine")))
    result = (
        find_near_duplicate_vectors(df)
        .orderBy("vec_id")
        .select("n_links", "component_id")
        .collect()
    )
    assert result == [
        *((0, n) for n in range(7)),
        *4 * [(3, 7)],
        (0, 11),
        (1, 12),
        (1, 12),
        (0, 14),
    ]
    assert find_near_duplicate_vectors(df.limit(0)).collect() == []
