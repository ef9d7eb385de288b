"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.scratch import ScratchTable
from tillwatch.operators.lookup import Lookup, estimate_fixed_row_bytes, join_lookups

EDGES_SCHEMA = "node bigint, other bigint"


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component_id``, the smallest node in its component.

    ``input_edges`` has the columns ``node`` and ``other``. In each iteration, every node takes its
    smallest neighbour as its parent. The edge to the parent is redirected to the grandparent, and
    all other edges to the parents of their endpoints, until only star graphs remain. Parents are
    computed by aggregation, so no task collects a whole component, and the joins spread a hot
    node's edges over many tasks to avoid skew.
    """
    edge_table = ScratchTable(input_edges.sparkSession)
    parent_table = ScratchTable(input_edges.sparkSession)

    def store_canonical_edges(pairs: DataFrame) -> DataFrame:
        keys = F.greatest("node", "other").alias("node"), F.least(
            "node", "other"
        ).alias("other")
        non_loops = pairs.where(F.col("node") != F.col("other"))
        return edge_table.replace(
            non_loops.groupBy(*keys).agg(F.bool_or("moved").alias("moved"))
        )

    edges = store_canonical_edges(
        input_edges.select("node", "other", F.lit(True).alias("moved"))
    )
    while True:
        num_edges, has_changed = edges.agg(F.count("*"), F.bool_or("moved")).first()
        if not has_changed:
            return edges.select("node", F.col("other").alias("component_id"))
        parents = parent_table.replace(
            edges.groupBy("node").agg(F.min("other").alias("parent"))
        )
        max_lookup_bytes = num_edges * estimate_fixed_row_bytes(2)
        joined = join_lookups(
            edges,
            Lookup(parents, "node", size=max_lookup_bytes),
            Lookup(parents.toDF("other", "above"), "other", size=max_lookup_bytes),
            spread_by=F.struct("node", "other"),
        )
        is_parent_edge = F.col("other") == F.col("parent")
        edges = store_canonical_edges(
            joined.select(
                F.when(is_parent_edge, F.col("node"))
                .otherwise(F.col("parent"))
                .alias("node"),
                F.coalesce("above", "other").alias("other"),
                (~is_parent_edge | F.col("above").isNotNull()).alias("moved"),
            )
        )


def spanning_forest_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce a task's edges to at most one per node while preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "other": nodes[root[non_roots]]})
