"""Near-duplicate detection for embeddings using NN-descent.

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour too. Each vector has
a short list of its nearest known neighbours, initialised from the leaves of random projection
trees. Each round compares the nodes around each pivot pairwise and updates their lists with closer
neighbours. Lists that fill up with links (pairs that meet the similarity threshold) are extended.
A brute-force recall audit on a sample of vectors determines when to stop.

A very large group of near-duplicates would need very long lists. However, vectors within half the
threshold angle of a common centre form a clique, so their links are counted instead of stored.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.components import EDGES_SCHEMA, connected_components
from tillwatch.llm.corpus import sample_prefilter
from tillwatch.llm.neighbour_lists import NEIGHBOUR_LISTS_SCHEMA, NeighbourLists, leaves
from tillwatch.llm.scratch import ScratchTable, store
from tillwatch.operators.lookup import Lookup, join_lookups

_LONG_LIST_PIVOTS = 3
_COSINE_SENTINEL = -2.0
_ROUNDING_TOLERANCE = 1e-9
_AUDIT_INTERVAL = 20


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for the NN-descent search.

    Neighbour lists are initialised with ``neighbours`` entries from ``trees`` random projection
    trees. Groups are compared in chunks of about ``tile`` vectors. The search has converged once a
    round adds at most a ``tolerance`` fraction of the links. It then stops if the audited recall is
    at least ``min_recall``, and otherwise continues with more trees, up to ``max_rounds`` rounds.

    The audit samples ``audit_size`` vectors. The sample grows in blocks of that size until
    ``audit_linked`` of its vectors have links, or it includes every id divisible by 20.
    """

    neighbours: int = 8
    trees: int = 16
    tile: int = 256
    tolerance: float = 0.001
    min_recall: float = 0.98
    audit_size: int = 1000
    max_rounds: int = 20
    audit_linked: int = 100


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    config: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component),
    ``kept`` and the overall ``audited_recall``, which is null if no audited vector has a link to
    search for. Every link meets the threshold in double precision. Identical vectors are
    deduplicated before the search. A vector's links outside its clique must fit in one row.

    Vectors that are null, all zero, or have a null or non-finite element are invalid and get no
    links. Vectors of different dimensions never link. If rows share an id, the greatest valid
    vector is used.
    """
    prepared = store(_prepare_vectors(embeddings))
    by_digest = prepared.where(F.col("vector").isNotNull()).groupBy("digest")
    vectors = store(
        by_digest.agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    lists = NeighbourLists(threshold, config.neighbours)
    search = _NeighbourSearch(vectors, lists, config)
    graph, recall = search.run()

    # Links are symmetric, so each vector adds its duplicate count to its neighbours' link counts.
    num_duplicates = F.col("copies") - 1
    copies = vectors.select("node", "copies")
    duplicated = graph.join(copies.where(num_duplicates > 0), "node")
    members = search.cliques.join(copies, "node")
    sizes = Lookup(
        store(members.groupBy("clique").agg(F.sum("copies").alias("size"))), "clique"
    )
    node_stats = vectors.select("node", "digest", num_duplicates.alias("links"))
    for partial_stats in (
        graph.select("node", "links"),
        duplicated.select(
            F.explode(_linked_neighbours()).alias("node"), num_duplicates.alias("links")
        ),
        join_lookups(members, sizes, spread_by="node").selectExpr(
            "node", "size - copies AS links"
        ),
        connected_components(
            graph.mapInArrow(lists.forest, EDGES_SCHEMA).union(search.cliques)
        ),
    ):
        node_stats = node_stats.unionByName(partial_stats, allowMissingColumns=True)
    node_totals = node_stats.groupBy("node").agg(
        F.max("digest").alias("digest"),
        F.sum("links").alias("links"),
        F.coalesce(F.min("component_id"), "node").alias("component_id"),
    )
    link_lookup = Lookup(
        store(node_totals.where(F.col("links") > 0).drop("node")), "digest"
    )

    component_id = F.coalesce("component_id", "vec_id")
    return join_lookups(
        prepared.drop("vector"), link_lookup, spread_by="vec_id"
    ).select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per ``vec_id`` with its ``vector`` (null if invalid) and 128-bit ``digest``."""
    # Keep single-precision input as float until it is compared, which halves the shuffle size.
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_vector = F.when(
        is_finite & F.exists(vector, lambda value: value != 0), vector
    )
    rows_with_id = embeddings.where(F.col("vec_id").isNotNull())
    by_id = rows_with_id.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    digest = F.struct(
        *(F.xxhash64(F.lit(half), "vector").alias(half) for half in ("high", "low"))
    )
    return by_id.agg(F.max(valid_vector).alias("vector")).withColumn("digest", digest)


def _linked_neighbours() -> Column:
    return F.slice("neighbours", 1, F.col("links").cast("int"))


class _NeighbourSearch:
    """Builds the neighbour graph of distinct ``vectors``, materialising it after every step."""

    def __init__(
        self, vectors: DataFrame, lists: NeighbourLists, config: NNDescentConfig
    ):
        spark = vectors.sparkSession
        self.vectors = vectors.select("node", "vector")
        self.lists = lists
        self.descent = config
        self.graph = spark.createDataFrame([], NEIGHBOUR_LISTS_SCHEMA).limit(0)
        self.planted = 0
        self.size = vectors.count()
        self.graph_table = ScratchTable(spark)
        self.group_table = ScratchTable(spark)
        self.cliques = store(self._find_cliques())
        self.in_cliques = Lookup(self.cliques, "node")
        with_cliques = join_lookups(self.vectors, self.in_cliques, spread_by=None)
        self.vectors = with_cliques.withColumn("clique", F.coalesce("clique", "node"))

    def run(self) -> tuple[DataFrame, float | None]:
        """Run the search and return the final graph and its audited recall."""
        ground_truth = self._true_link_counts()
        self._plant_trees()
        links, recall = self._progress(ground_truth)
        for turn in range(self.descent.max_rounds):
            self._improve(self._around_pivots(turn), across_pieces=True)
            previous_links, (links, recall) = links, self._progress(ground_truth)
            if links - previous_links <= self.descent.tolerance * links:
                if recall is None or recall >= self.descent.min_recall:
                    return self.graph, recall
                self._plant_trees()
                links, recall = self._progress(ground_truth)
        if recall is not None and recall < self.descent.min_recall:
            warnings.warn(
                f"The neighbour search ended at a recall of {recall:.3f}", stacklevel=3
            )
        return self.graph, recall

    def _find_cliques(self) -> DataFrame:
        """Return ``node`` and ``clique`` for dense clusters that are larger than a tile.

        Such clusters produce oversized leaves, so only those leaves are searched. The smallest node
        of a cluster is its centre. Any node missed here is left to the regular NN-descent search.
        """
        clique_lists = NeighbourLists(
            math.sqrt((1 + self.lists.threshold) / 2) + _ROUNDING_TOLERANCE, size=1
        )
        singletons = self.vectors.withColumns(
            {"clique": F.col("node"), "worst": F.lit(math.inf)}
        )
        tiles = self._tiles(
            self._new_leaves(), singletons, across_pieces=False, only_large=True
        )
        edges = tiles.mapInArrow(
            lambda batches: clique_lists.forest(clique_lists.compare(batches)),
            EDGES_SCHEMA,
        )
        groups = connected_components(edges).toDF("node", "clique")
        large_groups = (
            groups.groupBy("clique").count().where(F.col("count") >= self.descent.tile)
        )
        centres = store(
            self.vectors.toDF("clique", "centre").join(
                large_groups, "clique", "left_semi"
            )
        )
        candidates = groups.union(centres.select("clique", "clique")).join(
            self.vectors, "node"
        )
        paired = join_lookups(
            candidates, Lookup(centres, "clique"), spread_by="node", how="inner"
        )
        return paired.mapInArrow(
            clique_lists.linked_to_centre, "node bigint, clique bigint"
        )

    def _new_leaves(self) -> DataFrame:
        tree_ids = range(self.planted, self.planted + self.descent.trees)
        self.planted = tree_ids.stop
        depth = math.ceil(math.log2(max(self.size / self.descent.tile, 1)))
        assign_leaves = partial(leaves, trees=tree_ids, depth=depth)
        members = self.vectors.mapInArrow(assign_leaves, "leaf bigint, node bigint")
        return members.selectExpr("leaf AS group", "node", "false AS inside")

    def _plant_trees(self) -> None:
        self._improve(self._new_leaves(), across_pieces=False)

    def _around_pivots(self, turn: int) -> DataFrame:
        """Build a candidate ``group`` of each node and its nearest and reverse nearest neighbours.

        A node with an extended list also joins the groups of a few linked nodes. These are chosen
        by MinHash with a per-round salt, so nodes with the same links end up in the same group.
        Nodes ``inside`` a clique would all pick the same pivots and cause skew, so they form a
        single group instead, together with all of their listed neighbours.
        """
        node = F.col("node")

        def make_membership(group: Column, member: Column) -> Column:
            return F.struct(group.alias("group"), member.alias("node"))

        def select_pivot(hash_index: int) -> Column:
            salt = F.lit(turn * _LONG_LIST_PIVOTS + hash_index)
            hashed = F.transform(
                F.array_append(_linked_neighbours(), node),
                lambda other: F.struct(F.xxhash64(other, salt), other.alias("pivot")),
            )
            return F.array_min(hashed)["pivot"]

        nearest = F.slice("neighbours", 1, self.descent.neighbours)
        shared_pivots = F.array(node, *map(select_pivot, range(_LONG_LIST_PIVOTS)))
        extra_pivots = F.when(
            F.col("links") >= self.descent.neighbours, shared_pivots
        ).otherwise(F.array(node))
        forward = F.transform(
            F.concat(nearest, extra_pivots), lambda pivot: make_membership(pivot, node)
        )
        reverse = F.transform(nearest, lambda other: make_membership(node, other))
        lists = join_lookups(self.graph, self.in_cliques, spread_by=None)
        clique_neighbours = F.transform(
            "neighbours", lambda other: make_membership(F.col("clique"), other)
        )
        memberships = F.when(
            F.col("clique").isNull(), F.concat(forward, reverse)
        ).otherwise(clique_neighbours)
        outer_members = lists.select(
            F.inline(memberships), F.lit(False).alias("inside")
        ).distinct()
        return outer_members.union(self.cliques.selectExpr("clique", "node", "true"))

    def _improve(self, groups: DataFrame, across_pieces: bool) -> None:
        """Compare the nodes in each group and merge the candidate neighbours into the graph."""
        worst_cosine = F.get("cosines", self.descent.neighbours - 1).alias("worst")
        nodes = self.vectors.join(
            self.graph.select("node", worst_cosine).hint("merge"), "node", "left"
        )
        tiles = self._tiles(
            groups, nodes.fillna({"worst": _COSINE_SENTINEL}), across_pieces
        )
        candidates = self.graph.union(
            tiles.mapInArrow(self.lists.compare, NEIGHBOUR_LISTS_SCHEMA)
        )
        by_node = candidates.repartition("node").sortWithinPartitions("node")
        self.graph = self.graph_table.replace(
            by_node.mapInArrow(self.lists.merge, NEIGHBOUR_LISTS_SCHEMA)
        )

    def _tiles(
        self,
        groups: DataFrame,
        nodes: DataFrame,
        across_pieces: bool,
        only_large: bool = False,
    ) -> DataFrame:
        """Partition and sort the ``nodes`` of each group into tiles of bounded size.

        Large groups are split into chunks (the ``piece`` column). With ``across_pieces``, each pair
        of chunks also gets a tile, unless both are ``inside`` a clique.
        """
        members = self.group_table.replace(groups)
        in_clique = F.col("inside")
        tile_size = self.descent.tile
        chunk_counts = members.groupBy("group").agg(
            F.greatest(F.floor(F.count_if(~in_clique) / tile_size), F.lit(1)).alias(
                "outer"
            ),
            F.ceil(F.count_if(in_clique) / tile_size).alias("inner"),
        )
        num_outer = F.coalesce("outer", F.lit(1))
        num_inner = F.coalesce("inner", F.lit(0))
        large_groups = Lookup(
            store(chunk_counts.where(num_outer + num_inner > 1)), "group"
        )
        row_hash = F.xxhash64("group", "node")
        chunk_id = F.when(in_clique, num_outer + F.pmod(row_hash, num_inner)).otherwise(
            F.pmod(row_hash, num_outer)
        )
        partner_ids = F.sequence(
            F.lit(0), num_outer - 1 + F.when(in_clique, 0).otherwise(num_inner)
        )
        tile_id = F.xxhash64(
            "group", F.least("piece", "partner"), F.greatest("piece", "partner")
        )
        assignments = (
            join_lookups(
                members,
                large_groups,
                spread_by="node",
                how="inner" if only_large else "left",
            )
            .withColumn("piece", chunk_id)
            .withColumn(
                "partner", F.explode(partner_ids) if across_pieces else F.col("piece")
            )
            .select("node", "piece", tile_id.alias("tile"))
        )
        tiles = nodes.join(assignments.hint("merge"), "node").repartition("tile")
        return tiles.sortWithinPartitions("tile", "node")

    def _true_link_counts(self) -> dict[int, int]:
        """Return brute-force link counts for the audit sample, omitting nodes without links."""
        candidates = self.vectors.where(
            sample_prefilter("node", self.size, self.descent.audit_size)
        )
        sample = candidates.orderBy(F.xxhash64("node")).limit(self.descent.audit_size)
        ground_truth = self._count_links(sample)
        if (
            len(ground_truth) >= self.descent.audit_linked
            or self.size <= self.descent.audit_size
        ):
            return ground_truth
        extra_sample = store(self.vectors.where(F.col("node") % _AUDIT_INTERVAL == 0))
        num_blocks = math.ceil(extra_sample.count() / self.descent.audit_size)
        for block in range(num_blocks):
            in_block = F.pmod(F.xxhash64("node"), F.lit(num_blocks)) == block
            ground_truth |= self._count_links(extra_sample.where(in_block))
            if len(ground_truth) >= self.descent.audit_linked:
                break
        return ground_truth

    def _count_links(self, sample: DataFrame) -> dict[int, int]:
        queries = sample.toArrow()
        if not len(queries):
            return {}
        count_links = partial(
            self.lists.count_links, queries=pa.concat_batches(queries.to_batches())
        )
        counts = self.vectors.mapInArrow(count_links, "node bigint, links bigint")
        return dict(counts.groupBy("node").sum("links").collect())

    def _progress(self, ground_truth: dict[int, int]) -> tuple[int, float | None]:
        """Return the total link count and the lower of per-link and per-node audited recall."""
        audited = F.when(F.col("node").isin(*ground_truth), F.struct("node", "links"))
        links, found_counts = self.graph.agg(
            F.sum("links"), F.collect_list(audited)
        ).first()
        if not ground_truth:
            return links or 0, None
        found_counts, expected = dict(found_counts), np.array(
            list(ground_truth.values())
        )
        actual = np.minimum(
            [found_counts.get(node, 0) for node in ground_truth], expected
        )
        return links or 0, float(
            min(actual.sum() / expected.sum(), (actual / expected).mean())
        )
