"""Per-partition operations on a nearest-neighbour graph: compare small groups and merge results.

A ``NEIGHBOUR_LISTS_SCHEMA`` row holds a node's neighbours by descending cosine similarity. The
first ``links`` of them meet the threshold. Nodes in the same ``clique`` are already known to be
linked, so they are excluded from each other's lists and counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import (
    Batches,
    from_lists,
    lists_to_matrix,
    row_indices,
    run_offsets,
    to_lists,
    rebatch_by_key,
)
from tillwatch.llm.components import spanning_forest_edges

NEIGHBOUR_LISTS_SCHEMA = (
    "node bigint, neighbours array<bigint>, cosines array<double>, links bigint"
)

_ROWS_PER_BLOCK = 2048


@dataclass(frozen=True)
class NeighbourLists:
    threshold: float
    size: int

    def compare(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Generate candidate neighbours within each ``tile`` of the sorted input.

        A node's candidates are its links, plus any top-k matches that beat its current ``worst``
        similarity. A tile with two pieces of a large group only compares pairs across the pieces.
        """
        for batch in rebatch_by_key(_split_blocks(batches), "tile"):
            candidates = []
            for rows, vectors in _group_by_dimension(batch):
                tile_offsets = run_offsets(rows["tile"].to_numpy())
                columns = [
                    rows[name].to_numpy()
                    for name in ("node", "clique", "piece", "worst")
                ]
                for tile_size in np.unique(np.diff(tile_offsets)):
                    indices = tile_offsets[:-1][
                        np.diff(tile_offsets) == tile_size, None
                    ] + np.arange(tile_size)
                    candidates.append(
                        self._propose(
                            vectors[indices], *(column[indices] for column in columns)
                        )
                    )
            yield self._best(*map(np.concatenate, zip(*candidates)))

    def merge(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Merge neighbour lists into one per node. The input must be sorted by node."""
        for batch in rebatch_by_key(_split_blocks(batches), "node"):
            yield self._best(*_flatten_neighbours(batch))

    def forest(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Reduce each block's links to a spanning forest with the same connected components."""
        for batch in _split_blocks(batches):
            node, neighbour, cosine = _flatten_neighbours(batch)
            yield spanning_forest_edges(
                node[cosine >= self.threshold], neighbour[cosine >= self.threshold]
            )

    def count_links(
        self, batches: Batches, queries: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Count each query's links to vectors outside its clique by brute force."""
        queries_by_dim = {
            vectors.shape[1]: (rows, vectors)
            for rows, vectors in _group_by_dimension(queries)
        }
        for batch in _split_blocks(batches):
            for rows, vectors in _group_by_dimension(batch):
                if vectors.shape[1] in queries_by_dim:
                    query_rows, query_vectors = queries_by_dim[vectors.shape[1]]
                    linked = (
                        _cosine_similarities(query_vectors, vectors) >= self.threshold
                    )
                    linked &= (
                        query_rows["clique"].to_numpy()[:, None]
                        != rows["clique"].to_numpy()
                    )
                    node = query_rows["node"].to_numpy()
                    links = linked.sum(axis=1)
                    yield pa.record_batch(
                        {"node": node[links > 0], "links": links[links > 0]}
                    )

    def linked_to_centre(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield ``node`` and ``clique`` for rows whose ``vector`` is linked to their ``centre``."""
        for batch in _split_blocks(batches):
            for rows, vectors in _group_by_dimension(batch):
                cosines = _cosine_similarities(
                    vectors[:, None], _to_scaled_matrix(rows["centre"])[:, None]
                )
                yield rows.select(["node", "clique"]).filter(
                    cosines.ravel() >= self.threshold
                )

    def _propose(
        self,
        vectors: np.ndarray,
        node: np.ndarray,
        clique: np.ndarray,
        piece: np.ndarray,
        worst_cosine: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find candidate pairs in a stack of equal-sized tiles with one vectorised comparison."""
        cosines = _cosine_similarities(vectors, vectors)
        tile_size = node.shape[1]
        cosines = np.minimum(cosines, cosines.mT)
        piece_mask, clique_mask = (
            ids[:, :, None] != ids[:, None, :] for ids in (piece, clique)
        )
        piece_mask |= ~piece_mask.any(axis=(1, 2), keepdims=True)
        cosines[~(piece_mask & clique_mask)] = -np.inf
        rank = max(tile_size - self.size, 0)
        is_top_k = cosines >= np.partition(cosines, rank, axis=2)[:, :, rank, None]
        is_candidate = (cosines >= self.threshold) | is_top_k & (
            cosines > worst_cosine[:, :, None]
        )
        tile_idx, node_idx, neighbour_idx = np.nonzero(is_candidate)
        return (
            node[tile_idx, node_idx],
            node[tile_idx, neighbour_idx],
            cosines[is_candidate],
        )

    def _best(
        self, node: np.ndarray, neighbour: np.ndarray, cosine: np.ndarray
    ) -> pa.RecordBatch:
        """Deduplicate candidate pairs and keep each node's nearest neighbours.

        If links alone would fill a list, its capacity doubles until it exceeds the link count.
        """
        order = np.lexsort((neighbour, node))
        pair_starts = run_offsets(node[order], neighbour[order])[:-1]
        cosine = np.maximum.reduceat(cosine[order], pair_starts)
        node = node[order[pair_starts]]
        neighbour = neighbour[order[pair_starts]]
        order = np.lexsort((-cosine, node))
        node_offsets = run_offsets(node)
        row = row_indices(node_offsets)
        links = np.bincount(
            row[cosine >= self.threshold], minlength=len(node_offsets) - 1
        )
        doublings = np.ceil(np.log2(np.maximum((links + 1) / self.size, 1)))
        keep_mask = (
            np.arange(len(node)) - node_offsets[row] < (self.size * 2**doublings)[row]
        )
        offsets = np.searchsorted(row[keep_mask], np.arange(len(node_offsets)))
        return pa.record_batch(
            {
                "node": node[node_offsets[:-1]],
                "neighbours": to_lists(neighbour[order[keep_mask]], offsets),
                "cosines": to_lists(cosine[order[keep_mask]], offsets),
                "links": links,
            }
        )


def leaves(batches: Batches, trees: range, depth: int) -> Iterator[pa.RecordBatch]:
    """Hash each node to a ``leaf`` per tree, using the signs of ``depth`` random projections."""
    for batch in _split_blocks(batches):
        for rows, vectors in _group_by_dimension(batch):
            for tree in trees:
                rng = np.random.default_rng([tree, vectors.shape[1]])
                sign_bits = vectors @ rng.standard_normal((vectors.shape[1], depth)) > 0
                leaf = sign_bits @ (1 << np.arange(depth)) ^ rng.integers(2**63)
                yield pa.record_batch({"leaf": leaf, "node": rows["node"]})


def _split_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BLOCK):
            yield batch.slice(start, _ROWS_PER_BLOCK)


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by vector dimension, yielding each group with its scaled float64 vectors."""
    dimensions = batch["vector"].value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        rows = batch.filter(dimensions == dimension)
        yield rows, _to_scaled_matrix(rows["vector"])


def _to_scaled_matrix(lists: pa.ListArray) -> np.ndarray:
    vectors = lists_to_matrix(lists).astype(np.float64)
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring.
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norm_products = (left * left).sum(axis=-1)[..., :, None] * (
        right * right
    ).sum(axis=-1)[..., None, :]
    return left @ right.mT / np.sqrt(squared_norm_products)


def _flatten_neighbours(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    neighbours, offsets = from_lists(batch["neighbours"])
    return (
        batch["node"].to_numpy()[row_indices(offsets)],
        neighbours,
        from_lists(batch["cosines"])[0],
    )
