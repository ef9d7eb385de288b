"""Cross-document substring deduplication using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks of half the minimum passage length, so every
passage contains a whole block. The algorithm has three stages:

1. Index the blocks as anchors and probe them with every rolling window of block length. This
   shuffles four bytes per word and reports each hit to both the probe and anchor documents.
2. Extend each hit left and right into every minimum-length passage that contains it. Extensions
   are matched by fingerprint against the earliest document containing them, so an anchor shared by
   a million documents never causes a pairwise join. False positives are dropped here.
3. Merge overlapping matches into maximal spans and remove them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    Batches,
    split_batches,
    splitmix64,
    row_indices,
    index_in,
    concat_ranges,
    run_offsets,
    to_lists,
)
from tillwatch.llm.corpus import repartition_if_small, select_texts
from tillwatch.llm.parcels import SHUFFLE_BLOCKS_SCHEMA, BatchedShuffle
from tillwatch.llm.words import Words

_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, length: bigint>>"
)
# A _SETTLED record was already resolved by the task that emitted it, so it is just passed through.
_PROBE, _ANCHOR, _SETTLED = range(3)
_HOT_KEY_THRESHOLD = 4
_BYTES_PER_ROW = 32


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    shard_bytes: int = 8 * 1024**2,
    fan_out: int = 1024,
) -> DataFrame:
    """Remove passages from ``docs`` (``doc_id``, ``text``) that also occur under a smaller id.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in the input
    text of such a document. Returns ``doc_id``, the remaining ``text`` with its original spacing,
    ``n_words``, ``n_removed`` and the ``removed`` spans, measured in words. Passages are compared by
    fingerprints of over 96 bits. Each task holds the data for about ``shard_bytes`` of text at a
    time; see ``BatchedShuffle`` for ``fan_out``.

    Texts shorter than ``min_words`` and repeats within a single document are left unchanged. Rows
    that share an id are treated as one document: each produces an output row, and a position
    matched in any of them is removed from all.
    """
    if min_words < 1 or not 2 <= fan_out <= 2**16:
        raise ValueError("Expected a positive min_words, and a fan_out from 2 to 65536")
    corpus = select_texts(docs)
    corpus_bytes = corpus.agg(
        F.sum(F.octet_length("text").cast("bigint") + _BYTES_PER_ROW)
    ).first()[0]
    shards = max(
        (corpus_bytes or 0) // shard_bytes + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    search = _PassageSearch(min_words, shards, fan_out)

    def apply_per_shard(
        shuffle: BatchedShuffle, shuffle_blocks: DataFrame, step: Callable
    ) -> DataFrame:
        return shuffle.deliver(shuffle_blocks).applyInArrow(
            lambda group: step(group), SHUFFLE_BLOCKS_SCHEMA
        )

    # Both calls plan the same exchange, so Spark reuses it and shuffles the texts only once.
    def cogroup_with_docs(
        shuffle: BatchedShuffle, shuffle_blocks: DataFrame, step: Callable, schema: str
    ) -> DataFrame:
        docs_by_shard = corpus.select(
            search.home(F.col("doc_id")).alias("home"), "*"
        ).groupBy("home")
        cogrouped = docs_by_shard.cogroup(shuffle.deliver(shuffle_blocks))
        return cogrouped.applyInArrow(
            lambda shard_docs, group: step(shard_docs, group), schema
        )

    probes = repartition_if_small(corpus).mapInArrow(
        search.index_and_probe, SHUFFLE_BLOCKS_SCHEMA
    )
    hits = apply_per_shard(search.probes, probes, search.match_anchors)
    extensions = cogroup_with_docs(
        search.hits, hits, search.extend_hits, SHUFFLE_BLOCKS_SCHEMA
    )
    repeats = apply_per_shard(search.extensions, extensions, search.match_extensions)
    return cogroup_with_docs(search.repeats, repeats, search.cut, _RESULT_SCHEMA)


class _PassageSearch:
    """Executor-side steps of the passage search and the shuffles that connect them."""

    def __init__(self, min_words: int, shards: int, fan_out: int):
        self.width = min_words
        self.block = (min_words + 1) // 2
        self.shards = shards
        self.probes = BatchedShuffle(shards, ["i8", "u4", "u1"], fan_out)
        self.hits = BatchedShuffle(shards, ["i8", "u4"], fan_out)
        self.extensions = BatchedShuffle(
            shards, ["i8", "i4", "u8", "u4", "u1"], fan_out
        )
        self.repeats = BatchedShuffle(shards, ["i8", "i4"], fan_out)

    def home(self, doc_ids: Column | np.ndarray) -> Column | np.ndarray:
        """Map document ids to shards, using arithmetic that is identical in Spark and NumPy."""
        prime = 2**31 - 1
        return (doc_ids % prime + prime) * 950706376 % prime % self.shards

    def index_and_probe(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Hash-partition the block-length windows, tagging each with 32 more bits of its hash."""
        for batch in split_batches(batches):
            words = Words(batch["text"])
            start = words.window_starts(self.block)
            row = words.rows[start]
            hashes = words.window_hashes(self.block)[start]
            role = np.where((start - words.offsets[row]) % self.block, _PROBE, _ANCHOR)
            doc_ids, hashes, role = _prune_hot_keys(
                batch["doc_id"].to_numpy()[row], hashes, role
            )
            yield self.probes.pack(
                self._box(hashes, doc_ids, role), doc_ids, hashes, role
            )

    def match_anchors(self, shuffle_blocks: pa.Table) -> pa.Table:
        """Emit the windows that match an anchor in an earlier document, along with those anchors."""
        doc_ids, tag, role = self.probes.unpack(shuffle_blocks)
        anchors = np.flatnonzero(role == _ANCHOR)
        # Tags with no anchor map to a trailing sentinel slot, whose maximal id never yields a hit.
        slot = index_in(tag, tag[anchors])
        earliest = np.full(len(anchors) + 1, np.iinfo(np.int64).max)
        np.minimum.at(earliest, slot[anchors], doc_ids[anchors])
        is_hit = doc_ids > earliest[slot]
        latest = np.full(len(anchors), np.iinfo(np.int64).min)
        np.maximum.at(latest, slot[is_hit], doc_ids[is_hit])
        is_hit[anchors] |= doc_ids[anchors] < latest[slot[anchors]]
        is_hit |= role == _SETTLED
        return pa.table(
            self.hits.pack(self.home(doc_ids[is_hit]), doc_ids[is_hit], tag[is_hit])
        )

    def extend_hits(self, docs: pa.Table, shuffle_blocks: pa.Table) -> pa.Table:
        """Fingerprint every minimum-length passage that contains a matched block."""
        hit_doc_ids, hit_tags = self.hits.unpack(shuffle_blocks)
        hit_docs = docs.filter(index_in(docs["doc_id"].to_numpy(), hit_doc_ids) >= 0)
        words = Words(hit_docs["text"])
        ids = hit_docs["doc_id"].to_numpy()
        block_starts = words.window_starts(self.block)
        tags = words.window_hashes(self.block)[block_starts].astype(np.uint32)
        hit_starts = block_starts[
            index_in(
                splitmix64(ids)[words.rows[block_starts]] ^ tags,
                splitmix64(hit_doc_ids) ^ hit_tags,
            )
            >= 0
        ]
        max_extension = self.width - self.block
        near_hit = _coverage_mask(
            np.maximum(hit_starts - max_extension, 0), hit_starts + 1, len(words.starts)
        )
        start = words.window_starts(self.width)
        start = start[near_hit[start]]
        high, low = (words.window_hashes(self.width, salt)[start] for salt in (1, 2))

        # Deduplicate passages per document. Only the earliest document's copy still needs matching.
        doc_ids = ids[words.rows[start]]
        order = np.lexsort((doc_ids, low, high))
        role = np.full(len(start), _SETTLED)
        role[order[run_offsets(high[order], low[order])[:-1]]] = _PROBE
        unique_idx = np.sort(
            order[run_offsets(high[order], low[order], doc_ids[order])[:-1]]
        )
        shard = self._box(low, doc_ids, role)
        position = start - words.offsets[words.rows[start]]
        high[role == _SETTLED] = low[role == _SETTLED] = 0
        columns = (
            column[unique_idx] for column in (shard, doc_ids, position, high, low, role)
        )
        return pa.table(self.extensions.pack(*columns))

    def match_extensions(self, shuffle_blocks: pa.Table) -> pa.Table:
        """Emit the passages that also occur in an earlier document."""
        doc_ids, position, high, low, role = self.extensions.unpack(shuffle_blocks)
        order = np.lexsort((doc_ids, low, high))
        group_offsets = run_offsets(high[order], low[order])
        is_repeat = role == _SETTLED
        is_repeat[order] |= (
            doc_ids[order] > doc_ids[order[group_offsets[row_indices(group_offsets)]]]
        )
        return pa.table(
            self.repeats.pack(
                self.home(doc_ids[is_repeat]), doc_ids[is_repeat], position[is_repeat]
            )
        )

    def cut(self, docs: pa.Table, shuffle_blocks: pa.Table) -> pa.Table:
        words = Words(docs["text"])
        start = self._repeat_starts(
            words, docs["doc_id"].to_numpy(), *self.repeats.unpack(shuffle_blocks)
        )
        removed_idx = np.flatnonzero(
            _coverage_mask(start, start + self.width, len(words.starts))
        )
        span_offsets = run_offsets(
            removed_idx - np.arange(len(removed_idx)), words.rows[removed_idx]
        )
        span_starts = removed_idx[span_offsets[:-1]]
        span_lengths = np.diff(span_offsets)
        row = words.rows[span_starts]
        removed_spans = pa.StructArray.from_arrays(
            [span_starts - words.offsets[row], span_lengths], ["start", "length"]
        )
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "text": _remove_spans(words, span_starts, span_lengths),
                "n_words": words.counts,
                "n_removed": np.bincount(words.rows[removed_idx], minlength=len(docs)),
                "removed": to_lists(
                    removed_spans, np.searchsorted(row, np.arange(len(docs) + 1))
                ),
            }
        )

    def _repeat_starts(
        self,
        words: Words,
        ids: np.ndarray,
        match_doc_ids: np.ndarray,
        position: np.ndarray,
    ) -> np.ndarray:
        """Return the start word index of every occurrence of a matched passage in its document."""
        order = np.argsort(match_doc_ids)
        lo, hi = (
            np.searchsorted(match_doc_ids[order], ids, side)
            for side in ("left", "right")
        )
        row = np.repeat(np.arange(len(ids)), hi - lo)
        position = position[order[concat_ranges(lo, hi - lo)]]
        match_starts = (words.offsets[row] + position)[
            position + self.width <= words.counts[row]
        ]
        keys = words.window_hashes(self.width) + words.rows.view(np.uint64)
        start = words.window_starts(self.width)
        start = start[(hi > lo)[words.rows[start]]]
        return start[index_in(keys[start], keys[match_starts]) >= 0]

    def _box(
        self, hashes: np.ndarray, doc_ids: np.ndarray, role: np.ndarray
    ) -> np.ndarray:
        shard = (hashes >> 32).astype(np.int64) * self.shards >> 32
        shard[role == _SETTLED] = self.home(doc_ids[role == _SETTLED])
        return shard


def _prune_hot_keys(
    doc_ids: np.ndarray, hashes: np.ndarray, role: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prune frequent window hashes to avoid shuffle skew.

    All occurrences of a hot key count as hits. Only the earliest and latest are sent to the key's
    shard, where they produce every match that the other occurrences would have.
    """
    sorted_hashes = np.sort(hashes)
    hot_keys = sorted_hashes[_HOT_KEY_THRESHOLD:][
        sorted_hashes[_HOT_KEY_THRESHOLD:] == sorted_hashes[:-_HOT_KEY_THRESHOLD]
    ]
    is_hot = index_in(hashes, hot_keys) >= 0
    cold_idx = np.flatnonzero(~is_hot)
    hot_idx = np.flatnonzero(is_hot)
    hot_idx = hot_idx[np.lexsort((doc_ids[hot_idx], hashes[hot_idx]))]
    group_offsets = run_offsets(hashes[hot_idx])
    hot_idx_by_role = {
        _ANCHOR: hot_idx[group_offsets[:-1]],
        _PROBE: hot_idx[group_offsets[1:] - 1],
        _SETTLED: np.sort(hot_idx[run_offsets(hashes[hot_idx], doc_ids[hot_idx])[:-1]]),
    }
    output_idx = np.concatenate([cold_idx, *hot_idx_by_role.values()])
    hot_roles = [
        np.full(len(indices), hot_role) for hot_role, indices in hot_idx_by_role.items()
    ]
    return (
        doc_ids[output_idx],
        hashes[output_idx],
        np.concatenate([role[cold_idx], *hot_roles]),
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _remove_spans(
    words: Words, span_starts: np.ndarray, span_lengths: np.ndarray
) -> pa.StringArray:
    """Remove the given word spans and their trailing whitespace from the texts."""
    row = words.rows[span_starts]
    text_starts = words.text_offsets[:-1]
    text_ends = words.text_offsets[1:] - 1
    resume_offsets = np.minimum(
        np.append(words.starts, len(words.data))[span_starts + span_lengths],
        text_ends[row],
    )
    starts = np.sort(np.concatenate([text_starts, resume_offsets]))
    ends = np.sort(np.concatenate([text_ends, words.starts[span_starts]]))
    fragments = [
        words.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    bounds = np.searchsorted(starts, words.text_offsets).tolist()
    texts = [b"".join(fragments[start:end]) for start, end in zip(bounds, bounds[1:])]
    return pa.array(texts, pa.binary()).view(pa.string())
