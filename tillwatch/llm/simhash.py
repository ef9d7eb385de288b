"""Near-duplicate detection with SimHash, using an index of single-wildcard segment variants.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least
one segment differs in at most one bit. Each segment is therefore indexed once per bit, with that
bit masked, and fingerprints that share a signature are verified as candidate pairs. There are no
false negatives, and the long segments keep buckets far smaller than ``d + 1`` exact segments would.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillwatch.llm.arrays import (
    Batches,
    split_batches,
    concat_ranges,
    run_offsets,
    rebatch_by_key,
)
from tillwatch.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    spanning_forest_edges,
)
from tillwatch.llm.corpus import repartition_if_small, select_texts
from tillwatch.llm.scratch import store
from tillwatch.llm.words import Words
from tillwatch.operators.lookup import Lookup, join_lookups

_BITS = 64
_HASH_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = 2048,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) into connected components of near-duplicates.

    Returns one row per document: ``doc_id``, ``fingerprint`` (64 bits as a bigint),
    ``component_id`` (the smallest id in the component) and ``kept``. Buckets with more than
    ``max_bucket_size`` fingerprints are split further, which does not affect the result.

    Texts without words have fingerprint zero and are matched like any other. Duplicate input rows
    each produce an output row.
    """
    if shingle_words < 1 or not 0 <= max_distance < _BITS:
        raise ValueError(
            "Expected a positive shingle length, and a distance from 0 to 63"
        )
    fingerprint_fn = partial(_compute_fingerprints, width=shingle_words)
    fingerprints = store(
        repartition_if_small(select_texts(docs)).mapInArrow(
            fingerprint_fn, "doc_id bigint, fingerprint bigint"
        )
    )
    nodes = store(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("rows")
        )
    )
    edges = link_fingerprints(nodes, max_distance, max_bucket_size)
    duplicate_groups = store(
        nodes.join(connected_components(edges).hint("merge"), "node", "left")
        .where(F.col("component_id").isNotNull() | (F.col("rows") > 1))
        .select("fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    )
    component_id = F.coalesce("component_id", "doc_id")
    return join_lookups(
        fingerprints, Lookup(duplicate_groups, "fingerprint"), spread_by="doc_id"
    ).select(
        "doc_id",
        "fingerprint",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def link_fingerprints(
    nodes: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Build edges between ``nodes`` (``node``, ``fingerprint``) with distinct fingerprints.

    The edges give the same connected components as linking every pair within ``max_distance``.
    """
    return (
        _build_signature_index(nodes, max_distance // 2 + 1, max_bucket_size)
        .repartition("signature")
        .sortWithinPartitions("signature")
        .mapInArrow(
            partial(_verify_candidates, max_distance=max_distance), EDGES_SCHEMA
        )
    )


def _compute_fingerprints(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    """Compute each text's SimHash as the bitwise majority vote of its shingle hashes.

    A text with fewer than ``width`` words is treated as a single shingle.
    """
    for batch in split_batches(batches):
        words = Words(batch["text"], lower=True)
        data, word_offsets = words.single_spaced()
        shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
        starts = concat_ranges(words.offsets[:-1], shingle_counts)
        row = words.rows[starts]
        ends = np.minimum(starts + width, words.offsets[row + 1])
        bounds = zip(
            memoryview(word_offsets[starts]), memoryview(word_offsets[ends] - 1)
        )
        hashes = np.fromiter(
            (xxh64_intdigest(data[start:end], _HASH_SEED) for start, end in bounds),
            "<u8",
            len(row),
        )
        votes = [
            np.bincount(row * 256 + byte, minlength=len(batch) * 256).reshape(-1, 256)
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        bits = np.packbits(
            2 * np.hstack(votes) > shingle_counts[:, None], axis=1, bitorder="little"
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": bits.view("<i8").ravel()}
        )


def _build_signature_index(
    nodes: DataFrame, num_segments: int, max_bucket_size: int
) -> DataFrame:
    """Build index rows (``signature``, ``fingerprint``, ``node``), splitting oversized buckets.

    Near-duplicates in an oversized bucket still differ in at most ``d`` of their remaining bits, so
    the bucket is reindexed on those bits, until too few remain for a bucket to be large.
    """
    pending = nodes.select(
        F.lit(0).alias("signature"),
        "fingerprint",
        "node",
        F.col("fingerprint").alias("rest"),
    )
    width, index_parts = _BITS, []
    while True:
        segment_bits = math.ceil(width / num_segments)
        remaining_bits = min(segment_bits * (num_segments - 1), _BITS)
        segments = _explode_segments(pending, num_segments, segment_bits)
        # Each bucket combines the two segment values that differ only in the masked bit.
        segment_counts = segments.groupBy("signature", "segment", "value").count()
        hot_segments = store(segment_counts.where(2 * F.col("count") > max_bucket_size))
        variants = _wildcard_variants(
            segments, segment_bits, "fingerprint", "node", "rest"
        )
        if not 0 < remaining_bits < width or hot_segments.isEmpty():
            return reduce(DataFrame.unionByName, index_parts, variants).drop("rest")
        hot_buckets = Lookup(
            store(_wildcard_variants(hot_segments, segment_bits).distinct()),
            "signature",
        )
        index_parts.append(
            join_lookups(variants, hot_buckets, spread_by="node", how="left_anti")
        )
        pending = store(
            join_lookups(variants, hot_buckets, spread_by="node", how="left_semi")
        )
        width = remaining_bits


def _explode_segments(df: DataFrame, num_segments: int, segment_bits: int) -> DataFrame:
    """Explode ``rest`` into one row per ``segment`` and ``value``; ``rest`` keeps the other bits."""

    def extract_bits(start: int, width: int) -> Column:
        if start >= _BITS:
            return F.lit(0).cast("bigint")
        return F.shiftrightunsigned("rest", start).bitwiseAND(
            2**width - 1 if width < _BITS else -1
        )

    def build_segment(segment: int) -> Column:
        start = segment * segment_bits
        rest = extract_bits(0, start).bitwiseOR(
            F.shiftleft(extract_bits(start + segment_bits, _BITS), start)
        )
        return F.struct(
            F.lit(segment).alias("segment"),
            extract_bits(start, segment_bits).alias("value"),
            rest.alias("rest"),
        )

    segments = F.array(*map(build_segment, range(num_segments)))
    return df.select("signature", "fingerprint", "node", F.inline(segments))


def _wildcard_variants(
    segments: DataFrame, segment_bits: int, *passthrough_cols: str
) -> DataFrame:
    masked = F.expr("value | shiftleft(1L, wildcard)")
    return segments.withColumn(
        "wildcard", F.explode(F.sequence(F.lit(0), F.lit(segment_bits - 1)))
    ).select(
        F.xxhash64("signature", "segment", "wildcard", masked).alias("signature"),
        *passthrough_cols,
    )


def _verify_candidates(batches: Batches, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Self-join sorted index rows on signature and yield a spanning forest of the verified pairs."""
    for batch in rebatch_by_key(batches, "signature"):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        nodes = batch["node"].to_numpy()
        bucket_offsets = run_offsets(batch["signature"].to_numpy())
        rows_after = (
            np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
            - np.arange(len(batch))
            - 1
        )
        left, pairs = np.flatnonzero(rows_after), []
        for gap in range(1, rows_after.max() + 1):
            left = left[rows_after[left] >= gap]
            matches = left[
                np.bitwise_count(fingerprints[left] ^ fingerprints[left + gap])
                <= max_distance
            ]
            pairs.append([nodes[matches], nodes[matches + gap]])
        if pairs:
            yield spanning_forest_edges(*np.hstack(pairs))
