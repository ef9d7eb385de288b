"""Pack documents into training sequences, preserving order and minimising the cost of splits.

The documents' token ids are concatenated into one stream. Dynamic programming chooses the split
points that minimise total padding plus a penalty for each split inside a document. For parallelism,
the stream is first divided at document boundaries into shards that are packed independently.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    Batches,
    split_batches,
    concat_ranges,
    to_blobs,
    rebatch_by_key,
)
from tillwatch.llm.corpus import select_texts
from tillwatch.llm.subwords import SubwordEncoder, read_tokenizer
from tillwatch.llm.words import Words
from tillwatch.operators.running import with_preceding_sums

MAX_SHARDS = 2**23

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, padding bigint"
)
_BYTES_PER_ROW = 64
_SHARDS_PER_TASK = 4
_TRUNCATION_STEP = 16


@dataclass(frozen=True)
class PackingConfig:
    """Maximum sequence length and split penalties, measured in padding tokens.

    Splitting between documents is free, and between sentences costs ``sentence_penalty``. A
    sentence too long to be worth keeping whole may be split every few tokens, at a cost of
    ``truncation_penalty``.
    """

    max_tokens: int = 4096
    sentence_penalty: int = 32
    truncation_penalty: int = 128

    def candidates(
        self, document_ends: np.ndarray, sentence_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate split positions in ascending order, and their penalties."""
        bounds = np.sort(np.concatenate([[0], document_ends, sentence_ends]))
        lengths = np.diff(bounds)
        step = min(_TRUNCATION_STEP, self.max_tokens)
        is_long = lengths > min(self.truncation_penalty, self.max_tokens)
        counts = (lengths[is_long] - 1) // step
        truncation_points = (
            np.repeat(bounds[:-1][is_long], counts) + concat_ranges(1, counts) * step
        )
        positions_by_type = (document_ends, sentence_ends, truncation_points)
        penalties = [0, self.sentence_penalty, self.truncation_penalty]
        positions = np.concatenate(positions_by_type)
        order = np.argsort(positions)
        return (
            positions[order],
            np.repeat(penalties, list(map(len, positions_by_type)))[order],
        )

    def cheapest_cuts(self, positions: np.ndarray, penalties: np.ndarray) -> np.ndarray:
        """Return the minimum-cost sequence offsets, from 0 to the last position.

        Splitting at ``position`` after a split at ``start`` costs ``cost(start) + max_tokens -
        (position - start) + penalty``. The best start within the window thus minimises
        ``cost(start) + start``. A monotonic queue tracks this sliding-window minimum.
        """
        queue = deque([(0, 0)])
        starts = []
        window_size = self.max_tokens
        for position, penalty in zip(positions.tolist(), penalties.tolist()):
            while queue[0][0] < position - window_size:
                queue.popleft()
            start, min_value = queue[0]
            starts.append(start)
            value = min_value + window_size + penalty
            while queue and queue[-1][1] >= value:
                queue.pop()
            queue.append((position, value))
        cuts = [positions[-1]]
        while cuts[-1]:
            cuts.append(starts[np.searchsorted(positions, cuts[-1])])
        return np.array(cuts[::-1])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
    shard_bytes: int = 16 * 1024**2,
) -> DataFrame:
    """Tokenize the documents (``doc_id``, ``text``) and pack them in ``doc_id`` order.

    Returns a row per document piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens``, the token ``ids`` as little-endian 32-bit integers, and ``sequence_id`` and
    ``offset``. ``padding`` applies to the whole sequence; sequences whose length is a power of two
    are not padded. Sequence ids are increasing but not consecutive. The result does not depend on
    the input partitioning.

    A null or empty text is encoded as just ``end_id``. Rows with the same id are packed
    consecutively.
    """
    corpus = select_texts(docs)
    shard_starts = _shard_boundaries(corpus, shard_bytes)

    @F.arrow_udf("int")
    def assign_shard(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(shard_starts, doc_ids.to_numpy(), "right") - 1, pa.int32()
        )

    # A task with several shards sees more repeated words, so it has fewer to tokenize.
    cores = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        len(shard_starts),
        cores * math.ceil(len(shard_starts) / (cores * _SHARDS_PER_TASK)),
    )
    pack = partial(
        _pack, definition=read_tokenizer(tokenizer_path), end_id=end_id, packing=packing
    )
    return (
        corpus.withColumn("shard", assign_shard("doc_id"))
        .repartitionById(max(num_partitions, 1), "shard")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack, _PIECES_SCHEMA)
    )


def _shard_boundaries(corpus: DataFrame, shard_bytes: int) -> np.ndarray:
    size = F.sum(F.octet_length("text").cast("bigint") + _BYTES_PER_ROW)
    doc_sizes = corpus.groupBy("doc_id").agg(size.alias("size"))
    doc_offsets = with_preceding_sums(
        doc_sizes, [], [F.col("doc_id")], {"before": "size"}
    )
    shards = doc_offsets.groupBy(F.floor(F.col("before") / shard_bytes)).agg(
        F.min("doc_id").alias("id")
    )
    shard_starts = shards.select("id").limit(MAX_SHARDS + 1).toArrow()["id"]
    if len(shard_starts) > MAX_SHARDS:
        raise ValueError(
            f"The corpus needs more than {MAX_SHARDS} shards; raise shard_bytes"
        )
    return np.sort(shard_starts.to_numpy())


def _pack(
    batches: Batches, definition: str, end_id: int, packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    encoder = SubwordEncoder(definition)
    for shard in rebatch_by_key(split_batches(batches), "shard"):
        token_ids, document_ends, sentence_ends = _tokenize_shard(
            shard, encoder, end_id
        )
        cuts = packing.cheapest_cuts(*packing.candidates(document_ends, sentence_ends))
        doc_offsets = np.append(0, document_ends)
        piece_offsets = np.union1d(cuts, document_ends)
        doc_idx = np.searchsorted(doc_offsets, piece_offsets[:-1], "right") - 1
        sequence_idx = np.searchsorted(cuts, piece_offsets[:-1], "right") - 1
        sequence_lengths = np.diff(cuts)[sequence_idx]
        pieces = pa.record_batch(
            {
                "doc_id": shard["doc_id"].take(doc_idx),
                "start": piece_offsets[:-1] - doc_offsets[doc_idx],
                "length": np.diff(piece_offsets),
                "ids": to_blobs(token_ids.astype("<u4", copy=False), piece_offsets),
                "doc_tokens": np.diff(doc_offsets)[doc_idx],
                "sequence_id": (shard["shard"][0].as_py() << 32) + sequence_idx,
                "offset": piece_offsets[:-1] - cuts[sequence_idx],
                "padding": np.where(
                    sequence_lengths & (sequence_lengths - 1),
                    packing.max_tokens - sequence_lengths,
                    0,
                ),
            }
        )
        yield from split_batches([pieces], "ids")
        del token_ids, pieces


def _tokenize_shard(
    shard: pa.RecordBatch, encoder: SubwordEncoder, end_id: int
) -> list[np.ndarray]:
    """Return a shard's token ids, document end offsets and interior sentence end offsets."""
    parts, base_offset = [], 0
    for batch in split_batches([shard]):
        words = Words(batch["text"])
        token_ids, offsets, word_ends = encoder.encode(words, end_id)
        is_sentence_end = np.isin(words.codes[words.ends - 1], list(b".!?"))
        is_sentence_end |= np.isin(words.codes[words.ends], list(b"\r\n"))
        # Keep the end-of-document token with the last sentence.
        is_sentence_end &= (offsets[words.rows] < word_ends) & (
            word_ends < offsets[words.rows + 1] - 1
        )
        parts.append(
            (
                token_ids,
                base_offset + offsets[1:],
                base_offset + word_ends[is_sentence_end],
            )
        )
        base_offset += len(token_ids)
    return [np.concatenate(column) for column in zip(*parts)]
