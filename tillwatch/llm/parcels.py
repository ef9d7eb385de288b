"""Shuffle large numbers of small records as compressed blocks.

A Spark row has an overhead of about twenty bytes and a microsecond, too much for one record per
word of a corpus. Each task therefore packs all its records for a bucket (the ``box`` column) into a
single row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tillwatch.llm.arrays import Batches, run_offsets

SHUFFLE_BLOCKS_SCHEMA = "box bigint, parts array<binary>"

_RELAY_BYTES = 4 * 1024**2


@dataclass(frozen=True)
class BatchedShuffle:
    """Shuffles records, with NumPy column dtypes ``types``, into buckets 0 to ``boxes - 1``.

    A task writes to at most ``fan_out`` shuffle keys, so that blocks stay large. With more buckets
    than that, a block is sent to a range of buckets and repacked for narrower ranges at each stage.
    """

    boxes: int
    types: Sequence[str]
    fan_out: int

    def pack(self, bucket_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into ``SHUFFLE_BLOCKS_SCHEMA`` rows, routed by ``bucket_ids``."""
        return self._pack(bucket_ids.astype(np.int64), columns, self._spans()[0])

    def deliver(self, blocks: DataFrame) -> GroupedData:
        """Shuffle the packed blocks and group them by destination bucket."""
        for wide, narrow in pairwise(self._spans()):
            # Rebalancing splits a range's blocks across as many tasks as their size requires.
            rebalanced = blocks.hint("rebalance", "box").sortWithinPartitions("box")
            blocks = rebalanced.mapInArrow(
                partial(self._relay, wide=wide, narrow=narrow), SHUFFLE_BLOCKS_SCHEMA
            )
        return blocks.groupBy("box")

    def unpack(self, blocks: pa.Table) -> list[np.ndarray]:
        """Decode a bucket's shuffled blocks into one array per column."""
        return _unpack(blocks, self.types)

    def _spans(self) -> list[int]:
        """Return the number of buckets per shuffle key at each stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.boxes:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _pack(
        self, bucket_ids: np.ndarray, columns: Sequence[np.ndarray], span: int
    ) -> pa.RecordBatch:
        shuffle_keys = bucket_ids // span
        typed_columns = [
            column.astype(dtype, copy=False)
            for column, dtype in zip(columns, self.types)
        ]
        if span > 1:
            typed_columns.append((bucket_ids % span).astype("u4"))
        order = np.argsort(
            (shuffle_keys % self.fan_out).astype(np.uint16), kind="stable"
        )
        shuffle_keys, typed_columns = shuffle_keys[order], [
            column[order] for column in typed_columns
        ]
        bounds = run_offsets(shuffle_keys)
        compress = zstandard.ZstdCompressor(level=1).compress
        parts = [
            [compress(_delta_encode(column[start:end])) for column in typed_columns]
            for start, end in pairwise(bounds)
        ]
        return pa.record_batch(
            {
                "box": shuffle_keys[bounds[:-1]],
                "parts": pa.array(parts, pa.list_(pa.binary())),
            }
        )

    def _relay(
        self, batches: Batches, wide: int, narrow: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shuffle_keys = batch["box"].to_numpy()
            chunk_ids = (
                np.arange(len(batch)) * (batch.nbytes // len(batch)) // _RELAY_BYTES
            )
            for start, end in pairwise(run_offsets(shuffle_keys, chunk_ids)):
                *columns, bucket_offsets = _unpack(
                    batch.slice(start, end - start), [*self.types, "u4"]
                )
                yield self._pack(
                    shuffle_keys[start] * wide + bucket_offsets, columns, narrow
                )


def _delta_encode(values: np.ndarray) -> np.ndarray:
    """Delta-encode signed integer columns: their ids and positions compress better as deltas."""
    if values.dtype.kind != "i":
        return values
    deltas = values.copy()
    deltas[1:] -= values[:-1]
    return deltas


def _unpack(
    blocks: pa.Table | pa.RecordBatch, dtypes: Sequence[str]
) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    columns = [[np.empty(0, dtype)] for dtype in dtypes]
    for parts in blocks["parts"].to_pylist():
        for column, part, dtype in zip(columns, parts, dtypes):
            values = np.frombuffer(decompress(part), dtype)
            column.append(
                np.cumsum(values, dtype=dtype) if values.dtype.kind == "i" else values
            )
    return [np.concatenate(column) for column in columns]
