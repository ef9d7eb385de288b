"""Vectorized whitespace tokenization and word hashing for batches of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import (
    splitmix64,
    counts_to_offsets,
    row_indices,
    concat_ranges,
    to_blobs,
)

_LANE_BYTES = 8
_LANE_MASKS = np.array([256**size - 1 for size in range(_LANE_BYTES + 1)], np.uint64)


class Words:
    """A batch of ``texts`` tokenized on ASCII whitespace; ``lower`` lowercases only A-Z.

    ``data`` holds the UTF-8 texts, each starting at its ``text_offsets`` entry and followed by a
    newline. Word ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` gives each text's word range.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b"\n".join([*encoded, b" " * _LANE_BYTES])
        self.data = data.lower() if lower else data
        self.codes = np.frombuffer(self.data, np.uint8)
        self._in_word = (self.codes != 32) & (self.codes - np.uint8(9) > 4)
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_offsets = counts_to_offsets([len(text) + 1 for text in encoded])
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return row_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, accumulated over its 8-byte lanes."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=1
        )
        lengths = self.ends - self.starts
        hashes = splitmix64(
            lanes[self.starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)]
        )
        long_words = np.flatnonzero(lengths > _LANE_BYTES)
        extra_lanes = (lengths[long_words] - 1) // _LANE_BYTES
        word_idx = np.repeat(long_words, extra_lanes)
        lane_offsets = concat_ranges(1, extra_lanes) * _LANE_BYTES
        masks = _LANE_MASKS[np.minimum(lengths[word_idx] - lane_offsets, _LANE_BYTES)]
        np.add.at(
            hashes,
            word_idx,
            splitmix64(
                (lanes[self.starts[word_idx] + lane_offsets] & masks)
                ^ splitmix64(lane_offsets)
            ),
        )
        return hashes + lengths.view(np.uint64)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(self, width: int, salt: int = 0) -> np.ndarray:
        """Return a rolling hash of ``width`` words at each word, valid only at ``window_starts``."""
        hashes = splitmix64(self.hashes, salt)
        rolling_hashes = hashes.copy()
        for offset in range(1, min(width, len(hashes))):
            rolling_hashes *= np.uint64(0xD1342543DE82EF95)
            rolling_hashes[:-offset] += hashes[offset:]
        return splitmix64(rolling_hashes)

    def to_arrow(self, last_byte_apart: np.ndarray | None = None) -> pa.BinaryArray:
        """Return the words as an Arrow array.

        Where ``last_byte_apart`` is true, the word's last byte is split into a separate value.
        """
        offsets = counts_to_offsets(self.ends - self.starts)
        if last_byte_apart is not None:
            end_idx = np.flatnonzero(last_byte_apart) + 1
            offsets = np.insert(offsets, end_idx, offsets[end_idx] - 1)
        return to_blobs(self.codes[self._in_word], offsets)

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the words as bytes, each followed by a single space, and their byte offsets."""
        codes = self.codes.copy()
        keep_mask = self._in_word.copy()
        codes[self.ends], keep_mask[self.ends] = 32, True
        return codes[keep_mask].tobytes(), counts_to_offsets(
            self.ends - self.starts + 1
        )
