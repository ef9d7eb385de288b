"""Subword encoding with a ``tokenizers`` file, caching the token ids of each distinct word."""

from __future__ import annotations

import os
from itertools import compress
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillwatch.llm.arrays import from_lists, counts_to_offsets, index_in, to_lists
from tillwatch.llm.words import Words

_MAX_CACHE_BYTES = 48 * 1024**2
_PIECES_PER_CALL = 1000
_IS_LETTER, _IS_STOP = (
    np.isin(np.arange(256), list(c.encode())) for c in (ascii_letters, ".,")
)
_PROBE_TEXT = " It's  two\twords,\nthen 12 more. "
_PROBE_PIECES = ("It's", "two", "words", ",", "then", "12", "more", ".")


def read_tokenizer(path: str) -> str:
    """Read and validate the tokenizer definition at ``path``.

    The definition is shipped to tasks as a string, so executors do not need the file. The tokenizer
    must discard whitespace and split a trailing comma or period from a word, so that encoding a text
    is equivalent to encoding these pieces separately and concatenating the ids.
    """
    definition = Path(path).read_text(encoding="utf-8")
    encode = Tokenizer.from_str(definition).encode
    text_ids, *piece_ids = (
        encode(t, add_special_tokens=False).ids for t in (_PROBE_TEXT, *_PROBE_PIECES)
    )
    if text_ids != sum(piece_ids, []):
        raise ValueError(f"The tokenizer in {path} does not encode words one by one")
    return definition


class SubwordEncoder:
    """Per-task subword encoder with a size-bounded cache of encoded words."""

    def __init__(self, definition: str):
        # Disable tokenizer threads by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._ends_word = np.array(
            [bool(suffix) and token.endswith(suffix) for token in tokens]
        )
        self._forget()

    def encode(
        self, words: Words, end_id: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids (with ``end_id`` after each text), text offsets and word end offsets."""
        if self._pieces.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        has_trailing_punct = (
            _IS_STOP[words.codes[words.ends - 1]]
            & _IS_LETTER[words.codes[words.ends - 2]]
        )
        pieces = words.to_arrow(last_byte_apart=has_trailing_punct).dictionary_encode()
        # Cached pieces that are absent from this batch map to a trailing sentinel slot.
        cache_idx = np.full(len(pieces.dictionary) + 1, -1)
        cache_idx[index_in(self._pieces, pieces.dictionary)] = np.arange(
            len(self._pieces)
        )
        cache_misses = np.flatnonzero(cache_idx[:-1] < 0)
        cache_idx[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        self._learn(pieces.dictionary.take(cache_misses))
        ids, piece_offsets = from_lists(
            self._ids.take(cache_idx[pieces.indices.to_numpy()])
        )
        word_offsets = piece_offsets[counts_to_offsets(1 + has_trailing_punct)]
        text_offsets = word_offsets[words.offsets]
        return (
            np.insert(ids, text_offsets[1:], end_id),
            text_offsets + np.arange(len(text_offsets)),
            word_offsets[1:] + words.rows,
        )

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _learn(self, pieces: pa.BinaryArray) -> None:
        ids = [self._ids]
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            chunk = pieces.slice(start, _PIECES_PER_CALL).to_numpy(False)
            ids.append(
                self._ids_of([piece.decode(errors="replace") for piece in chunk])
            )
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, pieces]
        ), pa.concat_arrays(ids)

    def _ids_of(self, pieces: list[str]) -> pa.ListArray:
        """Encode ``pieces``, joining alphabetic ones into one text to amortize per-input overhead.

        Splitting the result requires end-of-word markers. Without them, fall back to encoding each
        piece separately.
        """
        is_alpha = np.fromiter(map(str.isalpha, pieces), bool, len(pieces))
        encoded = self._encode(
            [" ".join(compress(pieces, is_alpha)), *compress(pieces, ~is_alpha)]
        )
        alpha_ids = encoded[0].values
        ends = np.flatnonzero(self._ends_word[alpha_ids.to_numpy()]) + 1
        if len(ends) != is_alpha.sum():
            return self._encode(pieces)
        alpha_first = pa.concat_arrays(
            [to_lists(alpha_ids, np.append(0, ends)), encoded[1:]]
        )
        return alpha_first.take(np.argsort(np.argsort(~is_alpha, kind="stable")))

    def _encode(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)
