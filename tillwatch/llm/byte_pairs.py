"""Lossless byte-level byte-pair encoding (BPE) using a ``tiktoken`` rank file."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Sequence
from pathlib import Path

import numpy as np
from tiktoken import Encoding

from tillwatch.llm.arrays import from_lists, to_lists
from tillwatch.llm.words import Words

# Runs of letters, digits or other characters. A space can only start a match, and hence a subword.
_PRETOKENIZE_PATTERN = r" ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"


def read_subwords(path: str) -> list[bytes]:
    """Load subwords in rank order. The list is sent to tasks, so executors do not need the file."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return [
        b64decode(encoded)
        for encoded, _ in sorted(lines, key=lambda line: int(line[1]))
    ]


class BytePairEncoder:
    """BPE encoder that encodes each distinct word in a batch once, with a leading space."""

    def __init__(self, subwords: Sequence[bytes]):
        ranks = {subword: rank for rank, subword in enumerate(subwords)}
        self._encoding = Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._starts_word = np.array([subword.startswith(b" ") for subword in subwords])

    def encode(self, words: Words, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and document offsets, appending ``end_id`` to each document."""
        dict_array = words.to_arrow().dictionary_encode()
        text = b" ".join([b"", *dict_array.dictionary.to_numpy(False)]).decode(
            errors="replace"
        )
        ids = self._encoding.encode_to_numpy(text, disallowed_special=())
        ids_by_word = to_lists(
            ids, np.append(np.flatnonzero(self._starts_word[ids]), len(ids))
        )
        token_ids, word_offsets = from_lists(ids_by_word.take(dict_array.indices))
        offsets = word_offsets[words.offsets]
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )
