"""Tests that sequence packing preserves the token stream and picks minimum-cost split points."""

import zlib
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import read_table_rows
from tillwatch.llm import queries
from tillwatch.llm.packing import PackingConfig, pack_documents


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def collect_sequences(pieces_df, max_tokens):
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    sequences = [
        list(group)
        for _, group in groupby(sorted_pieces, lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        *offsets, length = np.cumsum(
            [0, *(piece.length for piece in sequence)]
        ).tolist()
        assert [piece.offset for piece in sequence] == offsets and length <= max_tokens
        assert sequence[0].padding == (
            0 if length.bit_count() == 1 else max_tokens - length
        )
    return sequences


def flatten_token_ids(sequences):
    token_bytes = b"".join(piece.ids for sequence in sequences for piece in sequence)
    return np.frombuffer(token_bytes, "<u4").tolist()


@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 3, 12])),
        min_size=1,
        max_size=9,
    )
)
@settings(deadline=None, database=None)
def test_split_points_minimize_cost(segments):
    lengths, penalties = np.array(segments).T
    boundaries = np.cumsum(lengths)

    def cost(cuts):
        padding = 10 - np.diff(cuts)
        return (
            padding.sum()
            + penalties[np.isin(boundaries, cuts)].sum()
            + 1e9 * (padding.min() < 0)
        )

    candidates = (
        c
        for size in range(len(boundaries))
        for c in combinations(boundaries[:-1], size)
    )
    min_cost = min(cost([0, *inner_cuts, boundaries[-1]]) for inner_cuts in candidates)
    assert (
        cost(PackingConfig(max_tokens=10).cheapest_cuts(boundaries, penalties))
        == min_cost
    )


def test_query_packs_each_token_once_with_low_padding(spark, medium_data, ids_of):
    sequences = collect_sequences(queries.packed_pieces(spark, medium_data), 4096)
    pieces = [piece for sequence in sequences for piece in sequence]
    assert sum(piece.length for piece in pieces) > 0.99 * 4096 * len(sequences)
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium_data, "documents")
    }
    for doc_id, doc_pieces in groupby(pieces, lambda piece: piece.doc_id):
        token_ids = np.array(ids_of(texts.pop(doc_id)), "<u4")
        offset = 0
        for piece in doc_pieces:
            assert (piece.start, piece.doc_tokens) == (offset, len(token_ids))
            assert piece.ids_crc32 == zlib.crc32(
                token_ids[offset : offset + piece.length]
            )
            offset += piece.length
        assert offset == len(token_ids)
    assert not texts


def test_sharding_preserves_order_and_splits_at_sentence_boundaries(spark, ids_of):
    rows = [(n * 10**9, generate_text(n, 3 * n)) for n in range(60)]
    config = PackingConfig(max_tokens=200, truncation_penalty=200)

    def run_packing(num_partitions):
        docs = make_documents(spark, rows, num_partitions)
        return collect_sequences(
            pack_documents(docs, queries.tokenizer_file(), 2, config, 3000), 200
        )

    sequences = run_packing(5)
    assert flatten_token_ids(sequences) == [
        token for _, text in rows for token in ids_of(text)
    ]
    assert len({sequence[0].sequence_id >> 32 for sequence in sequences}) > 10
    assert {flatten_token_ids([sequence])[-1] for sequence in sequences} == set(
        ids_of(".")
    )
    assert run_packing(1) == sequences


def test_rejects_tokenizer_that_encodes_whitespace(odd_docs):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="words one by one"):
        pack_documents(odd_docs, path, 2)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, ids_of):
    sequences = collect_sequences(
        pack_documents(odd_docs, queries.tokenizer_file(), 2), 4096
    )
    assert flatten_token_ids(sequences) == [
        n for row in sorted(EDGE_CASE_ROWS[1:]) for n in ids_of(row[1])
    ]
    assert all(
        previous[-1].doc_id <= current[0].doc_id
        for previous, current in pairwise(sequences)
    )
    assert pack_documents(no_docs, queries.tokenizer_file(), 2).collect() == []
