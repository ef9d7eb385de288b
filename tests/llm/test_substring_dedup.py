"""Tests for substring deduplication against SQL and a sliding-window reference implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql
from tillwatch.llm import queries
from tillwatch.llm.substring_dedup import _PassageSearch, remove_repeated_passages


def expected_kept_words(rows, width):
    seen, kept_words = set(), {}
    for doc_id, text in sorted(rows):
        words = split_words(text)
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        removed_indices = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(width)
        }
        kept_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        seen.update(windows)
    return kept_words


def test_query_matches_sql(spark, small_data):
    result_df = queries.unrepeated_words(spark, small_data)
    assert_matches_sql(result_df, queries.SUBSTRING_DEDUP_SQL, small_data)


@pytest.mark.parametrize(
    "width, alphabet, fan_out",
    [(13, "ab", 1024), (4, "abcdefghijklmnop", 2), (1, "abc", 4)],
)
def test_matches_reference_on_repetitive_random_text(spark, width, alphabet, fan_out):
    rng = random.Random(width)
    doc_ids = rng.sample(range(-(2**62), 2**62, 2**31), 200)
    rows = [(n, " ".join(rng.choices(alphabet, k=rng.randrange(60)))) for n in doc_ids]
    deduped_df = remove_repeated_passages(
        make_documents(spark, rows), width, shard_bytes=2000, fan_out=fan_out
    )
    assert {
        row.doc_id: split_words(row.text) for row in deduped_df.collect()
    } == expected_kept_words(rows, width)


def test_min_match_length_is_thirteen_words_at_every_alignment(spark):
    source_words = [f"word{n}" for n in range(400)]
    copies = [
        (n + 1, " ".join(["own", *source_words[20 * n :][: 12 + n % 2]]))
        for n in range(14)
    ]
    deduped_df = remove_repeated_passages(
        make_documents(spark, [(0, " ".join(source_words)), *copies])
    )
    assert [row.n_removed for row in sorted(deduped_df.collect())] == [0] + 7 * [0, 13]


def test_preserves_remaining_whitespace_and_reports_maximal_spans(spark):
    rows = [(1, "a b c d e x y z x y z"), (2, " start\n\na b\tc d e  middle\nx y z")]
    first, second = sorted(
        remove_repeated_passages(make_documents(spark, rows), min_words=3).collect()
    )
    assert first == (*rows[0], 11, 0, [])
    assert second == (2, " start\n\nmiddle\n", 10, 8, [(1, 5), (7, 3)])


def test_passage_shared_by_all_documents_does_not_skew_buckets():
    search = _PassageSearch(min_words=13, shards=50, fan_out=1024)
    batch = pa.record_batch(
        {"doc_id": np.arange(5_000), "text": 5_000 * [generate_text(0, 7)]}
    )
    (packed_batch,) = search.index_and_probe([batch])
    probe_counts = [
        len(search.probes.unpack(packed_batch.slice(i, 1))[0])
        for i in range(len(packed_batch))
    ]
    assert max(probe_counts) < 0.03 * sum(probe_counts)


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    extra_docs = make_documents(
        spark, [(2000, LONG_TEXT), (2000, "another text under the same id")]
    )
    deduped_df = remove_repeated_passages(
        odd_docs.unionByName(extra_docs, allowMissingColumns=True)
    )
    removed_counts = sorted(deduped_df.select("doc_id", "n_removed").collect())
    assert removed_counts == sorted(
        [*((n, 0) for n in EDGE_CASE_IDS), (2000, 0), (2000, 60_000)]
    )
    assert remove_repeated_passages(no_docs).collect() == []
