"""Tests for quality scoring: held-out accuracy, Bradley-Terry fitting and quantile filtering."""

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_IDS,
    make_documents,
    generate_text,
    fold_index,
    make_df,
)
from tests.support import read_table_rows
from tillwatch.llm import queries
from tillwatch.llm.quality import fit_bradley_terry, score_quality

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_predicts_held_out_labels(spark, medium_data):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_data).collect()
    }
    assert len(scores) == len(read_table_rows(medium_data, "documents"))
    for doc_id, row in scores.items():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        assert row.held_out == (fold_index(doc_id, 5) == 0)
    held_out = [
        row
        for row in read_table_rows(medium_data, "labels")
        if scores[row["doc_id"]].held_out
    ]
    assert (
        np.mean([scores[row["doc_id"]].predicted == row["quality"] for row in held_out])
        > 0.97
    )


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.standard_normal((20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-differences @ true_weights))
    fitted_weights = fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_rejects_bottom_quantile_of_all_documents(spark):
    docs = make_documents(
        spark, ((n, generate_text(n, 200) + " $$$" * 3 * n) for n in range(100))
    )
    labels = make_df(spark, [(n, int(n < 50)) for n in range(0, 100, 3)], LABELS_SCHEMA)
    scores = score_quality(docs, labels, reject_share=0.25).collect()
    rejected = [row for row in scores if not row.predicted]
    assert 23 <= len(rejected) <= 25 and min(row.doc_id for row in rejected) > 60
    assert max(row.strength for row in rejected) < min(
        r.strength for r in scores if r.predicted
    )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    label_rows = [
        (1004, 1),
        (1004, 1),
        (1003, 0),
        (1005, None),
        (1002, 7),
        (None, 0),
        (5, 0),
    ]
    labels = make_df(spark, label_rows, LABELS_SCHEMA)
    scores = sorted(score_quality(odd_docs, labels).collect())
    assert [row.doc_id for row in scores] == EDGE_CASE_IDS and all(
        0 <= row.score <= 1 for row in scores
    )
    assert scores[0][1:] == scores[-1][1:]
    assert [row.predicted for row in scores if row.doc_id in (1003, 1004)] == [0, 1, 1]
    assert {
        row.predicted for row in score_quality(odd_docs, labels.limit(0)).collect()
    } == {1}
    assert score_quality(no_docs, labels).collect() == []
