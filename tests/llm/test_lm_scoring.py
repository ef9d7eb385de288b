"""Test the attention model (gradient checks, token-by-token scoring) and the unigram baseline."""

import math
import tracemalloc
from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_IDS,
    EDGE_CASE_ROWS,
    make_documents,
    lowercase_ascii,
    generate_text,
    fold_index,
    split_words,
)
from tests.support import read_table_rows
from tillwatch.llm import lm_scoring, queries
from tillwatch.llm.attention import UNSCORED, Network
from tillwatch.llm.byte_pairs import read_subwords
from tillwatch.llm.lm_scoring import (
    TrainingConfig,
    encode_texts,
    score_texts,
    train_language_model,
)
from tillwatch.llm.word_baseline import score_words
from tillwatch.session import session_settings

RANKS = queries.tokenizer_file(queries.SCORING_VOCABULARY)
COUNTS = np.arange(90, 0, -1)


@pytest.fixture
def network():
    return Network.for_counts(COUNTS, width=4, window=5)


def random_weights(size):
    return np.random.default_rng(0).standard_normal(size) / 2


def reference_baseline_scores(rows, train_rows):
    def tokenize(text):
        return [*split_words(lowercase_ascii(text)), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    counts_by_doc = {}
    denominator = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        counts_by_doc.setdefault(doc_id, []).extend(
            counts[token] for token in tokenize(text)
        )

    def score_document(token_counts):
        score = math.fsum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        return (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
            pytest.approx(score, rel=1e-10),
        )

    return {
        doc_id: score_document(token_counts)
        for doc_id, token_counts in counts_by_doc.items()
    }


def test_gradient_matches_finite_differences(network):
    weights = random_weights(len(network.first_weights(COUNTS)))
    inputs, targets = np.random.default_rng(1).integers(0, len(COUNTS), (2, 6, 5))
    targets[0, :2] = UNSCORED
    gradient = network.gradient(weights, inputs, targets)

    def loss(params):
        return (
            -network.scorer(params)(inputs, targets).sum() / (targets != UNSCORED).sum()
        )

    steps = 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_gradient_vectorizes_exponentiation_across_groups(network, monkeypatch):
    monkeypatch.setattr(np, "exp2", Mock(wraps=np.exp2))
    all_symbols = np.arange(len(COUNTS)).reshape(-1, network.window)
    network.gradient(network.first_weights(COUNTS), all_symbols, all_symbols)
    assert np.exp2.call_count == 3


def test_gradient_peak_memory_is_close_to_output_size():
    counts = np.arange(20_000, 0, -1)
    network = Network.for_counts(counts, width=32, window=5)
    weights = network.first_weights(counts)
    symbols = np.arange(10).reshape(2, 5)
    network.gradient(weights, symbols, symbols)
    tracemalloc.start()
    try:
        network.gradient(weights, symbols, symbols)
        assert tracemalloc.get_traced_memory()[1] < 1.2 * weights.nbytes
    finally:
        tracemalloc.stop()


def test_in_place_adam_step_matches_formula():
    weights, gradient, first_moment, rms = random_weights((4, 70_001)).astype(
        np.float32
    )
    second_moment = rms * rms
    next_first_moment = first_moment + 0.1 * (gradient - first_moment)
    next_second_moment = second_moment + 0.01 * (gradient * gradient - second_moment)
    next_weights = weights - 0.003 * next_first_moment / (
        np.sqrt(next_second_moment) + 1e-6
    )
    lm_scoring._adam_step(weights, gradient, first_moment, second_moment, 0.003)
    assert np.array_equal(
        [weights, first_moment, second_moment],
        [next_weights, next_first_moment, next_second_moment],
    )


def test_probabilities_sum_to_one_and_attention_is_causal(network):
    weights = random_weights(len(network.first_weights(COUNTS)))
    inputs = np.tile([3, 1, 4, 1, 5], (len(COUNTS), 1))
    targets = np.tile(np.arange(len(COUNTS))[:, None], 5)
    log_probs = network.scorer(weights)(inputs, targets)
    assert np.exp(log_probs).sum(axis=0) == pytest.approx(1)
    inputs[:, 2] = 9
    changed = (
        np.abs(network.scorer(weights)(inputs, targets) - log_probs).max(axis=0) > 1e-9
    )
    assert changed.tolist() == [False, False, True, True, True]


def test_softmax_is_numerically_stable_for_large_logits(network):
    weights = 40 * random_weights(len(network.first_weights(COUNTS)))
    targets = np.tile(np.arange(len(COUNTS))[:, None], 5)
    log_probs = network.scorer(weights)(
        np.tile([3, 1, 4, 1, 5], (len(COUNTS), 1)), targets
    )
    assert np.isfinite(log_probs).all() and np.exp(log_probs).sum(
        axis=0
    ) == pytest.approx(1)


def test_subword_encoding_round_trips(odd_docs):
    subwords = [*read_subwords(RANKS), b"<end>"]
    decoded = {
        doc_id: b"".join(subwords[n] for n in np.frombuffer(ids, "<u2")).decode()
        for doc_id, ids in encode_texts(odd_docs, RANKS).rows.collect()
    }
    assert decoded == {
        n: " ".join(["", *split_words(lowercase_ascii(t))]) + "<end>"
        for n, t, *_ in EDGE_CASE_ROWS[1:]
    }


def test_overlapping_windows_score_each_token_once(spark):
    rows = [(length, generate_text(length, length)) for length in range(12)]
    encoded = encode_texts(make_documents(spark, rows), RANKS)
    model = train_language_model(
        encoded, TrainingConfig(symbols=20, width=4, window=6, rounds=0)
    )
    model = replace(model, weights=random_weights(len(model.weights)))
    assert np.bincount(model.symbols, np.exp(model.log_shares)) == pytest.approx(1)

    def reference_score(id_bytes):
        ids = [encoded.end_id, *np.frombuffer(id_bytes, "<u2")]
        symbols = model.symbols[ids]
        total = model.log_shares[ids[1:]].sum()
        for pos in range(len(ids) - 1):
            start = max(pos - 2, 0) // 4 * 4
            inputs = np.zeros((1, 6), int)
            targets = np.full((1, 6), UNSCORED)
            inputs[0, : pos - start + 1] = symbols[start : pos + 1]
            targets[0, pos - start] = symbols[pos + 1]
            total += model.network.scorer(model.weights)(inputs, targets).sum()
        return len(ids) - 1, pytest.approx(total / math.log(10))

    scores = sorted(score_texts(encoded, model, overlap=2).collect())
    assert scores == [
        (doc_id, *reference_score(id_bytes))
        for doc_id, id_bytes in sorted(encoded.rows.collect())
    ]


def test_averaged_replicas_learn_long_range_dependency(spark):
    colours = ["red", "green", "blue", "black"]
    rows = [(n, f"{colours[n % 4]} is as it is {colours[n % 4]}") for n in range(8_000)]
    config = TrainingConfig(window=8, rounds=8, share=1, windows_per_replica=2_500)
    model = train_language_model(
        encode_texts(make_documents(spark, rows), RANKS), config
    )
    eval_docs = make_documents(
        spark, enumerate(["red is as it is red", "red is as it is blue"])
    )
    matched, mismatched = sorted(
        score_texts(encode_texts(eval_docs, RANKS), model, overlap=0).collect()
    )
    assert (
        matched.score > math.log10(1 / 4) - 0.2 and mismatched.score < matched.score - 1
    )
    retrained = train_language_model(
        encode_texts(make_documents(spark, rows, 5), RANKS), config
    )
    assert (retrained.weights == model.weights).all()


@pytest.mark.parametrize("windows_per_replica, passes", [(100, 1), (5_000, 4)])
def test_training_uses_every_token(spark, monkeypatch, windows_per_replica, passes):
    target_counts = spark.sparkContext.accumulator(0)

    class SpyNetwork(Network):
        def gradient(self, weights, inputs, targets):
            target_counts.add(
                np.bincount(targets[targets != UNSCORED], minlength=self.groups[-1])
            )
            return super().gradient(weights, inputs, targets)

    monkeypatch.setattr(lm_scoring, "Network", SpyNetwork)
    encoded = encode_texts(
        make_documents(spark, [(n, generate_text(n, n % 30)) for n in range(300)]),
        RANKS,
    )
    config = TrainingConfig(width=4, window=8, windows_per_replica=windows_per_replica)
    model = train_language_model(encoded, config)
    ids = np.frombuffer(b"".join(row.ids for row in encoded.rows.collect()), "<u2")
    assert target_counts.value.tolist() == (
        passes * np.bincount(model.symbols[ids])
    ).tolist() + [0]


def test_each_task_batches_windows_into_one_row_per_replica(spark, monkeypatch):
    extra_rows = spark.sparkContext.accumulator(0)
    original_train = lm_scoring._train_replica
    encoded = encode_texts(
        make_documents(spark, [(n, generate_text(n, 50)) for n in range(100)]), RANKS
    )
    num_tasks = encoded.rows.rdd.getNumPartitions()

    def train_spy(batches, **kwargs):
        batches = list(batches)
        extra_rows.add(sum(map(len, batches)) - num_tasks)
        return original_train(batches, **kwargs)

    monkeypatch.setattr(lm_scoring, "_train_replica", train_spy)
    train_language_model(
        encoded, TrainingConfig(width=4, window=8, rounds=1, windows_per_replica=400)
    )
    assert extra_rows.value == 0


def test_training_with_duplicate_ids_is_independent_of_order_and_batching(
    spark, monkeypatch
):
    encoded = encode_texts(
        make_documents(spark, [(n % 7, generate_text(n, n)) for n in range(60)]), RANKS
    )
    config = TrainingConfig(width=4, window=8, rounds=2, windows_per_replica=100)
    model = train_language_model(encoded, config)
    monkeypatch.setattr(lm_scoring, "_WINDOWS_PER_DEAL", 10)
    reordered = replace(encoded, rows=encoded.rows.sort("ids", ascending=False))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        retrained = train_language_model(reordered, config)
    assert (retrained.weights == model.weights).all()


def test_training_does_not_materialize_corpus_again(spark, monkeypatch):
    encoded = encode_texts(
        make_documents(spark, [(n, generate_text(n, 20)) for n in range(10)]), RANKS
    )
    monkeypatch.setattr(lm_scoring, "store", Mock(wraps=lm_scoring.store))
    train_language_model(encoded, TrainingConfig(width=4, window=8, rounds=2))
    lm_scoring.store.assert_not_called()


def test_query_fits_on_training_split_only(spark, small_data):
    scores = queries.language_model_scores(spark, small_data).collect()
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_data, "documents")
    ]
    expected = reference_baseline_scores(
        rows, [row for row in rows if fold_index(row[0], 7) != 2]
    )
    assert {row.doc_id: row[2:6] for row in scores} == expected
    held_out = [row for row in scores if row.held_out]
    assert {fold_index(row.doc_id, 7) for row in held_out} == {2}
    assert (
        -2.3
        < sum(row.score for row in held_out) / sum(row.n_subwords for row in held_out)
        < -1
    )


@pytest.mark.parametrize("max_frequent", [0, 10])
def test_baseline_edge_case_scores_are_independent_of_lookup_strategy(
    odd_docs, max_frequent
):
    rows = [row[:2] for row in EDGE_CASE_ROWS[1:]]
    scores = score_words(
        odd_docs, odd_docs.where("doc_id != 1005"), max_frequent
    ).collect()
    assert {row.doc_id: row[1:] for row in scores} == reference_baseline_scores(
        rows, rows[:-1]
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    edge_cases, empty = (encode_texts(docs, RANKS) for docs in (odd_docs, no_docs))
    uniform_model = train_language_model(empty)
    scores = sorted(score_texts(edge_cases, uniform_model).collect())
    assert [row.doc_id for row in scores] == sorted(set(EDGE_CASE_IDS)) and scores[
        0
    ].n_subwords == 1
    for row in scores:
        assert row.score == pytest.approx(
            -row.n_subwords * math.log10(edge_cases.end_id + 1)
        )
    trained_scores = score_texts(
        edge_cases, train_language_model(edge_cases, TrainingConfig(rounds=1))
    ).collect()
    assert all(-math.inf < row.score < 0 for row in trained_scores)
    assert (
        score_texts(empty, uniform_model).collect()
        == score_words(no_docs, no_docs).collect()
        == []
    )
