"""A quality classifier that learns a ranking from preference pairs.

In the Bradley-Terry model, the probability of preferring one document to another is the sigmoid of
the difference in their strengths. Strength is a weighted sum of text features, so the weights are
fitted by logistic regression on feature differences. Documents below a strength quantile are
rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import sigmoid
from tillwatch.llm.arrays import (
    Batches,
    split_batches,
    lists_to_matrix,
    run_offsets,
    matrix_to_lists,
)
from tillwatch.llm.corpus import sample_labels, repartition_if_small, select_texts
from tillwatch.llm.scratch import store
from tillwatch.llm.words import Words

# ASCII character classes whose frequencies are features. All other bytes form one extra class.
_PROSE_PUNCTUATION = ".,;:'\"()-?"
_CHARACTER_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\r\n",
    _PROSE_PUNCTUATION,
    "".join(char for char in punctuation if char not in _PROSE_PUNCTUATION),
)
_PAIRS_PER_EXAMPLE = 2
_RIDGE_PENALTY = 1.0
_MAX_NEWTON_STEPS = 50
# Strengths are clipped and binned at this resolution to bound the size of their histogram.
_STEPS_PER_UNIT, _MAX_STRENGTH = 100, 500
_QUANTILE_LEVELS = np.linspace(0, 1, 10_001)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    reject_share: float | None = None,
    max_examples: int = 30_000,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) and score ``docs`` (``doc_id``, ``text``).

    Training pairs prefer a document labelled 1 to one labelled 0, and use at most ``max_examples``
    labelled rows. The cutoff is the ``reject_share`` quantile of all document strengths, by default
    the quantile that agrees best with those labels. Returns ``doc_id``, ``strength``, ``score`` and
    ``predicted``. The score lies between 0 and 1, and equals ``threshold`` at the cutoff.

    Equal strengths get the same prediction. Null and empty texts are scored as texts without words,
    and duplicate rows each get a result. Labels other than 0 and 1 are ignored; if there are no
    training pairs, all documents pass.
    """
    doc_features = store(
        repartition_if_small(select_texts(docs)).mapInArrow(
            _extract_features, "doc_id bigint, x array<float>"
        )
    )
    sampled_labels = sample_labels(
        labels.where(F.col("quality").isin(0, 1)), "quality", max_examples
    )
    joined = doc_features.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "quality"
    )
    examples = joined.agg(F.max("x").alias("x")).toArrow().sort_by("doc_id")
    is_positive = examples["quality"].to_numpy() == 1

    strength, cutoff = F.lit(0.0), -1.0
    if is_positive.any() and not is_positive.all():
        features = lists_to_matrix(examples["x"].combine_chunks()).astype(np.float64)
        scale = features.std(axis=0) + 0.01
        winners, losers = _preference_pairs(is_positive)
        weights = (
            fit_bradley_terry((features[winners] - features[losers]) / scale) / scale
        )
        mean_strength = float(features.mean(axis=0) @ weights)
        terms = (F.col("x")[i] * weight for i, weight in enumerate(weights.tolist()))
        strength = sum(terms, F.lit(-mean_strength))
        levels = _QUANTILE_LEVELS if reject_share is None else np.array([reject_share])
        cutoffs = _quantile_thresholds(doc_features, strength, levels)
        cutoff = _select_best_threshold(
            cutoffs, features @ weights - mean_strength, is_positive
        )

    log_odds = F.col("strength") - cutoff + math.log(threshold / (1 - threshold))
    return (
        doc_features.select("doc_id", strength.alias("strength"))
        .withColumn("score", sigmoid(log_odds))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )


def fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Fit weights that minimise L2-regularised logistic loss on winner-minus-loser features."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum()
            + _RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(differences.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        hessian = differences.T * (error_prob * (1 - error_prob)) @ differences
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)),
            error_prob @ differences - _RIDGE_PENALTY * weights,
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _preference_pairs(is_positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return winner and loser indices covering every example, oversampling the minority class."""
    rng = np.random.default_rng(0)
    num_pairs = _PAIRS_PER_EXAMPLE * len(is_positive)
    winners, losers = (
        np.resize(np.flatnonzero(mask), num_pairs)
        for mask in (is_positive, ~is_positive)
    )
    return winners, rng.permutation(losers)


def _quantile_thresholds(
    doc_features: DataFrame, strength: Column, levels: np.ndarray
) -> np.ndarray:
    """Return a cutoff per level, midway between two strengths, with at most that fraction below."""
    clipped = F.greatest(F.lit(-_MAX_STRENGTH), F.least(strength, F.lit(_MAX_STRENGTH)))
    histogram = doc_features.groupBy(F.floor(clipped * _STEPS_PER_UNIT)).count()
    bins, counts = np.array(sorted(histogram.collect())).T
    cutoffs = np.append(bins[0] - 1, (bins[:-1] + 1 + bins[1:]) / 2) / _STEPS_PER_UNIT
    fraction_below = (np.cumsum(counts) - counts) / counts.sum()
    return cutoffs[np.searchsorted(fraction_below, levels, "right") - 1]


def _select_best_threshold(
    cutoffs: np.ndarray, strengths: np.ndarray, is_positive: np.ndarray
) -> float:
    """Return the cutoff with the fewest misclassifications, breaking ties by largest margin."""
    false_negatives, true_negatives = (
        np.searchsorted(np.sort(strengths[mask]), cutoffs)
        for mask in (is_positive, ~is_positive)
    )
    net_errors = false_negatives - true_negatives
    best_cutoffs = np.unique(cutoffs[net_errors == net_errors.min()])
    return float(max(best_cutoffs, key=lambda cutoff: np.abs(strengths - cutoff).min()))


def _extract_features(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Extract language-agnostic features. Square roots of the ratios allow for non-linearity."""
    for batch in split_batches(batches):
        words = Words(batch["text"])
        word_counts = np.maximum(words.counts, 1)
        lengths = words.ends - words.starts
        length_masks = (lengths == 1, (lengths > 1) & (lengths < 4), lengths > 15)
        feature_counts = [
            np.bincount(words.rows[mask], minlength=len(batch)) for mask in length_masks
        ]
        feature_counts += [
            *_count_ngram_repeats(words, 1),
            *_count_ngram_repeats(words, 3),
        ]
        ratios = np.column_stack(
            [*_character_shares(words), *(np.array(feature_counts) / word_counts)]
        )
        mean_word_length = np.bincount(words.rows, lengths, len(batch)) / word_counts
        size_features = [
            np.log(word_counts),
            word_counts**-0.5,
            np.log1p(mean_word_length),
        ]
        features = np.column_stack([ratios, np.sqrt(ratios), *size_features]).astype(
            np.float32
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "x": matrix_to_lists(features)}
        )


def _character_shares(words: Words) -> np.ndarray:
    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, start=1):
        class_lookup[list(characters.encode())] = class_id
    byte_classes = np.frombuffer(words.data.translate(class_lookup.tobytes()), np.uint8)
    counts = np.array(
        [
            np.bincount(
                byte_classes[start : end - 1], minlength=len(_CHARACTER_CLASSES) + 1
            )
            for start, end in zip(words.text_offsets, words.text_offsets[1:])
        ]
    )
    return counts.T / np.maximum(counts.sum(axis=1), 1)


def _count_ngram_repeats(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total and maximum repeat counts for n-grams of ``width`` words."""
    starts = words.window_starts(width)
    ngram_hashes = words.window_hashes(width)[starts] >> 24
    keys = np.sort(words.rows[starts] << 40 | ngram_hashes.view(np.int64))
    key_offsets = run_offsets(keys)
    row = keys[key_offsets[:-1]] >> 40
    repeats = np.diff(key_offsets) - 1
    max_repeats = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_repeats, row, repeats)
    return np.bincount(row, repeats, len(max_repeats)), max_repeats
