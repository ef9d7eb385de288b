"""Unigram word model with add-one smoothing, used as a baseline for language model scores."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import Batches, split_batches, index_in, to_lists
from tillwatch.llm.corpus import repartition_if_small, select_texts
from tillwatch.llm.scratch import store
from tillwatch.llm.words import Words

_MAX_FREQUENT_WORD_BYTES = 64
_MAX_COUNT_BUFFER_BYTES = 24 * 1024**2


def score_words(
    docs: DataFrame, train_docs: DataFrame, max_frequent: int = 500_000
) -> DataFrame:
    """Score ``docs`` with exact word counts from ``train_docs``; both have ``doc_id`` and ``text``.

    Each text is tokenized into ASCII-lowercased words plus an end-of-text token. Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` and ``base_score``, the log10
    probability. Counts for up to ``max_frequent`` frequent words are sent to every task and the rest
    are joined, which keeps hot keys out of the shuffle. This limit does not affect the result.

    A null or empty text has only the end-of-text token. Rows sharing an id form one document.
    """
    partial_counts = repartition_if_small(select_texts(train_docs)).mapInArrow(
        _count_words, "word binary, count bigint"
    )
    counts = store(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    magnitude = F.floor(F.log2("count"))
    histogram = counts.groupBy(magnitude.alias("magnitude")).agg(
        F.count("*"), F.sum("count")
    )
    vocab_size, total, min_magnitude = 0, 0, math.inf
    for bin_magnitude, word_count, token_count in sorted(
        histogram.collect(), reverse=True
    ):
        vocab_size = vocab_size + word_count
        total = total + token_count
        min_magnitude = bin_magnitude if vocab_size <= max_frequent else min_magnitude
    is_frequent = (magnitude >= min_magnitude) & (
        F.length("word") <= _MAX_FREQUENT_WORD_BYTES
    )

    frequent_scores = store(
        repartition_if_small(select_texts(docs)).mapInArrow(
            partial(_score_frequent, frequent=counts.where(is_frequent).toArrow()),
            "doc_id bigint, n_tokens bigint, n_known bigint, logs double, others array<binary>",
        )
    )
    rare_scores = (
        frequent_scores.select("doc_id", F.explode("others").alias("word"))
        .join(counts.where(~is_frequent).hint("merge"), "word")
        .select("doc_id", F.lit(0), F.lit(1), F.log10(F.col("count") + 1))
    )
    n_tokens = F.sum("n_tokens")
    return (
        frequent_scores.drop("others")
        .union(rare_scores)
        .groupBy("doc_id")
        .agg(
            n_tokens.alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            F.lit(total).cast("bigint").alias("train_tokens"),
            (F.sum("logs") - n_tokens * math.log10(total + vocab_size + 1)).alias(
                "base_score"
            ),
        )
    )


def _tokenize(batch: pa.RecordBatch) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a batch's tokens and their row indices. The empty string is the end-of-text token."""
    words = Words(batch["text"], lower=True)
    tokens = pa.concat_arrays([words.to_arrow(), pa.repeat(b"", len(batch))])
    return tokens, np.append(words.rows, np.arange(len(batch)))


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(partial_counts).group_by(
            "values", use_threads=False
        )
        sums = grouped.aggregate([("counts", "sum")])
        return pa.table(
            {"word": sums["values"], "count": sums["counts_sum"]}
        ).to_batches()

    buffer: list[pa.RecordBatch] = []
    for batch in split_batches(batches):
        buffer.append(
            pa.RecordBatch.from_struct_array(_tokenize(batch)[0].value_counts())
        )
        if sum(counts.nbytes for counts in buffer) > _MAX_COUNT_BUFFER_BYTES:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _score_frequent(batches: Batches, frequent: pa.Table) -> Iterator[pa.RecordBatch]:
    vocabulary = frequent["word"].combine_chunks()
    log_counts = np.log10(frequent["count"].to_numpy() + 1)
    for batch in split_batches(batches):
        tokens, rows = _tokenize(batch)
        vocab_idx = index_in(tokens, vocabulary)
        in_vocab = vocab_idx >= 0
        unmatched_idx = np.flatnonzero(vocab_idx < 0)
        unmatched_idx = unmatched_idx[np.argsort(rows[unmatched_idx], kind="stable")]
        offsets = np.searchsorted(rows[unmatched_idx], np.arange(len(batch) + 1))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.bincount(rows),
                "n_known": np.bincount(rows[in_vocab], minlength=len(batch)),
                "logs": np.bincount(
                    rows[in_vocab], log_counts[vocab_idx[in_vocab]], len(batch)
                ).astype(float),
                "others": to_lists(tokens.take(unmatched_idx), offsets),
            }
        )
