"""Word segmentation for names written without spaces, using a unigram language model."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import Batches
from tillwatch.llm.scratch import store
from tillwatch.operators.lookup import Lookup, join_lookups

MAX_WORD_LETTERS = 20


def letter_runs(text: Column) -> Column:
    """Lowercase ``text`` and extract all runs of the letters a-z.

    Runs longer than 63 characters, the DNS label limit, are split into several parts.
    """
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]{1,63}"), 0)


def segment_names(names: DataFrame, word_counts: DataFrame, total: int) -> DataFrame:
    """Segment each distinct ``name`` into space-separated ``words``.

    ``word_counts`` (``word``, ``count``) can be arbitrarily large, since each name is joined only
    to the counts of its own substrings. Duplicate words use their maximum count. ``total`` is the
    sum of all counts.
    """
    start = F.explode(F.sequence(F.lit(1), F.length("name")))
    max_length = F.least(F.length("name") - F.col("start") + 1, F.lit(MAX_WORD_LETTERS))
    substrings = (
        names.select("name")
        .distinct()
        .withColumn("start", start)
        .withColumn("letters", F.explode(F.sequence(F.lit(1), max_length)))
        .select("name", F.substr("name", "start", "letters").alias("word"))
    )
    vocabulary = store(word_counts.groupBy("word").agg(F.max("count").alias("count")))
    # Short substrings, such as single letters, are hot keys that would skew the join.
    substring_counts = join_lookups(
        substrings, Lookup(vocabulary, "word"), spread_by="name"
    )
    known_words = F.collect_set(F.when(F.col("count") > 0, F.struct("word", "count")))
    return (
        substring_counts.groupBy("name")
        .agg(F.sort_array(known_words).alias("known"))
        .mapInArrow(partial(_segment, total=total), "name string, words string")
    )


def viterbi_segment(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Return the most likely segmentation of ``name`` by Viterbi search under a unigram model.

    Out-of-vocabulary words are penalized by a factor of ten per letter.
    """
    best = [(0.0, 0)]
    log_total = math.log10(max(total, 2))

    def score(start: int, end: int) -> float:
        count = counts.get(name[start:end])
        return (
            best[start][0] + (math.log10(count) if count else start - end) - log_total
        )

    for end in range(1, len(name) + 1):
        starts = range(max(end - MAX_WORD_LETTERS, 0), end)
        best.append(max((score(start, end), start) for start in starts))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _segment(batches: Batches, total: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [
            viterbi_segment(
                row["name"], {x["word"]: x["count"] for x in row["known"]}, total
            )
            for row in batch.to_pylist()
        ]
        segmented_names = pa.array(map(" ".join, words), pa.string())
        yield pa.record_batch({"name": batch["name"], "words": segmented_names})
