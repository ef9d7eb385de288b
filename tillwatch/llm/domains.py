"""Soft domain classification of documents using naive Bayes over hashed word features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import Batches, split_batches, index_in, matrix_to_lists
from tillwatch.llm.corpus import sample_labels, repartition_if_small, select_texts
from tillwatch.llm.scratch import store
from tillwatch.llm.words import Words
from tillwatch.sources.tables import collect_model

MAX_DOMAINS = 256

_BUCKET_BITS = 14


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model. ``log_likelihoods`` has shape (domains, hash buckets)."""

    domains: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> DomainClassifier:
    """Fit a classifier on up to ``max_examples`` documents in ``labels`` (``doc_id``, ``domain``).

    Labels with no matching document in ``docs`` are ignored.
    """
    corpus = select_texts(docs)
    typed = labels.select("doc_id", F.col("domain").cast("string").alias("domain"))
    sample = store(
        sample_labels(typed.join(corpus, "doc_id", "left_semi"), "domain", max_examples)
    )
    sizes = dict(
        sorted(collect_model(sample.groupBy("domain").count(), "domains", MAX_DOMAINS))
    )
    examples = repartition_if_small(corpus).join(F.broadcast(sample), "doc_id")
    partial_counts = examples.mapInArrow(
        partial(_count_buckets, domains=list(sizes)), "cell bigint, count bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.ones((len(sizes), 2**_BUCKET_BITS))
    counts.ravel()[totals["cell"].to_numpy()] += totals["count"].to_numpy()
    likelihoods = counts / counts.sum(axis=1, keepdims=True)
    return DomainClassifier(
        list(sizes), np.log(list(sizes.values())), np.log(likelihoods)
    )


def predict_domains(
    docs: DataFrame, classifier: DomainClassifier, *extra_columns: Column
) -> DataFrame:
    """Return ``doc_id``, ``extra_columns``, ``n_tokens`` (word count) and domain ``posteriors``.

    Words in a document are far from independent, so the log-likelihood is divided by the square
    root of the word count. Documents with no words fall back to the priors.
    """
    corpus = repartition_if_small(select_texts(docs, *extra_columns))
    output_template = corpus.drop("text").withColumns(
        {
            "n_tokens": F.lit(None).cast("bigint"),
            "posteriors": F.lit(None).cast("array<double>"),
        }
    )
    return corpus.mapInArrow(
        partial(_predict, classifier=classifier), output_template.schema
    )


def _hash_buckets(words: Words) -> np.ndarray:
    return (words.hashes >> (64 - _BUCKET_BITS)).view(np.int64)


def _count_buckets(batches: Batches, domains: list[str]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(domains) << _BUCKET_BITS, np.int64)
    for batch in split_batches(batches):
        words = Words(batch["text"])
        domain_ids = index_in(batch["domain"], domains)
        np.add.at(
            counts, domain_ids[words.rows] << _BUCKET_BITS | _hash_buckets(words), 1
        )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})


def _predict(
    batches: Batches, classifier: DomainClassifier
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        buckets = _hash_buckets(words)
        logits = np.zeros((len(batch), len(classifier.domains)))
        for domain_id, log_likelihoods in enumerate(classifier.log_likelihoods):
            logits[:, domain_id] = np.bincount(
                words.rows, log_likelihoods[buckets], len(batch)
            )
        logits = (
            logits / np.sqrt(np.maximum(words.counts, 1))[:, None]
            + classifier.log_priors
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        posteriors = matrix_to_lists(exp_logits / exp_logits.sum(axis=1, keepdims=True))
        with_counts = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(words.counts)
        )
        yield with_counts.append_column("posteriors", posteriors)
