"""Resample a corpus to target source and domain weights, with soft domain membership.

Each document gets a sampling rate: its expected number of copies in the mix. It contributes its
token count times that rate to its source, and to each domain in proportion to its posterior.
Projected gradient descent finds bounded rates that minimise the squared error over all targets.

A gradient step has one value per source and domain, and a document's rate can be recomputed from
the step history. Executors thus hold no state between passes, and a pass only sums a few vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import Batches, lists_to_matrix, index_in
from tillwatch.llm.domains import fit_domain_classifier, predict_domains
from tillwatch.llm.scratch import store
from tillwatch.sources.tables import collect_model

MAX_SOURCES = 10_000

# Each pass tries every combination. The smallest step without momentum never increases the loss.
_STEP_LENGTHS = (0.5, 1, 2, 4, 8, 32)
_MOMENTA = (0, 0.3, 0.7)
_MIN_IMPROVEMENT = 1e-3
_MIN_BACKOFF = 0.005


def mix_documents(
    docs: DataFrame,
    labels: DataFrame,
    domain_weights: Mapping[str, float],
    source_weights: Mapping[str, float] | float = 1.0,
    token_share: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 0.002,
    max_passes: int = 50,
    seed: int = 0,
    enlarge: bool = False,
) -> DataFrame:
    """Compute a sampling rate and copy count for each document (``doc_id``, ``text``, ``source``).

    ``labels`` (``doc_id``, ``domain``) train the domain classifier. The target size is
    ``token_share`` times the corpus word count, split by source and domain weights within a
    relative ``tolerance``; missing weights default to zero. A numeric ``source_weights`` weights
    each source by its size raised to that power. Targets that are infeasible under ``max_rate`` are
    approximated as closely as possible. With ``enlarge``, the mix grows beyond ``token_share`` to
    the largest size that still satisfies the weights.

    Returns ``doc_id``, ``source``, ``n_tokens``, per-domain ``membership``, ``rate`` and
    ``copies``, which is the rate rounded up or down by a hash of the id.

    A null source is treated as ''. Texts without words contribute no tokens but still get a rate,
    and duplicate rows count separately. Weights of domains with no labelled documents are ignored.
    """
    if token_share < 0 or max_rate <= 0:
        raise ValueError(
            "Expected a token_share of at least 0, and a positive max_rate"
        )
    classifier = fit_domain_classifier(docs, labels)
    source = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")
    memberships = store(predict_domains(docs, classifier, source))
    source_rows = collect_model(
        memberships.select("source").distinct(), "sources", MAX_SOURCES
    )
    sources = sorted(name for (name,) in source_rows)
    domains = classifier.domains

    rates = _SamplingRates(sources, start=1.0, limit=np.inf)
    (available_tokens,) = _expected_token_totals(
        memberships, rates, np.zeros((1, len(sources) + len(domains)))
    )
    source_tokens, domain_tokens = np.split(available_tokens, [len(sources)])
    if not isinstance(source_weights, Mapping):
        source_weights = dict(zip(sources, source_tokens**source_weights))
    shares = np.append(
        _normalise_weights(source_weights, sources, source_tokens),
        _normalise_weights(domain_weights, domains, domain_tokens),
    )
    base_targets = source_tokens.sum() * shares
    # Cap the targets, or an infeasible target for a small group would dominate the loss.
    targets = np.minimum(token_share * base_targets, max_rate * available_tokens)
    rates = replace(rates, start=min(token_share, max_rate), limit=max_rate)
    enlarged_rates = enlarge and _fit_largest_mix(
        memberships, rates, available_tokens, base_targets, tolerance, max_passes
    )
    rates = enlarged_rates or _optimise_rates(
        memberships, rates, available_tokens, targets, tolerance, max_passes
    )

    schema = memberships.withColumn("rate", F.lit(None).cast("double")).schema
    domain_names = F.lit(domains).cast("array<string>")
    uniform_draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 24) / 2**40
    return memberships.mapInArrow(partial(_with_rates, rates=rates), schema).select(
        "doc_id",
        "source",
        "n_tokens",
        F.map_from_arrays(domain_names, "posteriors").alias("membership"),
        "rate",
        F.floor(F.col("rate") + uniform_draw).alias("copies"),
    )


@dataclass(frozen=True)
class _SamplingRates:
    """Sampling rates stored as gradient steps, each with an entry per source, then per domain."""

    sources: list[str]
    start: float
    limit: float
    steps: tuple[np.ndarray, ...] = ()

    def after(self, batch: pa.RecordBatch, candidate_steps: np.ndarray) -> np.ndarray:
        """Return the rates after one more step: a row per document and a column per candidate."""
        source_idx, posteriors = self.memberships(batch)
        steps = np.vstack([*self.steps, candidate_steps]).T
        deltas = steps[source_idx] + posteriors @ steps[len(self.sources) :]
        rates = np.full(len(batch), self.start, float)
        for delta in deltas.T[: len(self.steps)]:
            rates = np.clip(rates + delta, 0, self.limit)
        return np.clip(rates[:, None] + deltas[:, len(self.steps) :], 0, self.limit)

    def memberships(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return index_in(batch["source"], self.sources), lists_to_matrix(
            batch["posteriors"]
        )


def _normalise_weights(
    weights: Mapping[str, float], names: Sequence[str], available_tokens: np.ndarray
) -> np.ndarray:
    """Normalise the weights of non-empty groups, falling back to token counts if all are zero."""
    requested = np.array([weights.get(name, 0) for name in names], float) * (
        available_tokens > 0
    )
    if (requested < 0).any():
        raise ValueError("Weights cannot be negative")
    effective = requested if requested.any() else available_tokens
    return effective / (effective.sum() or 1)


def _fit_largest_mix(
    memberships: DataFrame,
    base_rates: _SamplingRates,
    available_tokens: np.ndarray,
    base_targets: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> _SamplingRates | None:
    """Fit the largest feasible multiple of ``base_targets`` above ``base_rates.start``, if any.

    The scarcest group gives an upper bound. Groups overlap, so a fit may fail below that bound too.
    Its residuals then act as shadow prices for the groups: no mix has a higher value than sampling
    every positively priced document at the maximum rate, which gives the next bound.
    """
    if not base_targets.any():
        return None
    share = (
        base_rates.limit
        * (available_tokens[base_targets > 0] / base_targets[base_targets > 0]).min()
    )
    backoff = _MIN_BACKOFF
    while share > base_rates.start:
        targets = share * base_targets
        rates = replace(base_rates, start=min(share, base_rates.limit))
        rates = _optimise_rates(
            memberships, rates, available_tokens, targets, tolerance, max_passes
        )
        (residual,) = targets - _expected_token_totals(
            memberships, rates, np.zeros((1, len(available_tokens)))
        )
        if _is_within_tolerance(residual, targets, tolerance):
            return rates
        shadow_prices = residual / np.maximum(available_tokens, 1)
        (best_totals,) = _expected_token_totals(
            memberships, replace(base_rates, start=0), 1e12 * shadow_prices[None]
        )
        bound = (
            shadow_prices @ best_totals / (shadow_prices @ base_targets)
            if shadow_prices @ base_targets > 0
            else share
        )
        share = min(bound, share * (1 - backoff))
        backoff = 2 * backoff
    return None


def _is_within_tolerance(
    residual: np.ndarray, targets: np.ndarray, tolerance: float
) -> bool:
    return (np.abs(residual) <= tolerance * targets + 0.5).all()


def _optimise_rates(
    memberships: DataFrame,
    rates: _SamplingRates,
    available_tokens: np.ndarray,
    targets: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> _SamplingRates:
    """Minimise squared residuals, weighted by inverse token count so small groups matter too."""
    scale = 1 / np.maximum(available_tokens, 1)
    residual, step = targets - rates.start * available_tokens, np.zeros(
        len(available_tokens)
    )
    for _ in range(max_passes):
        if _is_within_tolerance(residual, targets, tolerance):
            break
        choices = np.array(
            [
                step_size * residual * scale + momentum * step
                for step_size in _STEP_LENGTHS
                for momentum in _MOMENTA
            ]
        )
        candidate_residuals = targets - _expected_token_totals(
            memberships, rates, choices
        )
        best_idx = np.argmin(candidate_residuals**2 @ scale)
        if candidate_residuals[best_idx] ** 2 @ scale > (1 - _MIN_IMPROVEMENT) * (
            residual**2 @ scale
        ):
            break
        residual, step = candidate_residuals[best_idx], choices[best_idx]
        rates = replace(rates, steps=(*rates.steps, step))
    return rates


def _expected_token_totals(
    memberships: DataFrame, rates: _SamplingRates, choices: np.ndarray
) -> np.ndarray:
    """Compute the expected tokens per group for each candidate step, in one pass over the data."""
    partial_sums = memberships.mapInArrow(
        partial(_sum_tokens, rates=rates, choices=choices), "cell bigint, tokens double"
    )
    totals = np.zeros(choices.shape)
    for cell, tokens in partial_sums.groupBy("cell").sum("tokens").collect():
        totals.flat[cell] = tokens
    # Round off floating-point noise from the summation order, so that reruns take the same steps.
    return totals.round(2)


def _sum_tokens(
    batches: Batches, rates: _SamplingRates, choices: np.ndarray
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(choices.shape[::-1])
    for batch in filter(len, batches):
        source_idx, posteriors = rates.memberships(batch)
        tokens = rates.after(batch, choices) * batch["n_tokens"].to_numpy()[:, None]
        np.add.at(totals, source_idx, tokens)
        totals[len(rates.sources) :] += posteriors.T @ tokens
    yield pa.record_batch({"cell": np.arange(totals.size), "tokens": totals.T.ravel()})


def _with_rates(batches: Batches, rates: _SamplingRates) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        zero_step = np.zeros((1, len(rates.sources) + len(batch["posteriors"][0])))
        yield batch.append_column("rate", pa.array(rates.after(batch, zero_step)[:, 0]))
