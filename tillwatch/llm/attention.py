"""A small causal self-attention network with manual backpropagation in NumPy.

A single attention head with a learned relative position bias is followed by a ReLU feed-forward
layer, each with a residual connection. A two-level hierarchical softmax predicts the next symbol's
group and then its index within the group, so a prediction costs about O(sqrt(vocabulary size)).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from tillwatch.llm.arrays import counts_to_offsets, row_indices, run_offsets

UNSCORED = -1

_GROUPS = 32
_MAX_LOGIT = 90
_LN2 = math.log(2)
# Sized so that a block's activations fit in the per-core CPU cache.
_WINDOWS_PER_BLOCK = 64


@dataclass(frozen=True)
class Network:
    """The network architecture. Weights are one flat vector, which is easy to transfer and average.

    Symbol ids are ordered by descending frequency, and ``groups`` holds the group offsets.
    """

    groups: np.ndarray
    width: int
    window: int

    @classmethod
    def for_counts(cls, counts: np.ndarray, width: int, window: int) -> Network:
        """Build a network with frequent symbols in small groups to speed up common predictions."""
        mass = counts_to_offsets(np.ceil(np.sqrt(counts)).astype(np.int64))
        return cls(run_offsets(mass[:-1] * _GROUPS // mass[-1]), width, window)

    def first_weights(self, counts: np.ndarray) -> np.ndarray:
        """Initialise weights to predict the unigram distribution. ``counts`` must be positive."""
        size = sum(map(math.prod, self._shapes().values()))
        weights = (
            np.random.default_rng(0).standard_normal(size, np.float32) / self.width
        )
        params = self._parts(weights)
        params.embedding *= self.width / 2
        params.distance[:] = -np.log1p(np.arange(self.window))
        params.group[:], params.symbol[:] = 0, 0
        group_totals = np.add.reduceat(counts, self.groups[:-1])
        params.group_bias[:] = np.log(group_totals / group_totals.sum())
        params.symbol_bias[:] = np.log(counts / group_totals[row_indices(self.groups)])
        return weights

    def scorer(
        self, weights: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that maps input windows and targets to natural log probabilities.

        Targets may cover just the last positions of each window. ``UNSCORED`` targets score 0.
        """
        params = self._prepared(weights)
        queries, keys, values = self._projections(params, params.embedding)
        joint_priors = (
            params.group_prior.astype(float)[self._group_of] * params.symbol_prior
        )

        def compute_log_probs(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
            output = np.empty((*targets.shape, self.width), weights.dtype)
            for start in range(0, len(inputs), _WINDOWS_PER_BLOCK):
                block = slice(start, start + _WINDOWS_PER_BLOCK)
                query_ids = inputs[block, -targets.shape[1] :]
                _forward(
                    params,
                    params.embedding.take(query_ids, axis=0),
                    queries.take(query_ids, axis=0),
                    keys.take(inputs[block], axis=0),
                    values.take(inputs[block], axis=0),
                    output[block],
                )
            indices, symbols, group_slices = self._by_group(targets)
            output = _flatten_to_2d(output).take(indices, axis=0)
            probs = joint_priors[symbols]
            for rows, cols in group_slices:
                group = self._group_of[cols.start]
                index_in_group = symbols[rows] - cols.start
                for matrix, prior, labels in (
                    (params.group, params.group_prior, group),
                    (params.symbol[:, cols], params.symbol_prior[cols], index_in_group),
                ):
                    scores = _unnormalised_softmax(output[rows] @ matrix)
                    target_scores = scores.take(
                        np.arange(0, scores.size, len(prior)) + labels
                    )
                    probs[rows] *= np.divide(target_scores, scores @ prior, dtype=float)
            log_probs = np.zeros(targets.size)
            log_probs[indices] = np.log(probs)
            return log_probs.reshape(targets.shape)

        return compute_log_probs

    def gradient(
        self, weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood over the scored targets."""
        gradient = np.zeros(len(weights), weights.dtype)
        params = self._prepared(weights)
        grads = self._parts(gradient)
        embedded = params.embedding.take(inputs, axis=0)
        query, key, value = self._projections(params, embedded)
        output = np.empty_like(embedded)
        attention, residual, hidden = _forward(
            params, embedded, query, key, value, output
        )

        d_output = self._prediction_slopes(params, grads, output, targets)
        grads.down[:] = _flatten_to_2d(hidden).T @ _flatten_to_2d(d_output)
        d_hidden = d_output @ params.down.T.copy()
        d_hidden *= hidden > 0
        grads.up[:] = _flatten_to_2d(residual).T @ _flatten_to_2d(d_hidden)
        # Reuse arrays that are no longer needed as output buffers, since they are still in cache.
        d_residual = np.matmul(d_hidden, params.up.T.copy(), out=residual)
        d_residual += d_output

        d_logits = d_residual @ value.mT
        d_logits *= attention
        d_value = np.matmul(attention.mT, d_residual, out=value)
        d_logits -= np.multiply(attention, _row_sums(d_logits), out=attention)
        causal = self._causal
        grads.distance[:] = np.bincount(
            self._distances[causal], d_logits.sum(axis=0)[causal]
        )
        d_logits *= _LN2
        d_query = np.matmul(d_logits, key, out=d_hidden)
        d_query /= self.width
        d_key = np.matmul(d_logits.mT, query, out=key)
        d_input, buffer = d_residual, query
        for name, d_projection in (
            ("query", d_query),
            ("key", d_key),
            ("value", d_value),
        ):
            getattr(grads, name)[:] = _flatten_to_2d(embedded).T @ _flatten_to_2d(
                d_projection
            )
            d_input += np.matmul(
                d_projection, getattr(params, name).T.copy(), out=buffer
            )
        flat_indices = self._embedding_cells.take(inputs, axis=0)
        np.add.at(grads.embedding.ravel(), flat_indices.ravel(), d_input.ravel())
        gradient /= int(np.count_nonzero(targets != UNSCORED))
        return gradient

    def _prediction_slopes(
        self,
        params: SimpleNamespace,
        grads: SimpleNamespace,
        output: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Fill ``grads`` for both softmax levels and overwrite ``output`` with its gradient."""
        indices, symbols, group_slices = self._by_group(targets)
        scored = _flatten_to_2d(output).take(indices, axis=0)
        group = self._group_of[symbols]
        rows, cols = zip(*group_slices)
        states = [scored[r] for r in rows]
        matrices = [params.symbol[:, c] for c in cols]
        # The extra last row stays zero and serves as the gradient of unscored positions.
        d_scored = np.zeros((len(indices) + 1, self.width), output.dtype)

        deltas = _logit_gradients(
            states, [params.group] * len(rows), [params.group_prior] * len(rows), group
        )
        partial_grads = np.empty((len(rows), *params.group.shape), output.dtype)
        for row_slice, state, delta, partial_grad in zip(
            rows, states, deltas, partial_grads
        ):
            np.matmul(state.T, delta, out=partial_grad)
            np.matmul(delta, params.group.T, out=d_scored[row_slice])
        grads.group[:] = (partial_grads * _LN2).sum(axis=0)
        grads.group_bias[:] = np.sum(list(map(np.add.reduce, deltas)), axis=0)

        priors = [params.symbol_prior[c] for c in cols]
        d_within_group = _flatten_to_2d(output)[: len(indices)]
        deltas = _logit_gradients(
            states, matrices, priors, symbols - self.groups[group]
        )
        for (row_slice, col_slice), state, delta, matrix in zip(
            group_slices, states, deltas, matrices
        ):
            # For a single-row group, ``dot`` is several times faster than ``matmul``.
            grads.symbol[:, col_slice] = state.T.dot(delta)
            np.add.reduce(delta, out=grads.symbol_bias[col_slice])
            np.matmul(delta, matrix.T, out=d_within_group[row_slice])
        grads.symbol *= _LN2

        d_scored[:-1] += d_within_group
        d_scored *= _LN2
        position_to_row = np.full(targets.shape, len(indices))
        position_to_row.put(indices, np.arange(len(indices)))
        return d_scored.take(position_to_row, axis=0, out=output, mode="clip")

    def _by_group(
        self, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        """Return scored indices and symbols sorted by group, and per-group (row, column) slices."""
        indices = np.flatnonzero(targets != UNSCORED)
        group = self._group_of[targets.ravel()[indices]]
        order = np.argsort(group, kind="stable")
        indices, group = indices[order], group[order]
        offsets = run_offsets(group)
        col_offsets = self.groups.tolist()
        group_slices = [
            (slice(*rows), slice(col_offsets[group_id], col_offsets[group_id + 1]))
            for rows, group_id in zip(
                pairwise(offsets.tolist()), group[offsets[:-1]].tolist()
            )
        ]
        return indices, targets.ravel()[indices], group_slices

    def _projections(
        self, params: SimpleNamespace, embedded: np.ndarray
    ) -> list[np.ndarray]:
        """Project symbol embeddings to queries, keys and values."""
        # Without scaling, attention collapses onto one position before the model learns which helps.
        return [
            embedded @ w for w in (params.query / self.width, params.key, params.value)
        ]

    def _prepared(self, weights: np.ndarray) -> SimpleNamespace:
        """Return the parameter views plus the input-independent attention mask and priors."""
        params = self._parts(weights)
        params.mask = np.where(
            self._causal, np.exp(params.distance).take(self._distances), 0
        )
        params.group_prior, params.symbol_prior = np.exp(params.group_bias), np.exp(
            params.symbol_bias
        )
        return params

    @cached_property
    def _group_of(self) -> np.ndarray:
        return row_indices(self.groups).astype(np.uint8)

    @cached_property
    def _causal(self) -> np.ndarray:
        return np.tri(self.window, dtype=bool)

    @cached_property
    def _distances(self) -> np.ndarray:
        return abs(np.subtract.outer(np.arange(self.window), np.arange(self.window)))

    @cached_property
    def _embedding_cells(self) -> np.ndarray:
        return np.arange(self.groups[-1] * self.width).reshape(-1, self.width)

    def _shapes(self) -> dict[str, tuple[int, ...]]:
        num_groups = len(self.groups) - 1
        vocab_size = int(self.groups[-1])
        return {
            "embedding": (vocab_size, self.width),
            **dict.fromkeys(
                ["query", "key", "value", "up", "down"], (self.width, self.width)
            ),
            "distance": (self.window,),
            "group": (self.width, num_groups),
            "group_bias": (num_groups,),
            "symbol": (self.width, vocab_size),
            "symbol_bias": (vocab_size,),
        }

    def _parts(self, weights: np.ndarray) -> SimpleNamespace:
        """Split the flat weight vector into named parameter views."""
        views, end = {}, 0
        for name, shape in self._shapes().items():
            start, end = end, end + math.prod(shape)
            views[name] = weights[start:end].reshape(shape)
        return SimpleNamespace(**views)


def _forward(
    params: SimpleNamespace,
    embedded: np.ndarray,
    query: np.ndarray,
    key: np.ndarray,
    value: np.ndarray,
    output: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fill ``output`` for the last positions of each window and return the activations."""
    mask = params.mask[-output.shape[1] :]
    attention = _unnormalised_softmax(query @ np.ascontiguousarray(key.mT), mask > 0)
    attention *= mask
    attention *= 1 / _row_sums(attention)
    residual = attention @ value
    residual += embedded
    hidden = residual @ params.up
    np.matmul(hidden.clip(0, np.inf, out=hidden), params.down, out=output)
    output += residual
    return attention, residual, hidden


def _logit_gradients(
    states: list[np.ndarray],
    matrices: list[np.ndarray],
    priors: list[np.ndarray],
    labels: np.ndarray,
) -> list[np.ndarray]:
    """Return softmax probabilities minus the one-hot ``labels`` for each block of ``states``.

    Most blocks are tiny, so they share one buffer to reduce the number of NumPy calls.
    """
    heights = [len(state) for state in states]
    widths = [len(prior) for prior in priors]
    row_sizes = np.repeat(widths, heights)
    offsets = counts_to_offsets(row_sizes)
    buffer, ones = np.empty(offsets[-1], states[0].dtype), np.ones(
        max(widths), states[0].dtype
    )
    bounds = pairwise(offsets[counts_to_offsets(heights)].tolist())
    blocks = [
        buffer[start:end].reshape(-1, width)
        for (start, end), width in zip(bounds, widths)
    ]
    for state, matrix, block in zip(states, matrices, blocks):
        np.matmul(state, matrix, out=block)
    if _needs_logit_shift(buffer):
        for block in blocks:
            _unnormalised_softmax(block)
    else:
        np.exp2(buffer, out=buffer)
    for block, prior in zip(blocks, priors):
        block *= prior
    sums = [block.dot(ones[:width]) for block, width in zip(blocks, widths)]
    buffer /= np.concatenate(sums).repeat(row_sizes)
    buffer[offsets[:-1] + labels] -= 1
    return blocks


def _needs_logit_shift(logits: np.ndarray) -> bool:
    return max(logits.max(), -logits.min()) > _MAX_LOGIT


def _unnormalised_softmax(
    logits: np.ndarray, mask: np.ndarray | bool = True
) -> np.ndarray:
    """Compute softmax numerators in place, in base 2 because NumPy's ``exp`` is slower.

    Subtracting each row's maximum (where ``mask`` is true) only changes the normalising constant,
    so that slow step is skipped unless there is a risk of overflow or underflow.
    """
    if _needs_logit_shift(logits):
        logits -= logits.max(axis=-1, keepdims=True, where=mask, initial=-np.inf)
        logits.clip(-_MAX_LOGIT, 0, out=logits)
    return np.exp2(logits, out=logits)


def _flatten_to_2d(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum the last axis with a matrix product, several times faster than ``sum`` on short axes."""
    sums = _flatten_to_2d(values) @ np.ones(values.shape[-1], values.dtype)
    return sums.reshape(*values.shape[:-1], 1)
