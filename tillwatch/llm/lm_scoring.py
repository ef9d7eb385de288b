"""Distributed training of a self-attention language model, and text scoring with that model.

Training is data-parallel: in each round, every replica trains a copy of the weights on its shard of
the corpus, and the copies are averaged. A larger corpus adds replicas instead of lengthening tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    Batches,
    split_batches,
    from_blobs,
    splitmix64,
    concat_ranges,
    run_offsets,
    to_blobs,
)
from tillwatch.llm.attention import UNSCORED, Network
from tillwatch.llm.byte_pairs import BytePairEncoder, read_subwords
from tillwatch.llm.corpus import repartition_if_small, select_texts
from tillwatch.llm.scratch import store
from tillwatch.llm.words import Words

_WINDOWS_PER_STEP = 64
_WINDOWS_PER_SCORING_BATCH = 1024
_WINDOWS_PER_DEAL = 131072
_REPLICAS_PER_AVERAGE = 32
_ADAM_BLOCK_SIZE = 32768
_REPLICA_WINDOWS_SCHEMA = "replica int, draws binary, windows binary"
_REPLICA_WEIGHTS_SCHEMA = "replica bigint, windows bigint, weights binary"


@dataclass(frozen=True)
class EncodedTexts:
    """Tokenized texts as ``rows`` of ``doc_id`` and binary token ``ids``.

    Each sequence ends with ``end_id``, an end-of-text token outside the tokenizer's vocabulary.
    """

    rows: DataFrame
    end_id: int

    def where(self, condition: Column) -> EncodedTexts:
        return replace(self, rows=self.rows.where(condition))


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training schedule.

    The ``symbols`` most frequent subwords are predicted from their context. The rest share one
    out-of-vocabulary symbol, whose probability is split by their counts. Counting and training both
    cover the whole corpus: every window is assigned to one of the ``rounds``. If a round would get
    less than a ``share`` fraction of the windows, or too few to fill one replica, all windows are
    repeated equally often in other rounds; ``share=1`` makes each round a full epoch.
    """

    symbols: int = 4096
    width: int = 32
    window: int = 32
    rounds: int = 4
    share: float = 0.0
    windows_per_replica: int = 16384
    learning_rate: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A network with its weights and vocabulary mapping.

    For each subword id, ``symbols`` holds its symbol and ``log_shares`` its log probability given
    that symbol.
    """

    symbols: np.ndarray
    log_shares: np.ndarray
    network: Network
    weights: np.ndarray


def encode_texts(docs: DataFrame, ranks_path: str) -> EncodedTexts:
    """ASCII-lowercase and tokenize documents (``doc_id``, ``text``), materialising the result."""
    subwords = read_subwords(ranks_path)
    encode = partial(_encode, subwords=subwords)
    tokenized = store(
        repartition_if_small(select_texts(docs)).mapInArrow(
            encode, "doc_id bigint, ids binary"
        )
    )
    return EncodedTexts(tokenized, end_id=len(subwords))


def train_language_model(
    encoded: EncodedTexts, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train deterministically on ``encoded``. An empty corpus gives a uniform distribution."""
    counts = np.zeros(encoded.end_id + 1, np.int64)
    partial_counts = encoded.rows.mapInArrow(
        partial(_count_ids, end_id=encoded.end_id), "id bigint, count bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    model = _init_model(counts, config)

    num_windows = counts.sum() / config.window
    fraction = min(
        1, max(config.share, config.windows_per_replica / max(num_windows, 1))
    )
    passes = max(1, math.ceil(fraction * config.rounds))
    windows_per_round = num_windows * passes / max(config.rounds, 1)
    replicas = max(1, round(windows_per_round / config.windows_per_replica))
    sample_windows = partial(
        _sample_windows, model=model, rounds=config.rounds, passes=passes
    )
    for turn in range(config.rounds if num_windows else 0):
        rates = [
            config.learning_rate * (1 - i / config.rounds) for i in (turn, turn + 1)
        ]
        assign_to_replicas = partial(
            _partition_windows,
            draw=partial(sample_windows, turn=turn),
            replicas=replicas,
        )
        replica_weights = (
            encoded.rows.mapInArrow(assign_to_replicas, _REPLICA_WINDOWS_SCHEMA)
            .repartitionById(replicas, "replica")
            .mapInArrow(
                partial(_train_replica, model=model, rates=rates),
                _REPLICA_WEIGHTS_SCHEMA,
            )
        )
        for _ in range(
            math.ceil(math.log2(replicas) / math.log2(_REPLICAS_PER_AVERAGE))
        ):
            groups = replica_weights.withColumn(
                "replica", F.floor(F.col("replica") / _REPLICAS_PER_AVERAGE)
            )
            replica_weights = groups.groupBy("replica").applyInArrow(
                _average_weights, _REPLICA_WEIGHTS_SCHEMA
            )
        for average in replica_weights.collect():
            model = replace(model, weights=np.frombuffer(average.weights, np.float32))
    return model


def score_texts(
    encoded: EncodedTexts, model: LanguageModel, overlap: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``n_subwords`` and ``score``, the log10 probability of each text.

    Texts are scored in sliding windows that reuse the previous window's last ``overlap`` tokens as
    context, so every token, including end-of-text, is scored exactly once. A null or empty text has
    only the end-of-text token. Rows with the same ``doc_id`` are treated as parts of one document,
    and their counts and scores are summed.
    """
    if not 0 <= overlap < model.network.window:
        raise ValueError("The overlap must be shorter than the model's window")
    scored = encoded.rows.mapInArrow(
        partial(_score, model=model, overlap=overlap),
        "doc_id bigint, n_subwords bigint, score double",
    )
    return scored.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in scored.columns[1:])
    )


def _init_model(counts: np.ndarray, config: TrainingConfig) -> LanguageModel:
    ids_by_frequency = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    frequent_ids = ids_by_frequency[: min(config.symbols, len(counts)) - 1]
    symbols = np.full(len(counts), len(frequent_ids), np.int32)
    symbols[frequent_ids] = np.arange(len(frequent_ids))
    symbol_counts = np.bincount(symbols, counts + 1)
    log_shares = np.log((counts + 1) / symbol_counts[symbols])
    # Add-one smoothing splits the out-of-vocabulary probability, but must not inflate its total.
    symbol_counts[-1] = counts[symbols == len(frequent_ids)].sum() + 1
    network = Network.for_counts(symbol_counts, config.width, config.window)
    return LanguageModel(
        symbols, log_shares, network, network.first_weights(symbol_counts)
    )


def _id_dtype(end_id: int) -> str:
    return "<u2" if end_id < 2**16 else "<u4"


def _symbol_dtype(model: LanguageModel) -> str:
    return "<i2" if model.network.groups[-1] <= 2**15 else "<i4"


def _encode(batches: Batches, subwords: list[bytes]) -> Iterator[pa.RecordBatch]:
    encoder = BytePairEncoder(subwords)
    end_id = len(subwords)
    for batch in split_batches(batches):
        ids, offsets = encoder.encode(Words(batch["text"], lower=True), end_id)
        blobs = to_blobs(ids.astype(_id_dtype(end_id)), offsets)
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": blobs})


def _count_ids(batches: Batches, end_id: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(end_id + 1, np.int64)
    for batch in split_batches(batches, "ids"):
        counts += np.bincount(
            from_blobs(batch["ids"], _id_dtype(end_id))[0], minlength=len(counts)
        )
    yield pa.record_batch({"id": np.flatnonzero(counts), "count": counts[counts > 0]})


class _Windows:
    """Context windows over a batch of encoded texts. Context never crosses a text boundary."""

    def __init__(self, batch: pa.RecordBatch, model: LanguageModel, overlap: int):
        self.ids, self.offsets = from_blobs(
            batch["ids"], _id_dtype(len(model.symbols) - 1)
        )
        self._symbols = model.symbols
        self._overlap = overlap
        self._places = np.arange(model.network.window)
        # Every text is preceded by an end-of-text token, which doubles as its start token.
        padded = np.pad(self.ids, (1, model.network.window), mode="wrap")
        self._spans = sliding_window_view(padded, model.network.window + 1)
        stride = model.network.window - overlap
        window_counts = np.maximum(
            (np.diff(self.offsets) - overlap - 1) // stride + 1, 1
        )
        self.rows = np.repeat(np.arange(len(batch)), window_counts)
        self.starts = concat_ranges(0, window_counts) * stride

    def read(self, chosen: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inputs and targets of the windows indexed by ``chosen``."""
        rows = self.rows[chosen]
        starts = self.starts[chosen]
        window_offsets = self.offsets[rows] + starts
        target_mask = self._places < (self.offsets[rows + 1] - window_offsets)[:, None]
        target_mask[starts > 0, : self._overlap] = False
        spans = self._symbols.take(self._spans[window_offsets])
        return spans[:, :-1], np.where(target_mask, spans[:, 1:], UNSCORED)


def _sample_windows(
    batch: pa.RecordBatch, model: LanguageModel, rounds: int, passes: int, turn: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shuffle key and span (first input plus targets) of each window in round ``turn``.

    Each window is sampled in ``passes`` rounds. Its shuffle key determines its replica and its
    position in that replica's training order.
    """
    windows = _Windows(batch, model, overlap=0)
    window_ids = splitmix64(batch["doc_id"].to_numpy())[
        windows.rows
    ] + windows.starts.view(np.uint64)
    # Shuffle keys determine the replica, so rounds are assigned with a separate hash.
    round_hashes = splitmix64(window_ids, rounds).view(np.int64)
    chosen = np.flatnonzero((turn - round_hashes % rounds) % rounds < passes)
    inputs, targets = windows.read(chosen)
    spans = np.hstack([inputs[:, :1], targets]).astype(_symbol_dtype(model))
    return splitmix64(window_ids[chosen], turn).view(np.int64), spans


def _partition_windows(
    batches: Batches, draw: Callable, replicas: int
) -> Iterator[pa.RecordBatch]:
    """Group sampled windows by replica, packing many per row to reduce Spark's per-row overhead."""

    def pack_by_replica(samples: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        shuffle_keys, spans = map(np.concatenate, zip(*samples))
        replica = (shuffle_keys % replicas).astype(np.int32)
        order = np.argsort(replica)
        offsets = run_offsets(replica[order])
        return pa.record_batch(
            {
                "replica": replica[order[offsets[:-1]]],
                "draws": to_blobs(shuffle_keys[order], offsets),
                "windows": to_blobs(spans[order].ravel(), offsets * spans.shape[1]),
            }
        )

    buffer: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in split_batches(batches, "ids"):
        buffer.append(draw(batch))
        if sum(len(shuffle_keys) for shuffle_keys, _ in buffer) >= _WINDOWS_PER_DEAL:
            yield pack_by_replica(buffer)
            buffer = []
    if buffer:
        yield pack_by_replica(buffer)


def _sort_sampled_windows(packed: pa.RecordBatch, model: LanguageModel) -> np.ndarray:
    """Sort windows by shuffle key, breaking ties from duplicate document ids by window bytes."""
    shuffle_keys = from_blobs(packed["draws"], "i8")[0]
    spans = from_blobs(packed["windows"], _symbol_dtype(model))[0].reshape(
        len(shuffle_keys), -1
    )
    return spans[np.lexsort([spans.view(f"S{spans[0].nbytes}").ravel(), shuffle_keys])]


def _train_replica(
    batches: Batches, model: LanguageModel, rates: list[float]
) -> Iterator[pa.RecordBatch]:
    """Run one pass of Adam over a replica's windows.

    The learning rate decays linearly from ``rates[0]`` towards ``rates[1]``.
    """
    batches = list(filter(len, batches))
    if not batches:
        return
    packed = pa.concat_batches(batches)
    spans = _sort_sampled_windows(packed, model)
    targets = spans[:, 1:]
    examples = np.stack(
        [spans[:, :-1] * (targets != UNSCORED), targets], axis=1, dtype=np.int32
    )
    minibatches = np.array_split(examples, math.ceil(len(examples) / _WINDOWS_PER_STEP))
    weights = model.weights.copy()
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    lr_schedule = np.linspace(*rates, len(minibatches), endpoint=False).tolist()
    for step, (minibatch, lr) in enumerate(zip(minibatches, lr_schedule), start=1):
        gradient = model.network.gradient(weights, minibatch[:, 0], minibatch[:, 1])
        # The first moment is not bias-corrected, which acts as a warmup for each pass.
        _adam_step(
            weights,
            gradient,
            first_moment,
            second_moment,
            lr * math.sqrt(1 - 0.99**step),
        )
    yield _to_weights_batch(packed["replica"][0].as_py(), len(spans), weights)


def _adam_step(
    weights: np.ndarray,
    gradient: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
    lr: float,
) -> None:
    """Apply one Adam update in place, in cache-sized blocks. Overwrites ``gradient``."""
    for start in range(0, len(weights), _ADAM_BLOCK_SIZE):
        block = slice(start, start + _ADAM_BLOCK_SIZE)
        grad = gradient[block]
        m = first_moment[block]
        v = second_moment[block]
        update = grad - m
        update *= 0.1
        m += update
        grad *= grad
        grad -= v
        grad *= 0.01
        v += grad
        denominator = np.sqrt(v, out=grad)
        denominator += 1e-6
        np.multiply(m, lr, out=update)
        update /= denominator
        weights[block] -= update


def _average_weights(team: pa.Table) -> pa.Table:
    team = team.sort_by("weights")
    replica_weights = from_blobs(team["weights"], "f4")[0]
    window_counts = team["windows"].to_numpy()
    weights = (window_counts / window_counts.sum()).astype(
        np.float32
    ) @ replica_weights.reshape(len(team), -1)
    return pa.table(
        _to_weights_batch(team["replica"][0].as_py(), window_counts.sum(), weights)
    )


def _to_weights_batch(
    replica: int, windows: int, weights: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"replica": [replica], "windows": [windows], "weights": [weights.tobytes()]}
    )


def _score(
    batches: Batches, model: LanguageModel, overlap: int
) -> Iterator[pa.RecordBatch]:
    score_windows = model.network.scorer(model.weights)
    for batch in split_batches(batches, "ids"):
        windows = _Windows(batch, model, overlap)
        totals = np.add.reduceat(model.log_shares[windows.ids], windows.offsets[:-1])
        for window_mask, context_length in (
            (windows.starts == 0, 0),
            (windows.starts > 0, overlap),
        ):
            window_indices = np.flatnonzero(window_mask)
            for start in range(0, len(window_indices), _WINDOWS_PER_SCORING_BATCH):
                chosen = window_indices[start : start + _WINDOWS_PER_SCORING_BATCH]
                inputs, targets = windows.read(chosen)
                log_probs = score_windows(inputs, targets[:, context_length:].copy())
                np.add.at(totals, windows.rows[chosen], log_probs.sum(axis=1))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_subwords": np.diff(windows.offsets),
                "score": totals / math.log(10),
            }
        )
