"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

Training examples are hash-partitioned into shards. In each epoch, every shard runs online updates from the same
initial state, and the resulting states are averaged. Scoring is one sparse dot product per document, with no shuffle.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, lit, pmod, xxhash64

from loadlens.execution import checkpoint
from loadlens.llm.arrays import (
    ASCII_SPACE,
    TextBuffer,
    ngram_hashes,
    ngram_starts,
    slice_batches_by_bytes,
)
from loadlens.llm.corpus import prepare_texts
from loadlens.llm.workers import Batches, map_batches

# Tokenize words and punctuation runs separately, so markup maps to the same feature regardless of the adjacent word.
_BYTE_CLASSES = np.ones(256, np.uint8)
_BYTE_CLASSES[ASCII_SPACE] = 0
_BYTE_CLASSES[list(string.punctuation.encode())] = 2

_BIAS = 0
_STATE_BLOCKS = 64


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes n-grams of 1 to ``max_gram`` tokens into ``2 ** bits`` features.

    Feature 0 is the bias. An n-gram that is immediately repeated maps to feature n regardless of its tokens,
    so repetition is detected even for words not seen in training.
    """

    bits: int = 18
    max_gram: int = 2

    def of(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse ``(rows, features, values)`` sorted by row. Values are sqrt(relative frequency in the text)."""
        text = TextBuffer.of(column)
        tokens = text.runs(_BYTE_CLASSES)
        hashes = text.hashes(tokens)
        keys = [np.arange(len(column)) << self.bits | _BIAS]
        for length in range(1, self.max_gram + 1):
            ngrams = ngram_hashes(hashes, length)
            starts = ngram_starts(tokens.rows, length)
            features = np.maximum(
                (ngrams >> (64 - self.bits)).view(np.int64), self.max_gram + 1
            )
            pair_starts = ngram_starts(tokens.rows, 2 * length)
            features[
                pair_starts[ngrams[pair_starts] == ngrams[pair_starts + length]]
            ] = length
            keys.append(tokens.rows[starts] << self.bits | features[starts])
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = keys >> self.bits
        features = keys & (2**self.bits - 1)
        ngrams_per_row = np.maximum(np.bincount(rows, counts) - 1, 1)
        return (
            rows,
            features,
            np.where(features == _BIAS, 1.0, np.sqrt(counts / ngrams_per_row[rows])),
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL with per-feature learning rate ``alpha / (beta + sqrt(sum(gradient ** 2)))``. ``l1`` induces sparsity."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute regularised weights from the adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state``, whose two rows are ``z`` and ``n``, in place with one example."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        updated_n = n + gradient**2
        state[0, features] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, features] = updated_n


@dataclass(frozen=True, eq=False)
class QualityModel:
    features: FeatureHasher
    weights: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    hasher: FeatureHasher = FeatureHasher(),
    ftrl: FtrlOptimizer = FtrlOptimizer(),
    epochs: int = 4,
    max_examples: int = 50_000,
    shard_examples: int = 2_000,
) -> QualityModel:
    """Train on the full text of the documents in ``labels``, which has ``doc_id`` and ``label`` (0 or 1) columns.

    The sample is capped at the ``max_examples`` labelled ids with the smallest hash. The model depends only on the
    data, not on the cluster. Null ids and labels are ignored, and duplicate ids use their mean label and smallest
    text. If there are no examples, all weights are 0.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) as doc_id", "double(label) as label"
    ).dropna()
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
    )
    sample = checkpoint(sample.limit(max_examples))
    num_shards = max(math.ceil(sample.count() / shard_examples), 1)
    examples = checkpoint(
        prepare_texts(docs)
        .join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("shard", pmod(F.hash("doc_id"), lit(num_shards)))
        .repartitionById(num_shards, "shard")
    )
    state = np.zeros((2, 2**hasher.bits))
    for epoch in range(epochs):
        state = _train_epoch(
            examples.withColumn("turn", xxhash64("doc_id", lit(epoch))),
            state,
            hasher,
            ftrl,
        )
    return QualityModel(hasher, ftrl.weights(*state))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (probability of label 1) for each row. Null or empty texts use only the bias."""
    hasher = model.features
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches):
            rows, features, values = hasher.of(batch["text"])
            logits = np.bincount(rows, weights.value[features] * values)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": _sigmoid(logits)}
            )

    return map_batches(prepare_texts(docs), score_batches, "doc_id long, score double")


def _train_epoch(
    examples: DataFrame, state: np.ndarray, hasher: FeatureHasher, ftrl: FtrlOptimizer
) -> np.ndarray:
    """Train each shard from ``state`` and return the mean state. Each partition of ``examples`` is one shard."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Batches) -> Batches:
        if not (shard := list(batches)):
            return
        local_state = broadcast_state.value.copy()
        for batch in slice_batches_by_bytes(
            pa.Table.from_batches(shard).sort_by("turn").to_batches()
        ):
            rows, features, values = hasher.of(batch["text"])
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            for start, stop, label in zip(
                offsets, offsets[1:], batch["label"].to_pylist()
            ):
                ftrl.learn(local_state, features[start:stop], values[start:stop], label)
        blocks = [
            block.tobytes()
            for block in np.array_split(
                local_state.astype(np.float32).ravel(), _STATE_BLOCKS
            )
        ]
        yield pa.record_batch({"block": np.arange(_STATE_BLOCKS), "state": blocks})

    def average_states(block: pa.Table) -> pa.Table:
        # Sort the states so that floating-point rounding is deterministic across runs.
        states = [
            np.frombuffer(serialized, np.float32)
            for serialized in sorted(block["state"].to_pylist())
        ]
        return pa.table(
            {
                "block": block["block"][:1],
                "state": [np.mean(states, 0, np.float64).tobytes()],
            }
        )

    schema = "block long, state binary"
    shard_states = map_batches(examples, train_shard, schema)
    means = sorted(
        shard_states.groupBy("block").applyInArrow(average_states, schema).collect()
    )
    broadcast_state.destroy()
    return (
        np.frombuffer(b"".join(row.state for row in means)).reshape(state.shape)
        if means
        else state
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
