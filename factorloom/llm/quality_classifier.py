"""Model-based quality filtering: logistic regression on hashed word n-grams.

Training uses FTRL-Proximal updates (McMahan et al., 2013). In each epoch, one task per shard trains
from the broadcast optimizer state, and Spark averages the resulting deltas.
Scoring is one sparse dot product per document and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from string import ascii_letters, digits, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    concat_ranges,
    mix64,
    sigmoid,
    split_batches,
    slice_texts,
)
from factorloom.llm.frames import settle
from factorloom.operators.joins import LookupTable

TEXT_BATCH_BYTES = 2**18

_SPACE, _WORD, _MARK = range(3)
_BYTE_KINDS = np.full(256, _MARK, np.uint8)
_BYTE_KINDS[list(whitespace.encode())] = _SPACE
_BYTE_KINDS[[*(ascii_letters + digits).encode(), *range(128, 256)]] = _WORD

# Sentinel hashes for a consecutively repeated word, the intercept, and the first length bucket.
_DITTO, _INTERCEPT, _SHORTEST = range(3)


@dataclass(frozen=True)
class ClassifierConfig:
    """Feature hashing settings and training hyperparameters.

    Attributes:
        hash_bits: The model has ``2**hash_bits`` weights, regardless of corpus size.
        max_ngram: Maximum n-gram length, in words.
        max_examples: Maximum number of labelled documents to train on, sampled by id hash.
        n_shards: Number of parallel training tasks.
        alpha, beta: The per-weight learning rate is ``alpha / (beta + norm of its gradients)``.
        l1, l2: Regularisation strengths; `l1` sets the weights of rare features to exactly zero.
    """

    hash_bits: int = 20
    max_ngram: int = 2
    max_examples: int = 100_000
    n_shards: int = 8
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` has the `features` and `values` at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression model with one weight per hashed feature."""

    weights: np.ndarray
    config: ClassifierConfig

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: ClassifierConfig = ClassifierConfig(),
    ) -> QualityClassifier:
        """Train on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in `labels`.

        Null ids and other labels are ignored, multiple labels for one id are averaged, and each
        duplicate document counts as a separate example. Without examples every score is 0.5.
        """
        spark = docs.sparkSession
        sampled_labels = (
            labels.selectExpr("doc_id", "double(label) AS label")
            .filter("doc_id IS NOT NULL AND label IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.avg("label").alias("label"))
            .orderBy(F.xxhash64("doc_id"))
            .limit(config.max_examples)
        )
        texts = docs.select("doc_id", "text")
        examples = settle(
            LookupTable.of(sampled_labels).attach_to(texts, ["doc_id"], "text")
        )
        shard_id = F.pmod(F.hash("doc_id"), F.lit(config.n_shards))
        state = np.zeros((2, 2**config.hash_bits))
        for epoch in range(config.epochs):
            broadcast_state = spark.sparkContext.broadcast(state)
            deltas = settle(
                examples.repartitionById(config.n_shards, shard_id)
                .sortWithinPartitions(F.xxhash64(F.lit(epoch), "doc_id"), "text")
                .mapInArrow(
                    partial(_train_shard, broadcast_state, config),
                    "feature int, z double, norm double",
                )
                .groupBy("feature")
                .agg(F.sum("z").alias("z"), F.sum("norm").alias("norm"))
            ).toArrow()
            broadcast_state.destroy()
            delta_sums = np.array([deltas["z"].to_numpy(), deltas["norm"].to_numpy()])
            state[:, deltas["feature"].to_numpy()] += delta_sums / config.n_shards
        return cls(_ftrl_weights(*state, config).astype(np.float32), config)

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability of label 1, using only the full text. Null is treated as empty."""
        broadcast_weights = SparkSession.active().sparkContext.broadcast(self.weights)
        config = self.config

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for rows in slice_texts(texts, TEXT_BATCH_BYTES):
                bounds, features, values = hash_ngrams(texts[rows], config)
                margins[rows] = np.add.reduceat(
                    broadcast_weights.value[features] * values, bounds[:-1]
                )
            return pa.array(sigmoid(margins))

        return quality_score(text)

    def keep_accepted(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return rows whose ``text`` scores at least `min_score`, unchanged and with duplicates."""
        return docs.filter(self.score("text") >= min_score)


def hash_ngrams(texts: pa.Array, config: ClassifierConfig) -> SparseRows:
    """Encode each text as an L2-normalised n-gram vector plus intercept and log-length features.

    A run of punctuation counts as a word. A word equal to the previous one is replaced with a
    sentinel, so consecutive repetition produces the same feature whichever word is repeated.
    """
    row_ids, word_hashes = _hash_words(texts)
    word_hashes[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    ] = _DITTO

    def pack_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        features = (mix64(hashes) >> (64 - config.hash_bits)).astype(np.int64)
        return (rows << config.hash_bits) | features

    ngram_keys = [pack_keys(row_ids, word_hashes)]
    ngram_hashes = word_hashes
    for offset in range(1, config.max_ngram):
        ngram_hashes = (ngram_hashes[:-1] + offset) * GOLDEN_GAMMA + word_hashes[
            offset:
        ]
        ngram_keys.append(
            pack_keys(row_ids[offset:], ngram_hashes)[
                row_ids[offset:] == row_ids[:-offset]
            ]
        )
    keys, counts = np.unique(np.concatenate(ngram_keys), return_counts=True)
    key_rows = keys >> config.hash_bits
    all_rows = np.arange(len(texts))
    totals = np.bincount(key_rows, counts, len(texts))
    values = np.sqrt(counts / totals[key_rows])

    length_buckets = _SHORTEST + (2 * np.log2(1 + totals)).astype(np.int64)
    for sentinels in (np.full(len(texts), _INTERCEPT), length_buckets):
        extra_keys = pack_keys(all_rows, sentinels)
        positions = np.searchsorted(keys, extra_keys)
        keys = np.insert(keys, positions, extra_keys)
        values = np.insert(values, positions, 1.0)
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1) << config.hash_bits)
    return SparseRows(bounds, keys & (2**config.hash_bits - 1), values)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, text_bounds = flatten_bytes(texts)
    byte_kinds = _BYTE_KINDS[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_kinds[1:] != byte_kinds[:-1]
    is_boundary[text_bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    offset_in_token = concat_ranges(np.zeros_like(starts), np.diff(boundaries))
    hashes = np.add.reduceat(mix64(offset_in_token << 8 | data), starts)
    is_word = byte_kinds[starts] != _SPACE
    return np.searchsorted(text_bounds, starts[is_word], "right") - 1, hashes[is_word]


def _train_shard(
    state: Broadcast[np.ndarray],
    config: ClassifierConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train one epoch on a shard and yield the per-feature state deltas.

    `z` is the sum of the adjusted gradients and `norm` is the L2 norm of the gradient history.
    """
    z, norm = state.value.copy()
    for batch in split_batches(batches, TEXT_BATCH_BYTES):
        bounds, features, values = hash_ngrams(batch["text"], config)
        for label, (start, end) in zip(
            batch["label"].to_pylist(), pairwise(bounds), strict=True
        ):
            active, x = features[start:end], values[start:end]
            old_z, old_norm = z[active], norm[active]
            weights = _ftrl_weights(old_z, old_norm, config)
            gradient = (sigmoid((weights * x).sum()) - label) * x
            new_norm = np.sqrt(old_norm**2 + gradient**2)
            z[active] = (
                old_z + gradient - (new_norm - old_norm) / config.alpha * weights
            )
            norm[active] = new_norm
    z_delta = z - state.value[0]
    norm_delta = norm - state.value[1]
    updated_features = np.flatnonzero(z_delta).astype(np.int32)
    columns = [
        updated_features,
        z_delta[updated_features],
        norm_delta[updated_features],
    ]
    yield pa.record_batch(columns, ["feature", "z", "norm"])


def _ftrl_weights(
    z: np.ndarray, norm: np.ndarray, config: ClassifierConfig
) -> np.ndarray:
    """Compute the closed-form FTRL weights, which minimise the regularised cumulative loss."""
    return (z.clip(-config.l1, config.l1) - z) / (
        (config.beta + norm) / config.alpha + config.l2
    )
