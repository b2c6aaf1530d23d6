"""A quality classifier: pooled random-indexing vectors and a calibrated two-layer network."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from fragboard.llm.training import (
    minimize_with_adam,
    bounded_sample,
    fit_temperature,
    take_deterministic_sample,
    softmax,
)
from fragboard.llm.word_vectors import RandomIndexing

MAX_EXAMPLES = 20_000
THRESHOLD = 0.5

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 1200
_BATCH_SIZE = 128
_L2_PENALTY = 0.2
_NUM_FOLDS = 3


@dataclass(frozen=True)
class Network:
    """A binary classifier with one ReLU hidden layer and output logits for labels 0 and 1."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, seed: int) -> "Network":
        """Train on all examples. If either class is missing, predict the smoothed class prior."""
        rng = np.random.default_rng(seed)
        shape = (features.shape[1], _HIDDEN_UNITS)
        hidden = rng.normal(0, shape[0] ** -0.5, shape)
        hidden_bias = np.zeros(_HIDDEN_UNITS)
        class_counts = np.bincount(labels, minlength=2)
        output = rng.normal(0, 0.2, (_HIDDEN_UNITS, 2))
        output_bias = np.log1p(class_counts)
        if not class_counts.all():
            return cls(hidden, hidden_bias, np.zeros_like(output), output_bias)
        mean = features.mean(axis=0)
        scale = features.std(axis=0)
        scale += np.median(scale) + 1e-6
        scaled_features = (features - mean) / scale
        targets = np.eye(2)[labels]
        weight_decay = _L2_PENALTY / len(labels)

        def compute_gradients() -> tuple[np.ndarray, ...]:
            batch = rng.integers(len(labels), size=_BATCH_SIZE)
            activations = np.maximum(scaled_features[batch] @ hidden + hidden_bias, 0)
            output_error = (
                softmax(activations @ output + output_bias) - targets[batch]
            ) / _BATCH_SIZE
            hidden_error = (output_error @ output.T) * (activations > 0)
            return (
                scaled_features[batch].T @ hidden_error + weight_decay * hidden,
                hidden_error.sum(axis=0),
                activations.T @ output_error + weight_decay * output,
                output_error.sum(axis=0),
            )

        minimize_with_adam(
            (hidden, hidden_bias, output, output_bias),
            compute_gradients,
            _TRAINING_STEPS,
            rate=0.01,
        )
        unscaled_weights = hidden / scale[:, None]
        return cls(
            unscaled_weights, hidden_bias - mean @ unscaled_weights, output, output_bias
        )

    @classmethod
    def fit_calibrated(
        cls, features: np.ndarray, labels: np.ndarray, seed: int
    ) -> "Network":
        """Train with `fit`, then calibrate the temperature on out-of-fold logits."""
        network = cls.fit(features, labels, seed)
        if np.bincount(labels, minlength=2).min() < _NUM_FOLDS:
            return network
        folds = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
        logits = np.empty((len(labels), 2))
        for holdout_mask in (folds == fold for fold in range(_NUM_FOLDS)):
            fold_model = cls.fit(features[~holdout_mask], labels[~holdout_mask], seed)
            logits[holdout_mask] = fold_model.logits(features[holdout_mask])
        return replace(network, temperature=fit_temperature(logits, labels))

    def logits(self, features: np.ndarray) -> np.ndarray:
        activations = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        return activations @ self.output + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return softmax(self.logits(features) / self.temperature)[:, 1]


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a rater would label a document good, using only its text."""

    indexing: RandomIndexing
    vectors: Broadcast
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        indexing: RandomIndexing = RandomIndexing(),
    ) -> "QualityClassifier":
        """Train word vectors on all ``docs`` and the network on at most ``max_examples`` labels.

        ``labels`` has columns ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values,
        nulls, and labels for documents that are missing or have no words are ignored; duplicate
        rows count once. With no training examples, every text that contains words scores 0.5.
        """
        vectors = docs.sparkSession.sparkContext.broadcast(indexing.learn(docs))

        @arrow_udf("binary")
        def pool_features(texts: pa.Array) -> pa.Array:
            rows = indexing.pool(texts, vectors.value)
            return pa.array([row.tobytes() for row in rows], pa.binary())

        valid_labels = (
            labels.filter(col("quality").isin(0, 1))
            .select("doc_id", "quality")
            .dropna()
        )
        sampled_labels = broadcast(
            bounded_sample(valid_labels, max_examples, indexing.seed)
        )
        labeled_df = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        examples = labeled_df.select(pool_features("text").alias("features"), "quality")
        examples = take_deterministic_sample(
            examples, max_examples, indexing.seed
        ).collect()
        features = np.frombuffer(b"".join(row.features for row in examples), np.float32)
        features = features.reshape(-1, indexing.dimensions + 3)
        targets = np.array([row.quality for row in examples], np.int64)
        has_words = features[:, -1] > 0
        network = Network.fit_calibrated(
            features[has_words], targets[has_words], indexing.seed
        )
        return cls(indexing, vectors, network)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is good, or 0 if it is null or wordless."""

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            features = self.indexing.pool(texts, self.vectors.value)
            return pa.array(
                np.where(features[:, -1] > 0, self.network.probabilities(features), 0)
            )

        return predict_quality(text)

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows whose `score` is at least ``threshold``, unmodified, with duplicates."""
        return docs.filter(self.score("text") >= threshold)
