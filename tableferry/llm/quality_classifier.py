"""Score documents with a two-layer MLP over pooled word vectors, producing calibrated probabilities.

Word vectors are built from the full corpus and every document is scored. Only the MLP is trained on a
sample, of at most ``max_examples`` labelled documents. Its logits are calibrated by temperature scaling
on held-out examples (Guo et al., "On Calibration of Modern Neural Networks", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.batches import extend_schema, rebatch, with_columns
from tableferry.llm.documents import PassthroughColumns
from tableferry.llm.word_vectors import (
    NUM_FEATURES,
    build_context_vectors,
    pool_features,
)
from tableferry.operators.skew import lookup_join

MAX_EXAMPLES = 20_000
HIDDEN_UNITS = 16
STEPS = 600
BATCH_EXAMPLES = 256
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.002
FOLDS = 4
TEMPERATURES = np.geomspace(1 / 4, 16, 61)


class MlpModel(NamedTuple):
    """An MLP with standardised inputs, one ReLU hidden layer and an output logit divided by ``temperature``."""

    center: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def calibrated(cls, features: np.ndarray, labels: np.ndarray) -> MlpModel:
        """Train on all examples and select the temperature that minimises out-of-fold log loss."""
        model = cls.fitted(features, labels)
        if min(labels.sum(), len(labels) - labels.sum()) < FOLDS:
            return model
        fold_ids = np.arange(len(labels)) % FOLDS
        oof_logits = np.zeros(len(labels))
        for held_out in (fold_ids == fold for fold in range(FOLDS)):
            oof_logits[held_out] = cls.fitted(
                features[~held_out], labels[~held_out]
            ).logits(features[held_out])
        return model._replace(temperature=calibrate_temperature(oof_logits, labels))

    @classmethod
    def fitted(cls, features: np.ndarray, labels: np.ndarray) -> MlpModel:
        """Minimise log loss with Adam, using a fixed seed. With no training examples, every logit is 0."""
        rng = np.random.default_rng(0)
        num_features = features.shape[1]
        hidden_weights = rng.normal(
            0, 0.5 * num_features**-0.5, (num_features, HIDDEN_UNITS)
        )
        weights = [
            hidden_weights,
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        ]
        if not len(labels):
            return cls(np.zeros(num_features), np.ones(num_features), weights)
        model = cls(
            features.mean(axis=0), np.maximum(features.std(axis=0), 1e-3), weights
        )
        first_moments, second_moments = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )
        for step in range(1, STEPS + 1):
            batch_indices = rng.integers(len(labels), size=BATCH_EXAMPLES)
            gradients = model._gradients(features[batch_indices], labels[batch_indices])
            for param, gradient, first_moment, second_moment in zip(
                weights, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
                )
                param -= LEARNING_RATE * (1 - step / STEPS) * update
        return model

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the temperature-scaled log odds of label 1."""
        return self._forward(features)[2] / self.temperature

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (features - self.center) / self.scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        hidden_weights, _, output_weights, _ = self.weights
        inputs, hidden, logits = self._forward(features)
        errors = (_sigmoid(logits) - labels) / len(labels)
        hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_errors + WEIGHT_DECAY * hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + WEIGHT_DECAY * output_weights,
            errors.sum(keepdims=True),
        ]


class QualityClassifier(NamedTuple):
    """A classifier made up of word vectors and an MLP, about 5 MB regardless of corpus size."""

    vectors: np.ndarray
    network: MlpModel

    @classmethod
    def trained(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> QualityClassifier:
        """Train on documents and a table of ``doc_id`` and ``label`` (0 or 1).

        Other label values, null IDs and IDs with conflicting labels are ignored. The training sample
        consists of the documents with the lowest ID hashes; duplicate rows count once.
        """
        vectors = build_context_vectors(docs)
        valid_labels_df = labels.select("doc_id", "label").filter(
            F.col("label").isin(0, 1) & F.isnotnull("doc_id")
        )
        consistent_labels_df = (
            valid_labels_df.groupBy("doc_id")
            .agg(F.avg("label").alias("label"))
            .filter(F.col("label").isin(0, 1))
        )
        matched_labels_df = consistent_labels_df.join(
            docs.select("doc_id").distinct(), "doc_id"
        )
        sampled_labels_df = matched_labels_df.orderBy(F.xxhash64("doc_id")).limit(
            max_examples
        )
        examples_df = lookup_join(
            docs.select("doc_id", "text"), sampled_labels_df, ["doc_id"]
        )

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches):
                flat_features = (
                    pool_features(batch["text"], vectors).astype(np.float32).ravel()
                )
                features = pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * NUM_FEATURES, flat_features
                )
                yield with_columns(batch.drop_columns("text"), features=features)

        keyed_df = examples_df.select(
            F.xxhash64("doc_id", "text").alias("example"), "label", "text"
        )
        features_df = keyed_df.mapInArrow(
            extract_features, "example bigint, label double, features array<float>"
        )
        sample = (
            features_df.dropDuplicates(["example"])
            .orderBy("example")
            .limit(max_examples)
            .toArrow()
        )
        features = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_FEATURES)
            .astype(np.float64)
        )
        return cls(vectors, MlpModel.calibrated(features, sample["label"].to_numpy()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``score``, the probability of label 1, which depends only on the text.

        Null text is treated as empty. A classifier trained on no examples always returns 0.5. Every row is
        scored, including duplicates. Other columns pass through, and empty input returns an empty result.
        """
        passthrough, (vectors, model) = PassthroughColumns(docs, "text"), self

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches):
                # Round off floating-point noise, which depends on a text's position in its batch.
                scores = _sigmoid(
                    model.logits(pool_features(batch["text"], vectors))
                ).round(9)
                yield with_columns(batch.drop_columns("text"), score=scores)

        schema = extend_schema(passthrough.rows.drop("text").schema, "score double")
        return passthrough.restored(
            passthrough.rows.mapInArrow(score_batches, schema), "score"
        )


def calibrate_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the value in :data:`TEMPERATURES` that minimises log loss."""
    return float(
        min(
            TEMPERATURES,
            key=lambda temperature: np.logaddexp(
                0, (1 - 2 * labels) * logits / temperature
            ).sum(),
        )
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
