"""Shared classifier training utilities: bounded sampling, optimization and calibration."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from sunledger.llm.batches import encode_utf8
from sunledger.sources.scratch import materialize

MAX_TRAINING_DOCUMENTS = 20_000
# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample at most `max_documents` documents as distinct (`data`, `label`) rows.

    `labels` has the columns `doc_id` and `label`; rows with a null id or a label other than 0 or 1
    are ignored. Sampling uses a hash of the id, so it is independent of partitioning. If duplicate
    ids push the sample over the limit, it is downsampled by a hash of the text and label.
    """
    sampled_labels_df = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .selectExpr("doc_id", "CAST(label AS INT) AS label")
        .orderBy(xxhash64("doc_id"), "label")
        .limit(max_documents)
    )
    texts_df = docs.select("doc_id", encode_utf8().alias("data"))
    sample_df = materialize(
        texts_df.join(broadcast(sampled_labels_df), "doc_id").drop("doc_id").distinct()
    )
    if sample_df.count() <= max_documents:
        return sample_df
    row_hash = xxhash64("data", "label")
    lowest_hashes_df = (
        sample_df.select(row_hash.alias("draw")).orderBy("draw").limit(max_documents)
    )
    return sample_df.filter(row_hash <= lowest_hashes_df.agg(F.max("draw")).first()[0])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Objective, params: np.ndarray, max_steps: int = 100
) -> np.ndarray:
    """Minimize a smooth convex `objective`, which returns (value, gradient), using L-BFGS."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=6)
    value, gradient = objective(params)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(40):
            new_value, new_gradient = objective(params + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        if not value - new_value > 1e-6 * abs(value):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        value = new_value
        gradient = new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction


@dataclass(frozen=True)
class PlattScaler:
    """Platt scaling: a logistic model that maps a few features to the probability of label 1."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Self:
        """Fit the scaler to one row of `features` per label. With no rows, it always predicts 0.5.

        Targets are smoothed away from 0 and 1 so the weights stay finite for separable classes.
        """
        if len(labels) == 0:
            return cls(np.zeros(features.shape[1]), 0.0)
        order = np.lexsort([labels, *features.T])
        features, labels = features[order], labels[order]
        n_positive = labels.sum()
        n_negative = len(labels) - labels.sum()
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 1e-3)
        design_matrix = np.column_stack([(features - mean) / std, np.ones(len(labels))])

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = design_matrix @ weights
            value = (
                np.sum(np.logaddexp(0, logits) - targets * logits)
                + 0.005 * weights @ weights
            )
            return value, design_matrix.T @ (sigmoid(logits) - targets) + 0.01 * weights

        coefficients = minimize(loss, np.zeros(design_matrix.shape[1]))
        weights = coefficients[:-1] / std
        return cls(weights, float(coefficients[-1] - weights @ mean))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return sigmoid((features * self.weights).sum(axis=1) + self.bias)
