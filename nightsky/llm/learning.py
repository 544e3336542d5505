"""Training utilities shared by the small models: bounded per-label sampling, gradient descent and calibration."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from nightsky.llm.columns import CLEAN_TEXT_SQL
from nightsky.sources.scratch import materialize


def sample_per_label(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, np.ndarray]:
    """Return up to `max_per_class` rows (doc_id, label, text) per label, and each label's inverse sampling rate.

    `labels` has columns `doc_id` and `label`. Labels other than 0 and 1 are ignored, and conflicts resolve to 1.
    Documents are deduplicated by id. Sampling is deterministic and depends only on the ids.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    )
    label_counts = dict(doc_labels.groupBy("label").count().collect())
    negatives, positives = (
        doc_labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{CLEAN_TEXT_SQL} AS text"
    )
    texts = texts.join(broadcast(negatives.union(positives)), "doc_id")
    sample = materialize(
        texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
    return sample, np.array(
        [max(label_counts.get(label, 0) / max_per_class, 1.0) for label in (0, 1)]
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_platt_scaling(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return the slopes, followed by the intercept, that calibrate raw scores to a probability (Platt, 1999).

    Label smoothing keeps the coefficients finite when the classes are perfectly separable or one is missing.
    """
    if not len(labels):
        return np.zeros(features.shape[1] + 1)
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-9
    design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    ridge = 1e-3 * np.eye(design.shape[1])
    coefs = np.zeros(design.shape[1])
    for _ in range(100):
        probabilities = sigmoid(design @ coefs)
        hessian = (
            design.T * (weights * probabilities * (1 - probabilities))
        ) @ design + ridge
        step = np.linalg.solve(
            hessian, design.T @ (weights * (probabilities - targets)) + ridge @ coefs
        )
        coefs -= step / max(np.abs(step).max(), 1)
    slopes = coefs[:-1] / std
    return np.append(slopes, coefs[-1] - slopes @ mean)


class Adam:
    """Adam optimizer that updates parameter arrays in place (Kingma and Ba, 2015)."""

    def __init__(self, *parameters: np.ndarray):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for (param, exp_avg, exp_avg_sq), gradient in zip(self._state, gradients):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient * gradient - exp_avg_sq)
            param -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**self._steps)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + 1e-8)
            )
