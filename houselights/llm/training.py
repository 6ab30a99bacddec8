"""Shared training utilities for filters: holdout split, bounded sampling, logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.llm.corpus import text_or_empty


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether `doc_id` is in the evaluation fold. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(False)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int, *extra_columns: Column
) -> DataFrame:
    """Sample up to `max_examples` documents, with `label`, full `text` and sampling key `draw`.

    `labels` has `doc_id` and a `label` of 0 or 1. Null labels and ids with conflicting labels are
    ignored. If an id has several texts, one is kept. Sampling by a hash of the id makes reruns
    deterministic, and the limit makes the sample safe to broadcast. Any `extra_columns` are taken
    from the same row as the text.
    """
    consistent_labels = (
        labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where(F.col("label") == F.col("highest"))
    )
    hashed = consistent_labels.select(
        "doc_id", "label", F.xxhash64("doc_id").alias("draw")
    )
    sampled_labels = F.broadcast(hashed.orderBy("draw").limit(max_examples))
    example = F.struct(text_or_empty().alias("text"), *extra_columns).alias("example")
    grouped = (
        docs.select("doc_id", example)
        .join(sampled_labels, "doc_id")
        .groupBy("draw", "label")
    )
    return grouped.agg(F.max("example").alias("example")).select(
        "draw", "label", "example.*"
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: np.ndarray | float
) -> np.ndarray:
    """Return the weights that minimise logistic loss plus the L2 term `penalty * weights**2 / 2`.

    Uses Newton's method, halving each step until it no longer increases the loss.
    """
    penalty = np.broadcast_to(penalty, features.shape[1])

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
            + penalty @ weights**2 / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + penalty * weights
        hessian = (features.T * (probs * (1 - probs))) @ features + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        if gradient @ step <= 1e-9 * (1 + current_loss):
            return weights
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step


def fit_calibration(
    raw_scores: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights that map `raw_scores` columns to log odds of label 1. The intercept is last."""
    features = np.column_stack([raw_scores, np.ones(len(labels))])
    return fit_logistic(
        features, labels, np.append(np.full(features.shape[1] - 1, penalty), 1e-2)
    )
