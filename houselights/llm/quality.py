"""Rank documents by quality with a Bradley-Terry model, and filter out those below a quantile.

A document's *strength* is linear in its text features, and the probability that one document is
preferred to another is the logistic function of the difference between their strengths.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.llm.corpus import text_or_empty
from houselights.llm.ragged import RaggedArray
from houselights.llm.text import Words, text_udf
from houselights.llm.training import (
    fit_calibration,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
)

# The fraction of a text's bytes in each of these classes is a feature.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\t\n\r",
    b".,;:",
    b"!?",
    b"#$%&*<>\\^`{|}~",
)
N_FEATURES = 2 * (len(BYTE_CLASSES) + 6)

# Bin width for strengths (log odds) when choosing the cutoff. Binning keeps the histogram small.
CUTOFF_STEP = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Feature `weights`, plus the calibration from strength to log odds of a positive label."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    pairs_per_example: int = 4,
) -> QualityModel:
    """Fit a model on `labels` (`doc_id`, `label`), ranking positive examples above negative ones.

    Features are collected for at most `max_examples` documents, each paired with a few from the
    opposite class. If either class is missing, there are no pairs and all texts rank equally.
    """
    features_udf = text_udf(
        lambda texts: pa.array(list(extract_text_features(texts))), "array<double>"
    )
    sample = sample_labelled_docs(docs, labels, max_examples)
    rows = (
        sample.select("draw", "label", features_udf("text").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    features = (
        rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )
    is_positive = rows["label"].to_numpy() == 1

    rng = np.random.default_rng(0)
    n_pairs = (
        pairs_per_example * len(is_positive)
        if 0 < is_positive.sum() < len(is_positive)
        else 0
    )
    positive_indices, negative_indices = (
        rng.permutation(np.resize(np.flatnonzero(mask), n_pairs))
        for mask in (is_positive, ~is_positive)
    )
    weights = fit_bradley_terry(features[positive_indices], features[negative_indices])
    return QualityModel(
        weights, *fit_calibration(features @ weights, is_positive, penalty=0.1).tolist()
    )


def fit_bradley_terry(
    preferred: np.ndarray, rejected: np.ndarray, penalty: float = 0.01
) -> np.ndarray:
    """Fit Bradley-Terry weights from the features of each pair's preferred and rejected text."""
    return fit_logistic(preferred - rejected, np.ones(len(preferred)), penalty)


def with_strength(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `strength` column, which is null if the text is null or has no words."""
    weights = model.weights

    def compute_strengths(texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts)
        return pa.array((features * weights).sum(axis=1), mask=~features.any(axis=1))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    strength_udf = text_udf(compute_strengths, "double").asNondeterministic()
    return docs.withColumn("strength", strength_udf(text_or_empty()))


def compute_quantile_cutoff(
    scored: DataFrame, model: QualityModel, share: float | None = None
) -> float:
    """Return the cutoff at the `share` quantile of non-null strengths, as closely as ties allow.

    `share` defaults to the expected fraction of low-quality documents in this corpus, capped at the
    fraction more likely than not to be low quality, so a cleaner corpus loses less. All features
    are in [0, 1], so the weights alone bound the size of the histogram collected to the driver.
    """
    bins = scored.select(
        F.floor(F.col("strength") / CUTOFF_STEP).alias("level")
    ).dropna()
    histogram = bins.groupBy("level").count().toArrow().sort_by("level")
    if not len(histogram):
        return 0.0
    bin_starts = histogram["level"].to_numpy() * CUTOFF_STEP
    counts = histogram["count"].to_numpy()
    if share is None:
        p_negative = sigmoid(-model.slope * bin_starts - model.intercept)
        share = min(
            np.average(p_negative, weights=counts),
            np.average(p_negative > 0.5, weights=counts),
        )
    counts_below = np.cumsum(counts) - counts
    cutoff_bin = np.abs(counts_below - share * counts.sum()).argmin()
    highest_rejected = (
        bin_starts[cutoff_bin - 1] + CUTOFF_STEP if cutoff_bin else bin_starts[0] - 1
    )
    return float(highest_rejected + bin_starts[cutoff_bin]) / 2


def with_quality_predictions(
    scored: DataFrame, cutoff: float, threshold: float = 0.3
) -> DataFrame:
    """Add `score` in [0, 1] and `predicted`, which is 1 if `score >= threshold` and 0 otherwise.

    The score is the probability of being preferred to a baseline, chosen so that a document at
    `cutoff` scores `threshold`. Identical texts get the same score; a text with no words scores 0.
    """
    baseline = cutoff - math.log(threshold / (1 - threshold))
    score = F.coalesce(1 / (1 + F.exp(baseline - F.col("strength"))), F.lit(0.0))
    return scored.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, share: float | None = None
) -> DataFrame:
    """Filter documents by quality, keeping the schema. Scans them twice without shuffling them."""
    scored = with_strength(docs.select(F.struct("*").alias("document"), "text"), model)
    passed = scored.where(
        F.col("strength") >= compute_quantile_cutoff(scored, model, share)
    )
    return passed.select("document.*")


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of `N_FEATURES` values in [0, 1] per text, all zero if the text has no words.

    Features describe structure rather than vocabulary, so they suit any space-delimited language.
    Each ratio's square root is also included, so that small amounts of noise affect the score.
    """
    data = RaggedArray.of_bytes(texts)
    histograms = np.array([np.bincount(text, minlength=256) for text in data]).reshape(
        -1, 256
    )
    n_bytes = np.maximum(data.sizes, 1)
    byte_ratios = [
        histograms[:, list(byte_class)].sum(axis=1) / n_bytes
        for byte_class in BYTE_CLASSES
    ]

    words = Words.between_spaces(texts)
    hashes = words.hashes()
    n_words = np.maximum(hashes.sizes, 1)
    repeats_previous = np.zeros(len(hashes.values) + 1, bool)
    repeats_previous[1:-1] = hashes.values[1:] == hashes.values[:-1]
    repeats_previous[hashes.bounds] = False
    word_ratios = [
        1 - hashes.distinct().sizes / n_words,
        hashes.where(repeats_previous[:-1]).sizes / n_words,
        hashes.where(words.lengths == 1).sizes / n_words,
        hashes.where(words.lengths <= 3).sizes / n_words,
        hashes.where(words.lengths > 20).sizes / n_words,
        1 / (1 + np.log(n_words)),
    ]
    ratios = np.column_stack(byte_ratios + word_ratios) * (hashes.sizes > 0)[:, None]
    return np.hstack([ratios, np.sqrt(ratios)])
