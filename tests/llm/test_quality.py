"""Tests for the quality ranker on synthetic preferences and held-out labels."""

import numpy as np
import pytest

from houselights.llm import quality
from houselights.llm.queries import quality_scores, read_training_labels
from houselights.llm.training import is_held_out, sample_labelled_docs, sigmoid
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    compute_holdout_accuracy,
    labels,
    generate_text,
    read_sample_column,
)


def test_bradley_terry_recovers_true_weights():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    left, right = rng.normal(size=(2, 20_000, 3))
    left_wins = (rng.random(20_000) < sigmoid((left - right) @ true_weights))[:, None]
    fitted_weights = quality.fit_bradley_terry(
        np.where(left_wins, left, right), np.where(left_wins, right, left)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_drops_low_quality_documents_and_keeps_all_clean_ones(spark):
    clean_texts = [generate_text(40 + seed, seed) for seed in range(60)]
    # Synthetic text, deliberately corrupted for the test.
    corrupted_texts = [text.replace(" ", "### ") for text in clean_texts[:20]]
    docs = documents(spark, [*clean_texts, *corrupted_texts, "", None])
    labels_df = labels(
        spark, [(doc_id, int(doc_id < 60)) for doc_id in range(0, 80, 2)]
    )
    model = quality.fit_quality_model(docs, labels_df)
    filtered_df = quality.drop_low_quality(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and collect_by_doc_id(filtered_df, "text") == clean_texts
    )
    assert quality.drop_low_quality(documents(spark, clean_texts), model).count() == 60
    assert quality.drop_low_quality(docs, model, share=0.5).count() == pytest.approx(
        40, abs=2
    )


def test_single_class_model_rejects_only_null_text(spark):
    docs = documents(spark, ["one text", "!!!", None])
    model = quality.fit_quality_model(docs, labels(spark, [(0, 0), (1, 0)]))
    scored_df = quality.with_strength(docs, model)
    predictions_df = quality.with_quality_predictions(
        scored_df, quality.compute_quantile_cutoff(scored_df, model)
    )
    assert collect_by_doc_id(predictions_df, "predicted") == [1, 1, 0]


def test_sample_is_bounded_and_ignores_null_or_conflicting_labels(spark):
    docs = documents(
        spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, None), (None, "e")]
    )
    labels_df = labels(
        spark, [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (None, 1), (9, 1)]
    )
    assert_rows(
        sample_labelled_docs(docs, labels_df, 9).select("label", "text"),
        [(1, "b"), (0, "")],
    )
    assert sample_labelled_docs(docs, labels_df, 1).count() == 1


def test_report_is_accurate_on_held_out_labels(spark, sample):
    assert read_training_labels(spark, sample, "quality").where(is_held_out()).isEmpty()
    report = quality_scores(spark, sample)
    assert (
        compute_holdout_accuracy(
            report, read_sample_column(sample, "labels", "quality")
        )
        >= 0.97
    )
    scores = collect_rows(report.select("score", "predicted"))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for score, predicted in scores
    )
