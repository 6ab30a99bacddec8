"""Tests for CRF marginals against enumeration, and toxicity on synthetic and held-out documents."""

import math
import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from houselights.llm.queries import toxicity_scores
from houselights.llm.ragged import RaggedArray, sizes_to_bounds
from houselights.llm.tagger import forward_backward
from houselights.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    compute_holdout_accuracy,
    labels,
    generate_text,
    read_sample_column,
    words,
)

# Insults made up for the test.
INSULTS = ["grobnik", "snarfle", "dulgwit"]


@given(st.lists(st.lists(st.floats(-12, 12), max_size=7), max_size=5), st.floats(-4, 4))
def test_marginals_match_brute_force_enumeration(rows, coupling):
    expected_unary, expected_pairwise = [], []
    for row in rows:
        weights = {
            tags: math.exp(
                np.dot(tags, row) + coupling * sum(a * b for a, b in pairwise(tags))
            )
            for tags in product([0, 1], repeat=len(row))
        }
        for i in range(len(row)):
            positive_weights = {
                tags: weight for tags, weight in weights.items() if tags[i]
            }
            pair_weights = [
                weight for tags, weight in positive_weights.items() if i and tags[i - 1]
            ]
            expected_unary.append(
                sum(positive_weights.values()) / sum(weights.values())
            )
            expected_pairwise.append(sum(pair_weights) / sum(weights.values()))
    emissions = RaggedArray(
        np.array(sum(rows, [])), sizes_to_bounds([len(row) for row in rows])
    )
    marginals, pair_marginals = forward_backward(emissions, coupling)
    assert marginals == pytest.approx(
        expected_unary
    ) and pair_marginals == pytest.approx(expected_pairwise)


def test_spans_locate_insults_and_long_clean_texts_are_not_flagged(spark):
    def generate_toxic_text(seed):
        rng, tokens = random.Random(seed), words(50, seed)
        for _ in range(3):
            tokens.insert(rng.randrange(50), rng.choice(INSULTS))
        return " ".join(tokens)

    train_texts = [
        generate_toxic_text(seed) if seed % 5 == 0 else generate_text(50, seed)
        for seed in range(400)
    ]
    labels_df = labels(spark, [(seed, int(seed % 5 == 0)) for seed in range(400)])
    model = fit_toxicity_model(documents(spark, train_texts), labels_df)
    test_texts = [
        generate_text(50_000, 1),
        "İé🎭 kalo, GROBNIK snarfle! mi “dulgwit”",
        "...",
        None,
    ]
    actual = collect_by_doc_id(
        score_toxicity(documents(spark, test_texts), model), "predicted", "toxic_spans"
    )
    assert [predicted for predicted, _ in actual] == [0, 1, 0, 0]
    span_texts = [
        [text[s["start"] : s["end"]] for s in row[1]]
        for text, row in zip(test_texts, actual)
    ]
    assert span_texts == [[], ["GROBNIK snarfle", "dulgwit"], [], []]


def test_annotated_spans_determine_which_words_are_learned(spark):
    # Both insults appear in every toxic text, but only the first is annotated.
    texts = [
        ("éé grobnik snarfle " if i % 2 else "") + generate_text(30, i)
        for i in range(100)
    ]
    spans_expr = (
        "if(doc_id % 2 = 1, array(struct(3 AS start, 10 AS end)), NULL) AS marked"
    )
    docs = documents(spark, texts).selectExpr("*", spans_expr)
    model = fit_toxicity_model(
        docs, labels(spark, [(i, i % 2) for i in range(100)]), "marked"
    )
    actual = collect_by_doc_id(score_toxicity(docs, model), "predicted", "toxic_spans")
    assert actual == [(0, []), (1, [{"start": 3, "end": 10}])] * 50


def test_report_is_accurate_on_held_out_labels(spark, sample):
    true_labels = read_sample_column(sample, "labels", "toxic")
    assert compute_holdout_accuracy(toxicity_scores(spark, sample), true_labels) >= 0.92
