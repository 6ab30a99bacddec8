"""Tests for URL rule matching, Viterbi segmentation, and classification of unseen hosts."""

import math
from itertools import combinations, pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from houselights.llm import url_filter
from houselights.llm.queries import URL_RULES, url_verdicts
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import documents


def make_pages_df(spark, urls):
    return spark.createDataFrame(pa.table({"url": pa.array(urls, pa.string())}))


def classify_with_seed_model(pages):
    host_words = url_filter.segment_hosts(pages, url_filter.count_words(pages, "url"))
    model = url_filter.fit_url_model(
        url_filter.label_by_seeds(pages, host_words), host_words
    )
    return url_filter.classify_urls(pages, host_words, model, URL_RULES)


def test_longest_matching_rule_applies_with_edge_case_urls_and_conflicting_columns(
    spark,
):
    # These URLs are made up for the test.
    long_host = "q" * 3000
    cases = [
        (
            "http://A.Example.COM/en/1?x#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://net/fr/\nx://y", "net", "/fr/\nx://y", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (f"://{long_host}", long_host, "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    conflicting_columns = dict.fromkeys(
        ["host", "verdict", "words", "_host_odds", "_key"], F.lit("mine")
    )
    result_df = classify_with_seed_model(
        make_pages_df(spark, [case[0] for case in cases]).withColumns(
            conflicting_columns
        )
    )
    columns = ["url", "host", "path", "rule", "verdict", "words", "_host_odds", "_key"]
    assert_rows(
        result_df.select(*columns), [(*case, "mine", "mine", "mine") for case in cases]
    )


def test_empty_input_returns_no_verdicts(spark):
    assert (
        classify_with_seed_model(make_pages_df(spark, [])).select("verdict").collect()
        == []
    )


@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.integers(1, 50)),
)
def test_viterbi_finds_most_likely_segmentation(text, word_counts):
    def compute_likelihood(words):
        return math.prod(
            word_counts.get(word, 0.1 ** max(len(word), 3)) / 1001 for word in words
        )

    segmentations = [
        [text[start:end] for start, end in pairwise([0, *boundaries, len(text)])]
        for n_boundaries in range(len(text))
        for boundaries in combinations(range(1, len(text)), n_boundaries)
    ]
    actual = url_filter.viterbi_segment(text, word_counts, 1000)
    assert actual in segmentations
    assert compute_likelihood(actual) == pytest.approx(
        max(map(compute_likelihood, segmentations)), rel=1e-9, abs=0
    )


def test_host_word_model_generalizes_to_unseen_hosts(spark):
    spam_words = ["cheap", "lucky", "bonus", "prize"]
    benign_words = ["garden", "river", "museum", "library"]
    cases = [
        (
            f"http://{first}{second}.org/{first}",
            [first, second, "org"],
            words is spam_words,
        )
        for words in (spam_words, benign_words)
        for first, second in product(words, repeat=2)
    ]
    pages = spark.createDataFrame(
        cases, "url string, expected array<string>, blocked boolean"
    )
    docs = documents(spark, [f"<p>{' '.join(spam_words + benign_words).title()}.</p>"])
    host_words = url_filter.segment_hosts(pages, url_filter.count_words(docs, "text"))
    is_held_out = F.col("expected")[0] < F.col("expected")[1]
    model = url_filter.fit_url_model(pages.where(~is_held_out), host_words)
    assert dict(collect_rows(model.weights))["cheap"] == pytest.approx(
        math.log(2 * 5 + 1)
    )
    predictions = url_filter.classify_urls(
        pages.where(is_held_out), host_words, model
    ).collect()
    assert len(predictions) == 12
    assert all(row.host_words == row.expected for row in predictions)
    assert all((row.verdict == "block") == row.blocked for row in predictions)


def test_report_blocks_only_seed_word_hosts_when_no_rule_matches(spark, sample):
    rows = url_verdicts(spark, sample).where("rule IS NULL").collect()
    has_seed_word = [
        bool(set(row.host_words.split()) & set(url_filter.SEED_WORDS)) for row in rows
    ]
    assert (
        any(has_seed_word) and [row.verdict == "block" for row in rows] == has_seed_word
    )
