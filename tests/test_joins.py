"""Tests for prefiltering a table with a Bloom filter on the join keys."""

import pytest

from houselights.operators import joins
from tests.compare import collect_rows


@pytest.mark.parametrize("words, most", [(joins.MAX_FILTER_WORDS, 101), (16, 700)])
def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    df = spark.range(-2500, 2500).selectExpr("id AS a", "id % 7 AS b")
    keys_df = df.where("a % 50 = 0").selectExpr("int(a) AS a", "b")
    actual = collect_rows(joins.bloom_prefilter(df, keys_df, ["a", "b"]))
    assert set(collect_rows(keys_df)) <= set(actual)
    assert len(actual) <= most
