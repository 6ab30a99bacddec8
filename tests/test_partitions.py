"""Tests for aggregations whose partition count scales with the input row count."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from houselights.operators import partitions
from tests.compare import assert_rows, make_bigint_df


@pytest.mark.parametrize("hot", [[], [None] * 3000 + [5] * 3000], ids=["even", "hot"])
def test_aggregate_small_groups_bounds_partition_size(spark, monkeypatch, hot):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1000)
    keys = [*range(20_000), 7, *hot]
    df = make_bigint_df(spark, [(key,) for key in keys], "key")
    counts = partitions.aggregate_small_groups(df, ["key"], F.count("*"))
    assert_rows(counts, Counter(keys).items())
    assert max(Counter(counts.select(F.spark_partition_id()).collect()).values()) < 1200
