"""Shuffles that scale the partition count with the data to keep per-task memory bounded."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.operators.joins import skew_safe_join
from houselights.sources.scratch import materialize

ROWS_PER_TASK = 500_000
# Rows sampled per task to detect hot keys, i.e. those with over a tenth of `ROWS_PER_TASK` rows.
_SAMPLES_PER_TASK = 1000


def estimate_task_count(rows: DataFrame) -> int:
    """Return the number of tasks needed for `rows`, at least one per core. Triggers a count."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(rows.count() / ROWS_PER_TASK), cores)


def aggregate_small_groups(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `rows.groupBy(*key).agg(*aggregates)` where most keys have only one or two rows.

    Map-side partial aggregation of such keys would hold a whole file in memory for no benefit, so
    their rows are repartitioned first. Only hot keys are partially aggregated before the shuffle.
    They are detected by sampling, which affects a key's execution path but never its result.
    """
    num_partitions = estimate_task_count(rows)
    hashed = rows.withColumn("_hash", F.xxhash64(*key))
    sample_fraction = min(_SAMPLES_PER_TASK / ROWS_PER_TASK, 1.0)
    sample_counts = (
        hashed.select("_hash").sample(sample_fraction, seed=0).groupBy("_hash").count()
    )
    hot_keys = sample_counts.where(
        F.col("count") > sample_fraction * ROWS_PER_TASK / 10
    ).select("_hash")
    if hot_keys.isEmpty():
        return rows.repartition(num_partitions, *key).groupBy(*key).agg(*aggregates)

    hot_keys = materialize(hot_keys)
    regular_groups = (
        skew_safe_join(hashed, hot_keys, "_hash", "left_anti")
        .repartition(num_partitions, *key)
        .groupBy(*key)
    )
    hot_groups = skew_safe_join(hashed, hot_keys, "_hash", "left_semi").groupBy(*key)
    return regular_groups.agg(*aggregates).union(hot_groups.agg(*aggregates))
