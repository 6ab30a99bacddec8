"""Skew-safe window operations that never sort a large group in a single task.

A window partition runs in one task, which fails when one event holds a third of all rows. Large
groups are instead split into blocks by the leading bits of their order columns. Each block gets
its own window, and the totals of all preceding blocks are merged in. The split needs no sampling,
so it is deterministic across retries, and block size stays bounded for any value distribution.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from houselights.operators.joins import flag_matches, skew_safe_join
from houselights.sources.scratch import materialize

# Groups with more rows than this are split into blocks of 2 ** BLOCK_BITS consecutive positions.
LARGE_GROUP_THRESHOLD = 100_000
BLOCK_BITS = 16


@dataclass(frozen=True)
class GroupSpec:
    """Non-null grouping columns, and the keys of the groups too `large` for a single task."""

    columns: Sequence[str]
    large: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, *columns: str) -> GroupSpec:
        """Detect large groups by counting the rows per group."""
        return cls.from_sizes(rows.groupBy(*columns).count(), *columns)

    @classmethod
    def from_sizes(cls, group_sizes: DataFrame, *columns: str) -> GroupSpec:
        """Detect large groups from precomputed sizes: one row per group with its `count`."""
        large_groups = group_sizes.where(F.col("count") > LARGE_GROUP_THRESHOLD).select(
            *columns
        )
        return cls(
            columns, None if large_groups.isEmpty() else materialize(large_groups)
        )


@dataclass(frozen=True)
class RunningAggregate:
    """An input expression, its aggregate function, and a function to merge partial aggregates."""

    value: Column
    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def latest_per_key(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `seq`.

    Spark pushes the limit below the shuffle, so each task shuffles at most one row per key.
    """
    window = Window.partitionBy(*key_cols).orderBy(F.desc("seq"))
    ranked = rows.withColumn("_age", F.row_number().over(window))
    return ranked.where(F.col("_age") == 1).drop("_age")


def with_row_number(
    rows: DataFrame, groups: GroupSpec, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group. See `accumulate` for the arguments."""
    return accumulate(rows, groups, order, {output_col: running_sum(F.lit(1))})


def accumulate(
    rows: DataFrame,
    groups: GroupSpec,
    order: Sequence[str],
    totals: Mapping[str, RunningAggregate],
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates within each group, including the current row if `inclusive`.

    The `order` columns must be non-null integers that together identify a row within its group.
    If any group is large, `rows` is scanned more than once, so it should be cheap to compute.
    """
    frame_end = Window.currentRow if inclusive else -1
    rows = rows.withColumns({name: agg.value for name, agg in totals.items()})
    if groups.large is None:
        return _accumulate_over_window(rows, groups.columns, order, totals, frame_end)

    blocks = flag_matches(rows, groups.large, groups.columns, "_large")
    blocks = blocks.withColumn(
        "_block", F.when(F.col("_large"), _position_prefixes(order))
    )
    prefix_totals = _compute_block_prefix_totals(
        blocks.where("_large"), groups.columns, totals
    )
    prefix_totals = prefix_totals.withColumnsRenamed(
        {name: f"_before_{name}" for name in totals}
    )
    block_key = [*groups.columns, "_block"]
    merged_totals = {
        name: agg.merge(F.col(f"_before_{name}"), F.col(name))
        for name, agg in totals.items()
    }
    return (
        _accumulate_over_window(blocks, block_key, order, totals, frame_end)
        .join(materialize(prefix_totals), block_key, "left")
        .withColumns(merged_totals)
        .select(*rows.columns)
    )


def _accumulate_over_window(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, RunningAggregate],
    frame_end: int,
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, frame_end)
    return rows.withColumns(
        {name: agg.aggregate(name).over(window) for name, agg in totals.items()}
    )


def _position_prefixes(order: Sequence[str]) -> Column:
    """Encode the sort key as successively longer bit prefixes, omitting its last `BLOCK_BITS`."""
    prefixes = [
        F.shiftright(F.col(column).cast("bigint"), shift)
        for column in order
        for shift in reversed(range(0, 64, BLOCK_BITS))
    ]
    return F.array(*prefixes[:-1])


def _compute_block_prefix_totals(
    rows: DataFrame, group_cols: Sequence[str], totals: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each block, aggregate all preceding blocks in its group.

    A group can have too many blocks for one window partition. The block prefixes form a prefix
    tree, in which a block is preceded by the subtrees of the earlier siblings of each node on its
    path. Windows over siblings are therefore enough, and each has at most `2 ** BLOCK_BITS` rows.
    """
    aggregates = [agg.aggregate(name).alias(name) for name, agg in totals.items()]
    node_key = [*group_cols, "_parent", "_digit"]
    ancestors = (
        rows.groupBy(*group_cols, "_block")
        .agg(*aggregates)
        .select("*", F.posexplode("_block").alias("_depth", "_digit"))
        .withColumn("_parent", F.slice("_block", 1, F.col("_depth")))
    )
    subtree_totals = ancestors.groupBy(*node_key).agg(*aggregates)
    sibling_prefix_totals = _accumulate_over_window(
        subtree_totals, [*group_cols, "_parent"], ["_digit"], totals, -1
    )
    paths = skew_safe_join(
        ancestors.select(*node_key, "_block"), sibling_prefix_totals, node_key, "inner"
    )
    return paths.groupBy(*group_cols, "_block").agg(*aggregates)
