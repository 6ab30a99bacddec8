"""Validate edits against a unique constraint as if they were applied sequentially by `seq`.

An edit may reuse a name or slot released by an earlier edit, so its result depends only on earlier
results. There is thus exactly one consistent set of results, found by fixed-point iteration: start
by assuming no conflicts, validate all edits at once against the implied row history, and repeat
until no result changes. The number of iterations scales with the longest chain of cascading
rejections, not with the number of edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.operators.joins import skew_safe_join
from houselights.operators.ordering import (
    GroupSpec,
    accumulate,
    latest_per_key,
    running_max,
    running_sum,
)
from houselights.schema import TableSpec
from houselights.sources.scratch import frees_scratch, materialize


@frees_scratch
def judge_edits(
    edits: DataFrame,
    stored: DataFrame,
    spec: TableSpec,
    partial: bool = False,
    obstacle: Column | None = None,
) -> DataFrame:
    """Return the edits with `before` and `after` row structs and the violated `rule`, if any.

    `edits` has `seq`, the table's typed columns, and `fault`, which always rejects the edit if set.
    Each edit is an upsert; with `partial`, a null keeps the current value. `obstacle` is an extra
    rejection rule that may reference `before`. The last rule checked is `unique`, violated if
    another row holds the table's unique key at that point. `before` is null for inserts.
    """
    stored_rows = stored.select(spec.id_column, F.struct(*spec.columns).alias("stored"))
    df = skew_safe_join(edits, stored_rows, spec.id_column)
    df = materialize(df.withColumn("rule", F.col("fault")))
    id_groups = GroupSpec.of(df, spec.id_column)
    stored_key_counts = materialize(_count_stored_keys(stored, df, spec))
    updated_rule = F.coalesce("fault", F.lit(obstacle), "collision")
    while True:
        history = materialize(_with_before_and_after(df, id_groups, spec, partial))
        validated = history.join(
            _find_unique_key_conflicts(history, stored_key_counts, spec), "seq", "left"
        )
        result_changed = updated_rule.isNull() != F.isnull("rule")
        validated = materialize(
            validated.withColumns({"changed": result_changed, "rule": updated_rule})
        )
        if validated.where("changed").isEmpty():
            return validated.select(*edits.columns, "before", "after", "rule")
        df = validated.select(*df.columns)


def apply_edits(
    stored: DataFrame, validated_edits: DataFrame, spec: TableSpec
) -> DataFrame:
    """Upsert the latest accepted version of each edited row into `stored`."""
    latest = latest_per_key(
        validated_edits.where(F.col("rule").isNull()), [spec.id_column]
    )
    unchanged = stored.join(latest.select(spec.id_column), spec.id_column, "left_anti")
    return unchanged.unionByName(latest.select("after.*"))


def _with_before_and_after(
    df: DataFrame, id_groups: GroupSpec, spec: TableSpec, partial: bool
) -> DataFrame:
    """Add `before` (the row with earlier accepted edits applied) and `after` (with this one too)."""
    write_conditions = {
        name: F.isnotnull(name) if partial else F.lit(True) for name in spec.columns
    }
    last_write_aggs = {
        f"_last_{name}": running_max(
            F.when(F.isnull("rule") & is_written, F.struct("seq", name))
        )
        for name, is_written in write_conditions.items()
    }
    df = accumulate(df, id_groups, ["seq"], last_write_aggs, inclusive=False)

    def get_current_value(name: str) -> Column:
        last_write = F.col(f"_last_{name}")
        return F.when(last_write.isNull(), F.col("stored")[name]).otherwise(
            last_write[name]
        )

    before = F.struct(
        *[get_current_value(name).alias(name) for name in write_conditions]
    )
    after = [
        F.when(write_conditions[name], F.col(name))
        .otherwise(get_current_value(name))
        .alias(name)
        for name in write_conditions
    ]
    row_exists = get_current_value(spec.id_column).isNotNull()
    versions = {"before": F.when(row_exists, before), "after": F.struct(*after)}
    return df.withColumns(versions).drop(*last_write_aggs)


def _count_stored_keys(
    stored: DataFrame, edits: DataFrame, spec: TableSpec
) -> DataFrame:
    """Count stored rows per unique `key`, for keys whose first part an edited row could have."""
    (unique_key,) = spec.unique

    def get_key_prefix(get_column=F.col) -> Column:
        return (
            unique_key.value(get_column)
            if len(unique_key.columns) == 1
            else get_column(unique_key.columns[0])
        )

    edit_prefixes = F.array(
        get_key_prefix(), get_key_prefix(lambda name: F.col("stored")[name])
    )
    candidate_prefixes = edits.select(F.explode(edit_prefixes).alias("part")).distinct()
    stored_keys = stored.select(
        get_key_prefix().alias("part"), unique_key.value().alias("key")
    )
    return (
        skew_safe_join(stored_keys, candidate_prefixes, "part", "left_semi")
        .groupBy("key")
        .count()
    )


def _find_unique_key_conflicts(
    history: DataFrame, stored_key_counts: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the `seq` of each edit whose unique key is already held by another row."""
    (unique_key,) = spec.unique
    old_key, new_key = (
        unique_key.value(F.col(version).getField) for version in ("before", "after")
    )
    edit_keys = history.select(
        "seq", "rule", old_key.alias("old"), new_key.alias("new")
    )
    key_deltas = edit_keys.selectExpr(
        "seq",
        """stack(2,
            if(rule IS NULL, nullif(old, new), NULL), -1, NULL,
            new, int(rule IS NULL AND NOT old <=> new), int(old <=> new)
        ) AS (key, change, own)""",
    ).where(F.col("key").isNotNull())
    net_change_agg = {"arrived": running_sum(F.col("change"))}
    key_deltas = accumulate(
        key_deltas,
        GroupSpec.of(key_deltas, "key"),
        ["seq"],
        net_change_agg,
        inclusive=False,
    )
    has_conflict = F.zeroifnull("count") + F.zeroifnull("arrived") > F.col("own")
    return (
        skew_safe_join(key_deltas, stored_key_counts, "key")
        .where(has_conflict)
        .selectExpr("seq", "'unique' AS collision")
    )
