"""Find the rows and keys that violate a table's declared constraints.

The checks depend only on the declarations, so they support any schema and key type.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.functions.logic import any_null, any_of
from houselights.schema import Field, Key, TableSpec


def misfits(df: DataFrame, field: Field) -> Column:
    """Return whether a value is non-null and violates the column's length, range or format."""
    return F.col(field.name).isNotNull() & field.value(df).isNull()


def first_row_violation(df: DataFrame, spec: TableSpec) -> Column:
    """Return the first row-level rule violated (`type`, `not_null` or `check`), or null."""
    required_cols = [
        f.name for f in spec.fields if f.required or f.name in spec.primary_key
    ]
    return (
        F.when(any_of(misfits(df, field) for field in spec.fields), "type")
        .when(any_null(required_cols), "not_null")
        .when(any_of(~f.check(f.value(df)) for f in spec.fields if f.check), "check")
    )


def type_violations(
    df: DataFrame, fields: Iterable[Field], *keep_cols: str
) -> DataFrame:
    """Return one row per type violation: `keep_cols`, `column_name` and the domain as `rule`."""
    rules_by_column = {f.name: F.when(misfits(df, f), f.domain.name) for f in fields}
    return _explode_column_violations(df, rules_by_column, keep_cols)


def null_violations(df: DataFrame, spec: TableSpec, *keep_cols: str) -> DataFrame:
    """Return one row per null in a required column: `keep_cols`, `column_name` and `rule`."""
    rules_by_column = {
        f.name: F.when(F.isnull(f.name), "not_null") for f in spec.fields if f.required
    }
    return _explode_column_violations(df, rules_by_column, keep_cols)


def check_violations(df: DataFrame, field: Field) -> DataFrame:
    """Return the rows that fail the column's check constraint. Nulls pass."""
    return df.where(~field.check(F.col(field.name)))


def count_value_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count value-level violations in a single scan, as `n_rows` per `rule` and `column_names`."""
    conditions = {("type", f.name): misfits(df, f) for f in spec.fields}
    conditions |= {
        ("not_null", f.name): F.isnull(f.name) for f in spec.fields if f.required
    }
    conditions |= {
        ("check", f.name): ~f.check(F.col(f.name)) for f in spec.fields if f.check
    }
    counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_names"),
            F.count_if(is_violation).alias("n_rows"),
        )
        for (rule, column), is_violation in conditions.items()
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def primary_key_violations(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key that is duplicated or has a null, with `n_rows`, `aggregates` and `rule`."""
    key_counts = df.groupBy(*key_cols).agg(F.count("*").alias("n_rows"), *aggregates)
    rule = F.when(any_null(key_cols), "not_null").when(
        F.col("n_rows") > 1, "primary_key"
    )
    return key_counts.withColumn("rule", rule).where(F.col("rule").isNotNull())


def unique_violations(df: DataFrame, key: Key, *aggregates: Column) -> DataFrame:
    """Return one row per duplicate key: `key_text` (minimum raw text), `n_rows`, `aggregates`."""
    key_text = F.concat_ws("|", *key.columns)
    key_counts = (
        df.where(~any_null(key.columns))
        .groupBy(key.value().alias("_key"))
        .agg(
            F.min(key_text).alias("key_text"), F.count("*").alias("n_rows"), *aggregates
        )
    )
    return key_counts.where(F.col("n_rows") > 1).drop("_key")


def foreign_key_violations(
    df: DataFrame, column: str, parent_ids: DataFrame
) -> DataFrame:
    """Return one row per orphaned non-null value of `column`: `missing_id` and `n_rows`."""
    grouped = df.where(F.col(column).isNotNull()).groupBy(
        F.col(column).alias("missing_id")
    )
    key_counts = grouped.agg(F.count("*").alias("n_rows"))
    return key_counts.join(parent_ids.toDF("missing_id"), "missing_id", "left_anti")


def _explode_column_violations(
    df: DataFrame, rules_by_column: Mapping[str, Column], keep_cols: Sequence[str]
) -> DataFrame:
    violation_structs = [
        F.struct(F.lit(name).alias("column_name"), rule.alias("rule"))
        for name, rule in rules_by_column.items()
    ]
    invalid_df = df.where(any_of(rule.isNotNull() for rule in rules_by_column.values()))
    return invalid_df.select(*keep_cols, F.inline(F.array(*violation_structs))).where(
        F.col("rule").isNotNull()
    )
