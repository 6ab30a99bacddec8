"""Cascade deletes and primary key updates through foreign keys to every dependent row.

Both are driven only by the table specs, so they support any acyclic schema and any key type.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.functions.logic import any_of
from houselights.operators.joins import flag_matches, skew_safe_join
from houselights.operators.rules import with_validation_result
from houselights.schema import TABLES, TableSpec, load_order
from houselights.sources.scratch import materialize
from houselights.sources.tables import Tables


@dataclass(frozen=True)
class DeleteResult:
    """The remaining and deleted rows of a table after a delete."""

    kept: DataFrame
    removed: DataFrame


def cascade_delete(
    tables: Tables,
    ids: Mapping[str, DataFrame],
    specs: Mapping[str, TableSpec] = TABLES,
) -> dict[str, DeleteResult]:
    """Split every table affected by a cascading delete into remaining and deleted rows.

    `ids` maps table names to distinct primary keys. Null ids, unknown ids and null foreign keys
    delete nothing. Each parent's deleted ids are materialized once, so a small delete never
    shuffles a large child table.
    """
    parent_tables = {
        reference.parent for spec in specs.values() for reference in spec.references
    }
    deleted_ids: dict[str, DataFrame] = {}
    results = {}
    for name in chain.from_iterable(load_order(specs)):
        spec = specs[name]
        delete_keys = [ids[name]] if name in ids else []
        delete_keys += [
            deleted_ids[reference.parent].toDF(reference.column)
            for reference in spec.references
            if reference.parent in deleted_ids
        ]
        if not delete_keys:
            continue
        df, flags = tables[name], [
            f"_cause{index}" for index in range(len(delete_keys))
        ]
        for keys_df, flag in zip(delete_keys, flags):
            df = flag_matches(df, keys_df, keys_df.columns, flag)
        is_deleted = any_of(F.col(flag) for flag in flags)
        remaining = df.where(~is_deleted).drop(*flags)
        deleted = df.where(is_deleted).drop(*flags)
        results[name] = DeleteResult(remaining, deleted)
        if name in parent_tables:
            deleted_ids[name] = materialize(deleted.select(spec.id_column))
    return results


def validate_rekeys(existing_ids: DataFrame, requests: DataFrame) -> DataFrame:
    """Validate primary key updates (`seq`, `old_id`, `new_id`), adding `accepted` and `rule`.

    A request is rejected as `superseded` if a later one targets the same row, `not_found` if its
    old id does not exist, `not_null` if its new id is null, or `primary_key` if its new id existed
    before the run or was assigned to an earlier request. Accepted requests can therefore be applied
    together, in any order.
    """
    latest_requests = requests.groupBy("old_id").agg(F.max("seq").alias("_newest"))
    latest_requests = latest_requests.join(
        existing_ids.toDF("old_id"), "old_id", "left_semi"
    )
    df = skew_safe_join(requests, latest_requests, "old_id")
    df = flag_matches(df, existing_ids.toDF("new_id"), "new_id", "_taken")
    rule = (
        F.when(F.col("_newest").isNull(), "not_found")
        .when(F.col("_newest") > F.col("seq"), "superseded")
        .when(F.col("new_id").isNull(), "not_null")
        .when(F.col("_taken"), "primary_key")
    )
    df = materialize(df.select(*requests.columns, rule.alias("rule")))
    first_per_new_id = (
        df.where(F.col("rule").isNull())
        .groupBy("new_id")
        .agg(F.min("seq").alias("_first"))
    )
    rule = F.coalesce("rule", F.when(F.col("_first") < F.col("seq"), "primary_key"))
    return with_validation_result(
        skew_safe_join(df, first_per_new_id, "new_id"), rule, *requests.columns
    )


def cascade_update(
    tables: Tables,
    changes: Mapping[str, DataFrame],
    specs: Mapping[str, TableSpec] = TABLES,
) -> dict[str, DataFrame]:
    """Apply primary key updates to every affected table.

    `changes` maps table names to the (`old_id`, `new_id`) pairs accepted by `validate_rekeys`. Each
    updated column `c` keeps its previous value in an extra column `old_c`. If a primary key is also
    a foreign key, as an artist's is, the update cascades to that table's children.
    """
    changes = dict(changes)
    updated_tables = {}
    for name in chain.from_iterable(load_order(specs)):
        spec = specs[name]
        affected_references = [
            reference for reference in spec.references if reference.parent in changes
        ]
        changes_by_column = {
            reference.column: changes[reference.parent]
            for reference in affected_references
        }
        if name in changes:
            if any(reference.column == spec.id_column for reference in spec.references):
                raise ValueError(
                    f"The id of {name} is a reference; change it in the parent."
                )
            changes_by_column[spec.id_column] = changes[name]
        for column, id_mapping in changes_by_column.items():
            old_column = f"old_{column}"
            df = updated_tables.get(name, tables[name]).withColumn(
                old_column, F.col(column)
            )
            df = skew_safe_join(
                df,
                id_mapping.select(F.col("old_id").alias(old_column), "new_id"),
                old_column,
            )
            updated_tables[name] = df.withColumn(
                column, F.coalesce("new_id", old_column)
            ).drop("new_id")
            if spec.primary_key == (column,):
                changes[name] = id_mapping
    return updated_tables
