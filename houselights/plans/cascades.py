"""Cascade deletes and id changes from the change feed to all affected tables.

Requests are applied as one batch, so their order does not matter. Each job commits the affected
tables as one snapshot, so readers never see orphaned rows. In-place runs rewrite only the files
that contain changed rows and are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.concurrency import map_concurrently
from houselights.functions.logic import any_of
from houselights.operators.cascade import (
    DeleteResult,
    cascade_delete,
    cascade_update,
    validate_rekeys,
)
from houselights.operators.joins import union_with_label
from houselights.plans.loads import select_rejected_rows, build_row_count_report
from houselights.schema import TABLES
from houselights.schema.feeds import DELETE_KINDS, REKEY_KINDS
from houselights.sources.feeds import (
    get_change_requests,
    get_ids_to_delete,
    get_rekey_requests,
)
from houselights.sources.runs import commit_once
from houselights.sources.scratch import materialize
from houselights.sources.snapshots import Snapshot
from houselights.sources.tables import (
    Source,
    Tables,
    prepare_append,
    prepare_patch,
    read_tables,
)


def cascade_delete_people(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Delete people, or only their artist role, and all dependent rows; return the deleted keys."""
    removed = _run_cascade_delete(
        spark, source, ["person", "artist"], out_dir, _select_deleted_keys
    )
    return removed.select("table_name", "person_id", "event_id", "phone_number")


def cascade_delete_events(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Delete venues, activities, events and their bookings and tickets; return the deleted keys."""
    removed = _run_cascade_delete(
        spark,
        source,
        ["venue", "activity", "live_event"],
        out_dir,
        _select_deleted_keys,
    )
    row_id = F.coalesce("event_id", "venue_id", "activity_id").alias("row_id")
    return removed.select("table_name", row_id, "person_id")


def apply_deletes(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Apply all deletes in one pass over each table; return the kept and removed row counts."""

    def build_report(deletions: dict[str, DeleteResult]) -> DataFrame:
        return build_row_count_report(
            rows_kept={name: deletion.kept for name, deletion in deletions.items()},
            rows_removed={
                name: deletion.removed for name, deletion in deletions.items()
            },
        )

    return _run_cascade_delete(spark, source, DELETE_KINDS, out_dir, build_report)


def cascade_update_people(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Cascade person id changes, rejecting key collisions; return the rewritten rows."""

    def build_report(rewritten: Tables) -> DataFrame:
        changed = union_with_label(rewritten).where(
            F.col("person_id") != F.col("old_person_id")
        )
        new_id = F.col("person_id").alias("new_person_id")
        return changed.select(
            "table_name", "old_person_id", new_id, "event_id", "phone_number"
        )

    return _run_cascade_rekey(spark, source, ["person"], out_dir, build_report)


def cascade_update_events(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Cascade event, venue and activity id changes; return all events after the update."""

    def build_report(rewritten: Tables) -> DataFrame:
        events = rewritten["live_event"]
        count_columns = {"n_bookings": "booking", "n_attendance": "attendance"}
        for column, child_table in count_columns.items():
            counts = (
                rewritten[child_table]
                .groupBy("event_id")
                .agg(F.count("*").alias(column))
            )
            events = events.join(counts, "event_id", "left").fillna(0, [column])
        return events.select(
            "old_event_id", "event_id", "venue_id", "activity_id", *count_columns
        )

    return _run_cascade_rekey(
        spark, source, ["venue", "activity", "live_event"], out_dir, build_report
    )


def apply_rekeys(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Apply all id changes in one pass over each table; return total and rewritten row counts."""

    def build_report(rewritten: Tables) -> DataFrame:
        counts = {
            name: df.agg(F.count("*"), F.count_if(_is_rewritten(df)))
            for name, df in rewritten.items()
        }
        return union_with_label(
            {name: df.toDF("n_rows", "rows_rewritten") for name, df in counts.items()}
        )

    return _run_cascade_rekey(spark, source, REKEY_KINDS, out_dir, build_report)


def _previous_value(df: DataFrame, column: str) -> Column:
    """Return the value of `column` before the rekey, using `old_<column>` if it exists."""
    return F.col(f"old_{column}" if f"old_{column}" in df.columns else column).alias(
        column
    )


def _is_rewritten(df: DataFrame) -> Column:
    id_columns = [column for column in df.columns if f"old_{column}" in df.columns]
    return any_of(F.col(column) != F.col(f"old_{column}") for column in id_columns)


def _select_deleted_keys(deletions: dict[str, DeleteResult]) -> DataFrame:
    """Return the ids and phone numbers of deleted rows, excluding names and addresses."""
    removed = union_with_label(
        {name: deletion.removed for name, deletion in deletions.items()}
    )
    key_columns = [
        name for name in removed.columns if name.endswith(("_id", "_number"))
    ]
    return removed.select("table_name", *key_columns)


def _run_cascade_delete(
    spark: SparkSession,
    source: Source,
    root_tables: Iterable[str],
    out_dir: str | None,
    build_report: Callable[[dict[str, DeleteResult]], DataFrame],
) -> DataFrame:
    tables = read_tables(spark, source)
    ids = {name: get_ids_to_delete(tables, name) for name in root_tables}

    def write_changes(snapshot: Snapshot) -> DataFrame:
        deletions = cascade_delete(tables, ids)

        def write_table(name: str) -> DeleteResult:
            remaining = deletions[name].kept
            removed = deletions[name].removed
            written = snapshot.write_all(
                prepare_patch(source, snapshot, name, remaining, removed)
            )
            return DeleteResult(written.get(name, remaining), removed)

        return build_report(map_concurrently(spark, deletions, write_table))

    requests = [
        get_change_requests(tables, DELETE_KINDS[name], TABLES[name].id_column)
        for name in ids
    ]
    return commit_once(
        spark, source, out_dir, f"delete {list(ids)}", requests, write_changes
    )


def _run_cascade_rekey(
    spark: SparkSession,
    source: Source,
    root_tables: Iterable[str],
    out_dir: str | None,
    build_report: Callable[[Tables], DataFrame],
) -> DataFrame:
    """Write the rekeyed tables and append rejected requests to `<table>_refused_rekeys`."""
    tables = read_tables(spark, source)
    requests = {name: get_rekey_requests(tables, name) for name in root_tables}

    def validate_requests(name: str) -> DataFrame:
        return materialize(
            validate_rekeys(tables[name].select(TABLES[name].id_column), requests[name])
        )

    def write_changes(snapshot: Snapshot) -> DataFrame:
        validated = map_concurrently(spark, requests, validate_requests)
        accepted = {name: df.where("accepted") for name, df in validated.items()}
        rewritten = cascade_update(tables, accepted)
        outputs = {}
        for name, df in rewritten.items():
            spec, changed = TABLES[name], df.where(_is_rewritten(df))
            old_keys = changed.select(
                *[_previous_value(df, column) for column in spec.primary_key]
            )
            full_table = df.select(*spec.columns)
            outputs |= prepare_patch(
                source, snapshot, name, full_table, old_keys, changed
            )
        for name, df in validated.items():
            outputs |= prepare_append(
                source, snapshot, f"{name}_refused_rekeys", select_rejected_rows(df)
            )
        snapshot.write_all(outputs)
        return build_report(rewritten)

    return commit_once(
        spark,
        source,
        out_dir,
        f"rekey {list(requests)}",
        list(requests.values()),
        write_changes,
    )
