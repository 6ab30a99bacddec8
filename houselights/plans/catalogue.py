"""Apply edits to activities, venues, events and artists sequentially, in `seq` order.

A name or slot released by one edit is immediately available to the next. Each job commits one
snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.concurrency import map_concurrently, run_concurrently
from houselights.operators.admission import precheck_rows
from houselights.operators.joins import flag_matches, skew_safe_join, union_with_label
from houselights.operators.revisions import apply_edits, judge_edits
from houselights.operators.rules import exceeds_new_venue_capacity
from houselights.operators.totals import aggregate_attendance
from houselights.plans.loads import build_quarantine_tables
from houselights.schema import TABLES, TableSpec
from houselights.schema.domains import TIME
from houselights.sources.feeds import get_change_requests, get_incoming_rows
from houselights.sources.runs import commit_once
from houselights.sources.snapshots import Snapshot
from houselights.sources.tables import (
    Source,
    Tables,
    prepare_append,
    read_tables,
    with_tables,
)

# Parent tables come before the tables that reference them.
_UPSERT_STAGES = (("activity", "venue", "artist"), ("live_event",))


def apply_schedule_changes(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Reschedule events and resize venues; return each validation result and the resulting values.

    A null date or time keeps the current value. Any request can be rejected as `not_found`; a
    reschedule also as `type` (malformed time) or `unique` (occupied slot); a resize as `not_null`
    or `check`. Existing tickets and bookings never block a change. Rejected requests are appended
    to `refused_reschedules` and `refused_resizes`.
    """
    tables = read_tables(spark, source)
    reschedules = get_change_requests(
        tables, "reschedule_event", "event_id", "new_date", "new_time"
    )
    resizes = get_change_requests(tables, "resize_venue", "venue_id", "new_capacity")
    capacity = F.col("new_capacity")
    is_positive = TABLES["venue"].field("capacity").check

    def write_changes(snapshot: Snapshot) -> DataFrame:
        def apply_updates(
            rejects_table: str,
            requests: DataFrame,
            table: str,
            violation: Column,
            **column_map: str,
        ):
            spec = TABLES[table]
            validated = _validate_partial_updates(
                requests, tables[table], spec, violation, column_map
            )
            rejected = validated.where(F.col("rule").isNotNull()).select(
                *requests.columns, "rule"
            )
            updated = apply_edits(tables[table], validated, spec)
            snapshot.write_all(
                {
                    table: updated,
                    **prepare_append(source, snapshot, rejects_table, rejected),
                }
            )
            row = F.when(F.col("rule").isNull(), F.col("after")).otherwise(
                F.col("before")
            )
            values = [row[column].alias(column) for column in column_map]
            return validated.select(
                "seq", F.col(spec.id_column).alias("row_id"), "rule", *values
            )

        time_violation = F.when(~TIME.well_written(F.col("new_time")), "type")
        capacity_violation = F.when(capacity.isNull(), "not_null").when(
            ~is_positive(capacity), "check"
        )
        slot_columns = {"event_date": "new_date", "event_time": "new_time"}
        rescheduled, resized = run_concurrently(
            spark,
            lambda: apply_updates(
                "refused_reschedules",
                reschedules,
                "live_event",
                time_violation,
                **slot_columns,
            ),
            lambda: apply_updates(
                "refused_resizes",
                resizes,
                "venue",
                capacity_violation,
                capacity="new_capacity",
            ),
        )
        results = union_with_label(
            {"reschedule_event": rescheduled, "resize_venue": resized}, "kind"
        )
        accepted = F.col("rule").isNull().alias("accepted")
        return results.select(
            "seq", "kind", "row_id", accepted, "rule", *slot_columns, "capacity"
        )

    return commit_once(
        spark,
        source,
        out_dir,
        "schedule changes",
        [reschedules, resizes],
        write_changes,
    )


def upsert_catalogue(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert activities, venues, events and artists; return each row's `outcome`.

    Each row overwrites all values for its id, including with nulls, and is reported as `inserted`,
    `updated`, `unchanged` or `rejected`. It must pass the same row-level and foreign key checks as
    a load, and its parent may come from the same feed. An event cannot move to a venue too small
    for its ticket holders (`capacity`), and no row can use another's name or slot (`unique`).
    Rejected rows are appended unmodified to `<table>_quarantine`.
    """
    stored = read_tables(spark, source)
    incoming = {
        name: get_incoming_rows(stored, name)
        for stage in _UPSERT_STAGES
        for name in stage
    }
    outcome = (
        F.when(F.col("rule").isNotNull(), "rejected")
        .when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == F.col("after"), "unchanged")
        .otherwise("updated")
    )

    def write_changes(snapshot: Snapshot) -> DataFrame:
        merged, results = {}, {}

        def upsert_table(table: str) -> DataFrame:
            spec = TABLES[table]
            validated = _validate_upserts(
                with_tables(stored, merged), spec, incoming[table]
            )
            rejected = incoming[table].join(
                validated.select("seq", "rule").dropna(), "seq"
            )
            outputs = build_quarantine_tables(source, snapshot, table, rejected)
            outputs = {table: apply_edits(stored[table], validated, spec), **outputs}
            merged[table] = snapshot.write_all(outputs)[table]
            return validated.withColumns(
                {"row_id": F.col(spec.id_column), "outcome": outcome}
            )

        for stage in _UPSERT_STAGES:
            results |= map_concurrently(spark, stage, upsert_table)
        columns = ["row_id", "outcome", "rule"]
        reports = {table: df.select("seq", *columns) for table, df in results.items()}
        return union_with_label(reports, "entity").select("seq", "entity", *columns)

    return commit_once(
        spark,
        source,
        out_dir,
        "upsert catalogue",
        list(incoming.values()),
        write_changes,
    )


def _validate_partial_updates(
    requests: DataFrame,
    stored: DataFrame,
    spec: TableSpec,
    violation: Column,
    column_map: dict[str, str],
) -> DataFrame:
    """Validate partial updates; `column_map` maps target columns to request columns."""
    flagged = flag_matches(
        requests, stored.select(spec.id_column), spec.id_column, "found"
    )
    values = {
        name: (
            F.col(column_map[name])
            if name in column_map
            else F.lit(None).cast(spec.schema[name].dataType)
        )
        for name in spec.columns
        if name != spec.id_column
    }
    violation = F.when(~F.col("found"), "not_found").otherwise(violation)
    return judge_edits(
        flagged.withColumns({**values, "fault": violation}), stored, spec, partial=True
    )


def _validate_upserts(
    tables: Tables, spec: TableSpec, incoming: DataFrame
) -> DataFrame:
    """Validate full-row upserts for a table."""
    prechecked = precheck_rows(tables, spec, incoming).withColumnRenamed(
        "rule", "fault"
    )
    edits = spec.conform(prechecked, "seq", "fault")
    capacity_violation = None
    if spec.name == "live_event":
        event_ids = edits.select("event_id").distinct()
        tickets = skew_safe_join(
            tables["attendance"], event_ids, "event_id", "left_semi"
        )
        edits = skew_safe_join(
            edits, tables["venue"].select("venue_id", "capacity"), "venue_id"
        )
        edits = skew_safe_join(
            edits,
            aggregate_attendance(tickets).select("event_id", "attendees"),
            "event_id",
        )
        capacity_violation = F.when(
            exceeds_new_venue_capacity("before.venue_id", "venue_id"), "capacity"
        )
    return judge_edits(edits, tables[spec.name], spec, obstacle=capacity_violation)
