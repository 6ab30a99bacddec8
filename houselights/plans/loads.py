"""Validate the insert feeds and append the valid rows to the stored tables.

A load is equivalent to inserting the rows one at a time in `seq` order. It commits one snapshot
that appends accepted rows to the table and rejected rows, as received and with the violated rule,
to `<table>_quarantine`; `<table>_verdicts` contains both. With `strict`, any rejected row aborts
the whole insert for its table. If `out_dir` is the source directory, the load is incremental and
idempotent: only new rows are written, and previously loaded feeds are skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from houselights.concurrency import map_concurrently
from houselights.operators.admission import (
    reject_all_on_failure,
    judge,
    validate_attendance,
)
from houselights.operators.batches import (
    compute_batch_outcomes,
    filter_committed_rows,
    judge_attendance_batches,
    judge_booking_batches,
    get_incoming_batches,
)
from houselights.operators.joins import union_all
from houselights.operators.profile import count_table_rows
from houselights.schema import FEED_SCHEMAS, TABLES, TODAY, load_order
from houselights.sources.feeds import get_feed_name, get_incoming_rows
from houselights.sources.runs import commit_once
from houselights.sources.snapshots import Snapshot
from houselights.sources.tables import (
    Source,
    Tables,
    prepare_append,
    read_tables,
    with_tables,
)


def load_people(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load new people. Ids are unique; names and email addresses may repeat."""
    return load_table(spark, source, "person", out_dir)


def load_phones(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load new phone numbers. Numbers must be unique; the owner is optional."""
    return load_table(spark, source, "phone", out_dir)


def load_activities(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load new activities. Both the ID and the name must be unique."""
    return load_table(spark, source, "activity", out_dir)


def load_venues(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Parse and load new venues. Both the ID and the name must be unique."""
    return load_table(spark, source, "venue", out_dir)


def load_events(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Parse and load new events. The combination of venue, date and time must be unique."""
    return load_table(spark, source, "live_event", out_dir)


def load_artists(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Register existing people as artists. Both the person ID and the stage name must be unique."""
    return load_table(spark, source, "artist", out_dir)


def load_bookings(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load new bookings, rejecting any that double-book an artist at the same date and time."""
    return load_table(spark, source, "booking", out_dir)


def load_attendance(
    spark: SparkSession, source: Source, out_dir: str | None = None, today: date = TODAY
) -> DataFrame:
    """Load new tickets in arrival order up to capacity, rejecting any that rate a future event."""
    return load_table(spark, source, "attendance", out_dir, today)


def load_table(
    spark: SparkSession,
    source: Source,
    table: str,
    out_dir: str | None = None,
    today: date = TODAY,
    strict: bool = False,
) -> DataFrame:
    """Load one table from its feed; return each row's `seq`, primary key and validation result."""
    incoming = get_incoming_rows(read_tables(spark, source), table)
    results = load_rows(spark, source, table, incoming, out_dir, today, strict)
    return results.select("seq", *TABLES[table].primary_key, "accepted", "rule")


def load_rows(
    spark: SparkSession,
    source: Source,
    table: str,
    incoming: DataFrame,
    out_dir: str | None = None,
    today: date = TODAY,
    strict: bool = False,
) -> DataFrame:
    """Load rows that have `seq` and the table's columns; return them with validation results."""

    def write_snapshot(snapshot: Snapshot) -> DataFrame:
        tables = read_tables(spark, source)
        results = _validate_and_persist(
            snapshot, tables, table, incoming, today, strict
        )
        snapshot.write_all(_build_output_tables(source, snapshot, table, results))
        return results

    return commit_once(
        spark,
        source,
        out_dir,
        f"load {table} {today} {strict}",
        [incoming],
        write_snapshot,
    )


def ingest_feeds(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    today: date = TODAY,
    strict: bool = False,
) -> DataFrame:
    """Load all eight tables in one run, parents first, so new rows can reference other new rows.

    Returns each table's row counts before and after the load, and its accepted and rejected counts.
    """
    stored = read_tables(spark, source)
    incoming = {table: get_incoming_rows(stored, table) for table in TABLES}

    def write_snapshot(snapshot: Snapshot) -> DataFrame:
        results, updated_tables, outputs = {}, {}, {}

        def validate_table(table: str) -> DataFrame:
            tables = with_tables(stored, updated_tables)
            return _validate_and_persist(
                snapshot, tables, table, incoming[table], today, strict
            )

        for dependency_level in load_order(TABLES):
            results.update(map_concurrently(spark, dependency_level, validate_table))
            for table in dependency_level:
                updated_tables[table] = stored[table].unionByName(
                    select_accepted_rows(table, results[table])
                )
                outputs.update(
                    _build_output_tables(source, snapshot, table, results[table])
                )
        snapshot.write_all(outputs)
        return build_row_count_report(
            rows_before={table: stored[table] for table in TABLES},
            accepted={table: df.where("accepted") for table, df in results.items()},
            rejected={table: select_rejected_rows(df) for table, df in results.items()},
            rows_after=updated_tables,
        )

    feeds = list(incoming.values())
    return commit_once(
        spark, source, out_dir, f"ingest {today} {strict}", feeds, write_snapshot
    )


def strict_load_bookings(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load bookings as atomic batches; return each batch's outcome and first failure."""
    return _load_batches(spark, source, out_dir, "booking", judge_booking_batches)


def commit_attendance_batches(
    spark: SparkSession, source: Source, out_dir: str | None = None, today: date = TODAY
) -> DataFrame:
    """Load tickets as sequential atomic batches, so that a group gets all its seats or none.

    Returns each batch's outcome and first failure. Failed batches do not consume capacity.
    """
    validate_batches = partial(judge_attendance_batches, today=today)
    return _load_batches(spark, source, out_dir, "attendance", validate_batches)


def precheck_attendance_batches(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Report whether each ticket batch would commit in isolation, and its first failing row."""
    tables = read_tables(spark, source)
    results = validate_attendance(
        tables, get_incoming_batches(tables, "attendance"), today, ["batch_id"]
    )
    return compute_batch_outcomes(results).withColumnRenamed(
        "committed", "would_commit"
    )


def select_accepted_rows(table: str, results: DataFrame) -> DataFrame:
    """Return the accepted rows, conformed to the table's schema."""
    return TABLES[table].conform(results.where("accepted"))


def select_rejected_rows(results: DataFrame) -> DataFrame:
    """Return the rejected rows as received, with the violated `rule`."""
    return results.where(~F.col("accepted")).drop("accepted")


def build_quarantine_tables(
    source: Source, snapshot: Snapshot, table: str, rejected: DataFrame
) -> Tables:
    """Prepare the `snapshot` writes that quarantine rejected rows, cast to the feed's types."""
    feed_schema = StructType.fromDDL(FEED_SCHEMAS[get_feed_name(table)])
    columns = [
        F.col(name).try_cast(feed_schema[name].dataType)
        for name in TABLES[table].columns
    ]
    quarantined = rejected.select("seq", *columns, "rule")
    return prepare_append(source, snapshot, f"{table}_quarantine", quarantined)


def build_row_count_report(**measures: Tables) -> DataFrame:
    """Return one row per `table_name`, with a row count column for each keyword argument."""
    counts = union_all(
        count_table_rows(tables, "table_name", name)
        for name, tables in measures.items()
    )
    return counts.groupBy("table_name").agg(
        *[F.sum(name).alias(name) for name in measures]
    )


def _load_batches(
    spark: SparkSession,
    source: Source,
    out_dir: str | None,
    table: str,
    validate_batches: Callable[[Tables, DataFrame], DataFrame],
) -> DataFrame:
    tables = read_tables(spark, source)
    incoming = get_incoming_batches(tables, table)

    def write_snapshot(snapshot: Snapshot) -> DataFrame:
        outcomes = snapshot.write(
            f"{table}_batches", validate_batches(tables, incoming)
        )
        committed = TABLES[table].conform(filter_committed_rows(incoming, outcomes))
        snapshot.write_all(prepare_append(source, snapshot, table, committed))
        return outcomes

    return commit_once(
        spark, source, out_dir, f"batches of {table}", [incoming], write_snapshot
    )


def _validate_and_persist(
    snapshot: Snapshot,
    tables: Tables,
    table: str,
    incoming: DataFrame,
    today: date,
    strict: bool,
) -> DataFrame:
    """Validate incoming rows and persist the results, so all downstream steps see the same data."""
    results = judge(tables, table, incoming, today)
    return snapshot.write(
        f"{table}_verdicts", reject_all_on_failure(results) if strict else results
    )


def _build_output_tables(
    source: Source, snapshot: Snapshot, table: str, results: DataFrame
) -> Tables:
    updated_tables = prepare_append(
        source, snapshot, table, select_accepted_rows(table, results)
    )
    return {
        **updated_tables,
        **build_quarantine_tables(
            source, snapshot, table, select_rejected_rows(results)
        ),
    }
