"""Run the standard reports together and publish them for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from houselights.concurrency import map_concurrently
from houselights.operators.profile import count_table_rows
from houselights.operators.totals import aggregate_attendance
from houselights.plans import reports
from houselights.schema import TABLES
from houselights.sources.snapshots import new_snapshot
from houselights.sources.tables import Source, read_tables

STANDARD_REPORTS = {
    "event_summary": reports.event_summary,
    "events_per_activity": reports.events_per_activity,
    "busiest_dates": reports.busiest_dates,
    "event_occupancy": reports.event_occupancy,
    "busy_artists": reports.busy_artists,
    "rated_events": reports.rated_events,
    "top_paid_artists": reports.top_paid_artists,
    "cost_vs_revenue": reports.cost_vs_revenue,
    "artist_attendees": reports.artist_attendees,
    "best_value_events": reports.best_value_events,
    "standout_events": reports.standout_events,
}


def register_views(spark: SparkSession, source: Source) -> DataFrame:
    """Register the stored tables and `event_summary` as temp views; return their row counts."""
    tables = read_tables(spark, source)
    table_names = [name for name in TABLES if name in tables]
    for name in table_names:
        tables[name].createOrReplaceTempView(name)
    reports.event_summary_view(spark, tables)
    return count_table_rows(
        {name: spark.table(name) for name in [*table_names, "event_summary"]},
        "view_name",
    )


def publish_reports(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the summary and the ten reports from one version of the tables; return row counts.

    Each is written to its own directory in one snapshot, which atomically replaces the previous
    version. The attendance aggregate is computed once and cached for all reports that need it.
    """
    tables = read_tables(spark, source)
    register_views(spark, tables)
    attendance_totals = aggregate_attendance(tables["attendance"]).persist()
    try:
        attendance_totals.count()
        with new_snapshot(spark, out_dir) as snapshot:
            published = map_concurrently(
                spark,
                STANDARD_REPORTS,
                lambda name: snapshot.write(
                    name, STANDARD_REPORTS[name](spark, tables)
                ),
            )
    finally:
        attendance_totals.unpersist()
    return count_table_rows(published, "report")
