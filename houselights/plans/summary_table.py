"""The event summary as an incrementally refreshed table.

Exact sums and counts of the stored tickets are saved with the summary, so merges accumulate no
rounding error, along with the attendance table versions already processed. A refresh reads only
the versions appended since, and falls back to a full rebuild if the table was replaced.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.operators.admission import validate_attendance
from houselights.operators.totals import (
    aggregate_attendance,
    mean_rating,
    ticket_revenue,
)
from houselights.plans.reports import join_event_dimensions
from houselights.schema import TABLES, TODAY
from houselights.sources.feeds import get_incoming_rows
from houselights.sources.scratch import new_scratch_path
from houselights.sources.snapshots import new_snapshot
from houselights.sources.tables import Source, Tables, read_tables, get_versioned_paths

SUMMARY_TABLE = "event_totals"

_STORED_TOTALS = "event_totals_stored"
_COVERED_PARTS = "event_totals_parts"
_DIMENSION_COLUMNS = [
    "event_id",
    "event_name",
    "venue_name",
    "activity_name",
    "event_date",
    "ticket_price",
]
_MEASURE_COLUMNS = ["attendees", "n_ratings", "rating_sum", "added"]


def refresh_event_summary(
    spark: SparkSession, source: Source, out_dir: str | None = None, today: date = TODAY
) -> DataFrame:
    """Refresh the summary table to include the accepted rows of the attendance feed.

    The table is built first if it does not exist in `out_dir`. The refresh is idempotent and gives
    the same result whether the feed is loaded into the source before or after it.
    `added` is the number of tickets merged since the table was built.
    """
    tables = read_tables(spark, source)
    out_dir = out_dir or new_scratch_path(spark, "output")
    paths = get_versioned_paths(spark, source, "attendance")
    state = read_tables(spark, out_dir)
    version_rows = state[_COVERED_PARTS].collect() if _COVERED_PARTS in state else []
    processed_versions = {row.version for row in version_rows}
    if not processed_versions or not processed_versions <= paths.keys():
        full_totals = aggregate_attendance(tables["attendance"]).withColumn(
            "added", F.lit(0)
        )
        state, processed_versions = (
            _publish_summary(tables, out_dir, full_totals, list(paths)),
            paths,
        )

    new_paths = [
        path for version, path in paths.items() if version not in processed_versions
    ]
    new_tickets = spark.read.schema(TABLES["attendance"].schema).parquet(*new_paths)
    pending_tickets = validate_attendance(
        tables, get_incoming_rows(tables, "attendance"), today
    ).where("accepted")
    stored_totals = merge_tickets(state[_STORED_TOTALS], new_tickets)
    summary = _publish_summary(
        tables, out_dir, stored_totals, list(paths), pending_tickets
    )[SUMMARY_TABLE]
    return summary.select("event_id", "added", "attendees", "avg_rating", "revenue")


def merge_tickets(totals: DataFrame, tickets: DataFrame) -> DataFrame:
    """Merge `tickets` into the per-event totals and increment `added` by their count."""
    increments = aggregate_attendance(tickets).withColumn("added", F.col("attendees"))
    sums = [F.sum(name).alias(name) for name in _MEASURE_COLUMNS]
    return totals.unionByName(increments).groupBy("event_id").agg(*sums)


def _publish_summary(
    tables: Tables,
    out_dir: str,
    stored_totals: DataFrame,
    versions: list[str],
    pending_tickets: DataFrame | None = None,
) -> Tables:
    """Commit the stored totals, processed versions, and summary including any `pending_tickets`."""
    spark = stored_totals.sparkSession
    version_col = F.explode(F.lit(versions).cast("array<string>")).alias("version")
    with new_snapshot(spark, out_dir) as snapshot:
        stored_totals = snapshot.write(_STORED_TOTALS, stored_totals)
        totals = (
            stored_totals
            if pending_tickets is None
            else merge_tickets(stored_totals, pending_tickets)
        )
        events = (
            join_event_dimensions(tables)
            .select(*_DIMENSION_COLUMNS)
            .join(totals, "event_id", "left")
        )
        summary = events.fillna(0, _MEASURE_COLUMNS).select(
            "*", mean_rating(), ticket_revenue()
        )
        outputs = {
            SUMMARY_TABLE: summary,
            _COVERED_PARTS: spark.range(0, 1, 1, 1).select(version_col),
        }
        return {_STORED_TOTALS: stored_totals, **snapshot.write_all(outputs)}
