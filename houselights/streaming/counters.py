"""Streaming aggregate tables: attendance per event and ticket requests per hour.

Neither stream uses a watermark, because late data must always be counted. Each micro-batch writes
only the rows it updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from houselights.functions.exact import percentage
from houselights.operators.ordering import latest_per_key
from houselights.operators.totals import (
    aggregate_attendance,
    mean_rating,
    ticket_revenue,
)
from houselights.plans.reports import join_event_dimensions
from houselights.sources.scratch import new_scratch_path
from houselights.sources.tables import Source, read_tables
from houselights.streaming.inbox import (
    backfill,
    read_inbox,
    split_by_hash,
    split_by_seq,
)
from houselights.streaming.ledger import LogStore, LogSpec
from houselights.streaming.sinks import start_snapshot_sink


def _make_upsert_log(name: str, schema: str, *key_cols: str) -> LogSpec:
    """Return a log spec that resolves each key to its row with the highest `seq`."""
    return LogSpec(
        name, f"{schema}, seq bigint", key_cols, lambda df: latest_per_key(df, key_cols)
    )


def _add_row_version(df: DataFrame, log_store: LogStore) -> DataFrame:
    return df.withColumn("seq", F.lit(log_store.version + 1).cast("bigint"))


_SUMMARY_SCHEMA = """
    event_id bigint, attendees bigint, avg_rating double, occupancy_pct double,
    revenue decimal(20,2)
"""
_DEMAND_SCHEMA = "event_id bigint, hour_start timestamp, requests bigint"
_SUMMARY_LOG = _make_upsert_log("live_summary", _SUMMARY_SCHEMA, "event_id")
_DEMAND_LOG = _make_upsert_log(
    "hourly_demand", _DEMAND_SCHEMA, "event_id", "hour_start"
)


def start_event_summary(
    spark: SparkSession,
    source: Source,
    inbox: str,
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream attendance rows and maintain a summary table with one current row per event.

    The streaming state holds exact totals per event. Only updated totals are joined to the event
    dimensions.
    """

    def build_summary_updates(
        totals_df: DataFrame, log_store: LogStore
    ) -> dict[LogSpec, DataFrame]:
        updates_df = totals_df.join(
            join_event_dimensions(read_tables(spark, source)), "event_id"
        ).select(
            "event_id",
            "attendees",
            mean_rating(),
            percentage("attendees", "capacity").alias("occupancy_pct"),
            ticket_revenue(),
        )
        return {_SUMMARY_LOG: _add_row_version(updates_df, log_store)}

    totals_df = aggregate_attendance(read_inbox(spark, inbox, "attendance"))
    return start_snapshot_sink(totals_df, out_dir, build_summary_updates, interval)


def read_live_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table maintained by `start_event_summary`."""
    return LogStore(spark, out_dir).read(_SUMMARY_LOG).drop("seq")


def stream_event_summary(
    spark: SparkSession, source: Source, deliveries: int = 3
) -> DataFrame:
    """Replay the stored attendance and return the final summary of each event with attendees."""
    tables = read_tables(spark, source)
    inbox = new_scratch_path(spark, "inbox")
    out_dir = new_scratch_path(spark, "output")
    backfill(
        spark,
        {inbox: split_by_hash(tables["attendance"], deliveries)},
        lambda: start_event_summary(spark, tables, inbox, out_dir),
    )
    return read_live_summary(spark, out_dir)


def start_hourly_demand(
    spark: SparkSession, inbox: str, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Stream the ticket feed and maintain request counts per event and UTC hour of `sent_at`."""
    requests_df = read_inbox(spark, inbox, "attendance_feed").select(
        "seq", "event_id", "sent_at"
    )
    counts_df = (
        requests_df.dropna()
        .dropDuplicates(["seq"])
        .groupBy("event_id", F.window("sent_at", "1 hour")["start"].alias("hour_start"))
        .agg(F.count("*").alias("requests"))
    )
    return start_snapshot_sink(
        counts_df,
        out_dir,
        lambda updates_df, log_store: {
            _DEMAND_LOG: _add_row_version(updates_df, log_store)
        },
        interval,
    )


def read_hourly_demand(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table maintained by `start_hourly_demand`."""
    return LogStore(spark, out_dir).read(_DEMAND_LOG).drop("seq")


def stream_hourly_demand(
    spark: SparkSession, source: Source, deliveries: int = 3
) -> DataFrame:
    """Replay the recorded ticket feed and return the final request counts per event and hour."""
    feed_df = read_tables(spark, source)["attendance_feed"]
    inbox = new_scratch_path(spark, "inbox")
    out_dir = new_scratch_path(spark, "output")
    backfill(
        spark,
        {inbox: split_by_seq(feed_df, deliveries)},
        lambda: start_hourly_demand(spark, inbox, out_dir),
    )
    return read_hourly_demand(spark, out_dir)
