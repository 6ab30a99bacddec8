"""Validate streaming rows using the same admission rules as the batch loads.

Seats and keys never expire, so the accepted rows serve as the state: each micro-batch is validated
against the stored table plus all previously accepted rows. This spreads a hot event across the
cluster, whereas keyed streaming state would route it to a single task. Rows are ordered by arrival
across micro-batches and by `seq` within one. Small batches read only rows with matching IDs, and
seats sold are tracked incrementally, so previously accepted tickets are never recounted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from houselights.operators.admission import judge
from houselights.operators.joins import union_all
from houselights.operators.rules import with_validation_result
from houselights.plans.loads import select_rejected_rows
from houselights.schema import FEED_SCHEMAS, TABLES, TODAY
from houselights.sources.feeds import get_feed_name, filter_feed_for_table
from houselights.sources.scratch import materialize, new_scratch_path
from houselights.sources.tables import Source, Tables, read_tables, with_tables
from houselights.streaming.inbox import backfill, read_inbox, split_by_seq
from houselights.streaming.ledger import LogStore, LogSpec, make_batch_key_filter
from houselights.streaming.sinks import start_snapshot_sink

_SEATS_LOG = LogSpec(
    "seats",
    "event_id bigint, attendees bigint",
    ("event_id",),
    lambda df: df.groupBy("event_id").agg(F.sum("attendees").alias("attendees")),
)


def start_admission(
    spark: SparkSession,
    source: Source,
    table: str,
    inbox: str,
    out_dir: str,
    today: date = TODAY,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream a table's feed and log each `seq` once, as `accepted` or `rejected` with the failed rule.

    The full table is the union of the source table and the `accepted` log, so the same feed must
    not also be loaded into the source.
    """
    spec, (accepted_log, rejected_log) = TABLES[table], _build_verdict_logs(table)

    def validate_batch(
        batch_df: DataFrame, log_store: LogStore
    ) -> dict[LogSpec, DataFrame]:
        tables = _load_batch_state(
            read_tables(spark, source), log_store, table, batch_df
        )
        results_df = materialize(judge(tables, table, batch_df, today))
        accepted_df = spec.conform(results_df.where("accepted"), "seq")
        seat_updates = (
            {_SEATS_LOG: _count_attendees(accepted_df)} if table == "attendance" else {}
        )
        return {
            accepted_log: accepted_df,
            rejected_log: select_rejected_rows(results_df),
            **seat_updates,
        }

    stream_df = filter_feed_for_table(
        read_inbox(spark, inbox, get_feed_name(table)), table
    )
    deduplicated_df = stream_df.select("seq", *spec.columns).dropDuplicates(["seq"])
    return start_snapshot_sink(deduplicated_df, out_dir, validate_batch, interval)


def read_verdicts(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Return the `seq`, primary key and validation result of every row the stream has processed."""
    log_store = LogStore(spark, out_dir)
    key_cols = ["seq", *TABLES[table].primary_key]
    accepted_df, rejected_df = map(log_store.read, _build_verdict_logs(table))
    df = union_all(
        [accepted_df.select(*key_cols), rejected_df.select(*key_cols, "rule")]
    )
    return with_validation_result(df, F.col("rule"), *key_cols)


def stream_admission(
    spark: SparkSession, source: Source, today: date = TODAY, deliveries: int = 3
) -> DataFrame:
    """Replay the recorded ticket feed through admission. Results match `load_attendance`."""
    return _replay_admission_feed(spark, source, "attendance", today, deliveries)


def stream_booking_admission(
    spark: SparkSession, source: Source, deliveries: int = 3
) -> DataFrame:
    """Replay the recorded booking feed through admission. Results match `load_bookings`."""
    return _replay_admission_feed(spark, source, "booking", TODAY, deliveries)


def _build_verdict_logs(table: str) -> tuple[LogSpec, LogSpec]:
    """Return the log specs for accepted rows (table types) and rejected rows (raw feed types)."""
    spec = TABLES[table]
    feed_schema = StructType.fromDDL(FEED_SCHEMAS[get_feed_name(table)])
    raw_schema = StructType([feed_schema[name] for name in ["seq", *spec.columns]])
    return (
        LogSpec(
            "accepted",
            StructType([feed_schema["seq"], *spec.schema]),
            tuple(sorted(spec.primary_key)),
        ),
        LogSpec("rejected", raw_schema.add("rule", "string"), ("seq",)),
    )


def _load_batch_state(
    tables: Tables, log_store: LogStore, table: str, batch_df: DataFrame
) -> Tables:
    """Return the stored tables plus accepted rows, pruned to the batch's keys where pushdown applies.

    The validation rules already join these tables with the batch, so no shuffle is added here.
    """
    current_df = tables[table].unionByName(
        log_store.read(_build_verdict_logs(table)[0]).drop("seq")
    )
    overrides = {table: current_df}
    if table == "booking":
        filter_by_artist = make_batch_key_filter(batch_df, "person_id", exact=False)
        overrides = {
            "booking": filter_by_artist(current_df),
            "artist": filter_by_artist(tables["artist"]),
        }
    if table == "attendance":
        filter_by_person = make_batch_key_filter(batch_df, "person_id", exact=False)
        filter_by_event = make_batch_key_filter(batch_df, "event_id", exact=False)
        seats_df = _count_attendees(filter_by_event(tables["attendance"])).union(
            filter_by_event(log_store.read(_SEATS_LOG))
        )
        overrides = {
            "attendance": filter_by_person(filter_by_event(current_df)),
            "person": filter_by_person(tables["person"]),
            "live_event": filter_by_event(tables["live_event"]),
            "seats_taken": _SEATS_LOG.condense(seats_df),
        }
    return with_tables(tables, overrides)


def _count_attendees(tickets_df: DataFrame) -> DataFrame:
    return tickets_df.groupBy("event_id").agg(F.count("*").alias("attendees"))


def _replay_admission_feed(
    spark: SparkSession, source: Source, table: str, today: date, deliveries: int
) -> DataFrame:
    tables = read_tables(spark, source)
    inbox = new_scratch_path(spark, "inbox")
    out_dir = new_scratch_path(spark, "output")
    backfill(
        spark,
        {inbox: split_by_seq(tables[get_feed_name(table)], deliveries)},
        lambda: start_admission(spark, tables, table, inbox, out_dir, today),
    )
    return read_verdicts(spark, out_dir, table)
