"""Emit one notice per ticket request for a cancelled event, regardless of arrival order.

The two feeds are matched through log tables instead of a stream-stream join. Either side can be
arbitrarily late, and the join state would put all requests for a popular event in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from houselights.operators.joins import skew_safe_join, union_all
from houselights.schema.feeds import DELETE_KINDS
from houselights.sources.scratch import new_scratch_path
from houselights.sources.tables import Source, read_tables
from houselights.streaming.inbox import backfill, read_inbox, split_by_seq
from houselights.streaming.ledger import LogStore, LogSpec, make_batch_key_filter
from houselights.streaming.sinks import start_snapshot_sink

_REQUEST_SCHEMA = "seq bigint, person_id bigint, event_id bigint"
_PENDING_REQUESTS_LOG = LogSpec("waiting", _REQUEST_SCHEMA, ("event_id",))
_NOTICES_LOG = LogSpec("notices", _REQUEST_SCHEMA, ("seq",))
_CANCELLATIONS_LOG = LogSpec(
    "cancellations",
    "event_id bigint, cancel_seq bigint",
    ("event_id",),
    lambda df: df.groupBy("event_id").agg(F.min("cancel_seq").alias("cancel_seq")),
)


def start_cancellation_notices(
    spark: SparkSession,
    request_inbox: str,
    change_inbox: str,
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream the ticket and change feeds, appending each affected request to the `notices` log."""
    requests_df = read_inbox(spark, request_inbox, "attendance_feed")
    requests_df = (
        requests_df.select("seq", "person_id", "event_id")
        .dropna()
        .dropDuplicates(["seq"])
    )
    changes_df = read_inbox(spark, change_inbox, "change_feed")
    cancellations_df = changes_df.where(F.col("kind") == DELETE_KINDS["live_event"])
    stream_df = union_all(
        [requests_df, cancellations_df.select("seq", "event_id").dropna()]
    )
    return start_snapshot_sink(stream_df, out_dir, _match_cancellations, interval)


def read_notices(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return each notice with its event's earliest cancellation and whether the request followed it."""
    log_store = LogStore(spark, out_dir)
    notices_df = skew_safe_join(
        log_store.read(_NOTICES_LOG),
        log_store.read(_CANCELLATIONS_LOG),
        "event_id",
        "inner",
    )
    return notices_df.withColumn("after_cancel", F.col("seq") > F.col("cancel_seq"))


def stream_cancellation_notices(
    spark: SparkSession, source: Source, deliveries: int = 3
) -> DataFrame:
    """Replay the recorded ticket and change feeds together and return all notices."""
    tables = read_tables(spark, source)
    out_dir = new_scratch_path(spark, "output")
    inboxes = {
        feed: new_scratch_path(spark, "inbox")
        for feed in ("attendance_feed", "change_feed")
    }
    backfill(
        spark,
        {
            inbox: split_by_seq(tables[feed], deliveries)
            for feed, inbox in inboxes.items()
        },
        lambda: start_cancellation_notices(spark, *inboxes.values(), out_dir),
    )
    return read_notices(spark, out_dir)


def _match_cancellations(
    arrivals: DataFrame, ledger: LogStore
) -> dict[LogSpec, DataFrame]:
    """Match new requests against all cancellations, and pending requests against new cancellations.

    Only events in the batch are looked up. Pending requests are read only for new cancellations.
    """
    requests_df = arrivals.where(F.col("person_id").isNotNull())
    cancellations_df = arrivals.where(F.col("person_id").isNull())
    cancellations_df = cancellations_df.select(
        "event_id", F.col("seq").alias("cancel_seq")
    )
    already_cancelled_df = make_batch_key_filter(arrivals, "event_id")(
        ledger.read(_CANCELLATIONS_LOG)
    ).select("event_id")
    newly_cancelled_df = cancellations_df.select("event_id").subtract(
        already_cancelled_df
    )
    all_cancelled_df = already_cancelled_df.union(newly_cancelled_df)
    matched_pending_df = make_batch_key_filter(newly_cancelled_df, "event_id")(
        ledger.read(_PENDING_REQUESTS_LOG)
    )
    return {
        _CANCELLATIONS_LOG: cancellations_df,
        _PENDING_REQUESTS_LOG: skew_safe_join(
            requests_df, all_cancelled_df, "event_id", "left_anti"
        ),
        _NOTICES_LOG: skew_safe_join(
            requests_df, all_cancelled_df, "event_id", "left_semi"
        ).union(matched_pending_df),
    }
