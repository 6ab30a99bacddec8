"""Streaming results match batch results regardless of micro-batch splits, restarts or replays."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from houselights.sources.folders import Folder
from houselights.sources.snapshots import list_committed_snapshots
from houselights.sources.tables import read_tables, list_replaced_paths
from houselights.streaming import admission, counters, ledger, notices
from houselights.streaming.ledger import LogStore, LogSpec, make_batch_key_filter
from tests.builders import (
    activity,
    audience,
    change,
    event,
    feed,
    person,
    ticket,
    venue,
    write_rows,
)
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_rules,
)


@pytest.fixture
def inbox(tmp_path):
    """Provide a helper that writes any given rows as one file and returns the table's input dir."""

    def stage_input(table, *rows):
        input_dir = tmp_path / table
        input_dir.mkdir(exist_ok=True)
        if rows:
            write_rows(
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
                table,
                list(rows),
            )
        return str(input_dir)

    return stage_input


@pytest.fixture
def two_seats(folder_of):
    return folder_of(
        person=[person(person_id) for person_id in range(1, 5)],
        activity=[activity(1)],
        venue=[venue(1, capacity=2)],
        live_event=[event(1), event(2)],
    )


def run_with_injected_failure(monkeypatch, start_query, after_commit):
    """Run a streaming query that fails just before or after committing a micro-batch's tables."""
    original_touch = Folder.touch

    def fail_commit(folder, name):
        if after_commit:
            original_touch(folder, name)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "touch", fail_commit)
        start_query().awaitTermination()


def test_streaming_ticket_validation_matches_batch_load(spark, odd_tables):
    assert_matches_sql(
        admission.stream_admission(spark, odd_tables), "load_attendance", odd_tables
    )


def test_streaming_booking_validation_matches_batch_load(spark, odd_tables):
    results = admission.stream_booking_admission(spark, odd_tables, deliveries=4)
    assert_matches_sql(results, "load_bookings", odd_tables)


@pytest.mark.parametrize("after_commit", [False, True], ids=["unwritten", "written"])
def test_admission_resumes_and_deduplicates_redelivered_rows(
    spark, two_seats, inbox, out_dir, monkeypatch, after_commit
):
    def start_query():
        input_dir = inbox("attendance_feed")
        return admission.start_admission(
            spark, two_seats, "attendance", input_dir, out_dir
        )

    rows = feed(ticket(1, 1), ticket(9, 1), ticket(1, 1), ticket(2, 1), ticket(3, 1))
    inbox("attendance_feed", *rows[:2])
    run_with_injected_failure(monkeypatch, start_query, after_commit)
    inbox("attendance_feed", *rows)
    start_query().awaitTermination()

    rules = collect_rules(admission.read_verdicts(spark, out_dir, "attendance"))
    assert rules == [None, "foreign_key", "primary_key", None, "capacity"]
    assert [
        snapshot.version for snapshot in list_committed_snapshots(spark, out_dir)
    ] == [0, 1]
    assert_rows(
        read_tables(spark, out_dir)["accepted"], [(1, 1, 1, None), (4, 2, 1, None)]
    )
    assert not list_replaced_paths(spark, out_dir)


def test_admission_supports_entity_feed(spark, two_seats, inbox, out_dir):
    duplicates = [activity(2, activity_name="Óla"), activity(3, activity_name="ola")]
    rows = feed(*duplicates, entity="activity")
    for row in rows:
        input_dir = inbox("entity_feed", row)
        query = admission.start_admission(
            spark, two_seats, "activity", input_dir, out_dir
        )
        query.awaitTermination()
    assert collect_rules(admission.read_verdicts(spark, out_dir, "activity")) == [
        None,
        "unique",
    ]


def test_summary_counts_replayed_batch_once(
    spark, two_seats, inbox, out_dir, monkeypatch
):
    def start_query():
        return counters.start_event_summary(
            spark, two_seats, inbox("attendance"), out_dir
        )

    first_row, *later_rows = audience(1, [1, 2, 2])
    inbox("attendance", first_row, ticket(1, 2), ticket(1, 99))
    run_with_injected_failure(monkeypatch, start_query, after_commit=True)
    inbox("attendance", *later_rows)
    start_query().awaitTermination()
    summary = counters.read_live_summary(spark, out_dir)
    assert_rows(summary, [(1, 3, 1.67, 150.0, 30), (2, 1, None, 50.0, 10)])


def test_late_data_updates_hourly_window_in_running_stream(spark, inbox, out_dir):
    noon = datetime(2026, 6, 1, 12)
    offsets = [
        timedelta(0),
        timedelta(days=9),
        timedelta(seconds=3599),
        timedelta(hours=1),
    ]
    timestamps = [noon.replace(tzinfo=timezone.utc) + offset for offset in offsets]
    rows = feed(*[ticket(1, 1, sent_at=timestamp) for timestamp in timestamps])
    query = counters.start_hourly_demand(
        spark, inbox("attendance_feed"), out_dir, "0 seconds"
    )
    try:
        for index, batch_rows in enumerate([rows[:2], rows]):
            staging_path = Path(inbox("attendance_feed")) / f".{index}.parquet"
            write_rows(staging_path, "attendance_feed", batch_rows)
            staging_path.rename(staging_path.with_name(f"{index}.parquet"))
            query.processAllAvailable()
    finally:
        query.stop()
    expected = [(1, noon, 2), (1, noon + offsets[3], 1), (1, noon + offsets[1], 1)]
    assert_rows(counters.read_hourly_demand(spark, out_dir), expected)


def test_emits_one_notice_per_request_regardless_of_arrival_order(
    spark, inbox, out_dir
):
    def make_cancellation(seq):
        return change("delete_event", event_id=1, seq=seq)

    batches = [
        ([ticket(1, 1, seq=1), ticket(None, 1, seq=2), ticket(1, 2, seq=3)], []),
        ([ticket(2, 1, seq=6)], [make_cancellation(7)]),
        (
            [ticket(3, 1, seq=9), ticket(1, 1, seq=1)],
            [make_cancellation(7), make_cancellation(5)],
        ),
    ]
    for requests, changes in batches:
        input_dirs = inbox("attendance_feed", *requests), inbox("change_feed", *changes)
        notices.start_cancellation_notices(
            spark, *input_dirs, out_dir
        ).awaitTermination()
    expected = [(1, 1, 1, 5, False), (6, 2, 1, 5, True), (9, 3, 1, 5, True)]
    assert_rows(notices.read_notices(spark, out_dir), expected)


def test_log_store_avoids_listing_and_bounds_write_amplification(
    spark, out_dir, monkeypatch
):
    log = LogSpec("numbers", "id bigint", ("id",))
    store = LogStore(spark, out_dir)
    file_counts = []
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "names")
        patch.delattr(Folder, "last_name")
        for version in range(66):
            store.commit(version, {log: spark.range(version, version + 1, 1, 1)})
            file_counts.append(len(store.read(log).inputFiles()))
    rows_written = [
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(snapshot.path).glob("*/part-*")
        )
        for snapshot in list_committed_snapshots(spark, out_dir)
    ]
    assert rows_written[49] == rows_written[4] == 1 and sum(rows_written) < 3 * 66
    assert max(file_counts) <= 14 and file_counts[63] == 1
    assert_rows(LogStore(spark, out_dir).read(log), [(n,) for n in range(66)])


@pytest.mark.parametrize("max_keys", [1, 10])
def test_batch_key_filter_keeps_matching_rows_via_filter_or_join(
    spark, monkeypatch, max_keys
):
    monkeypatch.setattr(ledger, "MAX_FILTER_KEYS", max_keys)
    batch_df = spark.sql("VALUES (2), (NULL), (-4), (2), (99) AS batch(id)")
    assert_rows(
        make_batch_key_filter(batch_df, "id")(spark.range(-5, 5)), [(2,), (-4,)]
    )


def test_large_batch_loads_state_without_joins(spark, folder_of, out_dir):
    batch_df = spark.range(ledger.MAX_FILTER_KEYS + 1).selectExpr(
        "id person_id", "id event_id"
    )
    tables = read_tables(spark, folder_of())
    state = admission._load_batch_state(
        tables, LogStore(spark, out_dir), "attendance", batch_df
    )
    for name in ("attendance", "person", "live_event", "seats_taken"):
        assert "Join" not in get_physical_plan(state[name])
