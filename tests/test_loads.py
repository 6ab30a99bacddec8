"""Bulk loads produce the same validation results and tables as row-by-row inserts."""

from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from houselights.operators import batches
from houselights.plans import business_rules, cascades, loads
from houselights.plans.summary_table import refresh_event_summary
from houselights.schema import TABLES, TODAY
from houselights.sources.tables import read_tables
from tests import row_by_row
from tests.builders import (
    activity,
    artist,
    audience,
    booking,
    change,
    event,
    feed,
    person,
    read_rows,
    ticket,
    venue,
    write_rows,
)
from tests.compare import assert_rows, collect_rows, collect_rules


@pytest.fixture(params=["small_sample", "odd_tables"])
def source(request):
    return request.getfixturevalue(request.param)


def test_ingest_matches_row_by_row_inserts_for_each_table(spark, source, out_dir):
    report = loads.ingest_feeds(spark, source, out_dir)

    data = read_rows(source)
    output_tables = read_tables(spark, out_dir)
    expected_counts = []
    database = row_by_row.ReferenceDatabase(data)
    for table, spec in TABLES.items():
        feed_rows = row_by_row.offered(data, table)
        rejected = [
            (row["seq"], *[row[name] for name in spec.columns], rule)
            for row in feed_rows
            if (rule := database.insert(table, row))
        ]
        assert_rows(output_tables[table], database.rows(table))
        assert_rows(output_tables[f"{table}_quarantine"], rejected)
        before = len(data[table])
        after = len(database.rows(table))
        expected_counts.append(
            (table, before, len(feed_rows) - len(rejected), len(rejected), after)
        )
    assert_rows(report, expected_counts)


@pytest.mark.parametrize(
    ("table", "job"),
    [
        ("booking", loads.strict_load_bookings),
        ("attendance", loads.commit_attendance_batches),
    ],
)
def test_batches_commit_atomically(spark, source, out_dir, table, job):
    data = read_rows(source)
    rows_by_batch = defaultdict(list)
    expected = []
    database = row_by_row.ReferenceDatabase(data)
    for row in row_by_row.offered(data, table):
        rows_by_batch[row["batch_id"]].append(row)
    for batch_id, rows in sorted(rows_by_batch.items()):
        failure = database.insert_all(table, rows)
        expected.append((batch_id, len(rows), not failure, *(failure or (None, None))))

    assert_rows(job(spark, source, out_dir), expected)
    assert_rows(read_tables(spark, out_dir)[table], database.rows(table))


def test_rows_with_null_batch_id_form_final_batch(spark, folder_of, out_dir):
    rows = feed(booking(1, 1, batch_id=None), booking(2, 1))
    tables_dir = folder_of(
        artist=[artist(1), artist(2)], live_event=[event(1)], booking_feed=rows
    )
    results = loads.strict_load_bookings(spark, tables_dir, out_dir)
    assert_rows(results.select("batch_id", "committed"), [(None, True), (2, True)])
    assert read_tables(spark, out_dir)["booking"].count() == 2


def test_failed_batch_does_not_block_later_batches(spark, folder_of):
    batch_keys = {3: [(2, 2), (3, 2)], 2: [(2, 1), (1, 2)], 1: [(1, 1)], 4: [(3, 2)]}
    rows = [
        booking(*key, batch_id=batch_id)
        for batch_id, keys in batch_keys.items()
        for key in keys
    ]
    tables_dir = folder_of(
        artist=[artist(1), artist(2), artist(3)],
        live_event=[event(n, venue_id=n, event_time="20:00:00") for n in (1, 2)],
        booking_feed=feed(*rows),
    )
    results = loads.strict_load_bookings(spark, tables_dir).select(
        "batch_id", "failed_seq", "rule"
    )
    expected = [
        (1, None, None),
        (2, 4, "double_booking"),
        (3, None, None),
        (4, 6, "primary_key"),
    ]
    assert_rows(results, expected)


def test_rejected_rows_do_not_reserve_keys_in_long_conflict_chain(spark, folder_of):
    rows = [activity(i // 2, activity_name=f"Name {(i + 1) // 2}") for i in range(2000)]
    results = loads.load_activities(
        spark, folder_of(entity_feed=feed(*rows, entity="activity"))
    )
    assert collect_rules(results) == [None, "primary_key"] * 1000


def test_last_seat_goes_to_first_valid_request(spark, folder_of):
    requests = {
        "check": ticket(2, 1, rating=6),
        "foreign_key": ticket(9, 1),
        None: ticket(3, 1, rating=5),
        "capacity": ticket(2, 1),
        "primary_key": ticket(3, 1),
        "future_rating": ticket(3, 2, rating=5),
    }
    tables_dir = folder_of(
        person=[person(1), person(2), person(3)],
        venue=[venue(1, capacity=2)],
        live_event=[
            event(1, event_date=TODAY),
            event(2, event_date=TODAY + timedelta(days=1)),
        ],
        attendance=[ticket(1, 1)],
        attendance_feed=feed(*requests.values(), ticket(2, 1)),
    )
    assert collect_rules(loads.load_attendance(spark, tables_dir)) == [
        *requests,
        "capacity",
    ]
    assert_rows(business_rules.waiting_list(spark, tables_dir), [(1, 2, 4, 2, 1)])


def test_strict_load_rolls_back_on_any_invalid_row(spark, folder_of, out_dir):
    valid = [person(2), person(3)]
    invalid = person(4, email="nobody")
    cases = [
        ([*valid, invalid], ["undone", "undone", "check"], 1),
        (valid, [None, None], 3),
    ]
    for rows, rules, expected_count in cases:
        tables_dir = folder_of(
            person=[person(1)], entity_feed=feed(*rows, entity="person")
        )
        assert (
            collect_rules(
                loads.load_table(spark, tables_dir, "person", out_dir, strict=True)
            )
            == rules
        )
        assert read_tables(spark, out_dir)["person"].count() == expected_count


def test_in_place_load_is_incremental_and_idempotent(spark, folder_of):
    tables_dir = folder_of(
        person=[person(1)], entity_feed=feed(person(2), person(1), entity="person")
    )
    assert collect_rules(loads.load_people(spark, tables_dir, tables_dir)) == [
        None,
        "primary_key",
    ]
    assert collect_rules(loads.load_people(spark, tables_dir, f"{tables_dir}/")) == [
        None,
        "primary_key",
    ]
    write_rows(
        f"{tables_dir}/entity_feed.parquet",
        "entity_feed",
        [person(2, entity="person", seq=3)],
    )
    assert collect_rules(loads.load_people(spark, tables_dir, tables_dir)) == [
        "primary_key"
    ]
    assert_rows(
        read_tables(spark, tables_dir)["person_quarantine"].select("seq"), [(2,), (3,)]
    )
    assert_rows(
        read_tables(spark, tables_dir)["person"].select("person_id"), [(1,), (2,)]
    )
    assert not list(Path(tables_dir).glob("*/person.parquet"))


def test_summary_refresh_is_idempotent_without_rounding_drift(
    spark, folder_of, out_dir
):
    requests = feed(
        ticket(4, 1, rating=5), ticket(5, 1, rating=0), ticket(6, 1, rating=5)
    )
    tables_dir = folder_of(
        person=[person(person_id) for person_id in range(1, 7)],
        activity=[activity(1)],
        venue=[venue(1, capacity=5)],
        live_event=[event(1)],
        attendance=audience(1, [1, 1, 2]),
        attendance_feed=requests[:1],
    )
    for _ in range(2):
        assert collect_rows(refresh_event_summary(spark, tables_dir, out_dir)) == [
            (1, 1, 4, 2.25, 40)
        ]
    write_rows(f"{tables_dir}/attendance_feed.parquet", "attendance_feed", requests)
    assert collect_rows(refresh_event_summary(spark, tables_dir, out_dir)) == [
        (1, 2, 5, 1.8, 50)
    ]


def test_summary_refresh_reflects_appends_and_overwrites(spark, folder_of):
    tables_dir = folder_of(
        person=[person(person_id) for person_id in range(1, 6)],
        activity=[activity(1)],
        venue=[venue(1)],
        live_event=[event(1)],
        attendance=audience(1, [1, 1, 2]),
        change_feed=feed(change("delete_person", person_id=1)),
    )

    def refresh_summary():
        return collect_rows(refresh_event_summary(spark, tables_dir, tables_dir))

    def write_feed(row):
        write_rows(f"{tables_dir}/attendance_feed.parquet", "attendance_feed", [row])

    assert refresh_summary() == [(1, 0, 3, 1.33, 30)]
    write_feed(ticket(4, 1, rating=5, seq=1))
    loads.load_attendance(spark, tables_dir, tables_dir)
    assert refresh_summary() == [(1, 1, 4, 2.25, 40)]
    write_feed(ticket(5, 1, rating=5, seq=2))
    assert refresh_summary() == [(1, 2, 5, 2.8, 50)]
    loads.load_attendance(spark, tables_dir, tables_dir)
    assert refresh_summary() == [(1, 2, 5, 2.8, 50)]
    cascades.cascade_delete_people(spark, tables_dir, tables_dir)
    assert refresh_summary() == [(1, 0, 4, 3.25, 40)]


def test_only_tickets_for_oversubscribed_events_are_sorted(
    spark, folder_of, monkeypatch
):
    sorted_row_counts = []
    original_accumulate = batches.accumulate

    def spy_accumulate(df, *args):
        sorted_row_counts.append(df.count())
        return original_accumulate(df, *args)

    monkeypatch.setattr(batches, "accumulate", spy_accumulate)
    tables_dir = folder_of(
        person=[person(1), person(2)],
        venue=[venue(1, capacity=1), venue(2)],
        live_event=[event(1), event(2, venue_id=2)],
        attendance_feed=feed(
            ticket(1, 1), ticket(2, 1), ticket(1, 1), ticket(1, 2), ticket(1, 2)
        ),
    )
    results = loads.commit_attendance_batches(spark, tables_dir).select(
        "batch_id", "rule"
    )
    assert_rows(
        results, enumerate([None, "capacity", "primary_key", None, "primary_key"], 1)
    )
    assert sorted_row_counts == [3]
