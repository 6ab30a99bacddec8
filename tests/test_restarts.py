"""In-place jobs are idempotent when restarted after a failure just before or after commit."""

from contextlib import contextmanager

import pytest

from houselights.cli import discover_jobs
from houselights.plans.database import (
    bootstrap_database,
    copy_to_database,
    load_feed_into_database,
)
from houselights.sources.folders import Folder
from houselights.sources.tables import read_tables
from tests.builders import artist, booking, change, event, feed, person, ticket, venue
from tests.compare import assert_rows, collect_rows, collect_rules
from tests.overlap import started_together

# Reapplying any of these feeds would modify the tables again or give different validation results.
TEST_DATASET = {
    "person": [person(1, email="a@x.example"), person(2, email="a@x.example")],
    "artist": [artist(1)],
    "venue": [venue(1), venue(2), venue(3)],
    "live_event": [event(n, venue_id=n, event_time="20:00:00") for n in (1, 2)],
    "entity_feed": feed(
        person(3), person(1), person(4, email="nobody"), entity="person"
    ),
    "booking_feed": feed(booking(1, 1), booking(1, 2)),
    "attendance_feed": feed(ticket(1, 1), ticket(9, 1)),
    "change_feed": feed(
        change("rekey_person", person_id=1, new_person_id=10),
        change("rekey_person", person_id=2, new_person_id=1),
        change("rekey_event", event_id=1, new_event_id=10),
        change("rekey_event", event_id=2, new_event_id=1),
        change("move_event", event_id=1, new_venue_id=3),
        change("move_event", event_id=2, new_venue_id=1),
        change("resize_venue", venue_id=1, new_capacity=0),
        change("resize_venue", venue_id=1, new_capacity=7),
        change("delete_person", person_id=2),
    ),
}
JOBS = """
    load_people load_attendance strict_load_bookings commit_attendance_batches cascade_delete_people
    cascade_update_people cascade_update_events relocate_events apply_schedule_changes
    merge_duplicate_people
""".split()


@pytest.fixture(scope="module")
def stopping():
    """Yield a context manager that fails a folder's commit just before or after the marker write."""
    pending_failures = {}
    original_touch = Folder.touch

    def touch_or_fail(marker_dir, name):
        after_marker = pending_failures.pop(
            marker_dir.path.removeprefix("file:").rpartition("/")[0], None
        )
        if after_marker is not False:
            original_touch(marker_dir, name)
        if after_marker is not None:
            raise OSError("stopped for the test")

    @contextmanager
    def inject_commit_failure(folder, after_marker):
        pending_failures[folder] = after_marker
        with pytest.raises(OSError, match="stopped"):
            yield

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "touch", touch_or_fail)
        yield inject_commit_failure


@pytest.fixture(scope="module")
def trials(request, spark, folder_of, stopping):
    def check_restart(name):
        job = discover_jobs()[name]
        tables_dir = folder_of(**TEST_DATASET)
        baseline_dir = f"{folder_of()}/out"
        expected = collect_rows(job(spark, tables_dir, baseline_dir))
        for after_marker in (False, True):
            with stopping(tables_dir, after_marker):
                job(spark, tables_dir, tables_dir)
        assert_rows(job(spark, tables_dir, tables_dir), expected)
        actual_tables = read_tables(spark, tables_dir)
        for table, expected_df in read_tables(spark, baseline_dir).items():
            assert_rows(actual_tables[table], collect_rows(expected_df))

    with started_together(
        request, "test_a_restart_gives_the_same_tables", check_restart
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_a_restart_gives_the_same_tables(request, trials, name):
    trials[request.node.name].result()


def test_database_stays_readable_after_job_failures(
    spark, folder_of, out_dir, stopping
):
    def read_person_ids():
        return spark.table("restarted.person").select("person_id")

    tables_dir = folder_of(**TEST_DATASET)
    copy_to_database(spark, tables_dir, out_dir, "restarted")
    for job in (copy_to_database, bootstrap_database):
        with stopping(out_dir, after_marker=False):
            job(spark, folder_of(person=[person(7)]), out_dir, "restarted")
    for after_marker in (False, True):
        with stopping(out_dir, after_marker):
            load_feed_into_database(spark, tables_dir, "restarted", "person")
    assert_rows(read_person_ids(), [(1,), (2,)])

    results = load_feed_into_database(spark, tables_dir, "restarted", "person")
    assert collect_rules(results) == [None, "primary_key", "check"]
    assert_rows(read_person_ids(), [(1,), (2,), (3,)])
    assert_rows(
        read_tables(spark, out_dir)["person_quarantine"].select("seq"), [(2,), (3,)]
    )

    copy_to_database(spark, tables_dir, out_dir, "restarted")
    load_feed_into_database(spark, tables_dir, "restarted", "person")
    assert_rows(read_person_ids(), [(1,), (2,), (3,)])
