"""Check job output against hand-computed results on a small synthetic dataset.

The dataset covers null IDs, events at and over capacity, ties and empty groups. Every feed row is
delivered twice.
"""

from datetime import date
from functools import partial

import pytest

from houselights.cli import discover_jobs
from tests.builders import (
    activity,
    artist,
    booking,
    change,
    event,
    feed,
    person,
    ticket,
    venue,
)
from tests.compare import assert_rows
from tests.overlap import started_together

MAY, JUNE, JULY = (date(2026, month, 1) for month in (5, 6, 7))
EARLIER = date(2026, 5, 31)
TODAY = date(2026, 6, 30)
TOMORROW = JULY
EIGHT_PM = "20:00:00"
show = partial(event, event_time=EIGHT_PM)

STORED_TABLES = {
    "person": [person(1, email="a@x.example"), person(4, email="A@X.example")]
    + [person(2), person(3), person(5)],
    "phone": [
        {"phone_number": "000000002", "person_id": 1},
        {"phone_number": "000000001", "person_id": 1},
        {"phone_number": "000000003", "person_id": None},
    ],
    "activity": [
        activity(1, activity_type="Dance"),
        activity(2, activity_type="opera"),
    ],
    "venue": [
        venue(1, capacity=2),
        venue(2, capacity=1, city="NORTHBY"),
        venue(3, capacity=5),
    ],
    "live_event": [
        show(1, price=10, event_date=EARLIER),
        show(2, price=5, event_date=TODAY, venue_id=2, activity_id=2),
        show(3, price=-2, event_date=TOMORROW),
        show(4, price=0, event_date=TOMORROW, venue_id=None, activity_id=None),
        show(5, price=7, event_date=TODAY, activity_id=2),
    ],
    "artist": [artist(1), artist(2), artist(3), artist(5)],
    "booking": [booking(1, 1, 100), booking(2, 1, None), booking(2, 3, 30)]
    + [booking(2, 4, 20), booking(3, 4, 5)],
    "attendance": [ticket(1, 1, 4), ticket(2, 1, 5), ticket(1, 2, 0), ticket(3, 2)]
    + [ticket(1, 3, 2), ticket(4, 4)],
}

FEEDS = {
    "entity_feed": feed(
        person(1, entity="person", email="a@x.example\n"),
        person(None, entity="person", first_name="🎭" * 40, surname1="x" * 41),
        {"entity": "phone"},
        {"entity": "phone", "phone_number": "12345678 ", "person_id": 9},
        venue(7, "-0", entity="venue", rent=None, venue_name="VÉNUE 1"),
        venue(8, " 1", entity="venue", rent="999999.995", venue_name=None),
        show(99, entity="live_event", event_date="2026-06-30", ticket_price=""),
        {
            "entity": "live_event",
            "event_id": 98,
            "event_date": "2026-02-29",
            "event_time": "24:00",
        },
    ),
    "booking_feed": feed(
        booking(3, 3, 0), booking(1, 2, None), booking(1, 5, -1), booking(4, None)
    ),
    "attendance_feed": feed(
        ticket(2, 3),
        ticket(None, 3),
        ticket(5, 4, 6),
        ticket(1, 99, 0),
        ticket(3, 3),
        ticket(4, 3, batch_id=5),
        ticket(1, 1),
        ticket(2, 4, batch_id=None),
        ticket(2, 4, batch_id=None),
    ),
    "change_feed": feed(
        change("delete_person", person_id=3),
        change("delete_artist", person_id=1),
        change("delete_person"),
        change("delete_artist", person_id=4),
        change("delete_venue", venue_id=2),
        change("delete_event", event_id=3),
        change("delete_activity"),
        change("delete_event", event_id=2),
        change("rekey_event", event_id=1, new_event_id=10),
        change("rekey_event", event_id=1, new_event_id=11),
        change("rekey_event", event_id=2, new_event_id=11),
        change("rekey_venue", venue_id=1, new_venue_id=2),
        change("rekey_venue", venue_id=2, new_venue_id=20),
        change("rekey_activity", activity_id=1),
        change("move_event", event_id=1, new_venue_id=2),
        change("move_event", event_id=2, new_venue_id=1),
        change("move_event", event_id=2, new_venue_id=2),
        change("move_event", new_venue_id=2),
        change("reschedule_event", event_id=1, new_time="21:00:00"),
        change("reschedule_event", event_id=1, new_date=TOMORROW),
        change("reschedule_event", event_id=2),
        change("reschedule_event", event_id=99),
        change("resize_venue", venue_id=1, new_capacity=1),
        change("resize_venue", venue_id=1, new_capacity=0),
        change("resize_venue", venue_id=99, new_capacity=4),
        change("set_rating", person_id=1, event_id=1, new_rating=-1),
        change("set_rating", person_id=1, event_id=1, new_rating=5),
    ),
}

PASSES = (True, None)
FULL = (False, "capacity")
CLASHES = (False, "double_booking")
NULL_IDS = (None, None, None)

EXPECTED = {
    "check_types": [
        (2, "surname1", "length"),
        (6, "capacity", "integer"),
        (6, "rent", "decimal"),
    ]
    + [
        (7, "ticket_price", "decimal"),
        (8, "event_date", "date"),
        (8, "event_time", "time"),
    ],
    "check_not_null": [(3, "phone_number", "phone"), (5, "rent", "venue")]
    + [(8, "ticket_price", "live_event")],
    "check_email": [(1, 1, "a@x.example\n")],
    "check_phone": [(4, 9, "12345678 ")],
    "check_capacity": [(5, 7, 0)],
    "check_rating": [("attendance_feed", 3, 5, 4, 6), ("change_feed", 26, 1, 1, -1)],
    "check_fee": [(1, 3, 3, 0), (3, 5, 1, -1)],
    "check_primary_key": [
        ("person", 1, None, *NULL_IDS, "primary_key", 2, 1),
        ("person", None, None, *NULL_IDS, "not_null", 1, 0),
        ("phone", None, None, *NULL_IDS, "not_null", 1, 0),
        ("booking", 4, None, *NULL_IDS, "not_null", 1, 0),
        ("attendance", None, 3, *NULL_IDS, "not_null", 1, 0),
        ("attendance", 1, 1, *NULL_IDS, "primary_key", 2, 1),
        ("attendance", 2, 4, *NULL_IDS, "primary_key", 2, 0),
    ],
    "check_unique": [
        ("venue", "Venue 1", 2, 1),
        ("live_event", "1|2026-06-30|20:00:00", 2, 1),
    ],
    "check_foreign_key": [
        ("phone", "person_id", 9, 1, False),
        ("booking", "person_id", 4, 1, False),
        ("attendance", "event_id", 99, 1, True),
    ],
    "admit_attendance": [(1, 2, 3, *PASSES), (2, None, 3, *FULL), (3, 5, 4, *PASSES)]
    + [(4, 1, 99, *PASSES), (5, 3, 3, *FULL), (6, 4, 3, *FULL), (7, 1, 1, *FULL)]
    + [(8, 2, 4, *PASSES), (9, 2, 4, *PASSES)],
    "admit_moves": [(15, 1, 2, *FULL), (16, 2, 1, *PASSES), (17, 2, 2, *PASSES)]
    + [(18, None, 2, *PASSES)],
    "admit_bookings": [(1, 3, 3, *CLASHES), (2, 2, 1, *PASSES), (3, 5, 1, *CLASHES)]
    + [(4, None, 4, *PASSES)],
    "audit_stored_rules": [("capacity", 2, None, 1), ("future_rating", 3, 1, 1)]
    + [("double_booking", 3, 2, 1), ("double_booking", 4, 2, 1)],
    "precheck_attendance_batches": [
        (1, 1, True, None, None),
        (2, 1, False, 2, "not_null"),
        (3, 1, False, 3, "check"),
        (4, 1, False, 4, "foreign_key"),
        (5, 2, False, 6, "capacity"),
        (7, 1, False, 7, "primary_key"),
        (None, 2, False, 9, "primary_key"),
    ],
    "cascade_delete_people": [("person", 3, None, None), ("artist", 3, None, None)]
    + [("booking", 3, 4, None), ("attendance", 3, 2, None)]
    + [("artist", 1, None, None), ("booking", 1, 1, None)],
    "cascade_delete_events": [
        ("venue", 2, None),
        ("live_event", 2, None),
        ("live_event", 3, None),
    ]
    + [
        ("booking", 3, 2),
        ("attendance", 2, 1),
        ("attendance", 2, 3),
        ("attendance", 3, 1),
    ],
    "cascade_update_events": [
        (1, 11, 1, 1, 2, 2),
        (2, 2, 20, 2, 0, 2),
        (3, 3, 1, 1, 1, 1),
    ]
    + [(4, 4, None, None, 2, 1), (5, 5, 1, 2, 0, 0)],
    "reschedule_impact": [
        (1, TOMORROW, EIGHT_PM, True, 1, 2, 2),
        (2, TODAY, EIGHT_PM, False, 0, 2, 0),
    ],
    "resize_impact": [(1, 2, 1, 1, 0, 0)],
    "cancellation_refunds": [(1, "a@x.example", "000000001,000000002", 1, -2)],
    "artist_scorecard": [(1, 1, 100, 2, 4.5), (2, 3, 50, 3, 3.67), (3, 1, 5, 1, None)]
    + [(5, 0, 0, 0, None)],
    "artist_circles": [(1, 1, 3), (2, 1, 3), (3, 1, 3), (5, 5, 1)],
    "event_profit": [
        (1, 20, 100, 1, 50, -130),
        (2, 10, 0, 0, 50, -40),
        (3, -2, 30, 0, 50, -82),
    ]
    + [(4, 0, 25, 0, 0, -25), (5, 0, 0, 0, 50, -50)],
    "revenue_rollup": [
        (3, "northby", "dance", MAY, 1, 2, 20, 4.5),
        (3, "northby", "dance", JULY, 1, 1, -2, 2.0),
        (3, "northby", "opera", JUNE, 2, 2, 10, 0.0),
        (2, "northby", "dance", None, 2, 3, 18, 3.67),
        (2, "northby", "opera", None, 2, 2, 10, 0.0),
        (1, "northby", None, None, 4, 5, 28, 2.75),
        (0, None, None, None, 4, 5, 28, 2.75),
    ],
    "venue_utilisation": [(1, 2, 2, 2, 1, 50.0, 30), (2, 1, 1, 2, 1, 200.0, None)]
    + [(3, 0, 0, 0, 0, None, None)],
    "attendance_trend": [(EARLIER, 1, 2, 20, 2, 20)]
    + [(date(2026, 6, day), 0, 0, 0, 2, 20) for day in range(1, 7)]
    + [(date(2026, 6, day), 0, 0, 0, 0, 20) for day in range(7, 30)]
    + [(TODAY, 2, 2, 10, 2, 30), (TOMORROW, 2, 2, -2, 4, 28)],
    "attendee_profiles": [
        (1, 2, 15, EARLIER, TODAY, 2.0, "dance"),
        (2, 1, 10, EARLIER, EARLIER, 5.0, "dance"),
        (3, 1, 5, TODAY, TODAY, None, "opera"),
        (4, 0, 0, None, None, None, None),
        (5, 0, 0, None, None, None, None),
    ],
    "cohort_retention": [
        (MAY, 0, 2, 2, 1.0),
        (MAY, 1, 1, 2, 0.5),
        (JUNE, 0, 1, 1, 1.0),
    ],
    "activity_audience_overlap": [(1, 2, 1, 1 / 3)],
    "duplicate_people": [(1, 1, 2), (4, 1, 2)],
}


@pytest.fixture(scope="module")
def comparisons(request, spark, folder_of):
    source = folder_of(
        **STORED_TABLES, **{name: rows * 2 for name, rows in FEEDS.items()}
    )
    jobs = discover_jobs()

    def assert_job_output(job):
        assert_rows(jobs[job](spark, source), EXPECTED[job])

    with started_together(
        request, "test_a_job_gives_the_rows_worked_out", assert_job_output
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", EXPECTED)
def test_a_job_gives_the_rows_worked_out(request, comparisons, job):
    comparisons[request.node.name].result()
