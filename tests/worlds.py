"""Generate random synthetic tables and feeds. Low-cardinality keys make most writes conflict."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from itertools import product
from random import Random

from tests.builders import (
    activity,
    artist,
    booking,
    change,
    event,
    person,
    ticket,
    venue,
)

DAYS = [
    date(2025, 11, 3),
    date(2026, 2, 1),
    date(2026, 6, 30),
    date(2026, 7, 1),
    date(2026, 9, 9),
]
TIMES = ["19:00:00", "19:30:00"]
NAMES = [
    "Érica",
    "erica",
    "E\u0301RICA",
    "Érica ",
    "Núria",
    "nuria",
    "Bo",
    "Cy",
    "Di",
    "",
    None,
]
TEXTS = ['say "hi"', "a,b", "back\\slash", "two\r\nlines", " padded ", "🎭", "", None]
EMAILS = ["a@x.example", "A@X.example", "b@x.example", "c@x.example", None]
PHONES = [f"{number:09}" for number in range(30)]
PRICES = ["0", "-2.50", "1.20", "1.50", "40"]
FEED_START = datetime(2026, 6, 1, tzinfo=timezone.utc)


def generate_dataset(seed, writes=700):
    """Generate tables that satisfy the declared constraints and feeds with every violation type."""
    random = Random(seed)
    pick = random.choice
    slots = random.sample(list(product([1, 2, 3, 4, 5, None], DAYS, TIMES)), 16)
    dataset = {
        "person": [
            person(n, first_name=pick(NAMES), surname1="Roe", surname2=pick(TEXTS))
            | {"email": pick(EMAILS)}
            for n in range(1, 25)
        ],
        "phone": [
            {"phone_number": f"{n:09}", "person_id": pick([*range(1, 25), None])}
            for n in range(20)
        ],
        "activity": [
            activity(n, activity_type=pick(["Dance", "dance", "opera", None]))
            for n in range(1, 7)
        ],
        "venue": [
            venue(
                n, pick([3, 5, 8]), city=pick(["Northby", "NORTHBY", "Southby", None])
            )
            for n in range(1, 8)
        ],
        "live_event": [
            event(n, pick(PRICES), activity_id=pick([1, 2, 3, 4, None]))
            | dict(zip(["venue_id", "event_date", "event_time"], slot))
            for n, slot in enumerate(slots, 1)
        ],
        "artist": [artist(n, bio=pick(TEXTS)) for n in range(1, 11)],
        "booking": [
            booking(*pair, pick([50, 50, 80, None]))
            for pair in random.sample(list(product(range(1, 10), range(1, 15))), 18)
        ],
        "attendance": [
            ticket(*pair, pick([0, 3, 4, 5, 5, 5, None]))
            for pair in random.sample(list(product(range(1, 22), range(1, 15))), 50)
        ],
    }
    generators = {
        "entity_feed": _generate_entity,
        "booking_feed": _generate_booking,
        "attendance_feed": _generate_ticket,
        "change_feed": _generate_change_request,
    }
    for index in range(writes):
        (feed,) = random.choices(list(generators), [3, 2, 4, 2])
        sent_at = FEED_START + timedelta(minutes=pick(range(0, 200, 20)))
        row = {"seq": 2**33 + 3 * index, "batch_id": index // 8}
        row["sent_at"] = pick([sent_at] * 9 + [None])
        dataset.setdefault(feed, []).extend(
            [row | generators[feed](random)] * pick([1] * 9 + [2])
        )
    for rows in dataset.values():
        random.shuffle(rows)
    return dataset


def with_orphans_and_duplicates(dataset):
    """Return the dataset plus stored rows that validation would reject: orphans and duplicates."""
    invalid_rows = {
        "person": [person(2**40, email="no-at-sign"), person(-5, first_name="x" * 41)],
        "phone": [{"phone_number": "12", "person_id": 99}],
        "activity": [
            activity(90, activity_name="ACTIVITY 1"),
            activity(91, activity_name=None),
        ],
        "venue": [venue(90, capacity=0), venue(91, capacity=-3, venue_name=None)],
        "live_event": [
            event(90, venue_id=90),
            event(91, venue_id=8, activity_id=7, event_name=None),
            event(92, venue_id=91),
            dataset["live_event"][0] | {"event_id": 93},
        ],
        "artist": [artist(26, stage_name=None)],
        "booking": [
            booking(26, 1),
            booking(20, 1, 999),
            booking(1, 18),
            booking(2, 91, None),
        ],
        "attendance": [
            ticket(27, 1, 5),
            ticket(1, 18, 1),
            ticket(1, 90, 4),
            ticket(2**40, 91, 9),
        ],
    }
    return {
        table: rows + invalid_rows.get(table, []) for table, rows in dataset.items()
    }


def _generate_ids(random):
    max_ids = {"person_id": 30, "event_id": 20, "venue_id": 10, "activity_id": 12}
    return {
        name: _choose_weighted(random, range(1, max_id + 1), [None])
        for name, max_id in max_ids.items()
    }


def _choose_weighted(random, common_values, rare_values):
    return random.choice(common_values if random.random() < 0.93 else rare_values)


def _generate_ticket(random):
    ids = _generate_ids(random)
    rating = _choose_weighted(random, [None, None, None, 0, 5], [-1, 6])
    return ticket(ids["person_id"], ids["event_id"], rating)


def _generate_booking(random):
    person_id = _choose_weighted(random, range(1, 12), [None, 26])
    return booking(
        person_id,
        _generate_ids(random)["event_id"],
        _choose_weighted(random, [10, None], [0, -1]),
    )


def _generate_entity(random):
    ids = _generate_ids(random)
    name = _choose_weighted(random, NAMES, ["x" * 81, "VENUE 1", "artist 1"])
    entities = {
        "person": person(
            ids["person_id"],
            first_name=name,
            email=_choose_weighted(random, EMAILS, ["", "a@x.example\n"]),
        ),
        "phone": {
            "phone_number": _choose_weighted(random, PHONES, [None, "١" * 9, "1" * 10]),
            "person_id": ids["person_id"],
        },
        "activity": activity(ids["activity_id"], activity_name=name),
        "venue": venue(
            ids["venue_id"],
            _choose_weighted(random, ["2", "006"], [None, "0", " 5", "2147483648"]),
            venue_name=name,
            rent=_choose_weighted(
                random, ["0", "1.005", "-999999.994"], [None, "999999.995", "1e2"]
            ),
        ),
        "live_event": {
            **ids,
            "person_id": None,
            "event_date": _choose_weighted(
                random, list(map(str, DAYS)), [None, "2026-02-29", "2026-7-1"]
            ),
            "event_time": _choose_weighted(random, TIMES, [None, "24:00:00"]),
            "ticket_price": _choose_weighted(
                random, ["0", "-3", "7.505"], [None, "10000", ""]
            ),
        },
        "artist": artist(ids["person_id"], stage_name=name),
    }
    entity = random.choice(list(entities))
    return {"entity": entity, **entities[entity]}


def _generate_change_request(random):
    weights = {
        "delete_person": 4,
        "delete_artist": 1,
        "delete_event": 2,
        "delete_venue": 1,
        "delete_activity": 1,
        "rekey_person": 6,
        "rekey_event": 5,
        "rekey_venue": 3,
        "rekey_activity": 3,
        "move_event": 14,
        "reschedule_event": 8,
        "resize_venue": 6,
        "set_rating": 14,
    }
    (kind,) = random.choices(list(weights), list(weights.values()))
    return change(
        kind,
        **_generate_ids(random),
        **{f"new_{name}": value for name, value in _generate_ids(random).items()},
        new_date=random.choice([*DAYS, None]),
        new_time=_choose_weighted(random, [*TIMES, None], ["dusk"]),
        new_capacity=_choose_weighted(random, [2, 4, 7, 10], [None, 0]),
        new_rating=random.choice([None, 0, 2, 5, 6]),
    )
