"""Schemas and constraints for the eight stored tables."""

from __future__ import annotations

from datetime import date

from houselights.functions.text import is_full_match
from houselights.schema.domains import DATE, IDENTIFIER, INTEGER, TIME, amount, text
from houselights.schema.spec import Field, ForeignKey, Key, TableSpec

# Default business date. Jobs never read the system clock, so reruns are deterministic.
TODAY = date(2026, 6, 30)

# Valid formats for contact details, and the bounds of the rating scale.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE_PATTERN = r"[0-9]{9}"
LOWEST_RATING, HIGHEST_RATING = 0, 5

PERSON = TableSpec(
    "person",
    fields=(
        Field("person_id", IDENTIFIER),
        Field("first_name", text(40)),
        Field("surname1", text(40)),
        Field("surname2", text(40)),
        Field(
            "email", text(50), check=lambda email: is_full_match(email, EMAIL_PATTERN)
        ),
    ),
    primary_key=("person_id",),
)

PHONE = TableSpec(
    "phone",
    fields=(
        Field(
            "phone_number",
            text(9),
            required=True,
            check=lambda number: is_full_match(number, PHONE_PATTERN),
        ),
        Field("person_id", IDENTIFIER),
    ),
    primary_key=("phone_number",),
    references=(ForeignKey("person_id", "person"),),
)

ACTIVITY = TableSpec(
    "activity",
    fields=(
        Field("activity_id", IDENTIFIER),
        Field("activity_name", text(80)),
        Field("activity_type", text(40)),
    ),
    primary_key=("activity_id",),
    unique=(Key(("activity_name",), folded=True),),
)

VENUE = TableSpec(
    "venue",
    fields=(
        Field("venue_id", IDENTIFIER),
        Field("venue_name", text(40)),
        Field("address", text(50)),
        Field("city", text(30)),
        Field("capacity", INTEGER, required=True, check=lambda capacity: capacity > 0),
        Field("rent", amount(8), required=True),
        Field("features", text(100)),
    ),
    primary_key=("venue_id",),
    unique=(Key(("venue_name",), folded=True),),
)

LIVE_EVENT = TableSpec(
    "live_event",
    fields=(
        Field("event_id", IDENTIFIER),
        Field("event_name", text(80)),
        Field("venue_id", IDENTIFIER),
        Field("event_date", DATE, required=True),
        Field("event_time", TIME, required=True),
        Field("ticket_price", amount(6), required=True),
        Field("activity_id", IDENTIFIER),
        Field("description", text(100)),
    ),
    primary_key=("event_id",),
    unique=(Key(("venue_id", "event_date", "event_time")),),
    references=(ForeignKey("venue_id", "venue"), ForeignKey("activity_id", "activity")),
)

ARTIST = TableSpec(
    "artist",
    fields=(
        Field("person_id", IDENTIFIER),
        Field("stage_name", text(30)),
        Field("bio", text(100)),
    ),
    primary_key=("person_id",),
    unique=(Key(("stage_name",), folded=True),),
    references=(ForeignKey("person_id", "person"),),
)

BOOKING = TableSpec(
    "booking",
    fields=(
        Field("person_id", IDENTIFIER),
        Field("event_id", IDENTIFIER),
        Field("fee", amount(8), check=lambda fee: fee > 0),
    ),
    primary_key=("event_id", "person_id"),
    references=(
        ForeignKey("person_id", "artist"),
        ForeignKey("event_id", "live_event"),
    ),
)

ATTENDANCE = TableSpec(
    "attendance",
    fields=(
        Field("person_id", IDENTIFIER),
        Field("event_id", IDENTIFIER),
        Field(
            "rating",
            INTEGER,
            check=lambda value: value.between(LOWEST_RATING, HIGHEST_RATING),
        ),
    ),
    primary_key=("person_id", "event_id"),
    references=(
        ForeignKey("person_id", "person"),
        ForeignKey("event_id", "live_event"),
    ),
)

TABLES = {
    spec.name: spec
    for spec in (
        PERSON,
        PHONE,
        ACTIVITY,
        VENUE,
        LIVE_EVENT,
        ARTIST,
        BOOKING,
        ATTENDANCE,
    )
}
