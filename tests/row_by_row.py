"""An in-memory reference database that applies one write at a time, used to verify the Spark jobs.

It implements the constraints independently and shares no code with the library.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

TODAY = date(2026, 6, 30)

COLUMNS = {
    "person": "person_id first_name surname1 surname2 email",
    "phone": "phone_number person_id",
    "activity": "activity_id activity_name activity_type",
    "venue": "venue_id venue_name address city capacity rent features",
    "live_event": "event_id event_name venue_id event_date event_time ticket_price activity_id"
    " description",
    "artist": "person_id stage_name bio",
    "booking": "person_id event_id fee",
    "attendance": "person_id event_id rating",
}
COLUMNS = {table: names.split() for table, names in COLUMNS.items()}
PRIMARY_KEYS = {table: names[:1] for table, names in COLUMNS.items()} | {
    "booking": ["event_id", "person_id"],
    "attendance": ["person_id", "event_id"],
}
FOREIGN_KEYS = [
    ("phone", "person_id", "person"),
    ("live_event", "venue_id", "venue"),
    ("live_event", "activity_id", "activity"),
    ("artist", "person_id", "person"),
    ("booking", "person_id", "artist"),
    ("booking", "event_id", "live_event"),
    ("attendance", "person_id", "person"),
    ("attendance", "event_id", "live_event"),
]
REQUIRED_COLUMNS = {"capacity", "rent", "event_date", "event_time", "ticket_price"}
MAX_LENGTHS = {
    9: "phone_number",
    30: "city stage_name",
    40: "first_name surname1 surname2 activity_type venue_name",
    50: "email address",
    80: "activity_name event_name",
    100: "features description bio",
}
MAX_LENGTHS = {
    name: max_length
    for max_length, names in MAX_LENGTHS.items()
    for name in names.split()
}
CHECKS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}").fullmatch,
    "phone_number": re.compile(r"[0-9]{9}").fullmatch,
    "capacity": lambda capacity: capacity > 0,
    "fee": lambda fee: fee > 0,
    "rating": lambda rating: 0 <= rating <= 5,
}


class ReferenceDatabase:
    """In-memory store for the eight tables. Writes return the violated rule, or None on success."""

    def __init__(self, stored=None):
        self.tables = {table: {} for table in COLUMNS}
        self._index = defaultdict(set)
        for table in COLUMNS:
            for row in (stored or {}).get(table, []):
                self._put(table, dict(row))

    def rows(self, table):
        return [
            tuple(row[name] for name in COLUMNS[table])
            for row in self.tables[table].values()
        ]

    def insert(self, table, raw_row):
        try:
            row = {name: _parse_value(name, raw_row[name]) for name in COLUMNS[table]}
        except ValueError:
            return "type"
        violation = self._row_fault(table, row) or self._conflict(table, row)
        if violation is None:
            self._put(table, row)
        return violation

    def insert_all(self, table, rows):
        """Insert rows atomically; return the first rejected row's `seq` and violation, or None."""
        for n_inserted, row in enumerate(rows):
            if violation := self.insert(table, row):
                for inserted_row in rows[:n_inserted]:
                    self._remove(table, inserted_row)
                return row["seq"], violation
        return None

    def upsert(self, table, raw_row):
        """Insert or replace a row; return the outcome and the violated rule, if any."""
        old_row = self.tables[table].get(primary_key(table, raw_row))
        violation = self.insert(table, raw_row)
        if violation == "primary_key":
            updates = {
                name: _parse_value(name, raw_row[name]) for name in COLUMNS[table]
            }
            violation = self._update(table, old_row, updates)
        if violation or not old_row:
            return "rejected" if violation else "inserted", violation
        return "unchanged" if updates == old_row else "updated", None

    def change(self, request):
        operation, _, entity = request["kind"].partition("_")
        table = {"event": "live_event", "rating": "attendance"}.get(entity, entity)
        row = self.tables[table].get(primary_key(table, request))
        if row is None:
            return "not_found"
        if operation == "delete":
            return self.delete(table, row)
        if operation == "reschedule":
            try:
                updates = {
                    "event_time": _parse_value("event_time", request["new_time"])
                }
            except ValueError:
                return "type"
            updates["event_date"] = request["new_date"]
            return self._update(
                table, row, {k: v for k, v in updates.items() if v is not None}
            )
        column_by_operation = {
            "move": "venue_id",
            "resize": "capacity",
            "set": "rating",
        }
        column = column_by_operation.get(operation, PRIMARY_KEYS[table][0])
        return self._update(table, row, {column: request[f"new_{column}"]})

    def delete(self, table, row):
        for child, _, child_row in self._children(table, row):
            self.delete(child, child_row)
        self._remove(table, row)

    def _update(self, table, old_row, updates):
        new_row = old_row | updates
        self._remove(table, old_row)
        violation = self._row_fault(table, updates)
        changes_venue = (
            len({None, old_row.get("venue_id"), new_row.get("venue_id")}) == 3
        )
        if table == "live_event" and changes_venue and not violation:
            violation = "capacity" if self._free_seats(new_row) < 0 else None
        violation = violation or self._key_conflict(table, new_row)
        self._put(table, old_row if violation else new_row)
        if not violation:
            self._carry_id(table, old_row, new_row)
        return violation

    def _carry_id(self, table, old_row, new_row):
        for child, column, row in self._children(table, old_row):
            updated_row = row | {column: primary_key(table, new_row)[0]}
            self._remove(child, row)
            self._put(child, updated_row)
            self._carry_id(child, row, updated_row)

    def _row_fault(self, table, row):
        if any(
            row[name] is None
            for name in row.keys() & REQUIRED_COLUMNS.union(PRIMARY_KEYS[table])
        ):
            return "not_null"
        if any(
            row.get(name) is not None and not is_valid(row[name])
            for name, is_valid in CHECKS.items()
        ):
            return "check"
        for child, column, parent in FOREIGN_KEYS:
            if child == table and row.get(column) is not None:
                if (row[column],) not in self.tables[parent]:
                    return "foreign_key"
        return None

    def _conflict(self, table, row):
        event = self.tables["live_event"].get((row.get("event_id"),))
        if (
            table == "attendance"
            and row["rating"] is not None
            and event["event_date"] > TODAY
        ):
            return "future_rating"
        if violation := self._key_conflict(table, row):
            return violation
        if table == "attendance" and self._free_seats(event) <= 0:
            return "capacity"
        if table == "booking":
            booking_keys = self._index["booking", "person_id", row["person_id"]]
            booked_events = [
                self.tables["live_event"].get(key[:1]) for key in booking_keys
            ]
            if any(
                other and _get_event_slot(other) == _get_event_slot(event)
                for other in booked_events
            ):
                return "double_booking"
        return None

    def _key_conflict(self, table, row):
        if primary_key(table, row) in self.tables[table]:
            return "primary_key"
        unique_key = _get_unique_key(table, row)
        return (
            "unique"
            if unique_key is not None and self._index[table, "unique", unique_key]
            else None
        )

    def _free_seats(self, event):
        venue = self.tables["venue"].get((event["venue_id"],))
        n_attendees = len(self._index["attendance", "event_id", event["event_id"]])
        return venue["capacity"] - n_attendees if venue else float("inf")

    def _children(self, table, row):
        return [
            (child, column, self.tables[child][key])
            for child, column, parent in FOREIGN_KEYS
            if parent == table
            for key in self._index[child, column, primary_key(table, row)[0]]
        ]

    def _entries(self, table, row):
        foreign_key_entries = [
            (table, name, row[name])
            for child, name, _ in FOREIGN_KEYS
            if child == table
        ]
        return [*foreign_key_entries, (table, "unique", _get_unique_key(table, row))]

    def _put(self, table, row):
        self.tables[table][primary_key(table, row)] = row
        for entry in self._entries(table, row):
            self._index[entry].add(primary_key(table, row))

    def _remove(self, table, row):
        del self.tables[table][primary_key(table, row)]
        for entry in self._entries(table, row):
            self._index[entry].remove(primary_key(table, row))


def primary_key(table, row):
    return tuple(row[name] for name in PRIMARY_KEYS[table])


def offered(data, table):
    """Return a table's feed rows, deduplicated and sorted by `seq`."""
    rows = data.get(f"{table}_feed") or [
        r for r in data["entity_feed"] if r["entity"] == table
    ]
    return deduplicate_and_sort_by_seq(rows)


def deduplicate_and_sort_by_seq(rows):
    return [row for _, row in sorted({row["seq"]: row for row in rows}.items())]


def replay_feeds(data):
    """Replay all four feeds; return the database and each `seq` with its violated rule, or None."""
    database = ReferenceDatabase(data)
    writes = [(table, row) for table in COLUMNS for row in offered(data, table)]
    writes += [(None, row) for row in deduplicate_and_sort_by_seq(data["change_feed"])]
    results = [
        (row["seq"], database.insert(table, row) if table else database.change(row))
        for table, row in sorted(writes, key=lambda write: write[1]["seq"])
    ]
    return database, results


def _parse_value(column, value):
    if not isinstance(value, str):
        return value
    if column in MAX_LENGTHS and len(value) <= MAX_LENGTHS[column]:
        return value
    if (
        column == "capacity"
        and re.fullmatch("-?[0-9]+", value)
        and -(2**31) <= int(value) < 2**31
    ):
        return int(value)
    if column in ("rent", "ticket_price") and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?", value
    ):
        if Decimal(value).copy_abs() < Decimal(
            "999999.995" if column == "rent" else "9999.995"
        ):
            return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    if column == "event_date" and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        return date.fromisoformat(value)
    if (
        column == "event_time"
        and re.fullmatch("[0-9]{2}(:[0-5][0-9]){2}", value)
        and value < "24"
    ):
        return value
    raise ValueError(column)


def _get_event_slot(event):
    return event["event_date"], event["event_time"]


def _get_unique_key(table, row):
    if table == "live_event":
        return (
            None
            if row["venue_id"] is None
            else (row["venue_id"], *_get_event_slot(row))
        )
    name = row.get("stage_name" if table == "artist" else f"{table}_name")
    if name is None:
        return None
    normalized = unicodedata.normalize("NFD", name.casefold())
    return "".join(char for char in normalized if not unicodedata.combining(char))
