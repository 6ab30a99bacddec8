"""Row builders for small test tables. All test names, addresses and phone numbers are fictional."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from houselights.schema import FEED_SCHEMAS, TABLES

ALL_TABLES = [*TABLES, *FEED_SCHEMAS]
PAST, COMING = date(2026, 3, 1), date(2026, 9, 1)


def person(person_id, **values):
    return {"person_id": person_id, **values}


def artist(person_id, **values):
    return {"person_id": person_id, "stage_name": f"Artist {person_id}", **values}


def activity(activity_id, **values):
    return {
        "activity_id": activity_id,
        "activity_name": f"Activity {activity_id}",
        **values,
    }


def venue(venue_id, capacity=100, **values):
    base_row = {
        "venue_id": venue_id,
        "venue_name": f"Venue {venue_id}",
        "city": "Northby",
    }
    return {**base_row, "capacity": capacity, "rent": Decimal(50), **values}


def event(event_id, price=10, **values):
    return {
        "event_id": event_id,
        "event_name": f"Event {event_id}",
        "venue_id": 1,
        "activity_id": 1,
        "event_date": PAST,
        "event_time": f"19:{event_id // 60 % 60:02}:{event_id % 60:02}",
        "ticket_price": Decimal(price),
        **values,
    }


def booking(person_id, event_id, fee=100, **values):
    fee = None if fee is None else Decimal(fee)
    return {"person_id": person_id, "event_id": event_id, "fee": fee, **values}


def ticket(person_id, event_id, rating=None, **values):
    return {"person_id": person_id, "event_id": event_id, "rating": rating, **values}


def audience(event_id, ratings):
    """Build one ticket per rating, with person IDs starting at 1."""
    return [
        ticket(person_id, event_id, rating)
        for person_id, rating in enumerate(ratings, 1)
    ]


def feed(*rows, **defaults):
    """Build feed rows with `seq` starting at 1, each in its own batch unless `batch_id` is set."""
    return [
        {"seq": seq, "batch_id": seq, **defaults, **row}
        for seq, row in enumerate(rows, 1)
    ]


def change(kind, **values):
    return {"kind": kind, **values}


def write_rows(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, _get_arrow_schema(table)), path)


def write_tables(folder, tables):
    for table in ALL_TABLES:
        write_rows(f"{folder}/{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_rows(folder):
    """Read every table in a folder as a list of dictionaries, without using Spark."""
    return {
        table: pq.read_table(f"{folder}/{table}.parquet").to_pylist()
        for table in ALL_TABLES
    }


@cache
def _get_arrow_schema(table):
    schema = (
        TABLES[table].schema
        if table in TABLES
        else StructType.fromDDL(FEED_SCHEMAS[table])
    )
    return to_arrow_schema(schema)
