"""Business rules for seat capacity, artist schedules, pre-event ratings and venue changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.operators.joins import skew_safe_join
from houselights.operators.ordering import GroupSpec, with_row_number
from houselights.operators.totals import aggregate_attendance, with_attendance_totals
from houselights.sources.scratch import materialize
from houselights.sources.tables import Tables

# Events have no duration, so two events conflict only if they start at the same time.
TIME_SLOT_COLUMNS = ("event_date", "event_time")
PERSON_SLOT_KEY = ("person_id", *TIME_SLOT_COLUMNS)
VENUE_SLOT_KEY = ("venue_id", *TIME_SLOT_COLUMNS)


def with_validation_result(
    df: DataFrame, rule: Column, *columns: str | Column
) -> DataFrame:
    """Select `columns`, `accepted` and `rule`. A row is accepted if `rule` is null."""
    return df.select(*columns, rule.isNull().alias("accepted"), rule.alias("rule"))


def is_rated_before_event(today: date) -> Column:
    """Return whether a row has a `rating` although its `event_date` is in the future."""
    return F.col("rating").isNotNull() & (F.col("event_date") > F.lit(today))


def exceeds_new_venue_capacity(old_venue_col: str, new_venue_col: str) -> Column:
    """Return whether an event moves to a venue whose `capacity` is below its `attendees`.

    The check applies only when both the old and the new venue are non-null.
    """
    return (F.col(old_venue_col) != F.col(new_venue_col)) & (
        F.col("attendees") > F.col("capacity")
    )


def with_event_time(df: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Add the event's date and time by joining on `event_id`."""
    return skew_safe_join(
        df, tables["live_event"].select("event_id", *TIME_SLOT_COLUMNS), "event_id", how
    )


def get_event_occupancy(tables: Tables) -> DataFrame:
    """Return events that have a stored venue, with its `city`, `capacity` and attendance totals."""
    venues = tables["venue"].select("venue_id", "city", "capacity")
    events = skew_safe_join(tables["live_event"], venues, "venue_id", "inner")
    return with_attendance_totals(events, tables["attendance"])


def free_seats(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return `event_id` and `free_seats` for the requested events that have a stored venue.

    Uses the precomputed `seats_taken` table (`event_id`, `attendees`) if present, and otherwise
    counts tickets for the requested events only.
    """
    requested_ids = requests.select("event_id").distinct()
    seats_taken = tables.get("seats_taken")
    if seats_taken is None:
        seats_taken = aggregate_attendance(
            skew_safe_join(tables["attendance"], requested_ids, "event_id", "left_semi")
        )
    events = tables["live_event"].join(requested_ids, "event_id", "left_semi")
    events = skew_safe_join(
        events, tables["venue"].select("venue_id", "capacity"), "venue_id", "inner"
    )
    remaining_capacity = F.greatest(
        F.col("capacity") - F.zeroifnull("attendees"), F.lit(0)
    )
    return events.join(seats_taken, "event_id", "left").select(
        "event_id", remaining_capacity.alias("free_seats")
    )


def find_over_capacity_requests(
    requests: DataFrame, tables: Tables, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the requests that exceed event capacity, with a 1-based waitlist position as `place`.

    Each request is for one seat and is processed in `seq` order. Capacity is allocated separately
    for each combination of `scope_cols`. An event without a stored venue has no limit. Only
    requests for oversubscribed events are sorted.
    """
    queue_key = [*scope_cols, "event_id"]
    supply = free_seats(tables, requests)
    demand = skew_safe_join(
        requests.groupBy(*queue_key).count(), supply, "event_id", "inner"
    )
    oversubscribed = materialize(demand.where(F.col("count") > F.col("free_seats")))
    queued_requests = skew_safe_join(
        requests, oversubscribed.drop("count"), queue_key, "inner"
    )
    return (
        with_row_number(
            queued_requests,
            GroupSpec.from_sizes(oversubscribed, *queue_key),
            ["seq"],
            "arrival",
        )
        .select(
            *requests.columns, (F.col("arrival") - F.col("free_seats")).alias("place")
        )
        .where(F.col("place") > 0)
    )


def with_sold_out_seq(
    df: DataFrame, requests: DataFrame, tables: Tables, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `full_from`, the `seq` of the first over-capacity request for each row's event."""
    first_rejected = find_over_capacity_requests(requests, tables, scope_cols).where(
        F.col("place") == 1
    )
    queue_key = [*scope_cols, "event_id"]
    sold_out_events = materialize(
        first_rejected.select(*queue_key, F.col("seq").alias("full_from"))
    )
    return skew_safe_join(df, sold_out_events, queue_key)
