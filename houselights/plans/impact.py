"""Dry-run impact analysis of pending change requests. No tables are modified."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.functions.exact import to_money
from houselights.functions.logic import is_true
from houselights.operators.cascade import cascade_delete
from houselights.operators.joins import flag_matches, skew_safe_join
from houselights.operators.matching import assign_venues
from houselights.operators.ordering import latest_per_key
from houselights.operators.rules import (
    PERSON_SLOT_KEY,
    TIME_SLOT_COLUMNS,
    VENUE_SLOT_KEY,
    get_event_occupancy,
    with_event_time,
)
from houselights.operators.totals import with_attendance_totals
from houselights.schema import TABLES, TODAY
from houselights.sources.feeds import get_change_requests, get_ids_to_delete
from houselights.sources.scratch import materialize
from houselights.sources.tables import Source, read_tables


def reschedule_impact(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Report conflicts from each event's latest reschedule request, assuming no other event moves.

    Returns whether the new venue slot is taken, how many artists would be double-booked, and how
    many ratings would predate the event.
    """
    tables = read_tables(spark, source)
    requests = get_change_requests(
        tables, "reschedule_event", "event_id", "new_date", "new_time"
    )
    new_date = F.coalesce("new_date", "event_date")
    new_time = F.coalesce("new_time", "event_time")
    # An event whose time slot is unchanged matches itself, which must not count as a conflict.
    is_same_slot = (new_date == F.col("event_date")) & (new_time == F.col("event_time"))
    rescheduled = (
        latest_per_key(requests, ["event_id"])
        .join(tables["live_event"], "event_id")
        .select(
            "event_id",
            "venue_id",
            new_date.alias("event_date"),
            new_time.alias("event_time"),
            is_same_slot.cast("int").alias("itself"),
        )
    )
    has_conflict = is_true(F.col("count") > F.col("itself"))

    artist_slot_counts = (
        with_event_time(tables["booking"], tables).groupBy(*PERSON_SLOT_KEY).count()
    )
    rescheduled_bookings = skew_safe_join(
        tables["booking"], rescheduled, "event_id", "inner"
    )
    conflicts = skew_safe_join(
        rescheduled_bookings, artist_slot_counts, PERSON_SLOT_KEY, "inner"
    ).where(has_conflict)
    conflict_counts = conflicts.groupBy("event_id").agg(F.count("*").alias("clashing"))

    venue_slot_counts = tables["live_event"].groupBy(*VENUE_SLOT_KEY).count()
    events = skew_safe_join(rescheduled, venue_slot_counts, VENUE_SLOT_KEY).join(
        conflict_counts, "event_id", "left"
    )
    early_ratings = F.when(
        F.col("event_date") > F.lit(today), F.col("n_ratings")
    ).otherwise(0)
    return with_attendance_totals(events, tables["attendance"]).select(
        "event_id",
        *TIME_SLOT_COLUMNS,
        has_conflict.alias("slot_taken"),
        F.zeroifnull("clashing").alias("clashing_artists"),
        "attendees",
        early_ratings.alias("early_ratings"),
    )


def resize_impact(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Count upcoming events and tickets that exceed each venue's latest valid new capacity."""
    tables = read_tables(spark, source)
    requests = get_change_requests(tables, "resize_venue", "venue_id", "new_capacity")
    resized = latest_per_key(
        requests.where(F.col("new_capacity") > 0), ["venue_id"]
    ).drop("seq")

    upcoming = tables["live_event"].where(F.col("event_date") > F.lit(today))
    events = with_attendance_totals(
        skew_safe_join(upcoming, resized, "venue_id", "inner"), tables["attendance"]
    )
    seat_shortfall = F.greatest(F.col("attendees") - F.col("new_capacity"), F.lit(0))
    impact = events.groupBy("venue_id").agg(
        F.count("*").alias("coming_events"),
        F.count_if(seat_shortfall > 0).alias("overfull_events"),
        F.sum(seat_shortfall).alias("seats_short"),
    )
    venues = tables["venue"].select("venue_id", F.col("capacity").alias("old_capacity"))
    return venues.join(resized, "venue_id").join(impact, "venue_id", "left").fillna(0)


def cancellation_refunds(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """List attendee contacts and refunds for upcoming events that pending deletes would cancel."""
    tables = read_tables(spark, source)
    specs = {name: TABLES[name] for name in ("venue", "activity", "live_event")}
    deletions = cascade_delete(
        tables, {name: get_ids_to_delete(tables, name) for name in specs}, specs
    )
    cancelled = deletions["live_event"].removed.where(
        F.col("event_date") > F.lit(today)
    )
    prices = materialize(cancelled.select("event_id", "ticket_price"))
    refunds = materialize(
        skew_safe_join(tables["attendance"], prices, "event_id", "inner")
        .groupBy("person_id")
        .agg(
            F.count("*").alias("n_tickets"),
            to_money(F.sum("ticket_price")).alias("refund"),
        )
    )
    phones = (
        skew_safe_join(tables["phone"], refunds, "person_id", "left_semi")
        .groupBy("person_id")
        .agg(
            F.array_join(F.sort_array(F.collect_list("phone_number")), ",").alias(
                "phones"
            )
        )
    )
    contacts = refunds.join(tables["person"], "person_id").join(
        phones, "person_id", "left"
    )
    return contacts.select("person_id", "email", "phones", "n_tickets", "refund")


def plan_relocations(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Propose a venue for each upcoming event that is over capacity or whose venue is closing.

    Picks the smallest venue in the same city that remains open, has enough capacity, is available
    in that time slot and is not proposed for another event. `new_venue_id` is null if none fits.
    """
    tables = read_tables(spark, source)
    closing_venue_ids = get_ids_to_delete(tables, "venue")
    upcoming = get_event_occupancy(tables).where(F.col("event_date") > F.lit(today))
    events_to_relocate = materialize(
        flag_matches(upcoming, closing_venue_ids, "venue_id", "closing")
        .where(F.col("closing") | (F.col("attendees") > F.col("capacity")))
        .select(
            "event_id",
            "venue_id",
            F.lower("city").alias("town"),
            *TIME_SLOT_COLUMNS,
            "attendees",
        )
    )
    venues = tables["venue"].withColumn("town", F.lower("city"))
    open_venues = venues.join(closing_venue_ids, "venue_id", "left_anti")
    proposals = assign_venues(events_to_relocate, open_venues, tables["live_event"])
    return events_to_relocate.join(proposals, "event_id", "left").select(
        "event_id", F.col("venue_id").alias("old_venue_id"), "attendees", "new_venue_id"
    )
