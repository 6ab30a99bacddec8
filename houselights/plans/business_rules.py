"""Business rule jobs: single-rule feed validation, a stored data audit and a waiting list."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.operators.admission import precheck_attendance
from houselights.operators.joins import skew_safe_join, union_with_label, union_all
from houselights.operators.rules import (
    PERSON_SLOT_KEY,
    exceeds_new_venue_capacity,
    is_rated_before_event,
    get_event_occupancy,
    find_over_capacity_requests,
    with_event_time,
    with_sold_out_seq,
    with_validation_result,
)
from houselights.operators.totals import with_attendance_totals
from houselights.schema import TODAY
from houselights.sources.feeds import get_change_requests, get_incoming_rows
from houselights.sources.scratch import materialize
from houselights.sources.tables import Source, read_tables


def admit_attendance(spark: SparkSession, source: Source) -> DataFrame:
    """Apply only the capacity rule, treating every feed row as a seat request in `seq` order."""
    tables = read_tables(spark, source)
    requests = get_incoming_rows(tables, "attendance", ["person_id", "event_id"])
    rule = F.when(F.col("seq") >= F.col("full_from"), "capacity")
    return with_validation_result(
        with_sold_out_seq(requests, requests, tables), rule, *requests.columns
    )


def admit_moves(spark: SparkSession, source: Source) -> DataFrame:
    """Apply only the capacity rule, checking each move independently against its new venue."""
    tables = read_tables(spark, source)
    moves = get_change_requests(tables, "move_event", "event_id", "new_venue_id")
    events = with_attendance_totals(tables["live_event"], tables["attendance"])
    venues = tables["venue"].select(F.col("venue_id").alias("new_venue_id"), "capacity")
    joined = skew_safe_join(
        skew_safe_join(moves, events, "event_id"), venues, "new_venue_id"
    )
    rule = F.when(exceeds_new_venue_capacity("venue_id", "new_venue_id"), "capacity")
    return with_validation_result(joined, rule, *moves.columns)


def admit_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Apply only the double-booking rule, against stored bookings and all earlier feed rows."""
    tables = read_tables(spark, source)
    incoming = get_incoming_rows(tables, "booking", ["event_id", "person_id"])
    all_bookings = with_event_time(union_all([incoming, tables["booking"]]), tables)
    slot_stats = all_bookings.groupBy(*PERSON_SLOT_KEY).agg(
        F.min("seq").alias("first_seq"),
        F.bool_or(F.col("seq").isNull()).alias("stored"),
    )
    joined = skew_safe_join(
        with_event_time(incoming, tables, "left"), slot_stats, PERSON_SLOT_KEY
    )
    rule = F.when(
        F.col("stored") | (F.col("first_seq") < F.col("seq")), "double_booking"
    )
    return with_validation_result(joined, rule, *incoming.columns)


def admit_ratings(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Apply only the rule that an event cannot be rated before its date."""
    tables = read_tables(spark, source)
    incoming = get_incoming_rows(tables, "attendance")
    rule = F.when(is_rated_before_event(today), "future_rating")
    return with_validation_result(
        with_event_time(incoming, tables, "left"), rule, *incoming.columns
    )


def audit_stored_rules(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Return stored rows that violate a business rule, with the violation's size as `excess`.

    Rules are enforced only on inserts and moves, so resizing a venue or rescheduling an event can
    violate them. `excess` counts attendees over capacity, other bookings in the same time slot, or
    days until the event.
    """
    tables = read_tables(spark, source)
    occupancy = get_event_occupancy(tables).withColumn(
        "excess", F.col("attendees") - F.col("capacity")
    )

    bookings = with_event_time(tables["booking"], tables)
    conflict_counts = bookings.groupBy(*PERSON_SLOT_KEY).agg(
        (F.count("*") - 1).alias("excess")
    )
    booking_conflicts = skew_safe_join(
        bookings, conflict_counts, PERSON_SLOT_KEY, "inner"
    )

    future_ratings = with_event_time(tables["attendance"], tables).where(
        is_rated_before_event(today)
    )
    future_ratings = future_ratings.withColumn(
        "excess", F.datediff("event_date", F.lit(today))
    )

    results_by_rule = {
        "capacity": occupancy.select("event_id", "excess"),
        "double_booking": booking_conflicts.select("event_id", "person_id", "excess"),
        "future_rating": future_ratings.select("event_id", "person_id", "excess"),
    }
    violations = union_with_label(results_by_rule, "rule").where(F.col("excess") > 0)
    return violations.select("rule", "event_id", "person_id", "excess")


def waiting_list(spark: SparkSession, source: Source, today: date = TODAY) -> DataFrame:
    """Build a per-event waiting list of people a load rejects only because the event is full."""
    tables = read_tables(spark, source)
    prechecked = precheck_attendance(
        tables, get_incoming_rows(tables, "attendance"), today
    )
    requests = (
        prechecked.where(F.col("rule").isNull())
        .groupBy("event_id", "person_id")
        .agg(F.min("seq").alias("seq"), F.count("*").alias("n_tries"))
    )
    return find_over_capacity_requests(materialize(requests), tables).withColumnRenamed(
        "seq", "first_seq"
    )
