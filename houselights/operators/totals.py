"""Per-event aggregates of the attendance and booking link tables.

Reports join these aggregates rather than the raw rows. Partial aggregation reduces even the largest
event to one row per task before any shuffle, and every downstream join is one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.functions.exact import to_money, rounded_ratio


def aggregate_attendance(attendance: DataFrame) -> DataFrame:
    """Return `attendees`, `n_ratings` and `rating_sum` for each event with attendance."""
    return (
        attendance.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count("*").alias("attendees"),
            F.count("rating").alias("n_ratings"),
            F.sum("rating").alias("rating_sum"),
        )
    )


def with_attendance_totals(events: DataFrame, attendance: DataFrame) -> DataFrame:
    """Add attendance totals to each event, defaulting to 0 for events with no attendance."""
    joined = events.join(aggregate_attendance(attendance), "event_id", "left")
    return joined.fillna(0, ["attendees", "n_ratings", "rating_sum"])


def aggregate_bookings(booking: DataFrame) -> DataFrame:
    """Return `n_bookings`, `unpriced_bookings` and `fees` (null if none set) per booked event."""
    return booking.groupBy("event_id").agg(
        F.count("*").alias("n_bookings"),
        F.count_if(F.col("fee").isNull()).alias("unpriced_bookings"),
        F.sum("fee").alias("fees"),
    )


def mean_rating() -> Column:
    """Return the `avg_rating` column: `rating_sum / n_ratings`, rounded to two decimal places."""
    return rounded_ratio("rating_sum", "n_ratings").alias("avg_rating")


def ticket_revenue() -> Column:
    """Return the `revenue` column: `attendees * ticket_price`."""
    return to_money(F.col("attendees") * F.col("ticket_price")).alias("revenue")
