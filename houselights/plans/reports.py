"""The event summary and the standard reports.

Events and artists are grouped by id, so distinct result rows may look like duplicates. Means and
percentages use exact division and are rounded once, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.functions.exact import (
    cents,
    fraction_order,
    to_money,
    percentage,
    rounded_ratio,
    to_decimal,
)
from houselights.operators.joins import skew_safe_join
from houselights.operators.rules import get_event_occupancy
from houselights.operators.totals import (
    aggregate_attendance,
    aggregate_bookings,
    mean_rating,
    ticket_revenue,
    with_attendance_totals,
)
from houselights.sources.tables import Source, Tables, read_tables


def join_event_dimensions(tables: Tables) -> DataFrame:
    """Inner join events to their venue and activity, keeping the columns of all three tables."""
    with_venue = skew_safe_join(
        tables["live_event"], tables["venue"], "venue_id", "inner"
    )
    return skew_safe_join(with_venue, tables["activity"], "activity_id", "inner")


def event_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return attendees, mean rating and ticket revenue for each event with a venue and activity."""
    tables = read_tables(spark, source)
    return with_attendance_totals(
        join_event_dimensions(tables), tables["attendance"]
    ).select(
        "event_id",
        "event_name",
        "venue_name",
        "activity_name",
        "event_date",
        "ticket_price",
        "attendees",
        mean_rating(),
        ticket_revenue(),
    )


def event_summary_view(spark: SparkSession, source: Source) -> DataFrame:
    """Register the event summary as the temporary view `event_summary` and return it."""
    event_summary(spark, source).createOrReplaceTempView("event_summary")
    return spark.table("event_summary")


def events_per_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Count events per activity, including activities with no events."""
    tables = read_tables(spark, source)
    counts = (
        tables["live_event"].groupBy("activity_id").agg(F.count("*").alias("n_events"))
    )
    activities = tables["activity"].select("activity_id", "activity_name")
    return activities.join(counts, "activity_id", "left").fillna(0, ["n_events"])


def busiest_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date with the most events, including ties."""
    events = read_tables(spark, source)["live_event"]
    counts = events.groupBy("event_date").agg(F.count("*").alias("n_events"))
    return counts.where(F.col("n_events") == counts.agg(F.max("n_events")).scalar())


def event_occupancy(
    spark: SparkSession, source: Source, min_pct: float = 20
) -> DataFrame:
    """Return events whose rounded occupancy is at least `min_pct` percent of venue capacity."""
    occupancy = percentage("attendees", "capacity").alias("occupancy_pct")
    return (
        get_event_occupancy(read_tables(spark, source))
        .select("event_id", "event_name", "attendees", "capacity", occupancy)
        .where(F.col("occupancy_pct") >= min_pct)
    )


def busy_artists(spark: SparkSession, source: Source) -> DataFrame:
    """Return artists whose booking count exceeds the mean for artists with at least one booking."""
    tables = read_tables(spark, source)
    counts = tables["booking"].groupBy("person_id").agg(F.count("*").alias("n_events"))
    above_mean = counts.where(_is_above_mean(counts, to_decimal("n_events")))
    return above_mean.join(tables["artist"], "person_id").select(
        "stage_name", "n_events"
    )


def rated_events(
    spark: SparkSession, source: Source, min_ratings: int = 3
) -> DataFrame:
    """Return events with at least `min_ratings` ratings, ordered by descending mean rating."""
    tables = read_tables(spark, source)
    return _rank_events_by_rating(
        tables, aggregate_attendance(tables["attendance"]), min_ratings
    )


def rated_events_above_mean(
    spark: SparkSession, source: Source, min_ratings: int = 3
) -> DataFrame:
    """Return the `rated_events` whose unrounded mean rating exceeds the mean of all ratings."""
    tables = read_tables(spark, source)
    totals = aggregate_attendance(tables["attendance"])
    above_mean = totals.where(
        _is_above_mean(totals, to_decimal("rating_sum"), F.col("n_ratings"))
    )
    return _rank_events_by_rating(tables, above_mean, min_ratings)


def top_paid_artists(spark: SparkSession, source: Source) -> DataFrame:
    """Return each event's highest-paid artists, with ties, or all its artists if no fee is set."""
    tables = read_tables(spark, source)
    bookings = skew_safe_join(tables["booking"], tables["artist"], "person_id", "inner")
    top_fees = bookings.groupBy("event_id").agg(F.max("fee").alias("top_fee"))
    return (
        skew_safe_join(
            bookings,
            top_fees.join(tables["live_event"], "event_id"),
            "event_id",
            "inner",
        )
        .where(F.col("top_fee").isNull() | (F.col("fee") == F.col("top_fee")))
        .select("stage_name", "event_name", "fee")
    )


def cost_vs_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return events whose artist cost exceeds revenue, both summed over booking-attendee pairs.

    This is the established cost report, which counts the fan-out of joining bookings to attendees.
    The totals are multiplied to avoid running that join. `loss_making_events` counts each fee and
    each ticket once.
    """
    cost = F.col("fees") * F.greatest("attendees", F.lit(1))
    revenue = F.col("attendees") * F.col("ticket_price") * F.col("n_bookings")
    return _find_loss_making_events(
        read_tables(spark, source), to_money(cost, 28), to_money(revenue, 28)
    )


def loss_making_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return events whose artist fees exceed their ticket revenue. Rent is excluded."""
    return _find_loss_making_events(
        read_tables(spark, source), to_money(F.col("fees")), ticket_revenue()
    )


def artist_attendees(spark: SparkSession, source: Source) -> DataFrame:
    """Return registered artists who hold a ticket for at least one event."""
    tables = read_tables(spark, source)
    artists = tables["artist"].select("person_id")
    tickets = skew_safe_join(
        tables["attendance"].select("person_id"), artists, "person_id", "left_semi"
    )
    people = tables["person"].join(tickets.distinct(), "person_id", "left_semi")
    return people.select("person_id", "first_name", "surname1")


def best_value_events(spark: SparkSession, source: Source, top: int = 3) -> DataFrame:
    """Return rated events with the `top` highest distinct ratios of mean rating to ticket price.

    Ratios are compared exactly. A free event has a null ratio, which ranks last. The limit applies
    only to the distinct ratios, so any number of events may tie.
    """
    tables = read_tables(spark, source)
    totals = aggregate_attendance(tables["attendance"]).where(F.col("n_ratings") > 0)
    numerator = F.col("rating_sum") * 100
    denominator = F.col("n_ratings") * cents("ticket_price")
    rated = totals.join(tables["live_event"], "event_id")
    rated = rated.withColumn("ratio", fraction_order(numerator, denominator))
    top_ratios = (
        rated.select(F.col("ratio").alias("best"))
        .distinct()
        .orderBy(F.desc("best"))
        .limit(top)
    )
    top_events = rated.join(top_ratios, F.col("ratio").eqNullSafe(F.col("best")))
    return top_events.select(
        "event_name", rounded_ratio(numerator, denominator, 3).alias("value_ratio")
    )


def standout_events(
    spark: SparkSession, source: Source, min_rating: float = 4
) -> DataFrame:
    """Return summary rows with above-average revenue and a mean rating of at least `min_rating`."""
    summary = event_summary(spark, source)
    return (
        summary.where(
            _is_above_mean(summary, F.col("revenue"))
            & (F.col("avg_rating") >= min_rating)
        )
        .orderBy(F.desc("revenue"), "event_id")
        .drop("event_id", "ticket_price")
    )


def _is_above_mean(
    population: DataFrame, amount: Column, weight: Column | None = None
) -> Column:
    """Check if a row's `amount / weight` exceeds the population's, using cross-multiplication."""
    weight = F.lit(1) if weight is None else weight
    totals = F.struct(F.sum(amount).alias("amount"), F.sum(weight).alias("weight"))
    overall = population.agg(totals).scalar()
    return amount * overall["weight"] > overall["amount"] * weight


def _rank_events_by_rating(
    tables: Tables, totals: DataFrame, min_ratings: int
) -> DataFrame:
    # The `event_id` tie-breaker also avoids partition skew when many events share a mean rating.
    return (
        totals.where(F.col("n_ratings") >= min_ratings)
        .join(tables["live_event"], "event_id")
        .select("event_id", "event_name", mean_rating(), "n_ratings")
        .orderBy(F.desc("avg_rating"), "event_id")
        .drop("event_id")
    )


def _find_loss_making_events(
    tables: Tables, cost: Column, revenue: Column
) -> DataFrame:
    booked_events = tables["live_event"].join(
        aggregate_bookings(tables["booking"]), "event_id"
    )
    return (
        with_attendance_totals(booked_events, tables["attendance"])
        .select("event_name", cost.alias("artist_cost"), revenue.alias("revenue"))
        .where(F.col("artist_cost") > F.col("revenue"))
    )
