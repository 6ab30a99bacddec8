"""Financial and venue utilisation reports by event, venue and day, plus rollups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from houselights.functions.exact import to_money, percentage, rounded_ratio
from houselights.operators.joins import skew_safe_join
from houselights.operators.rules import get_event_occupancy
from houselights.operators.totals import (
    aggregate_bookings,
    ticket_revenue,
    with_attendance_totals,
)
from houselights.plans.reports import join_event_dimensions
from houselights.schema import TODAY
from houselights.sources.tables import Source, read_tables


def event_profit(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each event's profit as ticket revenue minus artist fees and venue rent."""
    tables = read_tables(spark, source)
    events = skew_safe_join(
        tables["live_event"], tables["venue"].select("venue_id", "rent"), "venue_id"
    )
    events = events.join(aggregate_bookings(tables["booking"]), "event_id", "left")
    amounts = with_attendance_totals(events, tables["attendance"]).select(
        "event_id",
        ticket_revenue(),
        to_money(F.zeroifnull("fees")).alias("artist_cost"),
        F.zeroifnull("unpriced_bookings").alias("unpriced_bookings"),
        to_money(F.zeroifnull("rent"), 8).alias("rent"),
    )
    profit = F.col("revenue") - F.col("artist_cost") - F.col("rent")
    return amounts.withColumn("profit", to_money(profit))


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize events by city, activity type and month, with subtotals and a grand total.

    `depth` is the row's number of grouping columns. It distinguishes a subtotal from a null city.
    """
    tables = read_tables(spark, source)
    dimensions = {
        "city": F.lower("city"),
        "activity_type": F.lower("activity_type"),
        "event_month": F.trunc("event_date", "month"),
    }
    events = with_attendance_totals(
        join_event_dimensions(tables), tables["attendance"]
    ).withColumns(dimensions)
    totals = events.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count("*").alias("n_events"),
        F.sum("attendees").alias("attendees"),
        to_money(F.sum(ticket_revenue())).alias("revenue"),
        rounded_ratio(F.sum("rating_sum"), F.sum("n_ratings")).alias("avg_rating"),
    )
    return totals.select(
        "depth", *dimensions, "n_events", "attendees", "revenue", "avg_rating"
    )


def venue_utilisation(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Compute each venue's usage, occupancy and longest gap between events, up to `today`."""
    tables = read_tables(spark, source)
    daily_usage = (
        get_event_occupancy(tables)
        .where(F.col("event_date") <= F.lit(today))
        .groupBy("venue_id", "event_date")
        .agg(
            F.count("*").alias("n_events"),
            F.sum("attendees").alias("attendees"),
            F.count_if(F.col("attendees") >= F.col("capacity")).alias(
                "sold_out_events"
            ),
        )
    )
    # There is one row per venue and day, so the date range bounds the window partition size.
    previous_date = F.lag("event_date").over(
        Window.partitionBy("venue_id").orderBy("event_date")
    )
    usage = (
        daily_usage.withColumn("gap", F.datediff("event_date", previous_date))
        .groupBy("venue_id")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.count("*").alias("days_used"),
            F.sum("attendees").alias("attendees"),
            F.sum("sold_out_events").alias("sold_out_events"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    count_columns = ["n_events", "days_used", "attendees", "sold_out_events"]
    occupancy = percentage("attendees", F.col("n_events") * F.col("capacity"))
    venues = tables["venue"].join(usage, "venue_id", "left").fillna(0, count_columns)
    return venues.select(
        "venue_id", *count_columns, occupancy.alias("occupancy_pct"), "longest_gap_days"
    )


def attendance_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily events, tickets and revenue, 7-day rolling attendance and revenue to date."""
    tables = read_tables(spark, source)
    daily_totals = (
        with_attendance_totals(tables["live_event"], tables["attendance"])
        .groupBy("event_date")
        .agg(
            F.count("*").alias("n_events"),
            F.sum("attendees").alias("attendees"),
            to_money(F.sum(ticket_revenue())).alias("revenue"),
        )
    )
    # There is one row per day from here on, so the date range bounds these unpartitioned windows.
    date_window = Window.orderBy("event_date")
    span_end = F.coalesce(
        F.date_sub(F.lead("event_date").over(date_window), 1), "event_date"
    )
    spans = daily_totals.withColumn("span", F.sequence("event_date", span_end))
    gap_filled = spans.select(
        "*", F.posexplode("span").alias("days_after", "day")
    ).select(
        F.col("day").alias("event_date"),
        *[
            F.when(F.col("days_after") == 0, F.col(name)).otherwise(0).alias(name)
            for name in ("n_events", "attendees", "revenue")
        ],
    )
    rolling_window = date_window.rowsBetween(-6, 0)
    cumulative_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    return gap_filled.select(
        "*",
        F.sum("attendees").over(rolling_window).alias("attendees_7d"),
        to_money(F.sum("revenue").over(cumulative_window)).alias("revenue_to_date"),
    )
