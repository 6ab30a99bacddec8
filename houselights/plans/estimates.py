"""Approximate aggregations that use mergeable sketches to trade bounded error for less shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.functions.exact import cents, cents_to_money
from houselights.operators.joins import skew_safe_join
from houselights.sources.scratch import materialize
from houselights.sources.tables import Source, read_tables

# 2 ** 14 registers give a standard error of 0.8 percent.
HLL_BITS = 14
PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Number of intermediate groups that per-task sketches are merged into before the final merge.
SKETCH_GROUPS = 256


def approx_audience_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count tickets and estimate distinct attendees by city and year, by city, and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the higher rollup levels.
    """
    tables = read_tables(spark, source)
    events = skew_safe_join(
        tables["live_event"], tables["venue"], "venue_id", "inner"
    ).select(
        "event_id",
        F.lower("city").alias("city"),
        F.year("event_date").alias("event_year"),
    )
    dimensions = ["city", "event_year"]
    sketches = (
        skew_safe_join(tables["attendance"], materialize(events), "event_id", "inner")
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("tickets"),
            F.hll_sketch_agg("person_id", HLL_BITS).alias("people"),
        )
    )
    totals = sketches.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("tickets").alias("tickets"),
        F.hll_sketch_estimate(F.hll_union_agg("people")).alias("people"),
    )
    return totals.select("depth", *dimensions, "tickets", "people")


def approx_spend_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of annual ticket spend per attendee, from the 25th to the 99th."""
    tables = read_tables(spark, source)
    prices = tables["live_event"].select(
        "event_id",
        F.year("event_date").alias("event_year"),
        cents("ticket_price").alias("cents"),
    )
    tickets = skew_safe_join(tables["attendance"], prices, "event_id", "inner")
    annual_spend = tickets.groupBy("event_year", "person_id").agg(
        F.sum("cents").alias("cents")
    )
    quantiles = F.percentile_approx(
        "cents", [pct / 100 for pct in PERCENTILES], QUANTILE_ACCURACY
    )
    yearly_stats = annual_spend.groupBy("event_year").agg(
        F.count("*").alias("n_people"),
        F.map_from_arrays(F.lit(list(PERCENTILES)), quantiles).alias("quantiles"),
    )
    exploded = yearly_stats.select("*", F.explode("quantiles").alias("pct", "cents"))
    return exploded.select(
        "event_year", "pct", "n_people", cents_to_money("cents").alias("spend")
    )


def approx_hot_events(
    spark: SparkSession, source: Source, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find events with at least `min_share` of all ticket requests, including redeliveries.

    Uses frequent-item sketches in a single pass, so shuffle size does not grow with the number of
    events. Counts are accurate to within `error / 2` as a fraction of total traffic, so no event
    below `min_share - error` is reported.
    """
    feed = read_tables(spark, source)["attendance_feed"].where(
        F.col("event_id").isNotNull()
    )
    threshold = min_share - error / 2
    max_items_tracked = math.ceil(10 / error)
    sketches = feed.groupBy(F.spark_partition_id() % SKETCH_GROUPS).agg(
        F.count("*").alias("traffic"),
        F.expr(f"approx_top_k_accumulate(event_id, {max_items_tracked})").alias(
            "sketch"
        ),
    )
    # Group by a constant so that an empty feed, which has no sketches to merge, yields no rows.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.sum("traffic").alias("traffic"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_events = F.expr(
        f"approx_top_k_estimate(sketch, {math.ceil(1 / (min_share - error))})"
    )
    return (
        merged.select("traffic", F.inline(top_events).alias("event_id", "requests"))
        .where(F.col("requests") >= threshold * F.col("traffic"))
        .drop("traffic")
    )
