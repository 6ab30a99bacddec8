"""Artist analytics: fees, audience reach and the collaboration graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.functions.exact import to_money
from houselights.operators.centrality import membership_rank
from houselights.operators.components import find_connected_components
from houselights.operators.joins import skew_safe_join
from houselights.operators.reach import distinct_reach
from houselights.operators.totals import aggregate_attendance, mean_rating
from houselights.sources.tables import Source, Tables, read_tables

DAMPING_FACTOR = 0.85
ISOLATED_NODE_SCORE = 0.15


def artist_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each artist's bookings, total fees, exact distinct audience size and mean rating."""
    tables = read_tables(spark, source)
    booking = tables["booking"]
    attendance = tables["attendance"]
    totals = (
        skew_safe_join(booking, aggregate_attendance(attendance), "event_id")
        .groupBy("person_id")
        .agg(
            F.count("*").alias("n_bookings"),
            *[F.sum(name).alias(name) for name in ("fee", "n_ratings", "rating_sum")],
        )
    )
    artists = tables["artist"].select("person_id").join(totals, "person_id", "left")
    return artists.join(
        _compute_reach(booking, attendance), "person_id", "left"
    ).select(
        "person_id",
        F.zeroifnull("n_bookings").alias("n_bookings"),
        to_money(F.zeroifnull("fee")).alias("total_fees"),
        F.zeroifnull("reach").alias("audience"),
        mean_rating(),
    )


def artist_circles(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of artists linked by shared events, labelled by their lowest id."""
    tables = read_tables(spark, source)
    components = find_connected_components(
        _get_artist_event_pairs(tables), "person_id", "event_id"
    )
    artists = tables["artist"].select("person_id").join(components, "person_id", "left")
    return artists.select(
        "person_id",
        F.coalesce("group_id", "person_id").alias("circle_id"),
        F.coalesce("group_size", F.lit(1)).alias("circle_size"),
    )


def artist_influence(spark: SparkSession, source: Source) -> DataFrame:
    """Return each artist's partner count and PageRank score in the graph of shared events."""
    tables = read_tables(spark, source)
    artist_events = _get_artist_event_pairs(tables)
    scores = membership_rank(artist_events, "person_id", "event_id", DAMPING_FACTOR)
    artists = tables["artist"].select("person_id").join(scores, "person_id", "left")
    return artists.join(
        _compute_reach(artist_events, artist_events), "person_id", "left"
    ).select(
        "person_id",
        F.zeroifnull(F.col("reach") - 1).alias("partners"),
        F.coalesce("score", F.lit(ISOLATED_NODE_SCORE)).alias("score"),
    )


def _get_artist_event_pairs(tables: Tables) -> DataFrame:
    """Return the (`person_id`, `event_id`) booking pairs of registered artists."""
    bookings = tables["booking"].select("person_id", "event_id")
    return skew_safe_join(
        bookings, tables["artist"].select("person_id"), "person_id", "left_semi"
    )


def _compute_reach(bookings: DataFrame, participants: DataFrame) -> DataFrame:
    """Return `reach`, the distinct participant count across each booked `person_id`'s events."""
    hosts = bookings.select("person_id", "event_id").toDF("host", "group")
    members = participants.select("person_id", "event_id").toDF("member", "group")
    return distinct_reach(hosts, members).withColumnRenamed("host", "person_id")
