"""Audience analytics: attendee profiles, cohort retention, overlap and duplicate detection."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from houselights.functions.exact import to_money
from houselights.functions.logic import any_of
from houselights.functions.text import fold_case, fold_name
from houselights.operators.components import find_connected_components
from houselights.operators.joins import skew_safe_join
from houselights.operators.similarity import find_similar_sets
from houselights.operators.totals import mean_rating
from houselights.schema import TODAY
from houselights.sources.scratch import materialize
from houselights.sources.tables import Source, read_tables

_NAME_PARTS = ("first_name", "surname1", "surname2")


def attendee_profiles(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Return each person's event count, spend, mean rating and most attended type as of `today`."""
    tables = read_tables(spark, source)
    activity_types = tables["activity"].select(
        "activity_id", F.lower("activity_type").alias("type")
    )
    past_events = tables["live_event"].where(F.col("event_date") <= F.lit(today))
    events_with_type = skew_safe_join(past_events, activity_types, "activity_id")
    events = materialize(
        events_with_type.select("event_id", "event_date", "ticket_price", "type")
    )
    totals_by_type = (
        skew_safe_join(tables["attendance"], events, "event_id", "inner")
        .groupBy("person_id", "type")
        .agg(
            F.count("*").alias("n_events"),
            F.sum("ticket_price").alias("spend"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count("rating").alias("n_ratings"),
            F.sum("rating").alias("rating_sum"),
        )
    )
    type_sort_key = F.when(
        F.col("type").isNotNull(), F.struct(-F.col("n_events"), "type")
    )
    person_totals = totals_by_type.groupBy("person_id").agg(
        *[
            F.sum(name).alias(name)
            for name in ("n_events", "spend", "n_ratings", "rating_sum")
        ],
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min(type_sort_key)["type"].alias("favourite_type"),
    )
    people = (
        tables["person"].select("person_id").join(person_totals, "person_id", "left")
    )
    return people.select(
        "person_id",
        F.zeroifnull("n_events").alias("n_events"),
        to_money(F.zeroifnull("spend")).alias("spend"),
        "first_date",
        "last_date",
        mean_rating(),
        "favourite_type",
    )


def cohort_retention(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Compute monthly retention for cohorts defined by each person's first month of attendance."""
    tables = read_tables(spark, source)
    past_events = tables["live_event"].where(F.col("event_date") <= F.lit(today))
    event_months = past_events.select(
        "event_id", F.trunc("event_date", "month").alias("month")
    )
    visits = skew_safe_join(
        tables["attendance"], event_months, "event_id", "inner"
    ).select("person_id", "month")
    # Partitions of both windows hold one row per month, so the number of months bounds their size.
    cohort_month = F.min("month").over(Window.partitionBy("person_id"))
    cohort_size = F.max("active_people").over(Window.partitionBy("cohort_month"))
    months_later = F.months_between("month", "cohort_month").cast("int")
    return (
        visits.distinct()
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_people"))
        .select("cohort_month", months_later.alias("months_later"), "active_people")
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_people") / F.col("cohort_size"))
    )


def activity_audience_overlap(
    spark: SparkSession, source: Source, min_overlap: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Return activity pairs whose audiences have a Jaccard similarity of at least `min_overlap`."""
    tables = read_tables(spark, source)
    events = tables["live_event"].select("event_id", "activity_id").dropna()
    audiences = skew_safe_join(
        tables["attendance"], events, "event_id", "inner"
    ).select(F.col("activity_id").alias("set"), F.col("person_id").alias("member"))
    return find_similar_sets(audiences, min_overlap).select(
        F.col("set_a").alias("activity_a"),
        F.col("set_b").alias("activity_b"),
        F.col("shared").alias("shared_people"),
        (F.col("shared") / F.col("either")).alias("overlap"),
    )


def duplicate_people(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster possible duplicate person records by transitive matches on email or full name.

    Matching is case-insensitive and ignores accents in names. Null and empty values never match.
    """
    people = read_tables(spark, source)["person"]
    has_incomplete_name = any_of(
        F.isnull(part) | (F.col(part) == "") for part in _NAME_PARTS
    )
    match_keys = F.array(
        F.when(F.col("email") != "", F.array(fold_case("email"))),
        F.when(
            ~has_incomplete_name, F.array(*[fold_name(part) for part in _NAME_PARTS])
        ),
    )
    memberships = people.select(
        "person_id", F.explode(match_keys).alias("clue")
    ).dropna()
    return find_connected_components(materialize(memberships), "person_id", "clue")
