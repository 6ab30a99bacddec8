"""Recommend next season's events to past attendees.

Tickets for those events are held out, so events are scored by the tags they share with past ones:
venue, production, town, and a catch-all programme tag. Each tag's weight is split among its events
in proportion to expected attendance, then multiplied by the person's visit count for that tag.
An event's score is the maximum over the person's tags. A person's top N events are therefore always
in some tag's top N, so joining to those candidate lists avoids a cross join with all events.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from houselights.learning.effects import clip_prediction
from houselights.learning.evaluation import publish_with_metrics
from houselights.learning.fill import fit_fill_model
from houselights.learning.seasons import NEXT_SEASON, Season, build_event_features
from houselights.operators.joins import skew_safe_join
from houselights.operators.partitions import estimate_task_count
from houselights.sources.scratch import materialize
from houselights.sources.tables import Source, Tables, read_tables

TAG_WEIGHTS = {"venue_id": 2.0, "activity_id": 1.0, "town": 1.0, "programme": 0.5}


def recommend_events(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    season: Season = NEXT_SEASON,
    per_person: int = 5,
) -> DataFrame:
    """Recommend the season's top `per_person` events, ranked by `place`, to each past attendee.

    Reports the hit rate: the share of returning attendees with a ticket for an event that was
    recommended to them.
    """
    tables = read_tables(spark, source)
    events = build_event_features(tables).withColumn("programme", F.lit("all"))
    tags = [
        F.when(F.isnotnull(name), F.xxhash64(F.lit(name), name)) for name in TAG_WEIGHTS
    ]
    events = events.withColumn("tags", F.array(*tags))

    past_events = materialize(
        events.where(season.is_history).select("event_id", "tags")
    )
    num_partitions = estimate_task_count(tables["attendance"])
    visits = skew_safe_join(
        tables["attendance"], past_events.hint("shuffle_hash"), "event_id", "inner"
    )
    visits = visits.select("person_id", "tags").repartition(num_partitions, "person_id")
    by_person_tag = visits.select("person_id", F.explode("tags").alias("tag")).groupBy(
        "person_id", "tag"
    )
    top_events = recommend_top_events(
        by_person_tag.count(),
        _compute_tag_weights(tables, events, season),
        per_person,
        num_partitions,
    )
    return publish_with_metrics(
        out_dir,
        "recommendations",
        top_events,
        partial(_compute_hit_rate, tables, season),
    )


def recommend_top_events(
    tag_counts: DataFrame,
    tag_weights: DataFrame,
    top_n: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the `top_n` events per `person_id`, ranked by `place`, with ties going to the lower id.

    `tag_counts` has each person's visit `count` per `tag`, and `tag_weights` has the per-visit
    weight (`votes`) of each `event_id` in a tag. Each tag's candidates are collected into one row
    before the join, then merged per person across `num_partitions` partitions.
    """
    entries = F.sort_array(F.collect_list(F.struct("event_id", "votes"))).alias(
        "entries"
    )
    tag_candidates = (
        _top_n_per_group(tag_weights, "tag", top_n, F.desc("votes"), "event_id")
        .groupBy("tag")
        .agg(entries)
    )
    tag_candidates = materialize(
        tag_candidates.select("tag", "entries.event_id", "entries.votes")
    )
    candidates = skew_safe_join(
        tag_counts, tag_candidates.hint("shuffle_hash"), "tag", "inner"
    ).drop("tag")
    candidates = (
        candidates.repartition(num_partitions, "person_id")
        if num_partitions
        else candidates.repartition("person_id")
    )

    def build_sort_key(event_id: Column, weight: Column) -> Column:
        return F.struct(
            (-F.col("count") * weight).alias("order"), event_id.alias("event_id")
        )

    # Deduplication keeps each event's first occurrence, which has its highest score across tags.
    sorted_events = F.sort_array(
        F.flatten(F.collect_list(F.zip_with("event_id", "votes", build_sort_key)))
    )
    top_event_ids = F.slice(
        F.array_distinct(sorted_events["event_id"]), 1, top_n
    ).alias("best")
    top_events = candidates.groupBy("person_id").agg(top_event_ids)
    ranked_df = top_events.select(
        "person_id", F.posexplode("best").alias("place", "event_id")
    )
    return ranked_df.withColumn("place", F.col("place") + 1)


def _compute_tag_weights(
    tables: Tables, events: DataFrame, season: Season
) -> DataFrame:
    """Compute the per-visit weight (`votes`) of each `tag` for each of its events in the season."""
    candidates = fit_fill_model(tables, season).predict(
        events.where(season.is_during), "fill"
    )
    expected_attendance = F.greatest(
        F.ceil(clip_prediction("fill", 0, 1) * F.col("capacity")), F.lit(1)
    ).alias("draw")
    event_tags = candidates.select(
        "event_id", expected_attendance, F.posexplode("tags").alias("facet", "tag")
    )
    tag_totals = event_tags.groupBy("tag").agg(F.sum("draw").alias("total"))
    weight = (
        F.lit(list(TAG_WEIGHTS.values()))[F.col("facet")]
        * F.col("draw")
        / F.col("total")
    )
    return skew_safe_join(event_tags, tag_totals, "tag", "inner").select(
        "tag", "event_id", weight.alias("votes")
    )


def _top_n_per_group(
    df: DataFrame, group_col: str, top_n: int, *order_by: Column | str
) -> DataFrame:
    """Return each group's top rows, ranked by `place`. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= top_n)


def _compute_hit_rate(
    tables: Tables, season: Season, recommendations: DataFrame
) -> DataFrame:
    season_events = tables["live_event"].where(season.is_during)
    tickets = skew_safe_join(
        tables["attendance"], season_events, "event_id", "left_semi"
    )
    recommended_events = recommendations.select(
        "person_id", F.col("event_id").alias("recommended")
    )
    hits_by_person = (
        skew_safe_join(tickets, recommended_events, "person_id", "inner")
        .groupBy("person_id")
        .agg(
            F.bool_or(F.col("event_id") == F.col("recommended"))
            .cast("int")
            .alias("hit")
        )
    )
    return hits_by_person.agg(
        F.count("*").alias("n_people"), F.avg("hit").alias("hit_rate")
    )
