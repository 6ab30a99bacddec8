"""Cluster attendees into segments by the mix of activity types they attend."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.operators.joins import skew_safe_join
from houselights.sources.scratch import materialize
from houselights.sources.snapshots import new_snapshot
from houselights.sources.tables import Source, Tables, read_tables

# K-means|| initialization: number of sampling rounds, and candidates per segment in each round.
SEED_DRAWS, CANDIDATES_PER_SEGMENT = 3, 4


def audience_segments(
    spark: SparkSession, source: Source, out_dir: str | None = None, segments: int = 8
) -> DataFrame:
    """Return each attendee's `segment` and their squared `distance` from its centroid.

    A profile holds each activity type's share of a person's tickets. K-means runs on the distinct
    profiles, weighted by attendee count, so identical profiles always share a segment. Each
    segment's size and centroid are written to the `segment_profiles` table.
    """
    person_profiles = materialize(_build_profiles(read_tables(spark, source)))
    profiles = materialize(person_profiles.groupBy("profile").count())
    profiles = materialize(_run_kmeans(profiles, segments))
    squared_diffs = F.map_zip_with(
        F.map_from_entries("profile"),
        "mean_profile",
        lambda _, share, mean_share: (F.zeroifnull(share) - F.zeroifnull(mean_share))
        ** 2,
    )
    distance = F.aggregate(
        F.map_values(squared_diffs), F.lit(0.0), lambda acc, x: acc + x
    )
    with new_snapshot(spark, out_dir) as snapshot:
        centroids = snapshot.write("segment_profiles", _compute_centroids(profiles))
        assignments = profiles.join(centroids, "segment").withColumn(
            "distance", distance
        )
        assignments = materialize(assignments.select("profile", "segment", "distance"))
        return snapshot.write(
            "segment_members",
            skew_safe_join(person_profiles, assignments, "profile").drop("profile"),
        )


def _build_profiles(tables: Tables) -> DataFrame:
    """Return each person's `n_events` and `profile`, a sorted array of (type, share) structs."""
    activity_types = tables["activity"].select(
        "activity_id", F.lower("activity_type").alias("type")
    )
    events = skew_safe_join(
        tables["live_event"], activity_types.dropna(), "activity_id", "inner"
    )
    events = materialize(events.select("event_id", "type"))
    person_counts = (
        skew_safe_join(tables["attendance"], events, "event_id", "inner")
        .groupBy("person_id", "type")
        .count()
        .groupBy("person_id")
        .agg(
            F.sum("count").alias("n_events"),
            F.sort_array(F.collect_list(F.struct("type", "count"))).alias("profile"),
        )
    )
    shares = F.transform(
        "profile",
        lambda entry: F.struct(
            entry["type"].alias("type"),
            (entry["count"] / F.col("n_events")).alias("share"),
        ),
    )
    return person_counts.withColumn("profile", shares)


def _run_kmeans(profiles: DataFrame, k: int) -> DataFrame:
    """Assign each profile a `segment` using Lloyd's algorithm, with one aggregation per iteration.

    Runs until the centroids converge. Empty clusters are reinitialized from the profiles with the
    highest loss, so every segment is used if there are enough profiles.
    """
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    centroids = _init_centroids(profiles, k)
    while True:
        assignments = _assign_nearest_centroid(profiles, centroids)
        weighted_sums = (
            assignments.select("segment", "count", F.inline("profile"))
            .groupBy("segment", "type")
            .agg(F.expr("sum(count * share) total"))
            .toPandas()
        )
        totals = weighted_sums.pivot(
            index="segment", columns="type", values="total"
        ).fillna(0)
        new_centroids = totals.div(totals.sum(axis=1), axis=0)
        if len(new_centroids) < len(centroids):
            profiles_by_loss = _assign_nearest_centroid(
                profiles, new_centroids
            ).orderBy(F.desc("loss"), "profile")
            new_centroids = _append_centroids(
                new_centroids,
                profiles_by_loss.limit(len(centroids) - len(new_centroids)),
            )
        elif np.allclose(new_centroids.sub(centroids, fill_value=0), 0, atol=1e-12):
            return assignments.drop("loss")
        centroids = new_centroids


def _init_centroids(profiles: DataFrame, k: int) -> pd.DataFrame:
    """Choose up to `k` distinct profiles as initial centroids by k-means|| (Bahmani et al., 2012).

    Candidates are sampled from all profiles, weighted by their loss against the candidates so far.
    Each candidate is then weighted by the number of attendees nearest to it, and centroids are
    selected greedily to minimize the total weighted squared distance.
    """
    candidates = pd.DataFrame()
    assignments = profiles.withColumn("loss", F.col("count"))
    for round_index in range(SEED_DRAWS):
        uniform = (
            F.pmod(F.xxhash64(F.lit(round_index), "profile"), 2**52) + 0.5
        ) / 2**52
        sampling_order = assignments.where(F.col("loss") > 0).orderBy(
            -F.log(uniform) / F.col("loss")
        )
        candidates = _append_centroids(
            candidates, sampling_order.limit(CANDIDATES_PER_SEGMENT * k)
        )
        assignments = _assign_nearest_centroid(profiles, candidates)
    cluster_sizes = dict(assignments.groupBy("segment").sum("count").collect())

    points = candidates.to_numpy()
    weights = [cluster_sizes.get(index, 0) for index in candidates.index]
    squared_distances = np.array(
        [((points - point) ** 2).sum(axis=1) for point in points]
    )
    min_distances = np.full(len(points), np.inf)
    selected = []
    for _ in range(min(k, len(points))):
        costs = np.minimum(squared_distances, min_distances) @ weights
        costs[selected] = np.inf
        selected.append(costs.argmin())
        min_distances = np.minimum(min_distances, squared_distances[selected[-1]])
    return candidates.iloc[selected].reset_index(drop=True)


def _append_centroids(centroids: pd.DataFrame, new_profiles: DataFrame) -> pd.DataFrame:
    """Collect a small set of profiles and append them to the centroids, dropping duplicates."""
    rows = centroids.to_dict("records") + [
        dict(row.profile) for row in new_profiles.collect()
    ]
    return pd.DataFrame(rows).fillna(0).drop_duplicates(ignore_index=True)


def _assign_nearest_centroid(profiles: DataFrame, centroids: pd.DataFrame) -> DataFrame:
    """Add each profile's nearest centroid as `segment` and its weighted squared distance as `loss`.

    `centroids` has one row per segment and one column per type. The profile's squared norm is
    omitted when comparing centroids, since it is the same for all of them.
    """
    coords_by_type = F.from_json(
        F.lit(json.dumps(centroids.to_dict("list"))), "map<string, array<double>>"
    )
    partial_distances = F.aggregate(
        "profile",
        F.from_json(
            F.lit(json.dumps((centroids**2).sum(axis=1).tolist())), "array<double>"
        ),
        lambda acc, entry: F.coalesce(
            F.zip_with(
                acc,
                coords_by_type[entry.type],
                lambda distance, coord: distance - 2 * coord * entry.share,
            ),
            acc,
        ),
    )
    return profiles.withColumn("gaps", partial_distances).selectExpr(
        *profiles.columns,
        "int(array_position(gaps, array_min(gaps))) - 1 AS segment",
        "count * aggregate(profile.share, array_min(gaps), (sum, own) -> sum + own * own) AS loss",
    )


def _compute_centroids(profiles: DataFrame) -> DataFrame:
    segment_sizes = profiles.groupBy("segment").agg(F.sum("count").alias("n_people"))
    mean_shares = F.collect_list(F.struct("type", F.col("total") / F.col("n_people")))
    return (
        profiles.select("segment", "count", F.inline("profile"))
        .groupBy("segment", "type")
        .agg(F.sum(F.col("share") * F.col("count")).alias("total"))
        .join(segment_sizes, "segment")
        .groupBy("segment", "n_people")
        .agg(F.map_from_entries(F.sort_array(mean_shares)).alias("mean_profile"))
    )
