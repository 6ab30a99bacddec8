"""Check that models outperform their baselines on a held-out season without data leakage."""

from datetime import date
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from houselights.learning.fill import forecast_attendance
from houselights.learning.ratings import predict_ratings
from houselights.learning.recommendations import recommend_top_events, recommend_events
from houselights.learning.retention import predict_return
from houselights.learning.segments import audience_segments
from houselights.sources.tables import read_tables, with_tables
from tests.builders import activity, event, read_rows, ticket
from tests.compare import assert_rows, make_bigint_df, get_physical_plan, collect_rows

FIRST_DAY = date(2026, 1, 1)
LAST_DAY = date(2026, 5, 31)


@pytest.fixture(scope="module")
def frames(sample):
    return {name: pd.DataFrame(rows) for name, rows in read_rows(sample).items()}


@pytest.fixture(scope="module")
def visits(frames):
    return frames["attendance"].merge(frames["live_event"])


def filter_history(df):
    return df[df.event_date < FIRST_DAY]


def season(df):
    return df[df.event_date.between(FIRST_DAY, LAST_DAY)]


def quality(spark, out_dir, name):
    (metrics,) = collect_rows(read_tables(spark, out_dir)[f"{name}_quality"])
    return metrics


def test_rating_predictions_outperform_mean_baseline(spark, sample, visits, out_dir):
    predictions = predict_ratings(spark, sample, out_dir).toPandas()
    assert (
        len(predictions) == len(visits) - len(filter_history(visits))
        and predictions.predicted.between(0, 5).all()
    )
    rmse = np.sqrt(((predictions.rating - predictions.predicted) ** 2).mean())
    baseline_rmse = np.sqrt(
        ((predictions.rating - filter_history(visits).rating.mean()) ** 2).mean()
    )
    assert rmse <= 0.85 * baseline_rmse
    metrics = quality(spark, out_dir, "rating_predictions")
    assert metrics == pytest.approx((predictions.rating.count(), rmse, baseline_rmse))


def test_fill_forecast_outperforms_mean_baseline(
    spark, sample, frames, visits, out_dir
):
    events = frames["live_event"].merge(frames["venue"])
    tickets_sold = events.event_id.map(visits.event_id.value_counts()).fillna(0)
    events["fill"] = (tickets_sold / events.capacity).clip(upper=1)
    predictions = forecast_attendance(spark, sample, out_dir).toPandas().merge(events)
    assert len(predictions) == len(events) - len(filter_history(events))
    assert predictions.predicted_fill.between(0, 1).all()
    holdout = season(predictions)
    mae = (holdout.fill - holdout.predicted_fill).abs().mean()
    baseline_mae = (holdout.fill - filter_history(events).fill.mean()).abs().mean()
    assert mae <= 0.9 * baseline_mae
    assert quality(spark, out_dir, "fill_forecast") == pytest.approx(
        (len(holdout), mae, baseline_mae)
    )


def test_recommendation_hit_rate_is_at_least_one_third(
    spark, sample, frames, visits, out_dir
):
    recommendations = recommend_events(spark, sample, out_dir).toPandas()
    ranks_by_person = recommendations.groupby("person_id").place.agg(sorted).to_dict()
    assert ranks_by_person == dict.fromkeys(
        filter_history(visits).person_id, [1, 2, 3, 4, 5]
    )
    assert not recommendations.duplicated(["person_id", "event_id"]).any()
    assert recommendations.event_id.isin(season(frames["live_event"]).event_id).all()
    n_returning = len(set(season(visits).person_id) & set(ranks_by_person))
    hit_rate = recommendations.merge(season(visits)).person_id.nunique() / n_returning
    assert hit_rate >= 1 / 3
    assert quality(spark, out_dir, "recommendations") == pytest.approx(
        (n_returning, hit_rate)
    )


def test_return_predictions_meet_auc_threshold(spark, sample, visits, out_dir):
    predictions = predict_return(spark, sample, out_dir).toPandas()
    assert sorted(predictions.person_id) == sorted(
        set(filter_history(visits).person_id)
    )
    assert (
        predictions.returned == predictions.person_id.isin(season(visits).person_id)
    ).all()
    n_pos = predictions.returned.sum()
    n_neg = (~predictions.returned).sum()
    auc = (
        predictions.probability.rank()[predictions.returned].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.72
    assert quality(spark, out_dir, "return_chances") == pytest.approx(
        (len(predictions), auc), abs=1e-9
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (predict_ratings, ["person_id", "event_id", "predicted"]),
        (forecast_attendance, ["event_id", "predicted_fill"]),
        (recommend_events, ["person_id", "place", "event_id"]),
        (predict_return, ["person_id", "probability"]),
    ],
    ids=["ratings", "fill", "recommendations", "return"],
)
def test_future_attendance_does_not_leak_with_dirty_data(
    spark, odd_tables, job, columns
):
    tables = read_tables(spark, odd_tables)
    future_events = (
        tables["live_event"].where(F.col("event_date") >= FIRST_DAY).select("event_id")
    )
    synthetic_attendance = future_events.select(
        F.explode(F.lit([*range(1, 31), 2**40])), "event_id", F.lit(0)
    )
    attendance = tables["attendance"].join(future_events, "event_id", "left_anti")
    attendance = attendance.select("person_id", "event_id", "rating").union(
        synthetic_attendance
    )

    def collect_predictions(source):
        return {
            row[:-1]: row[-1]
            for row in collect_rows(job(spark, source).select(*columns))
        }

    original = collect_predictions(tables)
    altered = collect_predictions(with_tables(tables, {"attendance": attendance}))
    assert original and None not in original.values()
    assert {key: altered[key] for key in original} == pytest.approx(original)


def test_top_k_matches_brute_force_for_people_with_many_tags(spark):
    rng = Random(1)
    votes = [(*pair, rng.randint(1, 9)) for pair in product(range(30), range(40))]
    votes = rng.sample(votes, 500)
    tag_counts = [
        (person_id, tag, rng.randint(1, 3))
        for person_id in range(30)
        for tag in range(person_id + 1)
    ]
    scores = pd.DataFrame(tag_counts, columns=["who", "tag", "visits"]).merge(
        pd.DataFrame(votes, columns=["tag", "event", "votes"])
    )
    scores = (
        scores.eval("score = -visits * votes").groupby(["who", "event"]).score.min()
    )
    expected = (
        scores.reset_index()
        .sort_values(["who", "score", "event"])
        .groupby("who")
        .head(5)
    )
    recommendations = recommend_top_events(
        make_bigint_df(spark, tag_counts, "person_id", "tag", "count"),
        make_bigint_df(spark, votes, "tag", "event_id", "votes"),
        5,
    )
    assert_rows(
        recommendations, zip(expected.who, [1, 2, 3, 4, 5] * 30, expected.event)
    )


def test_recommends_all_events_when_fewer_than_k_are_available(spark, folder_of):
    null_fks = {"venue_id": None, "activity_id": None}
    source = folder_of(
        live_event=[
            event(1, event_date=date(2025, 1, 1), **null_fks),
            event(2, **null_fks),
            event(3),
        ],
        attendance=[ticket(7, 1), ticket(8, 2)],
    )
    assert_rows(recommend_events(spark, source), [(7, 1, 2), (7, 2, 3)])


def test_segments_explain_most_of_the_variance(spark, sample, frames, visits, out_dir):
    visits_with_type = visits.merge(frames["activity"]).dropna(subset="activity_type")
    counts = pd.crosstab(
        visits_with_type.person_id, visits_with_type.activity_type.str.lower()
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)
    assignments = (
        audience_segments(spark, sample, out_dir)
        .toPandas()
        .set_index("person_id")
        .sort_index()
    )
    assert assignments.n_events.to_dict() == counts.sum(axis=1).to_dict()
    assert set(assignments.segment) == set(range(8))
    assert len(profiles.join(assignments.segment).drop_duplicates()) == len(
        profiles.drop_duplicates()
    )

    squared_distances = (
        (profiles - profiles.groupby(assignments.segment).transform("mean")) ** 2
    ).sum(axis=1)
    np.testing.assert_allclose(assignments.distance, squared_distances, atol=1e-9)
    assert (
        squared_distances.sum()
        <= 0.38 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    for centroid in profiles.groupby(assignments.segment).mean().to_numpy():
        assert (
            ((profiles - centroid) ** 2).sum(axis=1) >= squared_distances - 1e-9
        ).all()
    sizes = read_tables(spark, out_dir)["segment_profiles"].select(
        "segment", "n_people"
    )
    assert_rows(sizes, assignments.segment.value_counts().items())


def test_segments_handle_high_cardinality_activity_types(spark, folder_of):
    ids = range(1500)
    source = folder_of(
        activity=[activity(i, activity_type=f'Type "{i}"') for i in ids],
        live_event=[event(i, activity_id=i) for i in ids],
        attendance=[ticket(i, i) for i in ids],
    )
    sizes = dict(
        collect_rows(audience_segments(spark, source).groupBy("segment").count())
    )
    assert (sorted(sizes), sum(sizes.values())) == (list(range(8)), 1500)


@pytest.mark.parametrize("profiles", [3, 8, 9])
def test_every_segment_is_used_if_there_are_enough_profiles(spark, folder_of, profiles):
    source = folder_of(
        activity=[
            activity(1, activity_type="Dance"),
            activity(2, activity_type="opera"),
        ],
        live_event=[
            event(event_id, activity_id=1 if event_id else 2)
            for event_id in range(profiles)
        ],
        attendance=[
            ticket(person_id, event_id)
            for person_id in range(profiles)
            for event_id in range(person_id + 1)
        ]
        + [ticket(person_id, 0) for person_id in range(100, 400)],
    )
    used_segments = audience_segments(spark, source).select("segment").distinct()
    assert_rows(used_segments, [(segment,) for segment in range(min(profiles, 8))])


def test_top_k_lists_are_merged_without_shuffling_by_event_id(spark):
    tag_counts = make_bigint_df(
        spark, [(7, 1, 1), (7, 2, 3)], "person_id", "tag", "count"
    )
    votes = [(1, 10, 9), (1, 11, 5), (1, 12, 1), (2, 12, 3), (2, 10, 1)]
    recommendations = recommend_top_events(
        tag_counts, make_bigint_df(spark, votes, "tag", "event_id", "votes"), 3
    )
    shuffles = [
        line
        for line in get_physical_plan(recommendations).splitlines()
        if "hashpartitioning" in line
    ]
    assert shuffles and not any("event_id" in line for line in shuffles)
    assert_rows(recommendations, [(7, 1, 10), (7, 2, 12), (7, 3, 11)])
