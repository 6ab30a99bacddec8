"""Check the error bounds of approximate aggregates and iterative scores against exact results."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from houselights.plans import estimates
from houselights.plans.artists import artist_influence
from tests.builders import feed, read_rows, ticket
from tests.compare import collect_rows


@pytest.fixture(params=["sample", "odd_tables"])
def source(request):
    return request.getfixturevalue(request.param)


def visits(data):
    events_by_id = {row["event_id"]: row for row in data["live_event"]}
    tickets = [row for row in data["attendance"] if row["event_id"] in events_by_id]
    return [row | events_by_id[row["event_id"]] for row in tickets]


def test_reach_is_within_five_percent(spark, source):
    data = read_rows(source)
    groups = defaultdict(list)
    city_by_venue = {
        row["venue_id"]: row["city"] and row["city"].lower() for row in data["venue"]
    }
    for visit in visits(data):
        if visit["venue_id"] in city_by_venue:
            city = city_by_venue[visit["venue_id"]]
            year = visit["event_date"].year
            for group in [(2, city, year), (1, city, None), (0, None, None)]:
                groups[group].append(visit["person_id"])
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(estimates.approx_audience_reach(spark, source))
    }
    assert actual == {
        group: (len(person_ids), pytest.approx(len(set(person_ids)), rel=0.05))
        for group, person_ids in groups.items()
    }


def test_spend_quantile_rank_error_is_within_half_a_percent(spark, source):
    spend_by_year = defaultdict(Counter)
    for visit in visits(read_rows(source)):
        spend_by_year[visit["event_date"].year][visit["person_id"]] += visit[
            "ticket_price"
        ]
    rows = collect_rows(estimates.approx_spend_quantiles(spark, source))
    assert sorted(row[:2] for row in rows) == sorted(
        product(spend_by_year, [25, 50, 75, 90, 99])
    )
    for year, pct, n_people, spend in rows:
        spend_totals = list(spend_by_year[year].values())
        assert n_people == len(spend_totals) and spend in spend_totals
        assert (
            100 * sum(value < spend for value in spend_totals) <= (pct + 0.5) * n_people
        )
        assert (
            100 * sum(value <= spend for value in spend_totals)
            >= (pct - 0.5) * n_people
        )


def test_detects_hot_events_when_cardinality_exceeds_sketch_size(spark, folder_of):
    event_counts = {1: 30_000, 2: 500, 3: 399, None: 5000} | dict.fromkeys(
        range(10, 69_111), 1
    )
    rows = feed(*[ticket(1, event_id) for event_id in Counter(event_counts).elements()])
    actual = dict(
        collect_rows(
            estimates.approx_hot_events(spark, folder_of(attendance_feed=rows))
        )
    )
    assert actual == pytest.approx({1: 30_000, 2: 500}, abs=100)


def test_influence_matches_exact_pagerank_within_tolerance(spark, odd_tables):
    data = read_rows(odd_tables)
    artist_ids = [row["person_id"] for row in data["artist"]]
    event_sets = [
        {row["event_id"] for row in data["booking"] if row["person_id"] == artist_id}
        for artist_id in artist_ids
    ]
    weights = np.array(
        [[0 if a is b else len(a & b) for a in event_sets] for b in event_sets]
    )
    transition_matrix = weights / np.maximum(weights.sum(axis=0), 1)
    scores = np.linalg.solve(
        np.eye(len(artist_ids)) - 0.85 * transition_matrix,
        np.full(len(artist_ids), 0.15),
    )
    actual = {
        row[0]: row[1:] for row in collect_rows(artist_influence(spark, odd_tables))
    }
    assert actual == {
        artist_id: (np.count_nonzero(edge_weights), pytest.approx(score, rel=1e-3))
        for artist_id, edge_weights, score in zip(artist_ids, weights, scores)
    }
