"""Test reports against hand-computed results for a sample season and for edge cases."""

from datetime import date, timedelta

import pytest

from houselights.plans import reports
from houselights.plans.publishing import publish_reports, register_views
from tests.builders import activity, artist, audience, booking, event, person, venue
from tests.compare import assert_rows, collect_rows

# Event ID -> (capacity, price, attendee count, rating count, rating sum, fees by artist ID).
SEASON_EVENTS = {
    1: (100, 20, 4, 3, 13, {1: 200, 3: 180}),
    2: (1000, 50, 4, 3, 13, {6: 250, 8: 150}),
    3: (50, 10, 15, 11, 45, {2: 150, 5: 200}),
    4: (200, 15, 4, 1, 5, {4: 300, 9: 220}),
    5: (250, 25, 3, 3, 14, {7: 250, 10: 180}),
    6: (100, 30, 3, 2, 7, {3: 200, 12: 220}),
    7: (500, 12, 3, 3, 12, {5: 180, 15: 200}),
    8: (80, 18, 3, 1, 4, {4: 250, 9: 220}),
    9: (300, 20, 3, 3, 13, {14: 180, 23: 200}),
    10: (150, 22, 3, 2, 8, {7: 220, 17: 200}),
    11: (1200, 35, 3, 2, 8, {12: 250, 1: 200}),
    12: (90, 40, 3, 2, 7, {11: 220, 17: 180}),
    13: (200, 12, 3, 2, 10, {20: 150, 2: 180}),
    14: (180, 18, 3, 2, 8, {16: 200, 13: 220}),
    15: (220, 28, 3, 2, 8, {17: 200, 3: 180}),
    16: (1000, 22, 3, 3, 13, {1: 200, 12: 220}),
    17: (50, 50, 3, 2, 7, {6: 250, 8: 150}),
    18: (200, 12, 3, 2, 8, {2: 150, 5: 200}),
    19: (250, 16, 3, 2, 8, {4: 300, 9: 220}),
    20: (120, 27, 3, 3, 13, {7: 250, 10: 180}),
}
OPENING_DAY = date(2026, 3, 15)


@pytest.fixture(scope="module")
def season(folder_of):
    tables = {"venue": [], "live_event": [], "booking": [], "attendance": []}
    for event_id, (
        capacity,
        price,
        n_attendees,
        n_ratings,
        rating_sum,
        fees,
    ) in SEASON_EVENTS.items():
        day = OPENING_DAY + timedelta(days=0 if event_id in (1, 7) else event_id)
        ratings = [(rating_sum + i) // n_ratings for i in range(n_ratings)]
        tables["venue"].append(venue(event_id, capacity))
        tables["live_event"].append(
            event(
                event_id,
                price,
                venue_id=event_id,
                activity_id=(event_id - 1) % 15 + 1,
                event_date=day,
            )
        )
        tables["booking"] += [
            booking(artist_id, event_id, fee) for artist_id, fee in fees.items()
        ]
        tables["attendance"] += audience(
            event_id, ratings + [None] * (n_attendees - n_ratings)
        )
    for person_id, row in enumerate(tables["attendance"], 1):
        row["person_id"] = person_id
    return folder_of(
        person=[person(n) for n in range(1, 101)],
        artist=[artist(n) for n in range(1, 26)],
        activity=[activity(n) for n in range(1, 26)],
        **tables,
    )


def numbers(df, column):
    return [int(name.split()[-1]) for (name,) in collect_rows(df.select(column))]


def test_season_programme(spark, season):
    per_activity = reports.events_per_activity(spark, season).orderBy("activity_id")
    assert [row[2] for row in collect_rows(per_activity)] == [2] * 5 + [1] * 10 + [
        0
    ] * 10
    assert_rows(reports.busiest_dates(spark, season), [(OPENING_DAY, 2)])
    assert_rows(reports.event_occupancy(spark, season), [(3, "Event 3", 15, 50, 30.0)])


def test_season_artists(spark, season):
    busy_artists = [
        (f"Artist {artist_id}", 3) for artist_id in (1, 2, 3, 4, 5, 7, 9, 12, 17)
    ]
    assert_rows(reports.busy_artists(spark, season), busy_artists)
    top_paid = [
        (f"Artist {max(fees, key=fees.get)}", f"Event {event_id}", max(fees.values()))
        for event_id, (*_, fees) in SEASON_EVENTS.items()
    ]
    assert_rows(reports.top_paid_artists(spark, season), top_paid)
    assert_rows(
        reports.artist_attendees(spark, season), [(n, None, None) for n in range(1, 26)]
    )


def test_season_ratings(spark, season):
    rated = reports.rated_events(spark, season)
    assert numbers(rated, "event_name") == [5, 1, 2, 9, 16, 20, 3, 7]
    assert [row[1] for row in collect_rows(rated)] == [4.67, *[4.33] * 5, 4.09, 4.0]
    above_mean = reports.rated_events_above_mean(spark, season)
    assert numbers(above_mean, "event_name") == [5, 1, 2, 9, 16, 20]
    ratios = {13: 0.417, 3: 0.409, 4: 0.333, 7: 0.333, 18: 0.333}
    best_value = [(f"Event {event_id}", ratio) for event_id, ratio in ratios.items()]
    assert_rows(reports.best_value_events(spark, season), best_value)
    assert numbers(reports.standout_events(spark, season), "event_name") == [
        2,
        3,
        11,
        15,
    ]


def test_season_costs(spark, season):
    cost_vs_revenue = collect_rows(reports.cost_vs_revenue(spark, season))
    loss_making = collect_rows(reports.loss_making_events(spark, season))
    assert len(cost_vs_revenue) == len(loss_making) == 20
    assert {("Event 1", 1520, 160), ("Event 3", 5250, 300)} <= set(cost_vs_revenue)
    assert {("Event 1", 380, 80), ("Event 3", 350, 150)} <= set(loss_making)


def test_thresholds_apply_to_rounded_values(spark, folder_of):
    tables_dir = folder_of(
        activity=[activity(1)],
        venue=[venue(1, 20_000), venue(2, 160)],
        live_event=[event(1), event(2, venue_id=2), event(3), event(4)],
        attendance=audience(1, [3] + [4] * 199 + [None] * 3799)
        + audience(2, [None] * 23)
        + audience(3, [2] + [1] * 39),
    )
    assert numbers(reports.event_occupancy(spark, tables_dir), "event_name") == [1]
    occupancy = reports.event_occupancy(spark, tables_dir, min_pct=14.38)
    assert_rows(occupancy.select("event_id", "occupancy_pct"), [(1, 20.0), (2, 14.38)])
    summary = reports.event_summary(spark, tables_dir).select(
        "attendees", "avg_rating", "revenue"
    )
    assert_rows(
        summary, [(3999, 4.0, 39_990), (23, None, 230), (40, 1.03, 400), (0, None, 0)]
    )
    assert numbers(reports.standout_events(spark, tables_dir), "event_name") == [1]


def test_equal_value_ratios_tie_and_free_events_rank_last(spark, folder_of):
    tables_dir = folder_of(
        live_event=[
            event(1, "1.20"),
            event(2, "1.50"),
            event(3, "-2"),
            event(4, 0),
            event(5, 0),
        ],
        attendance=[
            row for n, r in enumerate([4, 5, 3, 5, 1], 1) for row in audience(n, [r])
        ],
    )
    priced_events = [("Event 1", 3.333), ("Event 2", 3.333), ("Event 3", -1.5)]
    assert_rows(reports.best_value_events(spark, tables_dir, top=2), priced_events)
    free_events = [("Event 4", None), ("Event 5", None)]
    assert_rows(
        reports.best_value_events(spark, tables_dir), priced_events + free_events
    )


def test_null_fees_tie_and_same_name_events_are_not_merged(spark, folder_of):
    tables_dir = folder_of(
        artist=[artist(1), artist(2)],
        live_event=[event(1), event(2, event_name="Gala"), event(3, event_name="Gala")],
        booking=[booking(1, 1, None), booking(2, 1, None), booking(2, 2, None)]
        + [booking(1, 2), booking(1, 3)],
    )
    null_fee_rows = [("Artist 1", "Event 1", None), ("Artist 2", "Event 1", None)]
    assert_rows(
        reports.top_paid_artists(spark, tables_dir),
        null_fee_rows + [("Artist 1", "Gala", 100)] * 2,
    )
    assert_rows(reports.cost_vs_revenue(spark, tables_dir), [("Gala", 100, 0)] * 2)


def test_registered_views_are_queryable_with_sql(spark, season):
    row_counts = dict(collect_rows(register_views(spark, season)))
    assert (
        row_counts["event_summary"],
        row_counts["attendance"],
        row_counts["phone"],
    ) == (20, 75, 0)
    assert_rows(spark.sql("SELECT sum(revenue) FROM event_summary"), [(1651,)])
