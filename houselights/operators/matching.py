"""Best-fit assignment of events to free venues, without a cross join.

Venues are ranked by capacity within each town, so an event fits every venue from some rank upward.
Within a time slot, events are processed by ascending size and each gets the smallest free venue
that fits. This greedy algorithm yields a maximum matching and reduces to running sums and maxima.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.operators.joins import skew_safe_join, union_all
from houselights.operators.ordering import (
    GroupSpec,
    accumulate,
    running_max,
    running_sum,
)
from houselights.operators.rules import TIME_SLOT_COLUMNS, VENUE_SLOT_KEY
from houselights.sources.scratch import materialize

_TOWN_TIME_SLOT_KEY = ("town", *TIME_SLOT_COLUMNS)


def assign_venues(
    events: DataFrame, venues: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Return `event_id` and `new_venue_id` for the events that can be assigned a venue.

    `events` has `event_id`, `town`, `event_date`, `event_time` and `attendees`; `venues` has
    `venue_id`, `town` and `capacity`; `schedule` has the venue, date and time of every booked slot.
    """
    capacity_ranks = materialize(_rank_by_capacity(events, venues))
    ranked_venues = capacity_ranks.where(F.col("is_event") == 0).select(
        F.col("id").alias("venue_id"), "town", "rank"
    )
    ranked_events = capacity_ranks.where(F.col("is_event") == 1).select(
        *_TOWN_TIME_SLOT_KEY, "rank", "is_event", "id"
    )
    bookings = skew_safe_join(
        schedule.select(*VENUE_SLOT_KEY), ranked_venues, "venue_id", "inner"
    )
    bookings = skew_safe_join(
        bookings,
        ranked_events.select(*_TOWN_TIME_SLOT_KEY).distinct(),
        _TOWN_TIME_SLOT_KEY,
        "left_semi",
    )
    bookings = bookings.selectExpr(
        *_TOWN_TIME_SLOT_KEY, "rank", "0 AS is_event", "venue_id AS id"
    ).distinct()
    combined = materialize(ranked_events.unionByName(bookings))

    slot_groups = GroupSpec.of(combined, *_TOWN_TIME_SLOT_KEY)
    assignments = _skip_taken_venues(
        _choose_free_positions(combined, slot_groups), slot_groups
    )
    return skew_safe_join(assignments, ranked_venues, ["town", "rank"], "inner").select(
        F.col("id").alias("event_id"), F.col("venue_id").alias("new_venue_id")
    )


def _rank_by_capacity(events: DataFrame, venues: DataFrame) -> DataFrame:
    """Rank each town's venues from 1; an event's `rank` is the number of venues too small."""
    demand = events.selectExpr(
        *_TOWN_TIME_SLOT_KEY, "attendees AS seats", "event_id AS id"
    )
    supply = venues.selectExpr(
        "town", "capacity AS seats", "venue_id AS id", "1 AS is_venue"
    )
    combined = (
        union_all([demand, supply])
        .where(F.col("town").isNotNull())
        .fillna(0, ["is_venue"])
    )
    combined = combined.withColumn("is_event", 1 - F.col("is_venue"))
    rank_agg = {"rank": running_sum(F.col("is_venue"))}
    return accumulate(
        combined, GroupSpec.of(combined, "town"), ["seats", "is_venue", "id"], rank_agg
    )


def _choose_free_positions(df: DataFrame, slot_groups: GroupSpec) -> DataFrame:
    """Compute each row's `position` among the free venues of its town and time slot.

    An event gets the first position that fits or the one after the previous event's, whichever is
    greater. A booked venue gets the position of the next free venue.
    """
    order_cols = ["rank", "is_event", "id"]
    count_aggs = {
        "n_taken": running_sum(1 - F.col("is_event")),
        "turn": running_sum(F.col("is_event")),
    }
    df = accumulate(df, slot_groups, order_cols, count_aggs)
    first_fit = F.col("rank") - F.col("n_taken") + 1
    offset = F.when(F.col("is_event") == 1, first_fit - F.col("turn"))
    df = accumulate(df, slot_groups, order_cols, {"head_start": running_max(offset)})
    event_position = F.col("head_start") + F.col("turn")
    position = F.when(F.col("is_event") == 1, event_position).otherwise(first_fit)
    return materialize(
        df.select(*_TOWN_TIME_SLOT_KEY, position.alias("position"), "is_event", "id")
    )


def _skip_taken_venues(df: DataFrame, slot_groups: GroupSpec) -> DataFrame:
    """Convert each event's position among free venues to a `rank` among all venues in its town."""
    skipped_agg = {"skipped": running_sum(1 - F.col("is_event"))}
    df = accumulate(df, slot_groups, ["position", "is_event", "id"], skipped_agg)
    rank = F.col("position") + F.col("skipped")
    return df.where(F.col("is_event") == 1).select("id", "town", rank.alias("rank"))
