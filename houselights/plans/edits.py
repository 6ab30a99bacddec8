"""Merge edits into stored rows with last-write-wins semantics. Each job commits one snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.functions.logic import is_true
from houselights.operators.constraints import first_row_violation
from houselights.operators.joins import flag_matches, skew_safe_join, union_all
from houselights.operators.ordering import latest_per_key
from houselights.operators.rules import (
    TIME_SLOT_COLUMNS,
    VENUE_SLOT_KEY,
    exceeds_new_venue_capacity,
    with_validation_result,
)
from houselights.operators.totals import with_attendance_totals
from houselights.plans.loads import build_quarantine_tables, select_rejected_rows
from houselights.schema import TABLES
from houselights.sources.feeds import get_change_requests, get_incoming_rows
from houselights.sources.runs import commit_once
from houselights.sources.scratch import materialize
from houselights.sources.snapshots import Snapshot
from houselights.sources.tables import (
    Source,
    Tables,
    prepare_append,
    prepare_patch,
    read_tables,
)


def relocate_events(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Move events to other venues; return each event's validation result and final venue."""
    tables = read_tables(spark, source)
    requests = get_change_requests(tables, "move_event", "event_id", "new_venue_id")
    moves = latest_per_key(requests.where(F.col("event_id").isNotNull()), ["event_id"])
    final_venue_id = F.when(F.col("accepted"), F.col("new_venue_id")).otherwise(
        F.col("venue_id")
    )

    def write_changes(snapshot: Snapshot) -> DataFrame:
        validated = materialize(validate_venue_changes(tables, moves))
        accepted = validated.where("accepted").select(
            "event_id", "new_venue_id", "accepted"
        )
        events = tables["live_event"].join(accepted, "event_id", "left")
        events = events.withColumn("venue_id", final_venue_id)
        full_table = events.select(*TABLES["live_event"].columns)
        moved = events.where("accepted")
        rejected = prepare_append(
            source, snapshot, "refused_moves", select_rejected_rows(validated)
        )
        snapshot.write_all(
            prepare_patch(source, snapshot, "live_event", full_table, moved, moved)
            | rejected
        )
        return validated.select(
            "event_id", "seq", "accepted", "rule", final_venue_id.alias("venue_id")
        )

    return commit_once(
        spark, source, out_dir, "relocate events", [requests], write_changes
    )


def validate_venue_changes(tables: Tables, moves: DataFrame) -> DataFrame:
    """Validate moves, one per event, adding the current `venue_id` and the validation result.

    A move is rejected as `not_found`, `foreign_key` or `capacity`, or as `unique` if another event
    occupied the slot before the run or an earlier move took it. Vacated slots stay unavailable
    during the run.
    """
    events = tables["live_event"].select("event_id", *VENUE_SLOT_KEY)
    venues = tables["venue"].select(F.col("venue_id").alias("new_venue_id"), "capacity")
    target_slot_key = ["new_venue_id", *TIME_SLOT_COLUMNS]
    slot_counts = (
        events.groupBy(*VENUE_SLOT_KEY).count().toDF(*target_slot_key, "occupants")
    )

    df = flag_matches(
        moves,
        with_attendance_totals(events, tables["attendance"]),
        "event_id",
        "stored",
    )
    df = skew_safe_join(
        flag_matches(df, venues, "new_venue_id", "venue_stored"),
        slot_counts,
        target_slot_key,
    )
    self_match_count = is_true(F.col("venue_id") == F.col("new_venue_id")).cast("int")
    rule = (
        F.when(~F.col("stored"), "not_found")
        .when(F.col("new_venue_id").isNotNull() & ~F.col("venue_stored"), "foreign_key")
        .when(exceeds_new_venue_capacity("venue_id", "new_venue_id"), "capacity")
        .when(F.col("occupants") > self_match_count, "unique")
    )
    df = materialize(df.select(*moves.columns, *VENUE_SLOT_KEY, rule.alias("rule")))

    first_per_slot = (
        df.where(F.col("rule").isNull())
        .groupBy(*target_slot_key)
        .agg(F.min("seq").alias("first"))
    )
    rule = F.coalesce("rule", F.when(F.col("first") < F.col("seq"), "unique"))
    return with_validation_result(
        skew_safe_join(df, first_per_slot, target_slot_key),
        rule,
        *moves.columns,
        "venue_id",
    )


def merge_ratings(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving ratings into attendance; return each applied request with the old rating.

    A null clears the rating. Requests with an out-of-range rating or no matching ticket are
    quarantined and never supersede an earlier valid request.
    """
    tables = read_tables(spark, source)
    join_keys = ["person_id", "event_id"]
    spec = TABLES["attendance"]
    requests = get_change_requests(tables, "set_rating", *join_keys, "new_rating")
    tickets = tables["attendance"].join(
        requests.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    is_out_of_range = ~spec.field("rating").check(F.col("new_rating"))
    rule = F.when(~F.col("stored"), "not_found").when(is_out_of_range, "check")
    flagged = flag_matches(requests, tickets, join_keys, "stored")

    def write_changes(snapshot: Snapshot) -> DataFrame:
        validated = materialize(
            with_validation_result(flagged, rule, *requests.columns, "rating")
        )
        latest = latest_per_key(validated.where("accepted"), join_keys)
        merged = tables["attendance"].join(
            latest.select(*join_keys, "seq", "new_rating"), join_keys, "left"
        )
        rating = F.when(F.col("seq").isNull(), F.col("rating")).otherwise(
            F.col("new_rating")
        )
        merged = merged.withColumn("rating", rating).select(*spec.columns)
        updates = latest.withColumn("rating", F.col("new_rating"))
        rejected = select_rejected_rows(validated).drop("rating")
        rejected = prepare_append(source, snapshot, "rating_quarantine", rejected)
        snapshot.write_all(
            prepare_patch(source, snapshot, "attendance", merged, updates, updates)
            | rejected
        )
        return latest.select(
            *join_keys,
            "seq",
            F.col("rating").alias("old_rating"),
            F.col("new_rating").alias("rating"),
        )

    return commit_once(
        spark, source, out_dir, "merge ratings", [requests], write_changes
    )


def upsert_people(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert person records; return every person with their `outcome`.

    An incoming record overwrites all of a person's values, including with nulls. Invalid records
    are quarantined and never supersede an earlier valid record.
    """
    tables = read_tables(spark, source)
    spec = TABLES["person"]
    incoming = get_incoming_rows(tables, "person")
    validated = incoming.withColumn("rule", first_row_violation(incoming, spec))
    valid = validated.where(F.col("rule").isNull())
    upserts = materialize(latest_per_key(valid, ["person_id"]).select(*spec.columns))

    # Compare only people with an incoming record, so a small feed does not shuffle the other rows.
    record = F.struct(*spec.columns)
    unmatched = tables["person"].join(upserts, "person_id", "left_anti")
    matched = tables["person"].join(upserts, "person_id", "left_semi")
    joined = upserts.join(
        matched.select("person_id", record.alias("old")), "person_id", "left"
    )
    outcome = F.when(F.col("old").isNull(), "inserted").when(
        record != F.col("old"), "updated"
    )
    merged = union_all(
        [joined.select(*spec.columns, outcome.alias("outcome")), unmatched]
    )
    merged = merged.fillna("unchanged", ["outcome"])

    def write_changes(snapshot: Snapshot) -> DataFrame:
        quarantine_tables = build_quarantine_tables(
            source, snapshot, "person", validated.where(F.isnotnull("rule"))
        )
        person_patch = prepare_patch(
            source, snapshot, "person", merged.drop("outcome"), upserts, upserts
        )
        snapshot.write_all(person_patch | quarantine_tables)
        return merged

    return commit_once(
        spark, source, out_dir, "upsert people", [incoming], write_changes
    )
