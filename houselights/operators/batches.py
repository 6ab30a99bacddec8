"""Atomic batch inserts: rows with the same `batch_id` commit together or not at all.

Rows with a null `batch_id` form a single batch, which runs last.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.operators.admission import validate_bookings, precheck_attendance
from houselights.operators.claims import find_losers
from houselights.operators.joins import flag_matches, skew_safe_join, union_all
from houselights.operators.ordering import (
    GroupSpec,
    accumulate,
    with_row_number,
    running_sum,
)
from houselights.operators.quotas import unfilled_orders
from houselights.operators.rules import PERSON_SLOT_KEY, free_seats, with_event_time
from houselights.schema import TABLES
from houselights.sources.feeds import get_incoming_rows
from houselights.sources.scratch import materialize
from houselights.sources.tables import Tables

# Sentinel for a null `batch_id` during validation, since null join keys never match.
_NULL_BATCH_ID = 2**63 - 1
_LINK_KEY = ("person_id", "event_id")
_TICKET_COLUMNS = ("batch_id", "seq", *_LINK_KEY)


def get_incoming_batches(tables: Tables, table: str) -> DataFrame:
    """Return the incoming rows for a link table, each with the `batch_id` of its insert."""
    incoming = get_incoming_rows(tables, table, ["batch_id", *TABLES[table].columns])
    return _fill_null_batch_ids(incoming)


def filter_committed_rows(offered: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the incoming rows that belong to committed batches."""
    return skew_safe_join(
        offered,
        _fill_null_batch_ids(outcomes.where("committed")),
        "batch_id",
        "left_semi",
    )


def compute_batch_outcomes(results: DataFrame) -> DataFrame:
    """Return each batch's `n_rows`, `committed`, and first failure (`failed_seq`, `rule`)."""
    return _aggregate_outcomes(results, F.count("*"))


def _aggregate_outcomes(results: DataFrame, n_rows: Column) -> DataFrame:
    failure = F.when(F.col("rule").isNotNull(), F.struct("seq", "rule"))
    batches = results.groupBy("batch_id").agg(
        n_rows.alias("n_rows"), F.min(failure).alias("failure")
    )
    return batches.select(
        F.nullif("batch_id", F.lit(_NULL_BATCH_ID)).alias("batch_id"),
        "n_rows",
        F.col("failure").isNull().alias("committed"),
        F.col("failure.seq").alias("failed_seq"),
        F.col("failure.rule").alias("rule"),
    )


def judge_booking_batches(tables: Tables, offered: DataFrame) -> DataFrame:
    """Return the outcome of each booking batch when applied in ascending `batch_id` order.

    Each batch is first validated in isolation. Valid batches are then checked against each other
    for artist time slot conflicts. A batch commits only if all of its slots are available, and a
    failed batch does not block later ones.
    """
    isolated_results = validate_bookings(tables, offered, scope=["batch_id"])
    isolated_results = materialize(with_event_time(isolated_results, tables, "left"))
    invalid_batches = (
        isolated_results.where(~F.col("accepted")).select("batch_id").distinct()
    )
    candidates = skew_safe_join(
        isolated_results, invalid_batches, "batch_id", "left_anti"
    )
    committed = skew_safe_join(
        candidates,
        find_losers(candidates, "batch_id", PERSON_SLOT_KEY),
        "batch_id",
        "left_anti",
    )
    booked_slots = committed.select(
        *PERSON_SLOT_KEY,
        F.col("batch_id").alias("_holder"),
        F.col("event_id").alias("_held_for"),
    )

    is_slot_taken = F.col("_holder") < F.col("batch_id")
    needs_key_check = F.col("accepted") | (F.col("rule") == "double_booking")
    rule = F.coalesce(
        F.when(
            needs_key_check & is_slot_taken & (F.col("_held_for") == F.col("event_id")),
            "primary_key",
        ),
        "rule",
        F.when(is_slot_taken, "double_booking"),
    )
    return compute_batch_outcomes(
        skew_safe_join(isolated_results, booked_slots, PERSON_SLOT_KEY).withColumn(
            "rule", rule
        )
    )


def judge_attendance_batches(
    tables: Tables, offered: DataFrame, today: date
) -> DataFrame:
    """Return the outcome of each ticket batch when applied in ascending `batch_id` order.

    Batches with no invalid rows contend for two resources: an event's free seats and the single
    ticket allowed per person and event. Once the committed batches are known, each row is validated
    against the preceding rows. Only rows that request a contended resource go through these steps.
    """
    df = materialize(
        precheck_attendance(tables, offered, today).select(*_TICKET_COLUMNS, "rule")
    )
    valid = df.where(F.col("rule").isNull()).drop("rule")
    demand = (
        valid.groupBy("event_id").count().join(free_seats(tables, valid), "event_id")
    )
    oversubscribed = materialize(demand.where(F.col("count") > F.col("free_seats")))
    seat_requests = materialize(
        skew_safe_join(valid, oversubscribed.drop("count"), "event_id", "inner")
    )
    duplicate_keys = valid.groupBy(*_LINK_KEY).count().where(F.col("count") > 1)
    duplicates = materialize(
        skew_safe_join(valid, duplicate_keys, _LINK_KEY, "left_semi")
    )

    invalid_batches = materialize(
        df.where(F.col("rule").isNotNull()).select("batch_id").distinct()
    )
    batch_demand = skew_safe_join(
        _compute_contended_demand(seat_requests, duplicates),
        invalid_batches,
        "batch_id",
        "left_anti",
    )
    failed_batches = unfilled_orders(batch_demand, "batch_id", ["item"]).union(
        invalid_batches
    )

    capacity_violations = _find_capacity_violations(
        seat_requests, failed_batches, GroupSpec.from_sizes(oversubscribed, "event_id")
    )
    key_violations = _find_duplicate_pairs(duplicates, failed_batches).withColumn(
        "repeats", F.lit(True)
    )
    rule = F.when(F.bool_or("repeats"), "primary_key").otherwise("capacity")
    violations = (
        union_all([capacity_violations, key_violations])
        .groupBy(*_TICKET_COLUMNS)
        .agg(rule.alias("rule"))
    )
    results = union_all([df.withColumn("offered", F.lit(True)), violations])
    return _aggregate_outcomes(results, F.count("offered"))


def _compute_contended_demand(
    seat_requests: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return each batch's demand for the seats and tickets whose total demand exceeds supply."""
    seat_demand = seat_requests.selectExpr(
        "batch_id", "array(event_id) AS item", "free_seats AS supply"
    )
    demand = seat_demand.union(
        duplicates.selectExpr("batch_id", "array(event_id, person_id)", "1L")
    )
    return demand.groupBy("batch_id", "item", "supply").agg(
        F.count("*").alias("amount")
    )


def _find_capacity_violations(
    seat_requests: DataFrame, failed_batches: DataFrame, event_groups: GroupSpec
) -> DataFrame:
    """Return the rows of failed batches that exceed their event's capacity."""
    seat_requests = materialize(
        flag_matches(seat_requests, failed_batches, "batch_id", "failed")
    )
    running_totals = {"sold": running_sum((~F.col("failed")).cast("int"))}
    failed_rows = materialize(
        accumulate(
            seat_requests, event_groups, ["batch_id", "seq"], running_totals
        ).where("failed")
    )
    failed_rows = with_row_number(
        failed_rows, GroupSpec.of(failed_rows, "batch_id", "event_id"), ["seq"], "place"
    )
    return failed_rows.where(
        F.col("sold") + F.col("place") > F.col("free_seats")
    ).select(*_TICKET_COLUMNS)


def _find_duplicate_pairs(
    duplicates: DataFrame, failed_batches: DataFrame
) -> DataFrame:
    """Return failed-batch rows whose key is already committed or occurs earlier in their batch."""
    duplicates = flag_matches(duplicates, failed_batches, "batch_id", "failed")
    committed_keys = (
        duplicates.where("NOT failed")
        .groupBy(*_LINK_KEY)
        .agg(F.min("batch_id").alias("holder"))
    )
    failed_rows = duplicates.where("failed")
    batch_ticket_key = ["batch_id", *_LINK_KEY]
    first_attempts = failed_rows.groupBy(*batch_ticket_key).agg(
        F.min("seq").alias("first_try")
    )
    failed_rows = skew_safe_join(
        skew_safe_join(failed_rows, committed_keys, _LINK_KEY),
        first_attempts,
        batch_ticket_key,
    )
    return failed_rows.where("holder < batch_id OR first_try < seq").select(
        *_TICKET_COLUMNS
    )


def _fill_null_batch_ids(rows: DataFrame) -> DataFrame:
    return rows.withColumn("batch_id", F.coalesce("batch_id", F.lit(_NULL_BATCH_ID)))
