"""Validate incoming rows as if they were inserted one at a time, in `seq` order.

A row's `rule` is the first one it violates: `type`, `not_null`, `check`, `foreign_key`,
`future_rating`, `primary_key`, and then `unique`, `double_booking` or `capacity`. A rejected row
does not reserve a key, time slot or seat, so row-level rules are applied first and only the rows
that pass them are checked for conflicts with each other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.operators.claims import find_losers
from houselights.operators.constraints import first_row_violation
from houselights.operators.joins import flag_matches, skew_safe_join, bloom_prefilter
from houselights.operators.rules import (
    PERSON_SLOT_KEY,
    TIME_SLOT_COLUMNS,
    is_rated_before_event,
    with_event_time,
    with_sold_out_seq,
    with_validation_result,
)
from houselights.schema import TABLES, TODAY, Key, TableSpec
from houselights.sources.scratch import materialize
from houselights.sources.tables import Tables, with_tables

_LINK_KEY = ("person_id", "event_id")


def judge(
    tables: Tables, table: str, incoming: DataFrame, today: date = TODAY
) -> DataFrame:
    """Validate incoming rows and return them unchanged, with `accepted` and `rule` added.

    `incoming` has the table's columns and a bigint `seq` that must differ between any two rows
    that could conflict. Bookings and tickets must be typed; other tables' values may be strings.
    """
    if table == "attendance":
        return validate_attendance(tables, incoming, today)
    if table == "booking":
        return validate_bookings(tables, incoming)
    return validate_entities(tables, TABLES[table], incoming)


def validate_initial_load(
    tables: Tables, table: str, incoming: DataFrame, today: date = TODAY
) -> DataFrame:
    """Validate like `judge`, assuming an empty target table and no duplicate primary keys.

    This avoids every shuffle by primary key, which is most of the work for the large tables.
    """
    spec = TABLES[table]
    tables = with_tables(tables, {table: tables[table].limit(0)})
    if table == "attendance":
        df = materialize(precheck_attendance(tables, incoming, today))
        df = with_sold_out_seq(df, df.where(F.col("rule").isNull()), tables)
        rule = _coalesce_violations(
            F.when(F.col("seq") >= F.col("full_from"), "capacity")
        )
        return with_validation_result(df, rule, *incoming.columns)
    if table == "booking" or spec.unique:
        return judge(tables, table, incoming, today)
    return with_validation_result(
        precheck_rows(tables, spec, incoming), F.col("rule"), *incoming.columns
    )


def reject_all_on_failure(results: DataFrame) -> DataFrame:
    """Apply all-or-nothing semantics: if any row is rejected, reject the rest as `undone`."""
    results = materialize(results)
    if results.where(~F.col("accepted")).isEmpty():
        return results
    rule = F.coalesce("rule", F.lit("undone"))
    return results.withColumns({"accepted": F.lit(False), "rule": rule})


def validate_entities(
    tables: Tables,
    spec: TableSpec,
    incoming: DataFrame,
    specs: Mapping[str, TableSpec] = TABLES,
) -> DataFrame:
    """Validate rows for a table that has declared constraints but no business rules."""
    keys = {"_id": Key(spec.primary_key)}
    keys.update({f"_unique{index}": key for index, key in enumerate(spec.unique)})
    df = precheck_rows(tables, spec, incoming, specs=specs)
    for name, key in keys.items():
        existing_keys = tables[spec.name].select(key.value().alias(name))
        existing_keys = existing_keys if name == "_id" else existing_keys.distinct()
        df = df.withColumn(
            name, key.value(lambda column: spec.field(column).value(incoming))
        )
        df = flag_matches(df, existing_keys, name, f"{name}_stored")
    df = materialize(df)

    candidates = df.where(F.col("rule").isNull())
    for name in keys:
        candidates = candidates.where(~F.col(f"{name}_stored"))
    if spec.unique:
        rejected = find_losers(
            _explode_unique_keys(candidates, list(keys)), "seq", ["key_number", "key"]
        )
        candidates = candidates.join(rejected, "seq", "left_anti")
    first_per_key = candidates.groupBy("_id").agg(F.min("seq").alias("_holder"))

    rule = _coalesce_violations(
        F.when(F.col("_id_stored") | (F.col("_holder") < F.col("seq")), "primary_key"),
        F.when(~F.col("_holder").eqNullSafe(F.col("seq")), "unique"),
    )
    return with_validation_result(
        skew_safe_join(df, first_per_key, "_id"), rule, *incoming.columns
    )


def validate_bookings(
    tables: Tables, incoming: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Validate bookings. Rows with different `scope` column values are validated independently.

    Two rows for the same artist and event also share a time slot. The first row per artist and
    slot is therefore accepted, and its event determines which rule later rows violate.
    """
    person_ids = incoming.select("person_id").distinct()
    existing_bookings = with_event_time(
        skew_safe_join(tables["booking"], person_ids, "person_id", "left_semi"), tables
    )
    df = _precheck_link_rows(tables, "booking", incoming, TIME_SLOT_COLUMNS)
    df = flag_matches(
        df,
        existing_bookings.select(*PERSON_SLOT_KEY).distinct(),
        PERSON_SLOT_KEY,
        "_engaged",
    )
    df = materialize(df)

    slot_key = [*scope, *PERSON_SLOT_KEY]
    first_per_slot = (
        df.where(F.col("rule").isNull() & ~F.col("_engaged"))
        .groupBy(*slot_key)
        .agg(
            F.min("seq").alias("_holder"),
            F.min_by("event_id", "seq").alias("_held_for"),
        )
    )
    is_slot_taken = F.col("_holder") < F.col("seq")
    is_duplicate = F.col("_stored") | (
        is_slot_taken & (F.col("_held_for") == F.col("event_id"))
    )
    rule = _coalesce_violations(
        F.when(is_duplicate, "primary_key"),
        F.when(F.col("_engaged") | is_slot_taken, "double_booking"),
    )
    return with_validation_result(
        skew_safe_join(df, first_per_slot, slot_key), rule, *incoming.columns
    )


def validate_attendance(
    tables: Tables, incoming: DataFrame, today: date = TODAY, scope: Sequence[str] = ()
) -> DataFrame:
    """Validate tickets. Rows with different `scope` column values are validated independently.

    Only the first eligible row per (person, event) pair requests a seat. If it is accepted, later
    rows violate `primary_key`; otherwise they also violate `capacity`.
    """
    df = materialize(precheck_attendance(tables, incoming, today))
    ticket_key = [*scope, *_LINK_KEY]
    attempts = df.where(F.col("rule").isNull()).groupBy(*ticket_key)
    requests = materialize(
        attempts.agg(F.min("seq").alias("seq"), F.count("*").alias("n_tries"))
    )
    duplicate_keys = requests.where(F.col("n_tries") > 1).select(
        *ticket_key, F.col("seq").alias("_first_try")
    )
    df = with_sold_out_seq(
        skew_safe_join(df, duplicate_keys, ticket_key), requests, tables, scope
    )

    first_seq = F.coalesce("_first_try", "seq")
    rule = _coalesce_violations(
        F.when(first_seq >= F.col("full_from"), "capacity"),
        F.when(first_seq < F.col("seq"), "primary_key"),
    )
    return with_validation_result(df, rule, *incoming.columns)


def precheck_attendance(
    tables: Tables, incoming: DataFrame, today: date = TODAY
) -> DataFrame:
    """Add the `rule` each ticket violates regardless of other incoming rows, or null if none."""
    rule = _coalesce_violations(
        F.when(is_rated_before_event(today), "future_rating"),
        F.when(F.col("_stored"), "primary_key"),
    )
    df = _precheck_link_rows(tables, "attendance", incoming, ["event_date"])
    return df.select(*incoming.columns, rule.alias("rule"))


def precheck_rows(
    tables: Tables,
    spec: TableSpec,
    incoming: DataFrame,
    parent_columns: Mapping[str, Sequence[str]] | None = None,
    specs: Mapping[str, TableSpec] = TABLES,
) -> DataFrame:
    """Apply row-level and foreign key checks, fetching `parent_columns` in the same joins."""
    df = incoming.withColumn("rule", first_row_violation(incoming, spec))
    for reference in spec.references:
        parent_df = tables[reference.parent].select(
            F.col(specs[reference.parent].id_column).alias("_parent"),
            *(parent_columns or {}).get(reference.parent, ()),
        )
        df = df.withColumn("_parent", spec.field(reference.column).value(incoming))
        df = flag_matches(df, parent_df, "_parent", "_found")
        is_orphan = F.col("_parent").isNotNull() & ~F.col("_found")
        df = df.withColumn(
            "rule", _coalesce_violations(F.when(is_orphan, "foreign_key"))
        )
        df = df.drop("_parent", "_found")
    return df


def _precheck_link_rows(
    tables: Tables, table: str, incoming: DataFrame, event_columns: Sequence[str]
) -> DataFrame:
    """Precheck rows for a link table, flagging as `_stored` those whose key already exists.

    A Bloom filter prunes the table during the scan, so few non-matching rows are shuffled.
    """
    existing_keys = bloom_prefilter(
        tables[table].select(*_LINK_KEY), incoming, _LINK_KEY
    )
    df = precheck_rows(tables, TABLES[table], incoming, {"live_event": event_columns})
    return flag_matches(df, existing_keys, _LINK_KEY, "_stored")


def _explode_unique_keys(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per candidate and non-null key, with keys of any type serialized as JSON."""
    serialized_keys = [
        F.when(F.col(key).isNotNull(), F.to_json(F.array(key))) for key in keys
    ]
    exploded = candidates.select(
        "seq", F.posexplode(F.array(*serialized_keys)).alias("key_number", "key")
    )
    return exploded.where(F.col("key").isNotNull())


def _coalesce_violations(*later_rules: Column) -> Column:
    """Return the row's existing violation, or else the first of `later_rules` that applies."""
    return F.coalesce("rule", *later_rules)
