"""Data quality jobs that find constraint violations in stored and incoming rows.

Each check covers one constraint type independently of a row's other violations, so all errors can
be reported to the feed's producer. Strings are never trimmed, and nulls pass every value check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.operators import constraints
from houselights.operators.joins import flag_matches, union_with_label, union_all
from houselights.schema import TABLES, TableSpec
from houselights.schema.domains import IDENTIFIER
from houselights.schema.feeds import LINK_FEEDS
from houselights.sources.feeds import get_change_requests, get_incoming_rows
from houselights.sources.tables import Source, Tables, read_tables

_ENTITY_SPECS = [spec for name, spec in TABLES.items() if name not in LINK_FEEDS]
_KEY_COLUMNS = ["person_id", "event_id", "venue_id", "activity_id", "phone_number"]


def check_types(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw values that violate their column's length, numeric range, or date or time type."""
    feed = read_tables(spark, source)["entity_feed"]
    raw_string_fields = [
        f for spec in _ENTITY_SPECS for f in spec.fields if f.domain is not IDENTIFIER
    ]
    return constraints.type_violations(feed, raw_string_fields, "seq").distinct()


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in required columns of incoming rows. `check_primary_key` handles null IDs."""
    feed = read_tables(spark, source)["entity_feed"]
    violations = union_all(
        constraints.null_violations(
            feed.where(F.col("entity") == spec.name), spec, "seq", "entity"
        )
        for spec in _ENTITY_SPECS
        if any(field.required for field in spec.fields)
    )
    return violations.select("seq", "column_name", "entity").distinct()


def check_email(spark: SparkSession, source: Source) -> DataFrame:
    """The offered people whose email address is malformed."""
    violations = _find_check_violations(read_tables(spark, source), "person", "email")
    return violations.select("seq", "person_id", "email")


def check_phone(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming phone numbers that are not exactly nine ASCII digits."""
    violations = _find_check_violations(
        read_tables(spark, source), "phone", "phone_number"
    )
    return violations.select("seq", "person_id", "phone_number")


def check_capacity(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming venues whose capacity parses as a number but is not positive."""
    spec = TABLES["venue"]
    venues = spec.conform(get_incoming_rows(read_tables(spark, source), "venue"), "seq")
    violations = constraints.check_violations(venues, spec.field("capacity"))
    return violations.select("seq", "venue_id", "capacity")


def check_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Find new and updated ratings that are out of range."""
    tables = read_tables(spark, source)
    updated_rating = F.col("new_rating").alias("rating")
    feeds = {
        "attendance_feed": get_incoming_rows(tables, "attendance"),
        "change_feed": get_change_requests(
            tables, "set_rating", "person_id", "event_id", updated_rating
        ),
    }
    return constraints.check_violations(
        union_with_label(feeds, "feed"), TABLES["attendance"].field("rating")
    )


def check_fee(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming bookings with a zero or negative fee."""
    violations = _find_check_violations(read_tables(spark, source), "booking", "fee")
    return violations.select("seq", "event_id", "person_id", "fee")


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find null or duplicate primary keys across stored and incoming rows."""
    tables = read_tables(spark, source)
    violations = {
        name: constraints.primary_key_violations(
            _union_stored_and_incoming(tables, name, *spec.primary_key),
            spec.primary_key,
            _count_stored_rows(),
        )
        for name, spec in TABLES.items()
    }
    return union_with_label(violations).select(
        "table_name", *_KEY_COLUMNS, "rule", "n_rows", "n_stored"
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate names and venue slots across stored and incoming rows."""
    tables = read_tables(spark, source)
    violations = {
        name: union_all(
            constraints.unique_violations(
                _union_stored_and_incoming(tables, name, *key.columns),
                key,
                _count_stored_rows(),
            )
            for key in spec.unique
        )
        for name, spec in TABLES.items()
        if spec.unique
    }
    return union_with_label(violations)


def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored or incoming foreign keys with no stored parent, and flag parents in the feed."""
    tables = read_tables(spark, source)
    child_specs = [spec for spec in TABLES.values() if spec.references]
    id_columns = {
        ref.parent: TABLES[ref.parent].id_column
        for spec in child_specs
        for ref in spec.references
    }
    parent_key = ["parent", "missing_id"]
    reference_key = ["table_name", "column_name"]

    references = union_with_label(
        {spec.name: _get_foreign_key_references(tables, spec) for spec in child_specs}
    )
    counts = references.groupBy(*reference_key, *parent_key).agg(
        F.count("*").alias("n_rows")
    )
    stored_parents = union_all(
        tables[name].select(F.lit(name), id_columns[name]).toDF(*parent_key)
        for name in id_columns
    )
    entity_id = F.coalesce(
        *[
            F.when(F.col("entity") == name, F.col(id_columns[name]))
            for name in id_columns
        ]
    )
    incoming_parents = (
        tables["entity_feed"].select("entity", entity_id).toDF(*parent_key).distinct()
    )
    orphans = counts.join(stored_parents, parent_key, "left_anti")
    violations = flag_matches(orphans, incoming_parents, parent_key, "parent_in_feed")
    return violations.select(*reference_key, "missing_id", "n_rows", "parent_in_feed")


def audit_stored_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """Count stored rows that violate each declared constraint; all counts are 0 for valid tables.

    Parquet does not enforce constraints, and the other jobs assume that stored keys are valid, so
    run this job on externally produced tables.
    """
    tables = read_tables(spark, source)
    return union_with_label(
        {name: _audit_table(tables, spec) for name, spec in TABLES.items()}
    )


def _audit_table(tables: Tables, spec: TableSpec) -> DataFrame:
    df = tables[spec.name]
    primary_key = spec.primary_key
    violations = {
        ("primary_key", primary_key): constraints.primary_key_violations(
            df, primary_key
        )
    }
    for unique_key in spec.unique:
        violations["unique", unique_key.columns] = constraints.unique_violations(
            df, unique_key
        )
    for reference in spec.references:
        parent_ids = tables[reference.parent].select(TABLES[reference.parent].id_column)
        orphans = constraints.foreign_key_violations(df, reference.column, parent_ids)
        violations["foreign_key", (reference.column,)] = orphans
    counts = [
        invalid_keys.agg(
            F.lit(rule).alias("rule"),
            F.lit(", ".join(columns)).alias("column_names"),
            F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        )
        for (rule, columns), invalid_keys in violations.items()
    ]
    return union_all([constraints.count_value_violations(df, spec), *counts])


def _get_foreign_key_references(tables: Tables, spec: TableSpec) -> DataFrame:
    """Unpivot the non-null foreign keys of stored and incoming rows, scanning each input once."""
    df = _union_stored_and_incoming(
        tables, spec.name, *[ref.column for ref in spec.references]
    )
    stack_args = ", ".join(
        f"'{ref.column}', '{ref.parent}', {ref.column}" for ref in spec.references
    )
    stack_expr = f"stack({len(spec.references)}, {stack_args}) AS (column_name, parent, missing_id)"
    return df.selectExpr(stack_expr).dropna()


def _find_check_violations(tables: Tables, table: str, column: str) -> DataFrame:
    return constraints.check_violations(
        get_incoming_rows(tables, table), TABLES[table].field(column)
    )


def _union_stored_and_incoming(tables: Tables, table: str, *columns: str) -> DataFrame:
    """Union stored and incoming rows, cast to the feed's types and labelled by `origin`."""
    incoming = get_incoming_rows(tables, table, columns).drop("seq")
    stored = tables[table].select(
        *[F.col(f.name).cast(f.dataType) for f in incoming.schema]
    )
    return union_with_label({"stored": stored, "offered": incoming}, "origin")


def _count_stored_rows() -> Column:
    return F.count_if(F.col("origin") == "stored").alias("n_stored")
