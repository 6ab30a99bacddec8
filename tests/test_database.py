"""Tests for creating and loading a database in the Spark catalog."""

import uuid

import pytest

from houselights.plans.database import (
    bootstrap_database,
    checked_load,
    copy_to_database,
    load_feed_into_database,
)
from houselights.schema import TABLES
from houselights.sources.catalog import append_rows, create_tables, read_database
from houselights.sources.tables import read_tables
from tests import row_by_row
from tests.builders import activity, artist, person, read_rows, ticket
from tests.compare import assert_matches_sql, assert_rows, collect_rows, collect_rules
from tests.worlds import generate_dataset, with_orphans_and_duplicates


@pytest.fixture
def database():
    return f"test_{uuid.uuid4().hex}"


def test_bootstrap_matches_row_by_row_inserts_in_key_order(
    spark, folder_of, out_dir, database
):
    dataset = with_orphans_and_duplicates(generate_dataset(seed=2))
    dataset["activity"] += [activity(90, activity_name="Second try"), activity(None)]
    dataset["booking"] += dataset["booking"][:3]
    source = folder_of(**dataset)
    report = bootstrap_database(spark, source, out_dir, database)

    data = read_rows(source)
    reference_db = row_by_row.ReferenceDatabase()
    expected_counts = []
    for table, spec in TABLES.items():
        rows = sorted(
            data[table], key=lambda row: [row[name] or 0 for name in spec.primary_key]
        )
        rejected = [
            (*row.values(), rule)
            for row in rows
            if (rule := reference_db.insert(table, row))
        ]
        assert_rows(spark.table(f"{database}.{table}"), reference_db.rows(table))
        assert_rows(read_tables(spark, out_dir)[f"{table}_refused"], rejected)
        expected_counts.append(
            (table, len(rows), len(rows) - len(rejected), len(rejected))
        )
    assert_rows(report, expected_counts)


def test_strict_bootstrap_replaces_database_and_rolls_back_invalid_tables(
    spark, folder_of, out_dir, database
):
    source = folder_of(
        person=[person(1), person(2, email="nobody")],
        artist=[artist(1)],
        activity=[activity(1)],
    )
    copy_to_database(spark, source, out_dir, database)
    report = bootstrap_database(spark, source, out_dir, database, strict=True)
    expected = [("person", 2, 0, 2), ("artist", 1, 0, 1), ("activity", 1, 1, 0)]
    assert_rows(report.where("rows_read > 0"), expected)


def test_full_copy_supports_summary_view_and_feed_load(
    spark, odd_tables, out_dir, database
):
    data = read_rows(odd_tables)
    row_counts = copy_to_database(spark, odd_tables, out_dir, database)
    assert_rows(row_counts, [(table, len(data[table])) for table in TABLES])
    assert_matches_sql(
        spark.table(f"{database}.event_summary"), "event_summary", odd_tables
    )

    load_results = load_feed_into_database(spark, odd_tables, database)
    assert_matches_sql(load_results, "load_attendance", odd_tables)
    inserted_count = spark.table(f"{database}.attendance").count() - len(
        data["attendance"]
    )
    assert inserted_count == load_results.where("accepted").count() > 0


def test_new_tables_match_schema_and_append_by_column_name(
    spark, folder_of, out_dir, database
):
    for name, table in create_tables(spark, database, out_dir).items():
        assert (table.schema, table.isEmpty()) == (TABLES[name].schema, True)
    tickets = read_tables(spark, folder_of(attendance=[ticket(1, 2, 3)]))["attendance"]
    append_rows(
        database, "attendance", tickets.select("rating", "event_id", "person_id")
    )
    assert collect_rows(read_database(spark, database)["attendance"]) == [(1, 2, 3)]


def test_checked_load_validates_against_previous_loads(spark, out_dir, database):
    create_tables(spark, database, out_dir)
    incoming_df = spark.sql(
        "VALUES ('Tango', 'dance', '1', 1L), ('TANGO', NULL, '2', 2L), ('Waltz', NULL, 'x', 3L)"
        " AS sent(activity_name, activity_type, activity_id, seq)"
    )
    assert collect_rules(checked_load(spark, database, "activity", incoming_df)) == [
        None,
        "unique",
        "type",
    ]
    resubmitted_df = incoming_df.withColumn("seq", incoming_df["seq"] + 3)
    assert (
        collect_rules(checked_load(spark, database, "activity", resubmitted_df))[0]
        == "primary_key"
    )
    assert_rows(spark.table(f"{database}.activity"), [(1, "Tango", "dance")])


def test_create_tables_does_not_drop_managed_tables(spark, tmp_path, database):
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/managed'")
    spark.range(3).write.saveAsTable(f"{database}.person")
    with pytest.raises(ValueError, match="already has"):
        create_tables(spark, database, f"{tmp_path}/new")
    with pytest.raises(ValueError, match="not an external table"):
        create_tables(spark, database, f"{tmp_path}/new", replace=True)
    assert spark.table(f"{database}.person").count() == 3


def test_rejects_invalid_database_names_and_locations(
    spark, odd_tables, out_dir, database
):
    with pytest.raises(ValueError, match="Not a database name"):
        create_tables(spark, "a`; DROP", out_dir)
    with pytest.raises(ValueError, match="already holds tables"):
        create_tables(spark, database, odd_tables)
    with pytest.raises(ValueError, match="needs an out_dir"):
        bootstrap_database(spark, odd_tables, database=database)
