"""Compare results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO

import duckdb
import pyarrow as pa

from houselights.plain_sql import get_job_sql
from tests.builders import ALL_TABLES


def make_bigint_df(spark, rows, *columns):
    """Build a multi-partition DataFrame of bigint columns from tuples of integers and nulls."""
    arrays = [pa.array(column, pa.int64()) for column in zip(*rows)]
    return spark.createDataFrame(pa.table(arrays, list(columns))).repartition(3)


def collect_rows(df):
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*columns)
    ]


def assert_rows(df, expected):
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(expected)
    assert (actual_counts - expected_counts, expected_counts - actual_counts) == (
        Counter(),
        Counter(),
    )


def get_physical_plan(df):
    """Return the DataFrame's initial physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_duckdb_query(query, folder):
    """Run a DuckDB query against a folder's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(df, job, folder):
    columns, rows = run_duckdb_query(get_job_sql(job), folder)
    assert df.columns == columns
    assert_rows(df, rows)


def collect_rules(results_df):
    """Return the `rule` of each validation result, ordered by `seq`."""
    rows = sorted(collect_rows(results_df.select("seq", "accepted", "rule")))
    assert all(accepted == (rule is None) for _, accepted, rule in rows)
    return [rule for _, _, rule in rows]
