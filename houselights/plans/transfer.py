"""Lossless CSV export and import of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from houselights.concurrency import map_concurrently
from houselights.operators.joins import union_with_label
from houselights.operators.profile import profile_columns
from houselights.schema import TABLES
from houselights.sources.csv_files import read_csv, write_csv
from houselights.sources.snapshots import new_snapshot
from houselights.sources.tables import Source, Tables, read_tables


def profile_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every stored column by type and exact counts, to reconcile copies of the data."""
    tables = read_tables(spark, source)
    return union_with_label({name: profile_columns(tables[name]) for name in TABLES})


def export_csv(spark: SparkSession, source: Source, csv_dir: str) -> None:
    """Write each stored table to a new folder of CSV files under `csv_dir`."""
    tables = read_tables(spark, source)
    map_concurrently(
        spark, TABLES, lambda name: write_csv(tables[name], f"{csv_dir}/{name}")
    )


def read_csv_tables(spark: SparkSession, csv_dir: str) -> Tables:
    """Read the eight tables of a CSV export into a mapping that any job accepts as its source."""
    return {
        name: read_csv(spark, f"{csv_dir}/{name}", spec)
        for name, spec in TABLES.items()
    }


def import_csv_tables(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Round-trip the tables through CSV, store them as typed tables, and return their profile.

    The profile matches that of the source if the round trip was lossless.
    """
    with new_snapshot(spark, out_dir) as snapshot:
        csv_dir = f"{snapshot.path}/csv"
        export_csv(spark, source, csv_dir)
        imported = snapshot.write_all(read_csv_tables(spark, csv_dir))
    return profile_tables(spark, imported)
