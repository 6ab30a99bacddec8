"""Atomic job outputs, written as versioned snapshots.

A run writes its tables into a new folder and then creates a single commit marker::

    out/0000000001-3fa85f64/person.parquet
    out/0000000001-3fa85f64/person_quarantine.parquet
    out/_commits/0000000001-3fa85f64

Readers only see committed snapshots, so a failed run exposes no partial output and can safely be
retried. Nothing is overwritten or deleted, which makes this safe on object stores and lets a job
write to its input folder. Concurrent writers to the same folder are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from houselights.concurrency import map_concurrently
from houselights.sources.folders import Folder
from houselights.sources.scratch import new_scratch_path, write_and_scan

_COMMIT_MARKER_DIR = "_commits"


@dataclass(frozen=True)
class Snapshot:
    """The tables written to a folder by a single run or micro-batch."""

    spark: SparkSession
    folder: str
    name: str

    @property
    def version(self) -> int:
        return int(self.name.split("-")[0])

    @property
    def run(self) -> str:
        """Digest of the job and its inputs, or an empty string if none was recorded."""
        return "".join(self.name.split("-")[2:])

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def table_path(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame that reads the written files."""
        return write_and_scan(self.spark, rows, self.table_path(table))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write tables concurrently and return DataFrames that read the written files."""
        return map_concurrently(
            self.spark, tables, lambda table: self.write(table, tables[table])
        )


def list_committed_snapshots(spark: SparkSession, folder: str) -> list[Snapshot]:
    """Return the committed snapshots in a folder, oldest first."""
    return [
        Snapshot(spark, folder, name)
        for name in (Folder(spark, folder) / _COMMIT_MARKER_DIR).names()
    ]


def get_latest_snapshot(spark: SparkSession, folder: str) -> Snapshot | None:
    name = (Folder(spark, folder) / _COMMIT_MARKER_DIR).last_name()
    return Snapshot(spark, folder, name) if name else None


@contextmanager
def new_snapshot(
    spark: SparkSession, folder: str | None, version: int | None = None, run: str = ""
) -> Iterator[Snapshot]:
    """Yield the folder's next snapshot and commit it if the block exits without an error.

    If no folder is given, this is a dry run: output goes to scratch space, removed on process exit.
    """
    folder = str(folder or new_scratch_path(spark, "output"))
    if version is None:
        version = 1 + max(
            (s.version for s in list_committed_snapshots(spark, folder)), default=0
        )
    snapshot = Snapshot(
        spark, folder, f"{version:010d}-{uuid.uuid4().hex[:8]}-{run}".rstrip("-")
    )
    yield snapshot
    (Folder(spark, folder) / _COMMIT_MARKER_DIR).touch(snapshot.name)


def publish_snapshot(
    spark: SparkSession, folder: str | None, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Commit the tables as one snapshot and return DataFrames that read the written files."""
    with new_snapshot(spark, folder) as snapshot:
        return snapshot.write_all(tables)
