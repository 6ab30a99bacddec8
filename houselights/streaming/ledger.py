"""Log-structured streaming tables whose cost per micro-batch does not grow with the stream's age.

Each micro-batch commits one snapshot with only its new rows and a manifest of each table's current
parts. When a table has `COMPACTION_FAN_IN` parts at one level, they are compacted into one part at
the next level. This keeps the part count low and write amplification logarithmic without expiring
any rows. Compacted parts are sorted by key, so selective lookups can skip most of the data.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from houselights.concurrency import map_concurrently
from houselights.operators.joins import skew_safe_join
from houselights.sources.folders import Folder
from houselights.sources.snapshots import Snapshot, get_latest_snapshot, new_snapshot
from houselights.sources.tables import get_append_name

COMPACTION_FAN_IN = 8
# Maximum number of keys to push down as a scan filter. Larger key sets require a join.
MAX_FILTER_KEYS = 2000

_MANIFEST_FILE = "manifest.json"


@dataclass(frozen=True)
class LogSpec:
    """A table that micro-batches append to. `condense` optionally merges rows that share a `key`."""

    name: str
    schema: StructType | str
    key: tuple[str, ...]
    condense: Callable[[DataFrame], DataFrame] = lambda rows: rows


class LogStore:
    """The logs in a folder as of the latest committed micro-batch, whose ID is `version`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, str(folder)
        latest = get_latest_snapshot(spark, self._folder)
        self.version = latest.version if latest else -1
        # Maps each log name to its parts as [level, relative path], oldest first.
        self._parts = (
            json.loads(Folder(spark, latest.path).read(_MANIFEST_FILE))
            if latest
            else {}
        )

    def read(self, log: LogSpec) -> DataFrame:
        """Read the log's rows and apply its `condense` function."""
        return self._scan(log, self._parts.get(log.name, []))

    def commit(self, version: int, appends: Mapping[LogSpec, DataFrame]) -> None:
        """Atomically append a micro-batch's rows to the logs."""
        with new_snapshot(self._spark, self._folder, version) as snapshot:
            updated_parts = map_concurrently(
                self._spark,
                appends,
                lambda log: self._extend(snapshot, log, appends[log]),
            )
            parts = self._parts | {
                log.name: log_parts for log, log_parts in updated_parts.items()
            }
            Folder(self._spark, snapshot.path).write(_MANIFEST_FILE, json.dumps(parts))
        self.version, self._parts = version, parts

    def _extend(self, snapshot: Snapshot, log: LogSpec, rows: DataFrame) -> list:
        """Append the rows, compact any full levels, and return the log's updated list of parts."""
        append_name = get_append_name(log.name)
        snapshot.write(append_name, rows)
        path = snapshot.table_path(append_name).removeprefix(f"{self._folder}/")
        retained, to_compact, level = self._parts.get(log.name, []), [[0, path]], 0
        while [part[0] for part in retained[1 - COMPACTION_FAN_IN :]] == [level] * (
            COMPACTION_FAN_IN - 1
        ):
            retained, to_compact, level = (
                retained[: 1 - COMPACTION_FAN_IN],
                retained[1 - COMPACTION_FAN_IN :] + to_compact,
                level + 1,
            )
        if level:
            path = f"{snapshot.name}/{log.name}.merged"
            self._scan(log, to_compact).orderBy(*log.key).write.parquet(
                f"{self._folder}/{path}"
            )
        return [*retained, [level, path]]

    def _scan(self, log: LogSpec, parts: list) -> DataFrame:
        paths = [f"{self._folder}/{path}" for _, path in parts]
        df = self._spark.read.schema(log.schema).parquet(*paths)
        # limit(0) tells the optimizer that a new log is empty, so it can eliminate joins with it.
        return log.condense(df if paths else df.limit(0))


def make_batch_key_filter(
    batch_df: DataFrame, key_col: str, exact: bool = True
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the `key_col` values present in the batch.

    Small key sets are pushed down to the scan, where Parquet statistics allow file skipping.
    Large key sets would shuffle the table, so they are only applied when `exact` is true.
    """
    keys_df = batch_df.select(F.col(key_col).cast("bigint")).dropna().distinct()
    key_literals = [str(value) for (value,) in keys_df.take(MAX_FILTER_KEYS + 1)]
    if len(key_literals) > MAX_FILTER_KEYS:
        return lambda rows: (
            skew_safe_join(rows, keys_df, key_col, "left_semi") if exact else rows
        )
    return lambda rows: rows.where(
        f"{key_col} IN ({', '.join(key_literals)})" if key_literals else "false"
    )
