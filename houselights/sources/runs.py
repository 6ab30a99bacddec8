"""Idempotent commits for jobs that update their source in place.

A job that writes elsewhere reads the same source on a rerun, and so writes the same tables. An
in-place job would read its own changes and apply the feed twice. To prevent this, its commit stores
a hash of the job and feed contents along with the result, which a rerun returns without writing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.sources.scratch import scratch_scope
from houselights.sources.snapshots import (
    Snapshot,
    list_committed_snapshots,
    new_snapshot,
)
from houselights.sources.tables import Source, is_in_place

# Run id of a snapshot that resets the database. Earlier feeds no longer count as processed.
RESET = "reset"

_RESULT_TABLE = "result"


def commit_once(
    spark: SparkSession,
    source: Source,
    out_dir: str | None,
    job_key: str,
    feeds: Sequence[DataFrame],
    write_fn: Callable[[Snapshot], DataFrame],
) -> DataFrame:
    """Call `write_fn` to populate a new snapshot of `out_dir`, commit it, and return the result.

    `job_key` identifies the job and its settings. An in-place job processes the same `feeds` only
    once. If it has no feeds, reruns are skipped until another snapshot is committed.
    """
    if not is_in_place(spark, source, out_dir):
        with new_snapshot(spark, out_dir) as snapshot:
            return write_fn(snapshot)

    run_id = hashlib.sha256(
        repr([job_key, *map(_compute_fingerprint, feeds)]).encode()
    ).hexdigest()[:24]
    newest_first = list_committed_snapshots(spark, str(out_dir))[::-1]
    candidates = takewhile(
        lambda commit: commit.run != RESET, newest_first if feeds else newest_first[:1]
    )
    snapshot = next((commit for commit in candidates if commit.run == run_id), None)
    if snapshot is None:
        with scratch_scope(spark), new_snapshot(spark, out_dir, run=run_id) as snapshot:
            write_fn(snapshot).write.parquet(f"{snapshot.path}/{_RESULT_TABLE}")
    return spark.read.parquet(f"{snapshot.path}/{_RESULT_TABLE}")


def _compute_fingerprint(rows: DataFrame) -> tuple:
    """Return an order-independent fingerprint: the row count and the sum of row hashes."""
    hashes = F.xxhash64(F.struct("*").cast("string")).cast("decimal(20, 0)")
    return tuple(rows.agg(F.count("*"), F.sum(hashes)).first())
