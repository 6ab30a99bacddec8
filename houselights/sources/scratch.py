"""Intermediate tables in the cluster's shared checkpoint folder.

They survive executor loss, so a failed executor never forces a job to recompute its full lineage.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from houselights.sources.folders import Folder, TemporaryFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and return a scan of the result.

    Besides truncating the lineage, this gives Spark accurate size statistics, so later joins
    broadcast the table only if it really is small.
    """
    spark = rows.sparkSession
    return write_and_scan(spark, rows, new_scratch_path(spark, "rows"))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage with a reliable checkpoint in the shared folder.

    This starts faster than `materialize` but gives no size statistics, so it suits iteration state.
    """
    spark = rows.sparkSession
    with _lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(_get_shared_folder(spark))
    return rows.checkpoint()


def write_and_scan(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet to a path that does not exist yet, and return a scan of it."""
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, deleted with the current `scratch_scope` or else at process exit."""
    return (
        f"{_scope.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Required for long-running processes."""
    folder = TemporaryFolder(Folder(spark, _get_shared_folder(spark)))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def frees_scratch(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its other scratch tables."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = new_scratch_path(spark, "rows")
        with scratch_scope(spark):
            return write_and_scan(spark, step(rows, *args, **kwargs), path)

    return wrapper


def _get_application_folder(spark: SparkSession) -> str:
    with _lock:
        shared_folder = _get_shared_folder(spark)
        key = (spark.sparkContext.applicationId, shared_folder)
        if key not in _application_folders:
            _application_folders[key] = TemporaryFolder(
                Folder(spark, shared_folder)
            ).path
        return _application_folders[key]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(TemporaryFolder(Folder(spark, tempfile.gettempdir())).path)
    return sc.getCheckpointDir()
