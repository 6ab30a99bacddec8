"""Submit independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run the tasks concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, keys: Iterable[Name], func: Callable[[Name], Result]
) -> dict[Name, Result]:
    """Apply `func` to each key concurrently and return the results by key."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, *[partial(func, key) for key in keys]))
    )
