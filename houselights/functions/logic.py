"""Boolean predicates over any number of columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def any_null(columns: Iterable[str | Column]) -> Column:
    """Return true if any of the columns is null."""
    return any_of(F.isnull(column) for column in columns)


def is_true(condition: str | Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))
