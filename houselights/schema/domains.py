"""Column domains: a column's storage type and the string format it accepts.

Spark's built-in casts trim whitespace, accept exponents and partial dates, and ignore declared
lengths, so each domain validates the format before casting.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

from houselights.functions.text import is_full_match


@dataclass(frozen=True)
class Domain:
    """A storage type and its format check. `name` is the error label for invalid values."""

    name: str
    data_type: DataType
    well_written: Callable[[Column], Column]

    def parse(self, text: Column) -> Column:
        """Cast `text` to the domain's type without trimming, returning null if it is invalid."""
        return F.when(self.well_written(text), text.try_cast(self.data_type))


def _make_format_check(pattern: str) -> Callable[[Column], Column]:
    return lambda value: is_full_match(value, pattern)


def text(max_length: int) -> Domain:
    """Return a string domain limited to `max_length` code points."""
    return Domain("length", StringType(), lambda value: F.length(value) <= max_length)


def amount(precision: int) -> Domain:
    """Return a `decimal(precision, 2)` money domain. Extra decimals round half away from zero."""
    return Domain(
        "decimal", DecimalType(precision, 2), _make_format_check(r"-?[0-9]+(\.[0-9]+)?")
    )


IDENTIFIER = Domain("integer", LongType(), _make_format_check(r"-?[0-9]+"))
INTEGER = Domain("integer", IntegerType(), _make_format_check(r"-?[0-9]+"))
DATE = Domain(
    "date", DateType(), _make_format_check(r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
)
TIME = Domain(
    "time",
    StringType(),
    _make_format_check(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"),
)
