"""Time-based split into history and a held-out season, and event features known in advance."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.operators.joins import skew_safe_join
from houselights.sources.tables import Tables


@dataclass(frozen=True)
class Season:
    """An inclusive date range. All earlier dates are treated as history."""

    first_day: date
    last_day: date

    @classmethod
    def parse(cls, text: str) -> Season:
        """Parse a date range in the form `2026-01-01/2026-05-31`."""
        return cls(*map(date.fromisoformat, text.split("/")))

    def __str__(self) -> str:
        return f"{self.first_day}/{self.last_day}"

    @property
    def is_history(self) -> Column:
        return F.col("event_date") < F.lit(self.first_day)

    @property
    def is_during(self) -> Column:
        return F.col("event_date").between(F.lit(self.first_day), F.lit(self.last_day))

    def previous(self) -> Season:
        """Return the date range of equal length that immediately precedes this one."""
        length = self.last_day - self.first_day + timedelta(days=1)
        return Season(self.first_day - length, self.last_day - length)


NEXT_SEASON = Season(date(2026, 1, 1), date(2026, 5, 31))


def build_event_features(tables: Tables) -> DataFrame:
    """Return every event with its `weekday` and its venue's `town`, `capacity` and `size_class`."""
    venues = tables["venue"].select(
        "venue_id",
        "capacity",
        F.lower("city").alias("town"),
        F.floor(F.log2("capacity")).alias("size_class"),
    )
    events = tables["live_event"].withColumn("weekday", F.weekday("event_date"))
    return skew_safe_join(events, venues, "venue_id")
