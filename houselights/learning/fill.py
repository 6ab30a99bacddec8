"""Forecast each event's fill rate: the fraction of its seats that are sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.learning.effects import (
    AdditiveModel,
    clip_prediction,
    fit_additive_model,
)
from houselights.learning.evaluation import publish_with_metrics
from houselights.learning.seasons import NEXT_SEASON, Season, build_event_features
from houselights.operators.totals import with_attendance_totals
from houselights.sources.scratch import materialize
from houselights.sources.tables import Source, Tables, read_tables

# Sales depend on the day of the week, the venue size and, most strongly, the production.
SHRINKAGE = {"weekday": 10, "size_class": 10, "activity_id": 2}


def forecast_attendance(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    season: Season = NEXT_SEASON,
) -> DataFrame:
    """Forecast the fill rate, from 0 to 1, of each event on or after the season's start.

    Reports the mean absolute error within the season, alongside a baseline that predicts the mean.
    """
    tables = read_tables(spark, source)
    model = fit_fill_model(tables, season)
    upcoming_events = build_event_features(tables).where(
        ~season.is_history & (F.col("capacity") > 0)
    )
    forecast = model.predict(upcoming_events, "predicted_fill").select(
        "event_id", "event_date", "capacity", clip_prediction("predicted_fill", 0, 1)
    )

    def compute_metrics(df: DataFrame) -> DataFrame:
        return with_attendance_totals(
            df.where(season.is_during), tables["attendance"]
        ).agg(
            F.count("*").alias("n_events"),
            F.avg(F.abs(_fill_rate() - F.col("predicted_fill"))).alias("mae"),
            F.avg(F.abs(_fill_rate() - model.mean)).alias("baseline_mae"),
        )

    return publish_with_metrics(
        out_dir, "fill_forecast", forecast, compute_metrics
    ).drop("event_date")


def fit_fill_model(tables: Tables, season: Season) -> AdditiveModel:
    """Fit a fill rate model on the `build_event_features` rows for events before the season."""
    past_events = build_event_features(tables).where(
        season.is_history & (F.col("capacity") > 0)
    )
    train_df = with_attendance_totals(past_events, tables["attendance"]).select(
        _fill_rate().alias("fill"), *SHRINKAGE
    )
    return fit_additive_model(materialize(train_df), "fill", SHRINKAGE, prior=0.5)


def _fill_rate() -> Column:
    return F.least(F.col("attendees") / F.col("capacity"), F.lit(1.0))
