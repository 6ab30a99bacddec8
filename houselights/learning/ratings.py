"""Predict the rating that each ticket holder will give."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.learning.effects import clip_prediction, fit_additive_model
from houselights.learning.evaluation import publish_with_metrics
from houselights.learning.seasons import NEXT_SEASON, Season
from houselights.operators.joins import skew_safe_join
from houselights.schema.tables import HIGHEST_RATING, LOWEST_RATING
from houselights.sources.scratch import materialize
from houselights.sources.tables import Source, read_tables

# Ratings depend on production quality, venue quality and each person's rating bias.
SHRINKAGE = {"activity_id": 5, "venue_id": 30, "person_id": 3}


def predict_ratings(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    season: Season = NEXT_SEASON,
) -> DataFrame:
    """Return the `predicted` and actual rating for each ticket from the season's start onward.

    Reports the root mean squared error, alongside a baseline that predicts the mean.
    """
    tables = read_tables(spark, source)
    tickets = skew_safe_join(
        tables["attendance"], tables["live_event"], "event_id", "inner"
    )
    rated_tickets = tickets.where(season.is_history & F.col("rating").isNotNull())
    train_df = materialize(rated_tickets.select("rating", *SHRINKAGE))
    model = fit_additive_model(
        train_df, "rating", SHRINKAGE, prior=(LOWEST_RATING + HIGHEST_RATING) / 2
    )
    predictions = model.predict(tickets.where(~season.is_history), "predicted").select(
        "person_id",
        "event_id",
        "rating",
        clip_prediction("predicted", LOWEST_RATING, HIGHEST_RATING),
    )

    def compute_metrics(df: DataFrame) -> DataFrame:
        return df.agg(
            F.count("rating").alias("n_ratings"),
            _rmse(F.col("predicted")).alias("rmse"),
            _rmse(F.lit(model.mean)).alias("baseline_rmse"),
        )

    return publish_with_metrics(
        out_dir, "rating_predictions", predictions, compute_metrics
    )


def _rmse(prediction: Column) -> Column:
    return F.sqrt(F.avg((F.col("rating") - prediction) ** 2))
