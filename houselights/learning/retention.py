"""Estimate each past attendee's probability of returning."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.learning.evaluation import area_under_roc, publish_with_metrics
from houselights.learning.seasons import NEXT_SEASON, Season
from houselights.operators.joins import skew_safe_join
from houselights.sources.scratch import materialize
from houselights.sources.tables import Source, read_tables

RECENT_DAYS = 180

_FEATURES = ("days_away", "recent_visits", "visits")


def predict_return(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    season: Season = NEXT_SEASON,
) -> DataFrame:
    """Predict each past attendee's `probability` of returning in the season.

    The `returned` column holds the actual outcome. A logistic regression is trained with labels
    from the preceding period of equal length and features from before that period. Reports the
    area under the ROC curve.
    """
    tables = read_tables(spark, source)
    visits = skew_safe_join(
        tables["attendance"], tables["live_event"], "event_id", "inner"
    )
    probability = _fit_retention_model(
        _build_retention_features(visits.where(season.is_history), season.previous())
    )
    features_df = _build_retention_features(visits, season)
    predictions = features_df.select(
        "person_id", "returned", probability.alias("probability")
    )
    compute_metrics = partial(
        area_under_roc, probability="probability", outcome="returned"
    )
    return publish_with_metrics(out_dir, "return_chances", predictions, compute_metrics)


def _build_retention_features(visits: DataFrame, season: Season) -> DataFrame:
    """Build each person's pre-season recency and frequency features and `returned` label."""
    days_since_visit = F.when(
        season.is_history, F.datediff(F.lit(season.first_day), "event_date")
    )
    features_df = visits.groupBy("person_id").agg(
        F.min(days_since_visit).alias("days_away"),
        F.count_if(days_since_visit <= RECENT_DAYS).alias("recent_visits"),
        F.count(days_since_visit).alias("visits"),
        F.bool_or(season.is_during).alias("returned"),
    )
    return features_df.where(F.col("visits") > 0)


def _fit_retention_model(examples: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression.

    Examples with identical features and label are aggregated into one weighted training row.
    """
    weighted_examples = materialize(examples.groupBy(*_FEATURES, "returned").count())
    returned_sum = F.sum(F.when(F.col("returned"), F.col("count")))
    n_returned, n_people = weighted_examples.agg(
        F.zeroifnull(returned_sum), F.zeroifnull(F.sum("count"))
    ).first()
    if n_returned in (0, n_people):
        return F.lit((n_returned + 1) / (n_people + 2))

    features = [F.log1p(name) for name in _FEATURES]
    train_df = weighted_examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("returned").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=25, tol=1e-4
    ).fit(train_df)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
