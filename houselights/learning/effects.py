"""An additive model: a global mean plus one effect per level of each factor.

Effects are stored as DataFrames rather than a coefficient vector, so high-cardinality factors such
as person ids are supported. Each factor takes one aggregation to fit and one join to apply.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.operators.joins import skew_safe_join
from houselights.sources.scratch import materialize


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model. Null factor levels and levels unseen in training have zero effect."""

    mean: float
    effects: Mapping[str, DataFrame]

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Add predictions to `df` as `prediction_col`. `df` must contain the factor columns."""
        df = df.withColumn(prediction_col, F.lit(self.mean))
        for factor, effects in self.effects.items():
            df = skew_safe_join(df, effects, factor)
            df = df.withColumn(
                prediction_col, F.col(prediction_col) + F.zeroifnull("_effect")
            ).drop("_effect")
        return df


def fit_additive_model(
    train_df: DataFrame, label_col: str, shrinkage: Mapping[str, float], prior: float
) -> AdditiveModel:
    """Fit the factors in the given order, each on the residuals of the previous ones.

    `shrinkage` maps each factor to a pseudo-count added to each of its levels, which regularizes
    the effects of rare levels toward zero. `prior` is the prediction if `train_df` is empty.
    """
    mean = train_df.agg(F.avg(label_col)).first()[0]
    model = AdditiveModel(prior if mean is None else mean, {})
    for factor, pseudo_count in shrinkage.items():
        effect = F.sum(F.col(label_col) - F.col("_so_far")) / (
            F.count("*") + pseudo_count
        )
        effects = (
            model.predict(train_df, "_so_far")
            .groupBy(factor)
            .agg(effect.alias("_effect"))
        )
        model = AdditiveModel(
            model.mean, {**model.effects, factor: materialize(effects)}
        )
    return model


def clip_prediction(prediction_col: str, lower: float, upper: float) -> Column:
    """Clip a prediction column to the range [`lower`, `upper`]."""
    return F.greatest(F.least(prediction_col, F.lit(upper)), F.lit(lower)).alias(
        prediction_col
    )
