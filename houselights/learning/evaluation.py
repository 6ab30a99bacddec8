"""Evaluate a model on held-out data and publish the metrics with its result."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.sources.snapshots import new_snapshot

_log = logging.getLogger(__name__)


def publish_with_metrics(
    out_dir: str | None,
    name: str,
    result: DataFrame,
    compute_metrics: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Commit a result and its one-row metrics table, and return a scan of the written result."""
    with new_snapshot(result.sparkSession, out_dir) as snapshot:
        written_df = snapshot.write(name, result)
        metrics_df = snapshot.write(f"{name}_quality", compute_metrics(written_df))
    if _log.isEnabledFor(logging.INFO):
        _log.info("Held-out quality of %s: %s", name, metrics_df.first().asDict())
    return written_df


def area_under_roc(rows: DataFrame, probability: str, outcome: str) -> DataFrame:
    """Return one row with `n_rows` and the exact `auc`, which is null unless both classes occur.

    Tied probabilities get half credit. Ranking uses a distributed sort, without binning.
    """
    n_rows, n_positive = rows.agg(F.count("*"), F.count_if(outcome)).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability, numBins=0)
    labelled_df = rows.select(probability, F.col(outcome).cast("double").alias("label"))
    auc = evaluator.evaluate(labelled_df) if 0 < n_positive < n_rows else None
    return rows.sparkSession.range(1).select(
        F.lit(n_rows).cast("bigint").alias("n_rows"),
        F.lit(auc).cast("double").alias("auc"),
    )
