"""Read inbox folders as file streams and replay recorded feeds through them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from houselights.concurrency import map_concurrently
from houselights.sources.tables import get_declared_schema


def read_inbox(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream Parquet files from an inbox using the declared schema of a table or feed."""
    return spark.readStream.schema(get_declared_schema(table)).parquet(str(inbox))


def split_by_seq(feed_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a recorded feed into consecutive `seq` ranges with roughly equal row counts."""
    quantiles = F.percentile_approx(
        "seq", [i / num_batches for i in range(1, num_batches + 1)], 1000
    )
    bounds = [-(2**63), *(feed_df.agg(quantiles).first()[0] or [])[:-1], 2**63]
    return [
        feed_df.where(F.col("seq").between(low, high - 1))
        for low, high in pairwise(bounds)
    ]


def split_by_hash(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split unordered rows by hash into batches of roughly equal size."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))
    return [df.where(bucket == i) for i in range(num_batches)]


def backfill(
    spark: SparkSession,
    batches_by_inbox: Mapping[str, Sequence[DataFrame]],
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Write one batch per inbox at a time, running the query to completion after each round.

    The query is not running while files are written, so it never sees a partial batch and a
    batch can span any number of files.
    """
    for batches in zip_longest(*batches_by_inbox.values()):
        next_batches = {
            inbox: df for inbox, df in zip(batches_by_inbox, batches) if df is not None
        }
        _write_deliveries(spark, next_batches)
        start_query().awaitTermination()


def _write_deliveries(spark: SparkSession, batches: Mapping[str, DataFrame]) -> None:
    map_concurrently(
        spark, batches, lambda inbox: batches[inbox].write.mode("append").parquet(inbox)
    )
