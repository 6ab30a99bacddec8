"""Shared operator utilities for assigning unique row keys and joining results back to documents."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from houselights.operators.joins import skew_safe_join
from houselights.sources.scratch import materialize

_LOW_FOOTPRINT_SETTINGS = {
    # Delete a step's shuffle files once its table is written, without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each text batch is copied several times off-heap while being transferred to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Maximum number of IDs to broadcast. Above this, the join shuffles the texts.
MAX_BROADCAST_IDS = 1 << 20


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_columns = {column.lower() for column in rows.columns}
    while any(column.endswith(name) for column in existing_columns):
        name += "_"
    return name


def attach(rows: DataFrame, key: Column, results: DataFrame, on: str) -> DataFrame:
    """Add the non-key columns of `results` to `rows`, joining `key` to the unique column `on`.

    Handles skewed keys. Result columns replace any columns of the same name in `rows`.
    """
    join_key = unique_column_name(rows, "_key")
    keyed = rows.withColumn(join_key, key).drop(
        *[column for column in results.columns if column != on]
    )
    return skew_safe_join(
        keyed, results.withColumnRenamed(on, join_key), join_key
    ).drop(join_key)


@dataclass(frozen=True)
class Corpus:
    """Documents with a unique, non-null bigint `key` column that follows `doc_id` order."""

    docs: DataFrame
    key: str

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        """Key on `doc_id` if unique and non-null, or else materialize a copy with a surrogate key.

        Rows with the same ID are ordered by content hash, so reruns are deterministic.
        """
        id_counts = docs.groupBy("doc_id").count()
        if (
            id_counts.where(F.col("doc_id").isNull() | (F.col("count") > 1)).count()
            == 0
        ):
            return cls(docs, "doc_id")
        key = unique_column_name(docs, "_row")
        content_hash = F.xxhash64(F.struct("*").cast("string"))
        tiebreaker = F.struct(content_hash, F.monotonically_increasing_id())
        sorted_docs = docs.withColumn(key, tiebreaker).orderBy(
            F.asc_nulls_last("doc_id"), key
        )
        return cls(
            materialize(sorted_docs.withColumn(key, F.monotonically_increasing_id())),
            key,
        )

    @property
    def row(self) -> Column:
        return F.col(self.key).cast("bigint")

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the key as `row`, followed by the given columns."""
        return self.docs.select(self.row.alias("row"), *columns)

    def attach(self, results: DataFrame) -> DataFrame:
        """Join `results`, a narrow table that is unique by `row`, onto the documents."""
        joined = attach(self.docs, self.row, hint_hash_join(results), "row")
        return joined if self.key == "doc_id" else joined.drop(self.key)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the documents whose `row` is listed once in `rows`, with their original schema."""
        dropped_ids = materialize(
            self.select().join(rows.select("row"), "row", "left_anti")
        )
        filtered_docs = filter_by_row_keys(
            self.docs, self.row, dropped_ids, "left_anti"
        )
        return filtered_docs if self.key == "doc_id" else filtered_docs.drop(self.key)


def filter_by_row_keys(
    texts: DataFrame, key: Column, row_keys: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join `texts` on a materialized table's `row`, broadcasting it if small."""
    join_key = unique_column_name(texts, "_listed")
    ids = row_keys.select(F.col("row").alias(join_key))
    ids = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else hint_hash_join(ids)
    return texts.join(ids, key == F.col(join_key), how)


def hint_hash_join(metadata: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on per-document metadata to avoid sorting the texts."""
    return metadata.hint("shuffle_hash")


@contextmanager
def lean_settings(spark: SparkSession) -> Iterator[None]:
    """Apply Spark settings that reduce disk and memory usage, restoring the originals on exit."""
    original = {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_SETTINGS}
    overridden = {
        name: value
        for name, value in original.items()
        if value != _LOW_FOOTPRINT_SETTINGS[name]
    }
    for name in overridden:
        spark.conf.set(name, _LOW_FOOTPRINT_SETTINGS[name])
    try:
        yield
    finally:
        for name, value in overridden.items():
            spark.conf.set(name, value)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object and its class via cloudpickle, as Spark does for closures."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_by_shard(rows: DataFrame, shard: str) -> GroupedData:
    """Group rows by an int shard ID, assigning shards to partitions round-robin, not by hash."""
    return rows.repartitionById(get_shuffle_partitions(rows), shard).groupBy(shard)


def with_offsets(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    size: Column,
    output_col: str,
    bits: int = 64,
) -> DataFrame:
    """Add `output_col`, the cumulative `size` of the preceding rows in each row's group.

    The first of `order_cols` must be an integer distributed uniformly over `bits` bits, such as a
    hash. Its leading bits split each group into separately windowed buckets, spreading a skewed
    group across all tasks. The result does not depend on the bucket count. `rows` is read twice.
    """
    bucket_bits = (2 * get_shuffle_partitions(rows)).bit_length()
    bucketed = rows.withColumn(
        "_lane", F.shiftright(order_cols[0], max(bits - bucket_bits, 0))
    )
    bucket_cols = [*group_cols, "_lane"]

    def exclusive_cumsum(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    buckets = bucketed.groupBy(*bucket_cols).agg(F.sum(size).alias("_size"))
    buckets = buckets.select(
        *bucket_cols,
        exclusive_cumsum(F.col("_size"), group_cols, ["_lane"]).alias("_before"),
    )
    return (
        bucketed.withColumn(output_col, exclusive_cumsum(size, bucket_cols, order_cols))
        .join(buckets, bucket_cols)
        .withColumn(output_col, F.col(output_col) + F.col("_before"))
        .drop("_lane", "_before")
    )
