"""Joins and unions shared by the jobs."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum size of the `bloom_prefilter` bitset in 64-bit words, regardless of the number of keys.
MAX_FILTER_WORDS = 1 << 20


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    extra_conditions: Sequence[Column] = (),
) -> DataFrame:
    """Equi-join `rows`, which may be heavily skewed on the join key, to `lookup_df`.

    Adaptive query execution (AQE) broadcasts `lookup_df` if it is small at runtime, and otherwise
    splits the skewed partitions of `rows`. AQE skips the split when an adjacent aggregate or join
    shares the join's partitioning, e.g. one on the same key. A constant tag is therefore added to
    the join keys, giving the join its own partitioning without changing the result. To prevent
    constant folding, the tag is wrapped in `greatest` with a hash that is always smaller.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    tag = 2**31 + zlib.crc32(f"{how} {lookup_df.columns}".encode())
    predicates = [f"`{key}` = `{alias}`" for key, alias in key_aliases.items()]
    predicates.append(
        f"greatest({tag}, hash(`{join_keys[0]}`)) = greatest({tag}, hash(`_lookup_{join_keys[0]}`))"
    )
    join_condition = [F.expr(" AND ".join(predicates)), *extra_conditions]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def flag_matches(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Left-join `lookup_df`, which must be unique per key, and mark matched rows in `flag_col`."""
    joined = skew_safe_join(rows, lookup_df.withColumn(flag_col, F.lit(True)), on)
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter `rows` to the integer keys in `keys_df`, allowing false positives.

    Builds a single-hash Bloom filter and broadcasts its non-zero words to avoid shuffling `rows`.
    """
    key_hash = F.xxhash64(*[F.col(key).try_cast("bigint") for key in on])
    word_index = F.pmod(F.shiftright(key_hash, 6), MAX_FILTER_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bitset = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return rows.join(F.broadcast(bitset), might_contain, "left_semi")


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def union_with_label(
    parts: dict[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union the DataFrames, prepending a `label` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in parts.items()
    )
