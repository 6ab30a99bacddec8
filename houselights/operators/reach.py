"""Exact counts of distinct members across each host's groups."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.operators.joins import skew_safe_join, union_all
from houselights.sources.scratch import frees_scratch, materialize

# Groups with more hosts than this are hot: avoid expanding them into all host-member pairs.
MAX_FAN_OUT = 32
# Groups with more members than this are also hot, and are salted if they must be joined.
MEMBERS_PER_PART = 50_000


@frees_scratch
def distinct_reach(hosts: DataFrame, members: DataFrame) -> DataFrame:
    """Return each `host` with its `reach`, the number of distinct members across its groups.

    `hosts` has distinct (`host`, `group`) rows and `members` has distinct (`member`, `group`) rows.
    Hosts with zero reach are omitted.

    A host's most expensive groups form its *base*, whose members are counted once for all hosts
    sharing that base. Only the other groups are expanded per host, excluding members already in the
    base. This avoids a cross product for, say, a festival with every artist and every visitor.
    """
    hosts, members = _split_large_groups(hosts, members)
    base_groups = materialize(_select_base_groups(hosts, members))
    if base_groups.isEmpty():
        return _count_reach_by(_meetings(hosts, members), "host")

    base_ids = materialize(_assign_base_ids(base_groups))
    representative_hosts = base_ids.where(F.col("host") == F.col("base")).select("host")
    base_members = _meetings(
        skew_safe_join(base_groups, representative_hosts, "host", "left_semi"), members
    )
    base_members = materialize(base_members.withColumnRenamed("host", "base"))
    base_reach = skew_safe_join(
        base_ids, _count_reach_by(base_members, "base"), "base", "inner"
    ).select("host", "reach")

    non_base_df = skew_safe_join(hosts, base_ids, "host", "left_semi").join(
        base_groups, ["host", "group"], "left_anti"
    )
    non_base_df = skew_safe_join(
        _meetings(materialize(non_base_df), members), base_ids, "host", "inner"
    )
    incremental_reach = _count_reach_by(
        skew_safe_join(non_base_df, base_members, ["base", "member"], "left_anti"),
        "host",
    )
    direct_reach = _count_reach_by(
        _meetings(skew_safe_join(hosts, base_ids, "host", "left_anti"), members), "host"
    )
    return (
        union_all([base_reach, incremental_reach, direct_reach])
        .groupBy("host")
        .agg(F.sum("reach").alias("reach"))
    )


def _split_large_groups(
    hosts: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt large groups: add the bucket count `parts` to hosts and the salt `part` to members."""
    num_buckets = F.ceil(F.count("*") / MEMBERS_PER_PART).alias("parts")
    large_groups = materialize(
        members.groupBy("group").agg(num_buckets).where(F.col("parts") > 1)
    )
    hosts, members = (
        skew_safe_join(df, large_groups, "group").fillna(1, "parts")
        for df in (hosts, members)
    )
    return hosts, members.withColumn(
        "part", F.pmod(F.xxhash64("member"), "parts")
    ).drop("parts")


def _meetings(hosts: DataFrame, members: DataFrame) -> DataFrame:
    hosts = hosts.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return (
        skew_safe_join(members, hosts, ["group", "part"], "inner")
        .select("host", "member")
        .distinct()
    )


def _count_reach_by(member_pairs: DataFrame, group_col: str) -> DataFrame:
    return member_pairs.groupBy(group_col).agg(F.count("*").alias("reach"))


def _select_base_groups(hosts: DataFrame, members: DataFrame) -> DataFrame:
    """Select each host's `vast` groups or, if it has none, its hot group with the most members.

    A group is flagged `vast` if it has more than `sqrt(hosts.count())` hosts, so few can qualify.
    """
    hot_groups = hosts.groupBy("group", "parts").count()
    hot_groups = hot_groups.where((F.col("count") > MAX_FAN_OUT) | (F.col("parts") > 1))
    hot_groups = hot_groups.select(
        "group", (F.col("count") > math.sqrt(hosts.count())).alias("vast")
    )
    member_counts = (
        skew_safe_join(members, materialize(hot_groups), "group", "inner")
        .groupBy("group", "vast")
        .count()
    )
    candidates = skew_safe_join(hosts, member_counts, "group", "inner")
    top_group = F.max(F.struct("vast", "count", "group", "parts")).alias("top")
    fallback_groups = (
        candidates.groupBy("host").agg(top_group).where(~F.col("top.vast"))
    )
    fallback_groups = fallback_groups.select("host", "top.group", "top.parts")
    return (
        candidates.where("vast").select("host", "group", "parts").union(fallback_groups)
    )


def _assign_base_ids(base_groups: DataFrame) -> DataFrame:
    """Map each `host` to a `base` ID: the minimum host with the same 128-bit base-group hash."""
    hash_halves = [F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in (1, 2)]
    digests = base_groups.groupBy("host").agg(F.array(*hash_halves).alias("digest"))
    base_ids = digests.groupBy("digest").agg(F.min("host").alias("base"))
    return skew_safe_join(digests, base_ids, "digest", "inner").drop("digest")
