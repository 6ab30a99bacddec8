"""An exact Jaccard similarity join, with the positional filter of Xiao et al. (2008)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.operators.joins import skew_safe_join
from houselights.operators.ordering import GroupSpec, with_row_number
from houselights.sources.scratch import materialize

# Members of more sets than this are hot, and are excluded from the all-pairs self-join.
MAX_FAN_OUT = 64
# Joins on a hot member are salted into tiles of about this many sets to spread them across tasks.
SETS_PER_TILE = 256

_PAIR_COLUMNS = ["set_a", "set_b", "size_a", "size_b", "n_busy_a", "n_busy_b"]


def find_similar_sets(memberships: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs of sets with Jaccard similarity at least `threshold`, which must be positive.

    `memberships` has bigint columns `set` and `member`. Returns pairs with `set_a` < `set_b` and
    the exact sizes of their intersection (`shared`) and union (`either`).

    Regular members are counted with a self-join that yields at most `MAX_FAN_OUT` rows per
    membership. Hot members are looked up only for pairs that could still reach the threshold. A
    pair that shares only hot members is found through its least frequent common member.
    """
    df = _with_membership_stats(memberships)
    hot_df = materialize(df.where(F.col("degree").isNotNull()))
    regular_df = df.where(F.col("degree").isNull())

    regular_matches = _suffix_columns(regular_df, "a", "member").join(
        _suffix_columns(regular_df, "b", "member"), "member"
    )
    regular_matches = regular_matches.where(
        _is_candidate_pair(F.least("size_a", "size_b"), threshold)
    )
    matches = regular_matches.select(*_PAIR_COLUMNS, F.lit(1).alias("shared")).union(
        _find_hot_member_candidates(hot_df, threshold).select(*_PAIR_COLUMNS, F.lit(0))
    )
    regular_overlaps = matches.groupBy(*_PAIR_COLUMNS).agg(
        F.sum("shared").alias("shared")
    )
    max_overlap = F.col("shared") + F.least("n_busy_a", "n_busy_b")
    candidates = materialize(
        regular_overlaps.where(_meets_threshold(max_overlap, threshold))
    )

    partial_overlaps = candidates.union(
        _find_shared_hot_members(candidates, hot_df).select(*_PAIR_COLUMNS, F.lit(1))
    )
    pairs = partial_overlaps.groupBy(*_PAIR_COLUMNS).agg(
        F.sum("shared").alias("shared")
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    similar_pairs = pairs.where(_meets_threshold(F.col("shared"), threshold))
    lower_id = F.least("set_a", "set_b")
    higher_id = F.greatest("set_a", "set_b")
    return similar_pairs.select(
        lower_id.alias("set_a"),
        higher_id.alias("set_b"),
        "shared",
        union_size.alias("either"),
    )


def _with_membership_stats(memberships: DataFrame) -> DataFrame:
    """Deduplicate and add set `size`, hot member count `n_busy` and, for hot members, `degree`."""
    deduplicated = materialize(memberships.select("set", "member").distinct())
    degrees = deduplicated.groupBy("member").agg(F.count("*").alias("degree"))
    df = skew_safe_join(
        deduplicated,
        materialize(degrees.where(F.col("degree") > MAX_FAN_OUT)),
        "member",
    )
    set_stats = df.groupBy("set").agg(
        F.count("*").alias("size"), F.count("degree").alias("n_busy")
    )
    return skew_safe_join(df, materialize(set_stats), "set", "inner")


def _find_hot_member_candidates(hot_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Find candidate pairs that could reach the threshold on hot members alone.

    Each set's hot members are ranked by descending degree. If a pair shares n of them, the last has
    a `rank` of at least n in both sets, so lower ranks can be pruned before the join. For threshold
    t, n is at least t times the size of the larger set, and 2t / (1 + t) times that of the smaller.
    """
    with_sort_key = hot_df.withColumn("_calm", -F.col("degree"))
    ranked = with_row_number(
        with_sort_key, GroupSpec.of(hot_df, "set"), ["_calm", "member"], "rank"
    )
    probe_prefix = ranked.where(
        _ratio_at_least(threshold, F.col("rank"), F.col("size"))
    )
    index_prefix = probe_prefix.where(
        _ratio_at_least(2 * threshold / (1 + threshold), F.col("rank"), F.col("size"))
    )

    num_tiles = F.ceil(F.col("degree") / SETS_PER_TILE)
    left = index_prefix.withColumn("tile", F.pmod(F.xxhash64("set"), num_tiles))
    right = probe_prefix.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    pairs = _suffix_columns(left, "a", "member", "tile").join(
        _suffix_columns(right, "b", "member", "tile").hint("shuffle_merge"),
        ["member", "tile"],
    )
    return pairs.where(_is_candidate_pair(F.least("rank_a", "rank_b"), threshold))


def _find_shared_hot_members(candidates: DataFrame, hot_df: DataFrame) -> DataFrame:
    """Return one row per pair and shared hot member, probing from the set with fewer of them."""
    members = hot_df.select("set", "member")
    probe_from_a = F.col("n_busy_a") <= F.col("n_busy_b")
    probe_set = F.when(probe_from_a, F.col("set_a")).otherwise(F.col("set_b"))
    target_set = F.when(probe_from_a, F.col("set_b")).otherwise(F.col("set_a"))
    probes = skew_safe_join(
        candidates.withColumn("set", probe_set), members, "set", "inner"
    )
    return probes.withColumn("set", target_set).join(
        members, ["set", "member"], "left_semi"
    )


def _suffix_columns(df: DataFrame, suffix: str, *join_keys: str) -> DataFrame:
    return df.withColumnsRenamed(
        {c: f"{c}_{suffix}" for c in df.columns if c not in join_keys}
    )


def _is_candidate_pair(max_overlap: Column, threshold: Fraction) -> Column:
    """Return whether a pair is in canonical order (smaller set as `a`) and could be similar."""
    is_canonical = F.expr("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
    return is_canonical & _meets_threshold(max_overlap, threshold)


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Return whether a pair with `overlap` shared members meets the Jaccard threshold."""
    return _ratio_at_least(
        threshold, overlap, F.col("size_a") + F.col("size_b") - overlap
    )


def _ratio_at_least(min_ratio: Fraction, part: Column, total: Column) -> Column:
    return part * min_ratio.denominator >= total * min_ratio.numerator
