"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source is shuffled once per epoch and split into blocks of equal word count. The schedule is a
sequence of slots, one per block. Slot `i` maps to the point `i / phi` modulo 1, where phi is the
golden ratio, and is assigned to the source whose cumulative weight interval contains that point.
A source's k-th slot reads its k-th block. Any contiguous range of slots is thus within a few blocks
of the target weights, whereas random sampling would deviate by the square root of its length.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from houselights.llm.corpus import (
    Corpus,
    text_or_empty,
    unique_column_name,
    with_offsets,
)
from houselights.operators.joins import skew_safe_join
from houselights.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A planned data mix, available as a schedule, per-document sampling statistics or a corpus."""

    _corpus: Corpus
    _sizes: DataFrame
    _segments: DataFrame

    def schedule(self) -> DataFrame:
        """Return the segments in each `slot`: `length` words of `doc_id`, from word `start`.

        `offset` is the position within the slot's block, and `epoch` counts passes over `source`.
        """
        columns = ["slot", "offset", "source", "doc_id", "epoch", "start", "length"]
        return self._segments.select(*columns)

    def account(self) -> DataFrame:
        """Return the documents with `size`, `source_size`, source `target` and words `taken`."""
        return self._corpus.attach(self._taken())

    def documents(self) -> DataFrame:
        """Return the documents with their original schema, repeated as often as they are sampled.

        A document truncated by its source's target counts if at least half of it is sampled.
        """
        copies_col = unique_column_name(self._corpus.docs, "_copies")
        n_copies = F.round(F.try_divide("taken", "size")).cast("int")
        docs = self._corpus.attach(
            self._taken().select("row", n_copies.alias(copies_col))
        )
        return docs.withColumn(
            copies_col, F.explode(F.array_repeat(copies_col, copies_col))
        ).drop(copies_col)

    def _taken(self) -> DataFrame:
        sampled_word_counts = self._segments.groupBy("row").agg(
            F.sum("length").alias("taken")
        )
        return self._sizes.join(sampled_word_counts, "row", "left").select(
            "row", "size", "source_size", "target", F.zeroifnull("taken").alias("taken")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the corpus word count, allocated across `source` values.

    `weights` maps sources to weights, and unlisted sources are excluded. A sequence of weights is
    instead cycled over the sources in code point order. Null counts as a source and sorts last.
    Each source is capped at `max_epochs` times its size, and any shortfall is redistributed to the
    others by weight. Each source meets its target to the nearest word.

    Words are delimited by ASCII whitespace. Texts with no words, including nulls, have size 0 and
    are never sampled. The plan depends only on the rows and `seed`, not on their partitioning.
    """
    corpus = Corpus.of(docs)
    source = F.col("source").cast("string")
    n_words = F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )
    # Wrap the source in an array for a null-safe join key: [null] equals itself, but null does not.
    sizes = materialize(
        corpus.select("doc_id", F.array(source).alias("name"), n_words.alias("size"))
    )
    sources = materialize(
        _plan_sources(sizes, weights, budget, max_epochs, block_words)
    )
    sizes = skew_safe_join(sizes, sources, "name", "inner")

    segments = _split_into_blocks(sizes, block_words, seed)
    return MixPlan(
        corpus, sizes, segments.join(_rank_slots(sources), ["source_id", "block"])
    )


def golden_ratio_stride(n_slots: int) -> int:
    """Return a stride near `n_slots / phi` whose multiples cover every residue modulo `n_slots`.

    This snaps the golden-ratio points to a grid, so every source gets its exact number of slots.
    Among nearby strides, the one with the smallest sum of partial quotients is the most uniform.
    """

    def sum_partial_quotients(divisor: int) -> int:
        total, dividend = 0, n_slots
        while divisor:
            total, dividend, divisor = (
                total + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return total

    ideal_stride = round(n_slots * (math.sqrt(5) - 1) / 2)
    candidates = range(max(ideal_stride - 200, 1), ideal_stride + 200)
    coprime = (stride for stride in candidates if math.gcd(stride, n_slots) == 1)
    return min(
        coprime,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal_stride)),
    )


def _plan_sources(
    sizes: DataFrame, weights: Weights, budget: float, max_epochs: int, block_words: int
) -> DataFrame:
    """Compute each source's `target`, rounded word count (`quota`), `n_blocks` and `first_point`.

    The unpartitioned windows process only one row per source.
    """
    sources = sizes.groupBy("name").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("source", F.col("name")[0])
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    sources = sources.withColumn("source_id", F.row_number().over(by_name) - 1)
    sources = sources.withColumn("weight", _source_weight(weights).cast("double"))

    # Water-filling: sources reach their caps in order of cap / weight. Capping each prefix of that
    # order gives the rest a candidate level (words per unit weight); the true level is the maximum.
    weight = F.col("weight")
    cap = F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0)
    global_window = Window.partitionBy()
    by_cap_ratio = Window.orderBy(F.try_divide(cap, weight), "source_id")
    remaining_words = budget * F.sum("source_size").over(global_window) - (
        F.sum(cap).over(by_cap_ratio) - cap
    )
    remaining_weight = F.sum(weight).over(global_window) - (
        F.sum(weight).over(by_cap_ratio) - weight
    )
    sources = sources.withColumn(
        "level", F.try_divide(remaining_words, remaining_weight)
    )
    sources = sources.withColumn(
        "target", F.least(cap, weight * F.max("level").over(global_window))
    )

    sources = sources.withColumn("quota", F.round("target").cast("bigint"))
    n_blocks = F.ceil(F.col("quota") / block_words)
    first_point = F.sum(n_blocks).over(Window.orderBy("source_id")) - n_blocks
    return sources.withColumns({"n_blocks": n_blocks, "first_point": first_point}).drop(
        "level"
    )


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below 0.")
    if not isinstance(weights, Mapping):
        return F.lit([float(value) for value in values])[
            F.col("source_id") % len(values)
        ]
    cases = [
        F.when(F.col("source").eqNullSafe(name), value)
        for name, value in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0))


def _split_into_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document segments that make up each `block` of a source, up to its quota."""
    last_epoch = F.expr("(quota - 1) div source_size")
    doc_epochs = sizes.where((F.col("size") > 0) & (F.col("quota") > 0)).select(
        *["row", "doc_id", "size", "source", "source_id", "source_size", "quota"],
        F.explode(F.sequence(F.lit(0), last_epoch)).alias("epoch"),
    )
    doc_epochs = doc_epochs.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "row"))
    doc_epochs = with_offsets(
        doc_epochs, ["source_id", "epoch"], ["draw", "row"], F.col("size"), "first"
    )
    doc_start = F.col("first") + F.col("epoch") * F.col("source_size")
    spans = doc_epochs.withColumns(
        {"first": doc_start, "end": F.least(doc_start + F.col("size"), "quota")}
    )

    blocks = F.expr(f"sequence(first div {block_words}, (end - 1) div {block_words})")
    segments = spans.where(F.col("first") < F.col("end")).withColumn(
        "block", F.explode(blocks)
    )
    block_start = F.col("block") * block_words
    start = F.greatest("first", block_start)
    end = F.least("end", block_start + block_words)
    return segments.select(
        *["row", "doc_id", "source", "source_id", "epoch", "block"],
        (start - F.col("first")).alias("start"),
        (end - start).alias("length"),
        (start - block_start).alias("offset"),
    )


def _rank_slots(sources: DataFrame) -> DataFrame:
    """Assign each `slot` a `source_id` and a `block`, its rank among that source's slots."""
    source_ranges = sources.where(F.col("n_blocks") > 0).select(
        "source_id", "first_point", "n_blocks"
    )
    n_slots, n_sources = source_ranges.agg(
        F.zeroifnull(F.sum("n_blocks")), F.count("*")
    ).first()
    point = (
        F.col("id").cast("decimal(19, 0)")
        * golden_ratio_stride(n_slots)
        % max(n_slots, 1)
    )
    slots = sources.sparkSession.range(n_slots).select("id", point.cast("bigint"))

    # Assign points and source ranges to equal-width bins to turn the range join into an equi-join.
    bin_width = n_slots // (n_sources + 4096) + 1
    bins = F.expr(
        f"sequence(first_point div {bin_width}, (first_point + n_blocks - 1) div {bin_width})"
    )
    slots = slots.toDF("slot", "point").withColumn(
        "cell", F.expr(f"point div {bin_width}")
    )
    assigned = slots.join(
        source_ranges.withColumn("cell", F.explode(bins)), "cell"
    ).where((F.col("point") - F.col("first_point")).between(0, F.col("n_blocks") - 1))
    assigned = assigned.select("slot", "source_id")
    return with_offsets(
        assigned, ["source_id"], ["slot"], F.lit(1), "block", n_slots.bit_length()
    )
