"""Tests for source mixing: hand-computed targets, and schedule balance and completeness."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from houselights.llm.mixing import golden_ratio_stride, mix_sources
from houselights.llm.queries import source_mix
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import documents, generate_text

SOURCES = ["hot"] * 200 + ["mid"] * 60 + [None] * 40


def make_mixed_corpus(spark):
    return documents(
        spark,
        [(i, generate_text(i % 37, i), source) for i, source in enumerate(SOURCES)],
    )


def aggregate_by_source(allocation_df):
    return allocation_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))


def test_capped_source_shortfall_is_redistributed(spark):
    sizes = {"B": 10, "a": 70, "b": 520, "c": 0, None: 400}
    rows = [
        (i, generate_text(size, i), source)
        for i, (source, size) in enumerate(sizes.items())
    ]
    allocation_df = mix_sources(documents(spark, rows), [5, 2, 1]).account()
    totals = aggregate_by_source(
        allocation_df.withColumn("target", F.round("target", 2))
    )
    assert_rows(
        totals,
        [
            ("B", 10, 30, 30),
            ("a", 70, 210, 210),
            ("b", 520, 253.33, 253),
            ("c", 0, 0, 0),
        ]
        + [(None, 400, 506.67, 507)],
    )


def test_named_weights_exclude_other_sources_and_max_epochs_caps_budget(spark):
    docs = documents(
        spark, [(1, "x y", "a"), (2, "x", "b"), (3, "x y z", None), (4, "", "a")]
    )
    mix = mix_sources(docs, {"a": 1, None: 0.5}, budget=100, max_epochs=2)
    assert_rows(mix.documents(), [(1, "x y", "a"), (3, "x y z", None)] * 2)
    with pytest.raises(ValueError, match="none below 0"):
        mix_sources(docs, {"a": -1})


def test_blocks_are_full_and_every_schedule_prefix_matches_weights(spark):
    mix = mix_sources(make_mixed_corpus(spark), [2, 2, 1], block_words=16)
    blocks = defaultdict(list)
    words_per_doc = Counter()
    for segment in sorted(
        mix.schedule().collect(), key=lambda row: (row.slot, row.offset)
    ):
        assert segment.offset == sum(
            previous.length for previous in blocks[segment.slot]
        )
        assert (
            0 <= segment.start < segment.start + segment.length <= segment.doc_id % 37
        )
        blocks[segment.slot].append(segment)
        words_per_doc[segment.doc_id] += segment.length
    assert list(blocks) == list(range(len(blocks)))
    assert (
        sum(sum(segment.length for segment in block) != 16 for block in blocks.values())
        <= 3
    )
    assert words_per_doc == Counter(
        dict(collect_rows(mix.account().select("doc_id", "taken")))
    )

    block_counts = Counter()
    for slot, block in blocks.items():
        (source,) = {segment.source for segment in block}
        block_counts[source] += 1
        assert (
            abs(block_counts["mid"] - 0.4 * (slot + 1)) <= 3
            and abs(block_counts[None] - 0.2 * (slot + 1)) <= 3
        )


def test_schedule_depends_on_seed_but_not_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 21)

    def collect_schedule(docs, seed):
        return set(
            collect_rows(
                mix_sources(docs, [2, 2, 1], block_words=16, seed=seed).schedule()
            )
        )

    baseline = collect_schedule(make_mixed_corpus(spark), seed=0)
    assert baseline == collect_schedule(
        make_mixed_corpus(other_session).repartition(5), seed=0
    )
    assert baseline != collect_schedule(make_mixed_corpus(spark), seed=1)


@pytest.mark.parametrize("n_slots", [1, 2, 6, 210, 1000, 4181])
def test_stride_visits_every_slot(n_slots):
    stride = golden_ratio_stride(n_slots)
    assert sorted(slot * stride % n_slots for slot in range(n_slots)) == list(
        range(n_slots)
    )


def test_report_meets_every_target(spark, sample):
    report = source_mix(spark, sample)
    assert report.where(~F.col("taken").between(0, 3 * F.col("size"))).isEmpty()
    totals = collect_rows(report.groupBy("source_size", "target").agg(F.sum("taken")))
    assert all(abs(actual - target) <= 0.5 for _, target, actual in totals)
    assert sum(row[1] for row in totals) == pytest.approx(sum(row[0] for row in totals))
