"""Test exact deduplication against dictionary-based and SQL reference results."""

import operator
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from houselights.llm import corpus, exact_dedup
from houselights.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from houselights.llm.plain_sql import EXACT_COPIES
from houselights.llm.queries import exact_copies
from houselights.llm.radix_trie import RadixTrie
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    query_documents,
)

KEY_LISTS = st.lists(st.text("ab\0", max_size=6).map(str.encode), max_size=80)


@given(KEY_LISTS, st.sampled_from([1, 3_000, 10_000, 10**9]))
def test_trie_retains_or_spills_all_occurrences_of_a_key(keys, max_bytes):
    trie = RadixTrie(operator.add, max_bytes)
    spilled = Counter()
    for key in keys:
        spilled.update(dict(trie.insert(key, 1)))
    in_memory = dict(trie.items())
    assert Counter(in_memory) + spilled == Counter(keys)
    assert not in_memory.keys() & spilled.keys()
    assert bool(in_memory) == bool(keys)
    assert len(in_memory) <= max(max_bytes // RadixTrie.ENTRY_BYTES, 1)


def test_keeps_longest_raw_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (5, "ab"),
        (7, "a\tb "),
        (6, " a\nb"),
        (8, "a\u00a0b"),
        (9, "AB"),
        (1, None),
        (2, " "),
    ]
    rows += [(3, "twice"), (3, "twice"), (None, "twice"), (None, "alone")]
    docs_df = documents(spark, rows)
    assert_rows(
        mark_exact_duplicates(docs_df).select(
            "doc_id", "keep_id", "group_size", "kept"
        ),
        [
            (5, 6, 3, False),
            (7, 6, 3, False),
            (6, 6, 3, True),
            (8, 8, 1, True),
            (9, 9, 1, True),
        ]
        + [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 3, True), (3, 3, 3, False)]
        + [(None, 3, 3, False), (None, None, 1, True)],
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"), [(6,), (8,), (9,), (2,), (3,), (None,)]
    )


def test_spilling_and_skew_do_not_affect_results(spark):
    texts = [generate_text(20, 0 if i % 3 == 0 else i % 70) for i in range(300)]
    marked_df = mark_exact_duplicates(documents(spark, texts), trie_bytes=5_000)
    expected = [(texts.index(text), texts.count(text)) for text in texts]
    assert collect_by_doc_id(marked_df, "keep_id", "group_size") == expected


def test_report_matches_reference_sql(spark, sample):
    assert_rows(exact_copies(spark, sample), query_documents(EXACT_COPIES, sample))


def test_shuffles_texts_only_when_duplicates_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    documents(spark, ["a", "b", "a", "a"]).write.parquet(path := str(tmp_path / "docs"))
    for limit, expect_shuffle in ((2, False), (1, True)):
        monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", limit)
        deduplicated_df = drop_exact_duplicates(spark.read.parquet(path))
        assert (
            "hashpartitioning" in get_physical_plan(deduplicated_df)
        ) == expect_shuffle
        assert_rows(deduplicated_df.select("doc_id"), [(0,), (1,)])


def test_task_count_scales_with_input_and_spilling_loses_no_rows(spark, monkeypatch):
    requested_task_counts = []
    original_settle_all = exact_dedup._settle_all

    def run_in_single_task(entries, num_tasks, trie_bytes):
        requested_task_counts.append(num_tasks)
        return original_settle_all(entries, 1, trie_bytes)

    monkeypatch.setattr(exact_dedup, "_settle_all", run_in_single_task)
    deduplicated_df = drop_exact_duplicates(
        documents(spark, [generate_text(20, i % 30) for i in range(90)]), 5_000
    )
    assert_rows(deduplicated_df.select("doc_id"), [(i,) for i in range(30)])
    assert requested_task_counts[0] * 5_000 >= 2 * 90 * RadixTrie.ENTRY_BYTES
