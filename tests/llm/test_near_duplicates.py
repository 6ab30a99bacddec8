"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from houselights.llm import near_duplicates
from houselights.llm.near_duplicates import (
    drop_near_duplicates,
    mark_near_duplicates,
    similar_pairs,
)
from houselights.llm.parity import Similarity
from houselights.llm.plain_sql import NEAR_DUPLICATE_GROUPS
from houselights.llm.queries import near_duplicate_groups
from tests.compare import assert_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
    query_documents,
    words,
)


def shingles(text, size=5):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force_similar_pairs(shingle_sets, threshold=Fraction(3, 4)):
    return [
        (a, b, len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and len(set_a & set_b) >= threshold * len(set_a | set_b)
    ]


def make_edge_case_corpus():
    """Build borderline near-duplicates, chains across size bands, boilerplate and short texts."""
    base = generate_text(150, 1)
    boilerplate = generate_text(70, 2)
    long_doc_words = words(700, 3)
    texts = [replace_random_words(base, seed % 8, seed) for seed in range(120)]
    texts += [
        f"{boilerplate} {generate_text(seed % 25, seed + 200)}" for seed in range(80)
    ]
    texts += [
        " ".join(long_doc_words[:size])
        for size in (100, 132, 174, 231, 400, 516, 686, 700)
    ]
    texts += [
        " ".join(long_doc_words[start : start + 60]) for start in range(300, 600, 7)
    ]
    texts += [
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
        "a a a a a",
        "a a a a a a",
        "a a a a",
        "",
        "",
        None,
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.fixture
def tiny_cells(monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", 2000)


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.75, 0.9, 1])
def test_similar_sets_share_enough_blocks_and_pass_the_sketch_bound(threshold):
    similarity = Similarity(1, threshold)
    rng = random.Random(1)
    texts = [
        " ".join(str(word) for word in range(size) if rng.random() < fraction)
        for size in (1, 2, 3, 5, 40, 125, 130, 170, 510, 660)
        for fraction in (1, 1, 0.95, 0.8, 0.76, 0.5, 0.22)
    ]
    shingle_sets = similarity.shingles(pa.array(texts))
    keys_by_side = [similarity.block_keys(shingle_sets, side) for side in (0, 1)]
    min_keys = similarity.max_difference(shingle_sets.sizes) + 1
    row_indices = np.arange(len(texts))
    candidates = dict(similarity.close_pairs(shingle_sets, row_indices, row_indices))
    for a, b, _ in brute_force_similar_pairs(
        [shingles(text, 1) for text in texts], similarity.threshold
    ):
        assert b in candidates[a]
        assert any(
            len(keys[a]) >= min_keys[a] > len(set(keys[a]) - set(keys[b]))
            and len(keys[b]) >= min_keys[b] > len(set(keys[b]) - set(keys[a]))
            for keys in keys_by_side
        )


def test_connected_components_match_brute_force(spark, tiny_cells):
    texts = make_edge_case_corpus()
    shingle_sets, components = [shingles(text) for text in texts], list(
        range(len(texts))
    )
    for a, b, _ in brute_force_similar_pairs(shingle_sets):
        min_id, max_id = sorted([components[a], components[b]])
        components = [
            min_id if component == max_id else component for component in components
        ]
    result_df = mark_near_duplicates(documents(spark, texts))
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id", "component_size", "kept"
    ) == [
        (
            len(shingle_sets[doc_id]),
            component,
            components.count(component),
            doc_id == component,
        )
        for doc_id, component in enumerate(components)
    ]


def test_each_similar_pair_of_distinct_sets_is_listed_once(spark, tiny_cells):
    texts = make_edge_case_corpus()
    shingle_sets = [shingles(text) for text in texts]
    deduplicated_sets = [
        s if shingle_sets.index(s) == doc_id else set()
        for doc_id, s in enumerate(shingle_sets)
    ]
    members_df, pairs_df = similar_pairs(documents(spark, texts))
    assert_rows(pairs_df, brute_force_similar_pairs(deduplicated_sets))
    assert_rows(
        members_df,
        [
            (doc_id, shingle_sets.index(s), len(s))
            for doc_id, s in enumerate(shingle_sets)
            if s
        ],
    )


def test_near_duplicates_of_one_text_produce_no_cell_pairs(
    spark, tiny_cells, monkeypatch
):
    base = generate_text(300, 1)
    cell_pair_counts = []
    original_meeting_cells = near_duplicates._meeting_cells

    def record_cell_pair_count(*dfs):
        cell_pair_counts.append((pairs := original_meeting_cells(*dfs)).count())
        return pairs

    monkeypatch.setattr(near_duplicates, "_meeting_cells", record_cell_pair_count)
    rows = [(doc_id, replace_random_words(base, 1, doc_id)) for doc_id in range(1, 200)]
    rows += [(0, base), (0, base), (None, base)]
    assert_rows(drop_near_duplicates(documents(spark, rows)), [(0, base, None)])
    assert cell_pair_counts == [0]


def test_report_matches_reference_sql(spark, sample):
    assert_rows(
        near_duplicate_groups(spark, sample),
        query_documents(NEAR_DUPLICATE_GROUPS, sample),
    )


def test_blocks_shared_by_the_same_documents_form_one_bucket(spark):
    base = generate_text(300, 1)
    docs = documents(
        spark, [base, replace_random_words(base, 1, 0), generate_text(300, 2)]
    )
    texts_df = docs.selectExpr("doc_id AS row", "doc_id", "text")
    _, buckets_df = near_duplicates._build_classes_and_buckets(texts_df, Similarity())
    assert_rows(buckets_df.select("row"), [(0,), (1,)])
    assert buckets_df.select("key").distinct().count() == 1
