"""Tests for suffix arrays against naive sorting, and repeat removal against window counting."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from houselights.llm import repeats
from houselights.llm.queries import repeated_passages
from houselights.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.compare import assert_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
    read_sample_column,
)


def brute_force_remove_repeats(texts, window):
    """Return the removed spans and the remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window] for data in encoded for start in range(len(data))
    )
    results = []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                repeat_mask[start : start + window] = b"\1" * window
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\x01+", repeat_mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(data, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


def assert_sorted_suffixes(data):
    text = np.frombuffer(data, np.uint8)
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    suffixes = build_suffix_array(text)
    assert suffixes.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]])) for a, b in pairwise(expected)
    ]
    assert compute_permuted_lcp(text, suffixes)[suffixes].tolist() == [0, *expected_lcp]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=120),
    st.integers(1, 4),
)
def test_induced_sorting_orders_short_and_periodic_texts(symbols, n_repeats):
    assert_sorted_suffixes(bytes(symbols) * n_repeats)


def test_induced_sorting_orders_long_text_scanned_in_blocks():
    assert_sorted_suffixes(
        (generate_text(1500, 1) + "z" * 300 + generate_text(100, 1)).encode()
    )


def test_repeat_requires_full_window_within_one_document(spark):
    passage = generate_text(200, 1).encode()[:400].decode()
    ascii_text = generate_text(200, 2).replace("é", "e").replace("ñ", "n")
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        f"<{ascii_text[:399]}>",
        ascii_text[:200],
        ascii_text[200:600],
    ]
    texts += [ascii_text[:399], "a" * 400, "b" * 401, None]
    actual = collect_by_doc_id(
        repeats.remove_repeats(documents(spark, texts)), "repeats", "remainder"
    )
    assert actual == brute_force_remove_repeats(texts, 400)
    assert [remainder for spans, remainder in actual if spans] == [b"<>", b"[]", b""]


@pytest.mark.parametrize("window", [1, 7, 60])
def test_skewed_anchors_are_split_without_missing_repeats(spark, monkeypatch, window):
    rng = random.Random(window)
    shared_line = generate_text(7, 0)
    base = generate_text(60, 1)
    texts = [
        f"{generate_text(12, seed)} {shared_line} {generate_text(12, seed % 40 + 99)}"
        for seed in range(120)
    ]
    texts += [replace_random_words(base, 2, seed) for seed in range(40)] + [base] * 30
    texts += [
        "".join(rng.choices("ab", k=300)),
        "xy" * 20_000,
        generate_text(9000, 7) + base,
    ]
    calls = []
    original_find_spans = repeats._find_spans
    monkeypatch.setattr(
        repeats,
        "_find_spans",
        lambda *args: calls.append(1) or original_find_spans(*args),
    )
    result_df = repeats.remove_repeats(
        documents(spark, texts), window, shard_bytes=1500
    )
    assert collect_by_doc_id(
        result_df, "repeats", "remainder"
    ) == brute_force_remove_repeats(texts, window)
    assert len(calls) == {1: 1, 7: 2, 60: 3}[window]


def test_near_duplicates_do_not_explode_into_one_row_per_window(spark, monkeypatch):
    # Synthetic data: copies of one text, each with one random word replaced.
    texts = [
        replace_random_words(generate_text(200, 1), 1, seed) for seed in range(1500)
    ]
    fragment_counts = []
    original_shared_fragments = repeats._shared_fragments

    def record_fragment_count(*args):
        fragments = original_shared_fragments(*args)
        fragment_counts.append(fragments.count())
        return fragments

    monkeypatch.setattr(repeats, "_shared_fragments", record_fragment_count)
    result_df = repeats.remove_repeats(documents(spark, texts), shard_bytes=1 << 17)
    assert collect_by_doc_id(
        result_df, "repeats", "remainder"
    ) == brute_force_remove_repeats(texts, 400)
    assert 0 < sum(fragment_counts[1:]) < 3 * fragment_counts[0], fragment_counts


def test_finds_single_pair_across_splits_of_skewed_anchor(spark):
    # Synthetic data: all texts share one line, and at most two share the words around it.
    shared_line = generate_text(50, 0)
    passages = [
        f"{generate_text(10, seed)} {shared_line} {generate_text(10, seed + 500)}"
        for seed in range(1, 101)
    ]
    texts = [f"<{passage}>" for passage in passages] + [
        f"[{passage}]" for passage in passages[:60]
    ]
    result_df = repeats.remove_repeats(documents(spark, texts), shard_bytes=8000)
    assert collect_by_doc_id(
        result_df, "repeats", "remainder"
    ) == brute_force_remove_repeats(texts, 400)


def test_report_matches_brute_force(spark, small_sample):
    texts = read_sample_column(small_sample, "documents", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(remainder),
            len(spans),
            hashlib.sha256(remainder).hexdigest(),
        )
        for doc_id, (spans, remainder) in zip(
            texts, brute_force_remove_repeats(texts.values(), 400)
        )
        for size in [len(texts[doc_id].encode())]
    ]
    assert_rows(repeated_passages(spark, small_sample), expected)
