"""Tests for sequence packing against naive best fit, and token ids against the tokenizer."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from houselights.llm import tokens
from houselights.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_best_fit,
)
from houselights.llm.queries import TOKENIZER_FILE, packed_pieces
from tests.compare import assert_rows, make_bigint_df, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_column,
)

TEXT_FRAGMENTS = [
    *"ab Z9.'\n\t\x1c\x7fé\u00a0\u2003\u0085🎭",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def load(filename):
    """Return the tokenizer's path and a function that encodes a whole text with it."""
    path = Path(os.environ["TOKENIZER_DIR"]) / filename
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return path, lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def split_into_chunks(token_ids, capacity):
    """Return the index, start, length and bytes of each chunk of a document."""
    ends = range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
    return [
        (index, start, end - start, np.array(token_ids[start:end], "<u4").tobytes())
        for index, (start, end) in enumerate(zip([0, *ends], ends))
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_whole_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 20)
    tokenizer_path, encode = load(name)
    encoder = tokens.Encoder(tokenizer_path.read_text(encoding="utf-8"))

    @settings(deadline=None, max_examples=300)
    @example(["a\u00a0 ", "b.\n\nc.\nd", "", "Ёж ɏÀ×"])
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
            max_size=6,
        )
    )
    def assert_encodings_match(texts):
        actual = encoder.encode(pa.array(texts, pa.string()))
        assert [ids.tolist() for ids in actual] == [encode(text) for text in texts]

    assert_encodings_match()


@given(st.lists(st.integers(1, 20), max_size=150))
def test_plan_matches_naive_best_fit_decreasing(lengths):
    expected_sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit_size = max(
            (size for size in expected_sizes if size + length <= 20), default=0
        )
        if best_fit_size:
            expected_sizes.remove(best_fit_size)
        expected_sizes.append(best_fit_size + length)

    planned_sizes, ranks = Counter(), Counter()
    for slots in plan_best_fit(Counter(lengths), 20):
        assert slots.first_rank == ranks[slots.length]
        ranks[slots.length] += slots.count
        for i in range(slots.count // slots.per_sequence):
            assert planned_sizes[slots.first_sequence + i] == slots.first_offset
            planned_sizes[slots.first_sequence + i] += slots.per_sequence * slots.length
    assert ranks == Counter(lengths) and sorted(planned_sizes.values()) == sorted(
        expected_sizes
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    tokenizer_path, encode = load(TOKENIZER_FILE)
    rows = [
        *EDGE_CASE_ROWS,
        *[(i, generate_text(i, i), "a") for i in range(10, 40)],
        (50, " a" * 63, "a"),
    ]
    pieces_df = tokenize_and_split(
        documents(spark, rows), str(tokenizer_path), end_id=2, capacity=64
    )
    conflicting_columns = dict.fromkeys(
        ["rank", "draw", "count", "offset"], F.lit("mine")
    )
    packed_df = pack_pieces(pieces_df.withColumns(conflicting_columns), capacity=64)
    sequences = {row[0]: row[1] for row in collect_rows(assemble_sequences(packed_df))}
    assert all(len(ids) <= 4 * 64 for ids in sequences.values())
    actual = Counter(
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
            row.rank,
        )
        for row in packed_df.collect()
    )
    assert actual == Counter(
        (row[0], *piece, "mine")
        for row in rows
        for piece in split_into_chunks([*encode(row[1]), 2], 64)
    )


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark):
    tokenizer_path, _ = load(TOKENIZER_FILE)
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), str(tokenizer_path), 2)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            make_bigint_df(spark, [(0,), (None,), (8,), (9,)], "length"), capacity=8
        )


def test_report_contains_every_piece_with_high_packing_efficiency(spark, sample):
    _, encode = load(TOKENIZER_FILE)
    expected = [
        (doc_id, *piece[:3], zlib.crc32(piece[3]))
        for doc_id, text in read_sample_column(sample, "documents", "text").items()
        for piece in split_into_chunks([*encode(text), 2], 1024)
    ]
    report = packed_pieces(spark, sample)
    assert_rows(
        report.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(report["sequence_id", "offset", "length"])
    ):
        assert offset == sequence_lengths[sequence_id] <= 1024 - length
        sequence_lengths[sequence_id] += length
    assert sum(sequence_lengths.values()) >= 0.97 * 1024 * len(sequence_lengths)
