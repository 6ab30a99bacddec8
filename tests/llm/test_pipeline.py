"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from houselights.sources.scratch import materialize
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    read_sample_column,
)


def collect_ids_by_stage(spark, docs, data_dir):
    ids_by_stage, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))
        )
    return ids_by_stage


def test_stages_filter_deduplicate_mix_and_pack_in_order(spark, small_sample):
    texts = read_sample_column(small_sample, "documents", "text")
    labels = read_sample_column(small_sample, "labels", "quality")
    clean_texts = [texts[doc_id] for doc_id, label in labels.items() if label]
    longest_text = max(clean_texts, key=len)
    median_text = sorted(clean_texts, key=len)[len(clean_texts) // 2]
    # The last text is deliberately corrupted for the test.
    rows = [
        (1, longest_text, "b"),
        (2, median_text, "a"),
        (3, longest_text, "b"),
        (4, replace_random_words(longest_text, 2, 0), "b"),
    ]
    rows.append((5, median_text.replace(" ", "$$$ "), "a"))
    ids_by_stage = collect_ids_by_stage(spark, documents(spark, rows), small_sample)
    assert sorted(ids_by_stage["quality"]) == [1, 2, 3, 4]
    assert sorted(ids_by_stage["exact_dedup"]) == [1, 2, 4]
    assert sorted(ids_by_stage["near_dedup"]) == [1, 2]
    assert (
        ids_by_stage["mix"][2] == 3
        and ids_by_stage["pack"].keys() == ids_by_stage["mix"].keys()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, small_sample, rows
):
    conflicting_columns = dict.fromkeys(
        ["row", "kept", "strength", "document", "_copies", "_listed"], F.lit(0)
    )
    ids_by_stage = collect_ids_by_stage(
        spark, documents(spark, rows).withColumns(conflicting_columns), small_sample
    )
    assert (
        ids_by_stage["near_dedup"]
        <= ids_by_stage["exact_dedup"]
        <= ids_by_stage["quality"]
    )
    assert not ids_by_stage["quality"].keys() & {1, 2, 3}


def test_end_to_end_run_fills_sequences_with_token_ids(spark, small_sample):
    packed_df = corpus_pipeline.run(spark, small_sample)
    assert packed_df.where(F.octet_length("ids") != 4 * F.col("length")).isEmpty()
    sequence_lengths = [
        length
        for _, length in collect_rows(packed_df.groupBy("sequence_id").sum("length"))
    ]
    assert len(sequence_lengths) > 50 and max(sequence_lengths) == 1024
