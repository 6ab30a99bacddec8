"""Exact deduplication using radix tries to select one canonical row per distinct text.

Texts are partitioned by length and content hash. Each task inserts the full byte strings into a
compressed trie, so hash collisions never merge different texts. A string's terminal node stores
its canonical row. The same trie acts as a map-side combiner, reducing a heavily duplicated text to
one row per task before the shuffle. A trie that exceeds its memory limit spills whole subtrees to
the shared scratch directory, and they are deduplicated in a later pass.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from houselights.llm.corpus import Corpus, lean_settings, text_or_empty
from houselights.llm.radix_trie import RadixTrie
from houselights.llm.text import SLICE_BYTES, WHITE_SPACE, slice_by_bytes, text_udf
from houselights.operators.joins import skew_safe_join, union_all
from houselights.sources.scratch import frees_scratch, materialize

MAX_TRIE_BYTES = 64 << 20

# `text` holds the text's SHA-256 digest when `settled` is true, and the text itself otherwise.
_ENTRY_SCHEMA = pa.schema(
    {
        "text": pa.binary(),
        "n_chars": pa.int64(),
        "row": pa.int64(),
        "doc_id": pa.int64(),
        "copies": pa.int64(),
        "settled": pa.bool_(),
    }
)


class CanonicalRow(NamedTuple):
    """The row retained for a text, with the number of `copies` seen so far."""

    n_chars: int
    row: int
    doc_id: int | None
    copies: int


def mark_exact_duplicates(
    docs: DataFrame, trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Add `keep_id`, `group_size`, `kept` and `text_sha256` to every document.

    Texts are compared and hashed with ASCII whitespace removed, so null, empty and blank texts
    form one group. Each group retains the row with the most code points, breaking ties by smallest
    ID. Exactly one row per group is marked `kept`, even among fully identical rows.
    `trie_bytes` limits memory per task and does not affect the result.
    """
    corpus = Corpus.of(docs)
    digest = text_udf(_compute_digests, "binary")(text_or_empty())
    canonical_rows = _find_canonical_rows(corpus, trie_bytes).withColumnRenamed(
        "row", "owner"
    )
    members = skew_safe_join(
        corpus.select(digest.alias("digest")), canonical_rows, "digest"
    )
    return corpus.attach(
        members.select(
            "row",
            F.col("doc_id").alias("keep_id"),
            F.col("copies").alias("group_size"),
            (F.col("row") == F.col("owner")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Return the documents `mark_exact_duplicates` marks as `kept`, with their original schema."""
    corpus = Corpus.of(docs)
    return corpus.keep(_find_canonical_rows(corpus, trie_bytes))


def _find_canonical_rows(corpus: Corpus, trie_bytes: int) -> DataFrame:
    """Return the `digest`, `copies`, and canonical `row` and `doc_id` of each distinct text."""
    text = text_or_empty()
    rows = corpus.docs.select(text.cast("binary"), F.length(text), corpus.row, "doc_id")
    combined = rows.toDF(*_ENTRY_SCHEMA.names[:4]).mapInArrow(
        partial(_combine_duplicates, trie_bytes), from_arrow_schema(_ENTRY_SCHEMA)
    )
    n_partitions = _estimate_partition_count(
        corpus.docs.select(text.alias("text")), trie_bytes
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    with lean_settings(rows.sparkSession):
        return _settle_all(combined, max(n_partitions, parallelism), trie_bytes)


def _estimate_partition_count(entries: DataFrame, trie_bytes: int) -> int:
    """Estimate the number of partitions needed for each trie to use half of `trie_bytes`."""
    total_bytes = F.sum(F.octet_length("text").cast("bigint") + RadixTrie.ENTRY_BYTES)
    return math.ceil(2 * (entries.agg(total_bytes).first()[0] or 0) / trie_bytes)


@frees_scratch
def _settle_all(entries: DataFrame, tasks: int, trie_bytes: int) -> DataFrame:
    partition_keys = [F.octet_length("text"), F.xxhash64("text")]
    pending = entries.repartition(tasks, *partition_keys)
    resolved = []
    while True:
        reduced = materialize(
            pending.mapInArrow(partial(_reduce_duplicates, trie_bytes), entries.schema)
        )
        resolved.append(reduced.where("settled"))
        spilled = reduced.where(~F.col("settled"))
        tasks = _estimate_partition_count(spilled, trie_bytes)
        if not tasks:
            canonical_rows = union_all(resolved)
            return canonical_rows.select(
                F.col("text").alias("digest"), "row", "doc_id", "copies"
            )
        pending = spilled.repartition(tasks, *partition_keys)


def _combine_duplicates(
    trie_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Normalize texts and combine duplicates map-side, flushing the whole trie when it is full."""

    def generate_entries() -> Iterator[tuple]:
        trie = RadixTrie(_merge, trie_bytes)
        for text, *fields in _iter_rows(batches):
            if spilled := trie.insert(
                text.translate(None, WHITE_SPACE), CanonicalRow(*fields, copies=1)
            ):
                yield from ((key, *canonical, False) for key, canonical in spilled)
                yield from ((key, *canonical, False) for key, canonical in trie.items())
                trie = RadixTrie(_merge, trie_bytes)
        yield from ((key, *canonical, False) for key, canonical in trie.items())

    return _batches(generate_entries())


def _reduce_duplicates(
    trie_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select the canonical rows in a partition that contains all duplicates of its texts."""

    def generate_entries() -> Iterator[tuple]:
        trie = RadixTrie(_merge, trie_bytes)
        for text, *fields, _ in _iter_rows(batches):
            yield from (
                (key, *canonical, False)
                for key, canonical in trie.insert(text, CanonicalRow(*fields))
            )
        yield from (
            (hashlib.sha256(key).digest(), *canonical, True)
            for key, canonical in trie.items()
        )

    return _batches(generate_entries())


def _merge(one: CanonicalRow, other: CanonicalRow) -> CanonicalRow:
    canonical = min(
        one, other, key=lambda candidate: (-candidate.n_chars, candidate.row)
    )
    return canonical._replace(copies=one.copies + other.copies)


def _compute_digests(texts: pa.Array) -> pa.Array:
    normalized = (
        text.translate(None, WHITE_SPACE)
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    return pa.array([hashlib.sha256(text).digest() for text in normalized], pa.binary())


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            yield from zip(*batch[chunk].to_pydict().values())


def _batches(entries: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for entry in entries:
        buffer.append(entry)
        buffered_bytes += len(entry[0])
        if buffered_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*buffer)), _ENTRY_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), _ENTRY_SCHEMA)
