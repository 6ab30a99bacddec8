"""Exact substring deduplication: remove all repeated passages using sharded suffix arrays.

A *window* is a fixed-length byte string. Identical windows must land in the same shard, so they are
partitioned by *anchor* (minimizer): the minimum hash of their substrings of a shorter length.
Adjacent windows usually share an anchor and are grouped into a *fragment* of their text.

1. Split the texts into fragments, initially represented only by position and digest.
2. Drop fragments whose anchor occurs once in the corpus, as they cannot contain a repeat.
   Deduplicate the rest, fetching the bytes of one representative for each distinct fragment.
3. Build a suffix array per shard by induced sorting, and find repeats from its longest common
   prefix (LCP) array.
4. Salt skewed anchors across several shards. These have too many distinct fragments for one shard,
   for example because they fall inside a very common line. Each shard emits every distinct window
   of its salted fragments once, however many near-duplicates contain it, and these are processed
   recursively with longer anchors. The final anchor is the whole window, so only exact duplicates
   share it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.llm.corpus import (
    Corpus,
    group_by_shard,
    lean_settings,
    get_shuffle_partitions,
    text_or_empty,
    hint_hash_join,
)
from houselights.llm.ragged import GOLDEN_RATIO_64, RaggedArray, mix, find_run_bounds
from houselights.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from houselights.llm.text import sliding_uint64, slice_by_bytes
from houselights.operators.joins import skew_safe_join
from houselights.sources.scratch import frees_scratch, materialize

# Building a shard's arrays takes about 60 bytes of memory per input byte.
SHARD_BYTES = 1 << 20
# Maximum fraction of a shard that a single anchor may occupy.
_ANCHOR_FRACTION = 1 / 4
_MAX_FRAGMENT_WINDOWS = 1024
# Windows per block when computing anchors, sized to keep the arrays in the CPU cache.
_BLOCK_SIZE = 1 << 15


def remove_repeats(
    docs: DataFrame, window: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add `repeats`, the duplicate (`start`, `end`) byte ranges, and `remainder`, the other bytes.

    A byte of UTF-8 text is removed if it lies in a substring of `window` bytes that also occurs
    elsewhere, in the same document or another. All occurrences are removed, including overlapping
    ones, and matches never cross document boundaries. Ranges are maximal and sorted. `remainder`
    is binary because a range can split a multi-byte character. Nothing is removed from null texts
    or texts shorter than the window; duplicate rows count as separate occurrences. `shard_bytes`
    limits memory usage and does not affect the result.
    """
    if window < 1:
        raise ValueError("The window must have at least one byte.")
    corpus = Corpus.of(docs)
    text = text_or_empty().cast("binary")
    texts = corpus.select(text).toDF("key", "text")
    with lean_settings(docs.sparkSession):
        spans = _find_repeated_spans(texts, window, shard_bytes)
    annotated = corpus.attach(spans.toDF("row", "repeats"))
    annotated = annotated.withColumn("repeats", F.coalesce("repeats", F.array()))
    return annotated.withColumn(
        "remainder", F.arrow_udf(_remove_spans, "binary")(text, "repeats")
    )


@frees_scratch
def _find_repeated_spans(texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    anchor_lengths = sorted({math.ceil(window / 8), window - window // 12, window})
    return _find_spans(texts, window, anchor_lengths, shard_bytes)


def _find_spans(
    texts: DataFrame, window: int, anchor_lengths: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return `key` and merged `spans` for each input row (`key`, `text`) that contains repeats."""
    anchor_length, *remaining_lengths = anchor_lengths
    fragments = _shared_fragments(texts, window, anchor_length)
    distinct = materialize(_fetch_distinct_fragments(fragments, texts))

    anchor_sizes = distinct.groupBy("anchor").agg(F.sum("length").alias("bytes"))
    n_parts = F.ceil(F.col("bytes") / (shard_bytes * _ANCHOR_FRACTION))
    is_skewed = F.lit(bool(remaining_lengths)) & (n_parts > 1)
    total_bytes, n_skewed = anchor_sizes.agg(
        F.zeroifnull(F.sum("bytes")), F.count_if(is_skewed)
    ).first()
    n_shards = max(total_bytes // shard_bytes + 1, get_shuffle_partitions(texts))
    if n_skewed:
        skewed_anchors = materialize(
            anchor_sizes.where(is_skewed).select("anchor", n_parts.alias("parts"))
        )
        with_parts = skew_safe_join(distinct, skewed_anchors, "anchor").fillna(
            {"parts": 1}
        )
        shard_results = materialize(_search_shards(with_parts, window, n_shards))
        cross_shard = _find_spans(
            materialize(_explode_pieces(shard_results)),
            window,
            remaining_lengths,
            shard_bytes,
        )
        cross_shard = cross_shard.select("key.digest", _shift_spans(F.col("key.start")))
        matches = _collect_spans_by_key(
            shard_results.where(F.size("spans") > 0)
            .select("key", "spans")
            .union(cross_shard)
        )
    else:
        matches = _search_shards(
            distinct.withColumn("parts", F.lit(1)), window, n_shards
        )

    matches = matches.select(F.col("key").alias("digest"), "spans")
    matched_fragments = skew_safe_join(fragments, matches, "digest", "inner")
    return _collect_spans_by_key(
        matched_fragments.select("key", _shift_spans(F.col("start")))
    )


@frees_scratch
def _shared_fragments(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Return the fragments whose anchor occurs more than once."""
    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, start bigint, "
        "length bigint, anchor bigint, recurs boolean, digest binary"
    )
    fragments = materialize(
        texts.mapInArrow(partial(_split_into_fragments, window, anchor_length), schema)
    )
    occurrences = F.sum(1 + F.col("recurs").cast("int"))
    anchor_counts = fragments.groupBy("anchor").agg(occurrences.alias("occurrences"))
    shared_anchors = anchor_counts.where(F.col("occurrences") > 1).select("anchor")
    return skew_safe_join(
        fragments.drop("recurs"), shared_anchors, "anchor", "left_semi"
    )


def _fetch_distinct_fragments(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate fragments, returning `key` (digest), `anchor`, `copies`, `length` and `text`."""
    distinct = fragments.groupBy("digest", "anchor", "length").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("first")
    )
    metadata = F.struct("digest", "anchor", "copies", "length", "first.start")
    fragments_by_text = distinct.groupBy("first.key").agg(
        F.collect_list(metadata).alias("wanted")
    )
    sources = texts.join(hint_hash_join(fragments_by_text), "key").select(
        "text", "wanted"
    )
    schema = "key binary, anchor bigint, copies bigint, length bigint, text binary"
    return sources.mapInArrow(_extract_fragments, schema)


def _search_shards(fragments: DataFrame, window: int, n_shards: int) -> DataFrame:
    """Return each fragment's `spans` that repeat within its shard, and `pieces` for the next pass.

    Only fragments with a salted anchor (`parts` > 1) produce pieces. A piece is a run of windows
    whose first occurrence in the shard is in that fragment.
    """

    def search_shard(shard: pa.Table) -> pa.Table:
        texts = RaggedArray.of_bytes(shard["text"].combine_chunks())
        is_repeated, is_first = _find_repeated_windows(
            texts, shard["copies"].to_numpy(), window
        )

        span_starts, ends = texts.runs(is_repeated)
        fragment_offsets = span_starts.spread(texts.bounds[:-1])
        fields = [
            span_starts.values - fragment_offsets,
            ends - fragment_offsets + window - 1,
        ]
        spans = span_starts.to_lists(
            pa.StructArray.from_arrays(fields, ["start", "end"])
        )

        piece_starts, ends = texts.runs(
            is_first & texts.spread(shard["parts"].to_numpy() > 1)
        )
        ranges = zip(piece_starts.values.tolist(), (ends + window - 1).tolist())
        data = pa.array(
            [texts.values[start:end].tobytes() for start, end in ranges], pa.binary()
        )
        fields = [piece_starts.values - piece_starts.spread(texts.bounds[:-1]), data]
        pieces = piece_starts.to_lists(
            pa.StructArray.from_arrays(fields, ["start", "text"])
        )

        result = pa.table({"key": shard["key"], "spans": spans, "pieces": pieces})
        return result.filter(span_starts.sizes + piece_starts.sizes > 0)

    base_shard = F.pmod(F.xxhash64("anchor"), n_shards)
    salt = F.pmod(F.xxhash64("key"), "parts")
    sharded = fragments.withColumn(
        "shard", F.pmod(base_shard + salt, n_shards).cast("int")
    )
    schema = (
        "key binary, spans array<struct<start: bigint, end: bigint>>, "
        "pieces array<struct<start: bigint, text: binary>>"
    )
    return group_by_shard(sharded.drop("anchor", "length"), "shard").applyInArrow(
        search_shard, schema
    )


def _explode_pieces(shard_results: DataFrame) -> DataFrame:
    """Explode `pieces` into (`key`, `text`) rows, keyed by fragment digest and offset within it."""
    pieces = shard_results.select(F.col("key").alias("digest"), F.inline("pieces"))
    return pieces.select(F.struct("digest", "start").alias("key"), "text")


def _find_repeated_windows(
    texts: RaggedArray, copies: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of where repeated windows start in a shard, and where each window first occurs.

    Suffixes that start with the same window are adjacent in the suffix array. Each is weighted by
    its fragment's copy count, or by zero if the window extends past the end of the fragment.
    """
    suffixes = build_suffix_array(texts.values)
    lcp = compute_permuted_lcp(texts.values, suffixes)[suffixes]
    remaining_bytes = texts.spread(texts.bounds[1:]) - np.arange(len(suffixes))
    counts = np.where(remaining_bytes >= window, texts.spread(copies), 0)[suffixes]
    groups = RaggedArray(counts, np.append(np.flatnonzero(lcp < window), len(suffixes)))
    is_repeated = np.zeros(len(suffixes), bool)
    is_repeated[suffixes[groups.spread(groups.reduce(counts) > 1) & (counts > 0)]] = (
        True
    )
    # Groups with no complete window write to an extra trailing slot, which is discarded.
    is_first = np.zeros(len(suffixes) + 1, bool)
    is_first[
        groups.reduce(np.where(counts > 0, suffixes, len(suffixes)), np.minimum)
    ] = True
    return is_repeated, is_first[:-1]


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _shift_spans(offset: Column) -> Column:
    shifted = F.transform(
        "spans", lambda span: _make_span(span["start"] + offset, span["end"] + offset)
    )
    return shifted.alias("spans")


def _collect_spans_by_key(matches: DataFrame) -> DataFrame:
    """Group by `key` and merge each group's `spans` into a single array."""
    grouped = matches.groupBy("key").agg(
        F.flatten(F.collect_list("spans")).alias("spans")
    )
    # Sorting starts and ends independently preserves coverage and eliminates nested spans.
    sorted_spans = F.zip_with(
        F.sort_array("spans.start"), F.sort_array("spans.end"), _make_span
    )
    return grouped.withColumn("spans", sorted_spans).withColumn(
        "spans", _merge_spans(F.col("spans"))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. The input must be sorted, with no nested spans."""

    def has_gap_before(i: Column) -> Column:
        return F.coalesce(
            F.get(spans, i - 1)["end"] < F.get(spans, i)["start"], F.lit(True)
        )

    first_spans = F.filter(spans, lambda _, i: has_gap_before(i))
    last_spans = F.filter(spans, lambda _, i: has_gap_before(i + 1))
    return F.zip_with(
        first_spans,
        last_spans,
        lambda first, last: _make_span(first["start"], last["end"]),
    )


def _split_into_fragments(
    window: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each text into fragments and yield their metadata."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            rows = batch[row_slice]
            texts = RaggedArray.of_bytes(rows["text"])
            blocks = [
                _find_block_fragments(texts, block_start, window, anchor_length)
                for block_start in range(0, len(texts.values) - window + 1, _BLOCK_SIZE)
            ]
            if not blocks:
                continue
            row_indices, starts, ends, anchors, recurs = map(
                np.concatenate, zip(*blocks)
            )
            data = memoryview(texts.values)
            ranges = zip(starts.tolist(), ends.tolist())
            digests = [xxhash.xxh3_128_digest(data[start:end]) for start, end in ranges]
            yield pa.record_batch(
                {
                    "key": rows["key"].take(row_indices),
                    "start": starts - texts.bounds[row_indices],
                    "length": ends - starts,
                    "anchor": anchors.view(np.int64),
                    "recurs": recurs,
                    "digest": pa.array(digests, pa.binary()),
                }
            )


def _find_block_fragments(
    texts: RaggedArray, first: int, window: int, anchor_length: int
) -> tuple:
    """Return the row index, start, end, anchor and `recurs` flag of each fragment in a block.

    The block starts at byte offset `first`. `recurs` is true if the anchor repeats in the fragment.
    """
    hashes = _hash_substrings(
        texts.values[first : first + _BLOCK_SIZE + window - 1], anchor_length
    )
    anchors = _sliding_minimum(hashes, window - anchor_length + 1)
    n_windows = len(anchors)

    text_bounds = texts.bounds - first
    text_splits = np.clip(
        np.concatenate([text_bounds, text_bounds - window + 1]), 0, n_windows
    )
    splits = np.union1d(find_run_bounds(anchors), text_splits)
    parts = RaggedArray.counting(-(np.diff(splits) // -_MAX_FRAGMENT_WINDOWS))
    splits = np.append(
        parts.spread(splits[:-1]) + parts.values * _MAX_FRAGMENT_WINDOWS, n_windows
    )

    # An anchor recurs if it is the first substring of one window and still anchors the next.
    recurs_in_next = np.append(
        (hashes[: n_windows - 1] == anchors[:-1]) & (anchors[1:] == anchors[:-1]), False
    )
    recurs = np.logical_or.reduceat(recurs_in_next, splits[:-1])
    starts = first + splits[:-1]
    ends = first + splits[1:] + window - 1
    row_indices = np.searchsorted(texts.bounds, starts, "right") - 1
    in_bounds = ends <= texts.bounds[row_indices + 1]
    return tuple(
        field[in_bounds]
        for field in (row_indices, starts, ends, anchors[splits[:-1]], recurs)
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes using prefix doubling."""
    prefix_length = min(length, 8)
    hashes = mix(
        sliding_uint64(data)[: len(data) - prefix_length + 1]
        << np.uint64(64 - 8 * prefix_length)
    )
    while prefix_length < length:
        step = min(prefix_length, length - prefix_length)
        combined = hashes[:-step] * GOLDEN_RATIO_64
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes = combined
        prefix_length = prefix_length + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the fragments listed in the `wanted` column from their source texts."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            texts, metadata = (
                RaggedArray.of_bytes(batch["text"][row_slice]),
                batch["wanted"][row_slice],
            )
            digests, anchors, copies, lengths, starts = metadata.flatten().flatten()
            offsets = (
                np.repeat(texts.bounds[:-1], metadata.value_lengths())
                + starts.to_numpy()
            )
            ranges = zip(offsets.tolist(), lengths.to_pylist())
            fragments = [
                texts.values[offset : offset + length].tobytes()
                for offset, length in ranges
            ]
            columns = [
                digests,
                anchors,
                copies,
                lengths,
                pa.array(fragments, pa.binary()),
            ]
            yield pa.record_batch(
                columns, ["key", "anchor", "copies", "length", "text"]
            )


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Remove the byte ranges in `repeats` from each text."""

    def strip_spans(text: np.ndarray, spans: list[dict]) -> bytes:
        starts = [0, *[span["end"] for span in spans]]
        ends = [*[span["start"] for span in spans], len(text)]
        return b"".join(text[start:end].data for start, end in zip(starts, ends))

    remainders = map(strip_spans, RaggedArray.of_bytes(texts), repeats.to_pylist())
    return pa.array(remainders, pa.binary(), size=len(texts))
