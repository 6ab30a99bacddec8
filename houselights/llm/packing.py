"""Pack documents into training sequences with best-fit decreasing over a length histogram.

Pieces of equal length are interchangeable, so bin packing runs on counts: planning time and plan
size depend on the sequence capacity, not on the number of documents. Each piece is then assigned
to a planned slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.llm.corpus import (
    broadcast_with_code,
    lean_settings,
    text_or_empty,
    with_offsets,
)
from houselights.llm.ragged import RaggedArray, sizes_to_bounds
from houselights.llm.text import slice_by_bytes
from houselights.llm.tokens import Encoder
from houselights.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 1024
_ENCODE_CHUNK_SIZE = 1 << 21


class SlotAllocation(NamedTuple):
    """Slots in consecutive sequences for `count` pieces of one length, starting at `first_rank`.

    Each sequence holds `per_sequence` of these pieces, stored contiguously from `first_offset`.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). Every piece after a document's first has `capacity` tokens. A null
    or empty text yields one piece containing only `end_id`. Duplicate rows are split independently.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = broadcast_with_code(docs.sparkSession, Encoder(tokenizer_json))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _ENCODE_CHUNK_SIZE):
                ids = encoder.value.encode(batch["text"][chunk])
                pieces = RaggedArray.counting(ids.sizes // capacity + 1)
                ends = (
                    pieces.spread(ids.sizes % capacity + 1) + pieces.values * capacity
                )
                lengths = np.minimum(ends, capacity)
                terminated_ids = np.insert(ids.values, ids.bounds[1:], end_id)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(pieces.owners()),
                        "piece": pieces.values.astype(np.int32),
                        "start": ends - lengths,
                        "length": lengths,
                        "ids": RaggedArray(
                            terminated_ids, sizes_to_bounds(lengths)
                        ).to_binary(),
                    }
                )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty())
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts.toDF("doc_id", "text").mapInArrow(tokenize_batches, schema)


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add `sequence_id` and `offset` to each row. `length` must be between 1 and `capacity`.

    Sequences are packed by best-fit decreasing, numbered from 0 and filled from offset 0 without
    gaps. Equal-length pieces are assigned in pseudorandom order; duplicate rows get separate slots.
    """
    spark = pieces.sparkSession
    random_key = F.xxhash64(F.monotonically_increasing_id())
    rows = pieces.select(
        F.struct("*").alias("piece"), "length", random_key.alias("draw")
    )
    with lean_settings(spark):
        rows = materialize(rows)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    plan = np.array(plan_best_fit(histogram, capacity), np.int64).reshape(
        -1, len(SlotAllocation._fields)
    )
    slots = spark.createDataFrame(pa.table(list(plan.T), SlotAllocation._fields))
    ranked = with_offsets(rows, ["length"], ["draw"], F.lit(1), "rank")
    packed = ranked.join(F.broadcast(slots), "length")
    packed = packed.withColumn("place", F.col("rank") - F.col("first_rank"))
    packed = packed.where(F.col("place").between(0, F.col("count") - 1))
    piece = (
        F.col("piece")
        .withField("sequence_id", F.expr("first_sequence + place div per_sequence"))
        .withField("offset", F.expr("first_offset + place % per_sequence * length"))
    )
    return packed.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its concatenated `ids` and piece `lengths` in offset order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.length").alias("lengths")
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Build a best-fit decreasing packing plan from the piece count for each length.

    Consecutive sequences with the same layout are tracked as one run. Each length splits at most
    one run into three, and a sequence holds fewer than `sqrt(2 * capacity)` distinct lengths, so
    the plan has fewer than `3 * capacity ** 1.5` entries for any corpus.
    """
    plan = []
    # Each run is (free space, first sequence, number of sequences). All sequences start empty.
    available, deferred = [(capacity, 0, sum(histogram.values()))], []
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        available += [run for run in deferred if run[0] >= length]
        deferred = [run for run in deferred if 0 < run[0] < length]
        heapq.heapify(available)
        rank = 0
        while rank < n_pieces:
            free_space, first_seq, run_size = heapq.heappop(available)
            # The best-fit sequence remains the best fit until this length no longer fits in it.
            per_seq = min(free_space // length, n_pieces - rank)
            n_used = min(run_size, (n_pieces - rank) // per_seq)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    n_used * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free_space,
                )
            )
            deferred.append((free_space - per_seq * length, first_seq, n_used))
            if n_used < run_size:
                heapq.heappush(
                    available, (free_space, first_seq + n_used, run_size - n_used)
                )
            rank += n_used * per_seq
    return plan
