"""Candidate generation for the similarity join: find sets whose sketches share a block.

This is prefix filtering. By the pigeonhole principle, a set that differs from every similar set in
at most `d` blocks shares one of its first `d + 1` blocks with each of them, under any global block
order. With the rarest blocks first, most sets have that many unique blocks and are pruned, and
boilerplate does not produce candidate pairs.

There is a key for nearly every shingle in the corpus, and nearly all occur once. Keys are therefore
shuffled as packed binary payloads, and only shared keys are expanded into rows. Near duplicates
share hundreds of keys, so keys that occur in exactly the same rows collapse into one weighted key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from houselights.llm.corpus import group_by_shard, get_shuffle_partitions
from houselights.llm.parity import Similarity
from houselights.llm.ragged import GOLDEN_RATIO_64, RaggedArray, mix, find_run_bounds
from houselights.llm.text import slice_by_bytes, make_struct_array, text_udf
from houselights.operators.joins import skew_safe_join
from houselights.sources.scratch import frees_scratch, materialize

# Approximate number of keys checked for duplicates at once, at 60 bytes of memory per key.
KEYS_PER_SHARD = 1 << 20
_PACK_CHUNK_SIZE = 1 << 22
_SIDES = (0, 1)
# A key is hot if it occurs in more than this many rows within one chunk of texts.
_HOT_KEY_THRESHOLD = 4
# Payload kinds: regular keys, markers that flag keys as hot, or the rows of hot keys.
_ORDINARY, _NOTICE, _HOT = range(3)


def compute_set_metadata(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Replace `text` with its set's `size`, `digest`, `max_difference` and `n_keys` per side."""

    def compute_metadata(batch: pa.Array) -> pa.Array:
        sets = similarity.shingles(batch)
        key_counts = np.column_stack(
            [similarity.block_keys(sets, side).sizes for side in _SIDES]
        )
        return make_struct_array(
            size=sets.sizes,
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            max_difference=similarity.max_difference(sets.sizes),
            n_keys=pa.array(key_counts.tolist(), pa.list_(pa.int64())),
        )

    schema = "size bigint, digest binary, max_difference bigint, n_keys array<bigint>"
    metadata = texts.withColumn("text", text_udf(compute_metadata, schema)("text"))
    return metadata.select("*", "text.*").drop("text")


@frees_scratch
def candidate_buckets(
    texts: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return `key`, `row` and `centrality` such that any two similar sets share a key.

    `texts` has `row` and `text` for the whole corpus. `sets` has one metadata row per distinct
    set, with its number of `copies`. A set's centrality is the mean frequency of its blocks.
    """
    n_keys = F.col("n_keys")[0] + F.col("n_keys")[1]
    total_keys = sets.agg(F.sum(n_keys * F.col("copies"))).first()[0] or 0
    per_side = max(total_keys // KEYS_PER_SHARD, get_shuffle_partitions(sets)) // 2 + 1

    sides = sets.select(
        "row", "max_difference", F.posexplode("n_keys").alias("side", "n_keys")
    )
    sides = sides.withColumn("spare", F.col("n_keys") - F.col("max_difference") - 1)
    candidates = _find_shared_keys(texts, similarity, per_side).join(
        sides, ["row", "side"]
    )
    candidates = materialize(candidates.where(F.col("n_recurring") > F.col("spare")))

    weighted_keys = F.inline(F.arrays_zip("keys", "weights")).alias("key", "weight")
    postings = candidates.select("row", "side", "spare", "n_keys", weighted_keys)
    shared_keys = postings.groupBy("key").count().where(F.col("count") > 1)
    by_count_desc = Window.partitionBy("row", "side").orderBy(F.desc("count"), "key")
    running_window = by_count_desc.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = by_count_desc.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = skew_safe_join(postings, shared_keys, "key", "inner").withColumns(
        {
            "rank": F.sum("weight").over(running_window),
            "total": F.sum(F.col("weight") * F.col("count")).over(full_window),
        }
    )
    prefix_keys = ranked.where(F.col("rank") > F.col("spare"))
    return prefix_keys.select(
        "key", "row", (F.col("total") / F.col("n_keys")).alias("centrality")
    )


def _find_shared_keys(
    texts: DataFrame, similarity: Similarity, per_side: int
) -> DataFrame:
    """Return the `keys` shared with at least one other row, for each `row` and `side`.

    `weights` gives the number of original keys each one represents, and `n_recurring` is their sum.
    Keys are truncated to a shard ID plus 32 bits. The shard count scales with the corpus, so about
    one key in 4,000 collides. Collisions cost extra work but cause no false negatives.
    """

    def process_shard(parcels: pa.Table) -> pa.Table:
        return _find_shared_keys_in_shard(parcels, 2 * per_side)

    schema = "route int, shard bigint, kind int, rows binary, codes binary"
    # Sort so that a retried task produces identical payloads.
    sorted_texts = texts.sortWithinPartitions("row")
    payloads = sorted_texts.mapInArrow(
        partial(_pack_keys_by_shard, similarity, per_side), schema
    )
    schema = "home int, rows binary, keys binary"
    shared_payloads = group_by_shard(payloads, "route").applyInArrow(
        process_shard, schema
    )
    schema = "row bigint, side int, n_recurring bigint, keys array<bigint>, weights array<bigint>"
    return group_by_shard(shared_payloads, "home").applyInArrow(
        _unpack_shared_keys, schema
    )


def _pack_keys_by_shard(
    similarity: Similarity, per_side: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack the keys of each chunk of texts into one payload per shard and payload kind.

    To avoid skew, a key that is hot within a chunk is sent to its shard only once, as a marker.
    Its rows all take the same salted route, so the receiving task still detects it as shared.
    """
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _PACK_CHUNK_SIZE):
            row_ids, keys = _compute_batch_keys(batch[chunk], similarity, per_side)
            if len(keys):
                key_indices, _ = pd.factorize(keys)
                is_first = np.diff(np.maximum.accumulate(key_indices), prepend=-1) > 0
                is_hot = np.bincount(key_indices)[key_indices] > _HOT_KEY_THRESHOLD
                salt = int(mix(row_ids[:1].view(np.uint64))[0] >> 32)
                for kind, mask in ((_ORDINARY, ~is_hot), (_NOTICE, is_hot & is_first)):
                    yield _build_shard_payloads(
                        row_ids[mask], keys[mask], kind, 2 * per_side, salt=0
                    )
                yield _build_shard_payloads(
                    row_ids[is_hot], keys[is_hot], _HOT, 2 * per_side, salt
                )


def _compute_batch_keys(
    batch: pa.RecordBatch, similarity: Similarity, per_side: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row IDs and keys. A key's upper 32 bits are its shard ID, whose parity is the side."""
    row_ids, keys = [], []
    for chunk in slice_by_bytes(batch["text"]):
        sets = similarity.shingles(batch["text"][chunk])
        for side in _SIDES:
            block_keys = similarity.block_keys(sets, side)
            shards = ((block_keys.values >> 32) * np.uint64(per_side) >> 32) * 2 + side
            row_ids.append(block_keys.spread(batch["row"][chunk].to_numpy()))
            keys.append((shards << 32 | block_keys.values & 0xFFFFFFFF).view(np.int64))
    return np.concatenate(row_ids), np.concatenate(keys)


def _build_shard_payloads(
    row_ids: np.ndarray, keys: np.ndarray, kind: int, n_shards: int, salt: int
) -> pa.RecordBatch:
    order, shards, bounds = _argsort_groups(keys >> 32)
    return pa.record_batch(
        {
            "route": ((shards + salt) % n_shards).astype(np.int32),
            "shard": shards,
            "kind": np.full(len(shards), kind, np.int32),
            "rows": RaggedArray(row_ids[order], bounds).to_binary(),
            "codes": RaggedArray(keys.astype(np.uint32)[order], bounds).to_binary(),
        }
    )


def _find_shared_keys_in_shard(parcels: pa.Table, n_row_shards: int) -> pa.Table:
    """Find keys that occur more than once and repack them into payloads sharded by row ID."""
    row_ids = RaggedArray.of_bytes(parcels["rows"].combine_chunks()).values.view(
        np.int64
    )
    codes = RaggedArray.of_bytes(parcels["codes"].combine_chunks())
    keys = np.repeat(parcels["shard"].to_numpy() << 32, codes.sizes // 4)
    keys |= codes.values.view(np.uint32)
    is_shared = pd.Index(keys).duplicated(keep=False)
    kinds = np.repeat(parcels["kind"].to_numpy(), codes.sizes // 4)[is_shared]
    row_ids, keys = row_ids[is_shared], _rekey_by_row_set(
        row_ids[is_shared], keys[is_shared], kinds != _ORDINARY
    )
    row_ids, keys = row_ids[kinds != _NOTICE], keys[kinds != _NOTICE]
    row_shards = mix(row_ids.view(np.uint64)) % np.uint64(n_row_shards)
    order, row_shards, bounds = _argsort_groups(row_shards.view(np.int64))
    packed = [
        RaggedArray(column[order], bounds).to_binary() for column in (row_ids, keys)
    ]
    return pa.table([row_shards.astype(np.int32), *packed], ["home", "rows", "keys"])


def _rekey_by_row_set(
    row_ids: np.ndarray, keys: np.ndarray, is_hot: np.ndarray
) -> np.ndarray:
    """Replace each key with a hash of the row IDs it occurs in, preserving its side bit.

    Keys that are hot in any chunk are left unchanged, since no single task sees all of their rows.
    """
    key_indices, unique_keys = pd.factorize(keys)
    row_set_hashes = np.zeros(len(unique_keys), np.uint64)
    np.add.at(
        row_set_hashes, key_indices, mix(row_ids.view(np.uint64) + GOLDEN_RATIO_64)
    )
    side_bit = 1 << 32
    new_keys = row_set_hashes.view(np.int64) & ~side_bit | unique_keys & side_bit
    new_keys[key_indices[is_hot]] = keys[is_hot]
    return new_keys[key_indices]


def _unpack_shared_keys(parcels: pa.Table) -> pa.Table:
    row_ids, keys = (
        RaggedArray.of_bytes(parcels[name].combine_chunks()).values.view(np.int64)
        for name in ("rows", "keys")
    )
    row_indices, row_ids = pd.factorize(row_ids)
    order, group_ids, bounds = _argsort_groups(2 * row_indices + (keys >> 32 & 1))
    grouped_keys = RaggedArray(keys[order], bounds)
    for group in grouped_keys:
        group.sort()
    run_bounds = find_run_bounds(grouped_keys.owners(), grouped_keys.values)
    unique_keys = RaggedArray(
        grouped_keys.values[run_bounds[:-1]], np.searchsorted(run_bounds, bounds)
    )
    return pa.table(
        {
            "row": row_ids[group_ids // 2],
            "side": group_ids.astype(np.int32) % 2,
            "n_recurring": grouped_keys.sizes,
            "keys": unique_keys.to_hashes(),
            "weights": unique_keys.to_lists(pa.array(np.diff(run_bounds))),
        }
    )


def _argsort_groups(group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a stable argsort of small non-negative IDs, the distinct IDs, and the group bounds."""
    packed = np.sort(group_ids << 32 | np.arange(len(group_ids)))
    bounds = find_run_bounds(packed >> 32)
    return packed & 0xFFFFFFFF, packed[bounds[:-1]] >> 32, bounds
