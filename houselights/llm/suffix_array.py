"""Build a shard's suffix array and permuted longest common prefix (PLCP) array.

See Nong, Zhang and Chan (2009) for induced sorting (SA-IS), and Kärkkäinen, Manzini and Puglisi
(2009) for PLCP. The text ends in an implicit sentinel that is smaller than every symbol.

A suffix is S-type if it is smaller than the next suffix in the text, and L-type otherwise. An LMS
(leftmost S-type) suffix is an S-type suffix preceded by an L-type one.
"""

from __future__ import annotations

import numpy as np

from houselights.llm.ragged import RaggedArray, sizes_to_bounds, find_run_bounds
from houselights.llm.text import sliding_uint64

# Marks a slot that the current scan has not filled yet.
_PENDING = -1
# Below this many slots, a scalar loop is faster than a vectorised scan.
_SMALL_BATCH_SIZE = 96


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order. Symbols must be small non-negative integers."""
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    text = text.astype(np.int32, copy=False)
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)

    lms_by_symbol = (
        np.sort(text[lms_positions].astype(np.int64) << 32 | lms_positions) & 0xFFFFFFFF
    )
    initial_order = _induced_sort(text, is_s_type, lms_by_symbol)
    if len(lms_positions) < 2:
        return initial_order
    lms_indices = np.cumsum(is_lms, dtype=np.int32) - 1
    lms_order = lms_indices[initial_order[is_lms[initial_order]]]
    del initial_order, lms_indices
    ranks = _rank_lms_substrings(text, lms_positions, lms_order)
    if ranks.max() + 1 < len(ranks):
        lms_order = build_suffix_array(ranks)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def compute_permuted_lcp(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in the suffix array, in text order.

    `text` must be a byte array. If both suffixes are preceded by the same byte, then
    `plcp[i] = plcp[i - 1] - 1`, so only the other (irreducible) positions are compared directly.
    """
    size = len(text)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (text[:-1] == text[predecessors[1:] - 1]) & (
        predecessors[1:] % size != 0
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _compute_match_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols is classified by the next symbol."""
    run_bounds = find_run_bounds(text)
    symbols = text[run_bounds[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], False), np.diff(run_bounds))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the LMS substrings, given their sorted order."""
    # The last substring contains the sentinel, so give it a unique length.
    starts = lms_positions[lms_order]
    lengths = np.append(np.diff(lms_positions) + 1, 0)[lms_order]
    differs = lengths[1:] != lengths[:-1]
    offsets = RaggedArray.counting(np.where(differs, 0, lengths[1:]))
    previous, current = (
        text[offsets.spread(base) + offsets.values]
        for base in (starts[:-1], starts[1:])
    )
    differs |= offsets.reduce(previous != current, np.logical_or)
    ranks = np.empty(len(lms_order), np.int32)
    ranks[lms_order] = sizes_to_bounds(differs)
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the LMS order, with an L-type and an S-type scan."""
    sizes = np.bincount(2 * text + is_s_type, minlength=2 * int(text.max()) + 2)
    bucket_bounds = sizes_to_bounds(sizes)[::2]
    is_s_slot = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)

    # Suffix 0 induces nothing, so use it as a placeholder in slots the first scan must skip.
    slots = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    symbols = text[sorted_lms]
    cumulative_counts = np.cumsum(
        np.bincount(symbols, minlength=len(bucket_bounds) - 1)
    )
    slots[
        (bucket_bounds[1:] - cumulative_counts)[symbols] + np.arange(len(sorted_lms))
    ] = sorted_lms
    # The sentinel sorts before all slots and induces the last suffix.
    heads = bucket_bounds[:-1].copy()
    slots[heads[text[-1]]] = len(text) - 1
    heads[text[-1]] += 1
    _scan(slots, np.where(is_s_type, -1, text), heads)

    slots = np.where(is_s_slot[::-1], _PENDING, slots[::-1])
    _scan(slots, np.where(is_s_type, text, -1), len(text) - bucket_bounds[1:])
    return slots[::-1]


def _scan(slots: np.ndarray, symbols: np.ndarray, heads: np.ndarray) -> None:
    """For each suffix `i` in `slots`, insert suffix `i - 1` at the head of its symbol's bucket.

    Suffixes with a negative symbol are left to the other scan. All slots before the first pending
    one are final, so they can be processed as a batch.
    """
    prev_symbols = np.concatenate([np.full(1, -1, np.int32), symbols[:-1]])
    slot_view, prev_symbol_view, head_view = map(
        memoryview, (slots, prev_symbols, heads)
    )
    position, batch_size = 0, _SMALL_BATCH_SIZE
    while position < len(slots):
        batch = slots[position : position + 4 * batch_size]
        min_index = batch.argmin()
        if batch[min_index] == _PENDING:
            batch = batch[:min_index]
        if len(batch) >= _SMALL_BATCH_SIZE:
            _append_to_buckets(slots, batch, prev_symbols.take(batch), heads)
        else:
            for suffix in slot_view[position : position + _SMALL_BATCH_SIZE]:
                symbol = prev_symbol_view[suffix]
                if symbol >= 0:
                    slot_view[head_view[symbol]] = suffix - 1
                    head_view[symbol] += 1
        step = max(len(batch), _SMALL_BATCH_SIZE)
        position = position + step
        batch_size = min(step, 1 << 13)


def _append_to_buckets(
    slots: np.ndarray, batch: np.ndarray, symbols: np.ndarray, heads: np.ndarray
) -> None:
    """For each suffix `i` in `batch`, append suffix `i - 1` to its bucket, preserving order."""
    (valid_indices,) = (symbols >= 0).nonzero()
    keys = symbols[valid_indices].astype(np.int64) << 32 | valid_indices
    keys.sort()
    symbols = keys >> 32
    positions = np.arange(len(keys))
    run_starts = positions.copy()
    run_starts[1:] *= symbols[1:] != symbols[:-1]
    positions += heads[symbols] - np.maximum.accumulate(run_starts)
    slots[positions] = batch[keys & 0xFFFFFFFF] - 1
    np.add.at(heads, symbols, 1)


def _compute_match_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of offsets, comparing eight bytes at a time."""
    chunks = sliding_uint64(text)
    max_lengths = len(text) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    offset = 0
    while len(active_pairs):
        difference = (
            chunks[left[active_pairs] + offset] ^ chunks[right[active_pairs] + offset]
        )
        lengths[active_pairs] += np.bitwise_count(~difference & (difference - 1)) >> 3
        offset += 8
        active_pairs = active_pairs[
            (difference == 0) & (max_lengths[active_pairs] > offset)
        ]
    return np.minimum(lengths, max_lengths)
