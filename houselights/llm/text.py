"""Word splitting and hashing for batches of texts, and batch slicing to limit task memory."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from houselights.llm.ragged import RaggedArray, mix, find_run_bounds

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Approximate bytes of text a task processes at a time. A longer text is still processed whole.
SLICE_BYTES = 1 << 19


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices of about `target_bytes` each, without splitting any text."""
    bounds = find_run_bounds(RaggedArray.of_bytes(texts).bounds[:-1] // target_bytes)
    return [slice(start, end) for start, end in pairwise(bounds.tolist())] or [
        slice(0, 0)
    ]


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to a text column, one slice at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including `len(data)`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


class Words:
    """The words in a batch of texts, stored as byte ranges. `starts` has one row per text."""

    def __init__(self, texts: RaggedArray, word_mask: np.ndarray):
        self.texts = texts
        self.starts, self.ends = texts.runs(word_mask)
        self.lengths = self.ends - self.starts.values
        self._eights = sliding_uint64(texts.values)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Lowercase ASCII letters and split on ASCII whitespace."""
        lowercased = RaggedArray.of_bytes(pc.ascii_lower(texts))
        data = lowercased.values
        return cls(lowercased, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r"))

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> Words:
        """Extract lowercased alphanumeric words. The texts must be valid UTF-8.

        Non-ASCII characters count as letters, except for Latin-1 symbols and general punctuation.
        """
        lowercased = RaggedArray.of_bytes(pc.utf8_lower(texts))
        data = lowercased.values
        word_mask = (
            (data > 127)
            | _in_char_range(data, "a", "z")
            | _in_char_range(data, "0", "9")
        )
        latin1_starts = np.flatnonzero(data == 0xC2)
        three_byte_starts = np.flatnonzero(data == 0xE2)
        word_mask[latin1_starts[:, None] + np.arange(2)] = False
        word_mask[
            three_byte_starts[data[three_byte_starts + 1] <= 0x81, None] + np.arange(3)
        ] = False
        return cls(lowercased, word_mask)

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, grouped by text."""
        starts = self.starts.values
        hashes = mix(self._chunks(starts, self.lengths)) + self.lengths.view(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        tail_indices = RaggedArray.counting((self.lengths[long_words] - 1) // 8)
        offsets = tail_indices.spread(starts[long_words] + 8) + 8 * tail_indices.values
        chunks = self._chunks(
            offsets, tail_indices.spread(self.ends[long_words]) - offsets
        )
        hashes[long_words] += RaggedArray(chunks, tail_indices.bounds).hashes()
        return RaggedArray(mix(hashes), self.starts.bounds)

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first `size` bytes (at most eight) of each word as an integer."""
        return self._chunks(self.starts.values, np.minimum(self.lengths, size))

    def suffixes(self, size: int) -> np.ndarray:
        """Return the last `size` bytes (at most eight) of each word as an integer."""
        sizes = np.minimum(self.lengths, size)
        return self._chunks(self.ends - sizes, sizes)

    def in_code_points(self, *byte_offsets: np.ndarray) -> list[np.ndarray]:
        """Convert byte offsets within the batch to code point offsets."""
        continuations = np.flatnonzero(self.texts.values & 0xC0 == 0x80)
        return [
            offsets - np.searchsorted(continuations, offsets)
            for offsets in byte_offsets
        ]

    def _chunks(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self._eights[offsets] << (64 - 8 * np.minimum(sizes, 8)).view(np.uint64)


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))
