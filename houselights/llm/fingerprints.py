"""I-Match fingerprints with randomized lexicons (Kolcz, Chowdhury and Alspector, 2004).

The lexicon contains the terms whose inverse document frequency (IDF) falls within a range: very
common terms do not distinguish documents, and very rare ones are typos and serial numbers. A
signature is the hash of a text's sorted distinct terms within one subset of the lexicon. An edit
changes only the signatures of the affected subsets, so a fingerprint combines many: dense subsets
serve as keys for nearly identical texts, while sparse ones are robust to heavy edits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.llm.corpus import attach, lean_settings, text_or_empty
from houselights.llm.ragged import GOLDEN_RATIO_64, RaggedArray, mix
from houselights.llm.text import Words, slice_by_bytes, text_udf
from houselights.operators.joins import flag_matches
from houselights.sources.scratch import materialize

# Fraction of the lexicon sampled into each subset, from 1 down to 1/1,024.
SUBSET_FRACTIONS = np.geomspace(1, 1 / 1024, 64)
# Texts with fewer lexicon terms than this are fingerprinted using all of their terms instead.
MIN_TERMS = 5
# Lexicons up to this size are broadcast, at 8 bytes per term. Larger ones are joined.
MAX_BROADCAST_TERMS = 4_000_000

_SIGNATURE_DIGITS = 16
_SUBSETS_COMPARED = 20


@dataclass(frozen=True)
class Lexicon:
    """A table of `term` hashes and, if it is small enough, their broadcast index."""

    terms: DataFrame
    index: Broadcast | None


def build_lexicon(
    docs: DataFrame, min_idf: float = math.log(10), max_idf: float = math.log(10_000)
) -> Lexicon:
    """Build a lexicon of the terms whose IDF over all documents is between the given bounds.

    IDF is `ln(documents / documents with the term)`, and terms are lowercased alphanumeric tokens.
    At any corpus size, the lexicon has at most `exp(max_idf)` times the mean terms per document.
    """
    texts = docs.select(F.make_valid_utf8(text_or_empty()).alias("text"))
    partial_counts = texts.mapInArrow(_count_terms, "term bigint, n_docs bigint")
    doc_frequencies = partial_counts.groupBy("term").agg(
        F.sum("n_docs").alias("n_docs")
    )
    idf = F.log(docs.count() / F.col("n_docs"))
    with lean_settings(docs.sparkSession):
        terms = materialize(
            doc_frequencies.where(idf.between(min_idf, max_idf)).select("term")
        )
    if terms.count() > MAX_BROADCAST_TERMS:
        return Lexicon(terms, None)
    index = pd.Index(terms.toArrow()["term"].to_numpy().view(np.uint64))
    return Lexicon(terms, docs.sparkSession.sparkContext.broadcast(index))


def with_fingerprints(
    rows: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add `output_col`, the fingerprint of `text_col`, with 16 hex digits per subset.

    A fingerprint depends only on the text's set of terms, so equal texts have equal fingerprints.
    A subset with no matching terms yields zeros, and a null or empty text yields all zeros.
    """
    text = F.make_valid_utf8(text_or_empty(text_col))
    index = lexicon.index
    if index is None:
        return attach(
            rows,
            F.sha2(text, 256),
            _fingerprint_by_join(rows, text, lexicon, output_col),
            "digest",
        )

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        terms = _hash_terms(texts)
        return _compute_signatures(terms, index.value.get_indexer(terms.values) >= 0)

    return rows.withColumn(
        output_col, F.lower(F.hex(text_udf(fingerprint_batch, "binary")(text)))
    )


def split_fingerprint(fingerprint: Column | str) -> Column:
    """Split a fingerprint into one signature per subset, densest first; empty subsets are null."""
    signatures = F.regexp_extract_all(
        fingerprint, F.lit(f".{{{_SIGNATURE_DIGITS}}}"), 0
    )
    return F.transform(
        signatures, lambda sig: F.when(sig != "0" * _SIGNATURE_DIGITS, sig)
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return a similarity from 0 to 1. Identical fingerprints score 1, even for empty texts.

    The score is the fraction of matching signatures among the sparsest subsets where either text
    has terms. These contain only a term or two, so the score tracks overlap at any text length.
    """
    matches = F.zip_with(
        split_fingerprint(left),
        split_fingerprint(right),
        lambda x, y: F.when(F.coalesce(x, y).isNotNull(), x.eqNullSafe(y)),
    )
    sparsest_matches = F.slice(
        F.reverse(F.array_compact(matches)), 1, _SUBSETS_COMPARED
    )
    match_ratio = F.aggregate(
        sparsest_matches,
        F.lit([0, 0]),
        lambda acc, is_match: F.array(acc[0] + is_match.cast("int"), acc[1] + 1),
        lambda acc: F.try_divide(acc[0], acc[1]),
    )
    return F.coalesce(match_ratio, F.lit(1.0))


def _hash_terms(texts: pa.Array) -> RaggedArray:
    """Return the sorted hashes of each text's distinct terms."""
    return Words.without_punctuation(texts).hashes().distinct()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], 1 << 24):
            texts = batch["text"][chunk]
            hashes = np.concatenate(
                [_hash_terms(texts[part]).values for part in slice_by_bytes(texts)]
            )
            terms, counts = np.unique(hashes, return_counts=True)
            yield pa.record_batch({"term": terms.view(np.int64), "n_docs": counts})


def _compute_signatures(terms: RaggedArray, in_lexicon: np.ndarray) -> pa.Array:
    """Return the concatenated subset signatures for each row of sorted terms."""
    use_all_terms = terms.where(in_lexicon).sizes < MIN_TERMS
    selected_terms = terms.where(in_lexicon | terms.spread(use_all_terms))
    signatures = np.empty((len(terms), len(SUBSET_FRACTIONS)), ">u8")
    # Rehash the terms with a random odd multiplier to draw a new sample for each subset.
    multipliers = (
        mix(np.arange(1, len(SUBSET_FRACTIONS) + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        | 1
    )
    for subset, (multiplier, fraction) in enumerate(zip(multipliers, SUBSET_FRACTIONS)):
        in_subset = selected_terms.values * multiplier <= np.uint64(
            int(fraction * 2**64) - 1
        )
        signatures[:, subset] = selected_terms.where(in_subset).hashes()
    return RaggedArray(
        signatures.ravel(), np.arange(len(terms) + 1) * len(SUBSET_FRACTIONS)
    ).to_binary()


def _fingerprint_by_join(
    rows: DataFrame, text: Column, lexicon: Lexicon, output_col: str
) -> DataFrame:
    """Compute the `digest` and fingerprint of each distinct text by joining the lexicon table."""

    def fingerprint_batch(terms: pa.Array, lexicon_terms: pa.Array) -> pa.Array:
        sorted_terms = RaggedArray.of_hashes(terms).distinct()
        return _compute_signatures(
            sorted_terms,
            np.isin(sorted_terms.values, RaggedArray.of_hashes(lexicon_terms).values),
        )

    hash_terms_udf = text_udf(
        lambda texts: _hash_terms(texts).to_hashes(), "array<bigint>"
    )
    texts = rows.select(text.alias("text")).distinct()
    terms = texts.select(
        F.sha2("text", 256).alias("digest"),
        F.explode_outer(hash_terms_udf("text")).alias("term"),
    )
    flagged_terms = flag_matches(terms, lexicon.terms, "term", "listed")
    terms_by_digest = flagged_terms.groupBy("digest").agg(
        F.collect_list("term").alias("terms"),
        F.collect_list(F.when(F.col("listed"), F.col("term"))).alias("listed"),
    )
    signatures = F.arrow_udf(fingerprint_batch, "binary")("terms", "listed")
    return terms_by_digest.select(
        "digest", F.lower(F.hex(signatures)).alias(output_col)
    )
