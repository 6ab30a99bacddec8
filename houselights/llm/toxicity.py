"""Detect toxic spans with a conditional random field (CRF) and score documents from its marginals.

The CRF is trained on word-level labels. When only document labels are available, weak word labels
are derived first: a word or stem is toxic if it occurs mainly in toxic documents, more often than
chance explains, and ranks among the strongest indicators in several of them. Scoring is a single
pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from houselights.llm.corpus import (
    broadcast_with_code,
    text_or_empty,
    unique_column_name,
)
from houselights.llm.parity import Similarity
from houselights.llm.ragged import RaggedArray, sizes_to_bounds
from houselights.llm.tagger import STEM_BYTES, Tagger, fit_tagger, word_features
from houselights.llm.text import Words, slice_by_bytes, make_struct_array, text_udf
from houselights.llm.training import fit_calibration, sample_labelled_docs, sigmoid
from houselights.sources.scratch import materialize, scratch_scope

# Thresholds for labelling a word toxic: precision (the fraction of its documents that are toxic),
# likelihood ratio against the base rate, and votes from toxic documents. Each document votes for
# its top words whose log ratio reaches a fraction of its best, so a word is not flagged just for
# co-occurring with a stronger one.
MIN_PRECISION = 0.6
MIN_RATIO = 20
N_TOP_WORDS = 8
MIN_FRACTION_OF_BEST = 0.2
MIN_VOTES = 2

_BATCH_BYTES = 1 << 17


@dataclass(frozen=True)
class ToxicityModel:
    """A tagger and calibration weights that map its summarized marginals to document log odds."""

    tagger: Tagger
    calibration: np.ndarray

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the toxicity `score` and toxic `spans` of each text."""
        words = Words.without_punctuation(texts)
        marginals = self.tagger.marginals(words)
        log_odds = (
            _summarize_marginals(marginals) @ self.calibration[:-1]
            + self.calibration[-1]
        )
        # Round off floating-point noise, which depends on a text's position in its batch.
        scores = np.where(marginals.sizes > 0, sigmoid(log_odds), 0).round(9)

        run_starts, run_ends = marginals.runs(marginals.values >= 0.5)
        text_offset, start, end = words.in_code_points(
            run_starts.spread(words.texts.bounds[:-1]),
            words.starts.values[run_starts.values],
            words.ends[run_ends - 1],
        )
        spans = run_starts.to_lists(
            make_struct_array(start=start - text_offset, end=end - text_offset)
        )
        return make_struct_array(score=scores, spans=spans)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    spans_column: str | None = None,
    max_examples: int = 10_000,
    max_bytes: int = 10 << 20,
) -> ToxicityModel:
    """Fit a model on `labels` (`doc_id`, `label`), where 1 marks a toxic document.

    `spans_column` optionally names a column of `docs` with human-annotated toxic (`start`, `end`)
    ranges, in code points. Words that start within these ranges are labelled toxic.

    Training uses a random sample of whole texts, limited to `max_examples` and to `max_bytes` in
    total. Most near-duplicates count once, and texts over a tenth of `max_bytes` are skipped.
    If there are no toxic examples, the model predicts nothing as toxic.
    """
    size = F.octet_length("text")
    extra_columns = [F.col(spans_column).alias("spans")] if spans_column else []
    with scratch_scope(docs.sparkSession):
        sample = sample_labelled_docs(
            docs, labels, max_examples, *extra_columns
        ).withColumn("size", size)
        sample = materialize(sample.where(F.col("size") <= max_bytes // 10))
        cumulative_sizes = sample.select(
            "draw", F.sum("size").over(Window.orderBy("draw")).alias("bytes")
        )
        cutoff = (
            cumulative_sizes.where(F.col("bytes") <= max_bytes)
            .agg(F.max("draw"))
            .first()[0]
        )
        capped_sample = sample.where(F.col("draw") <= F.lit(cutoff))
        examples = (
            capped_sample.withColumn("text", F.make_valid_utf8("text"))
            .toArrow()
            .sort_by("draw")
        )
    return _fit_from_examples(examples)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if `score` >= `threshold`) and `toxic_spans`.

    Spans are (`start`, `end`) offsets in code points, one per run of words with a toxic
    probability of at least 0.5. Identical texts get identical results. A text with no words,
    including a null text, scores 0 and has no spans.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    score_udf = text_udf(
        lambda texts: broadcast_model.value.judge(texts),
        "score double, spans array<struct<start: bigint, end: bigint>>",
    )
    temp_column = unique_column_name(docs, "_judged")
    scored = docs.withColumn(temp_column, score_udf(F.make_valid_utf8(text_or_empty())))
    score = F.col(temp_column)["score"]
    spans = F.col(temp_column)["spans"]
    output_columns = {
        "score": score,
        "predicted": (score >= threshold).cast("int"),
        "toxic_spans": spans,
    }
    return scored.withColumns(output_columns).drop(temp_column)


def _fit_from_examples(examples: pa.Table) -> ToxicityModel:
    """Build word-level labels, fit the CRF on them, and calibrate the document score."""
    if not examples["label"].to_numpy().any():
        return ToxicityModel(fit_tagger([]), np.array([0, 0, -np.inf]))
    examples = _deduplicate_examples(examples)
    texts = examples["text"].combine_chunks()
    is_toxic = examples["label"].to_numpy() == 1
    slices = slice_by_bytes(texts, _BATCH_BYTES)
    batches = [Words.without_punctuation(texts[batch_slice]) for batch_slice in slices]
    if "spans" in examples.column_names:
        spans = examples["spans"].combine_chunks()
        tags = [
            _tags_from_spans(words, spans[batch_slice])
            for words, batch_slice in zip(batches, slices)
        ]
    else:
        tags = _derive_weak_tags(
            batches, [is_toxic[batch_slice] for batch_slice in slices]
        )
    tagger = fit_tagger(list(zip(map(word_features, batches), tags)))
    doc_features = np.vstack(
        [_summarize_marginals(tagger.marginals(words)) for words in batches]
    )
    return ToxicityModel(tagger, fit_calibration(doc_features, is_toxic, penalty=0.3))


def _deduplicate_examples(examples: pa.Table) -> pa.Table:
    """Deduplicate by label and minimum shingle hash, which near-duplicates usually share.

    Otherwise every rare word in a heavily duplicated toxic document would appear toxic.
    """
    texts = examples["text"].combine_chunks()
    shingle_batches = (
        Similarity().shingles(texts[batch_slice])
        for batch_slice in slice_by_bytes(texts)
    )
    min_hashes = np.concatenate(
        [batch.reduce(batch.values, np.minimum) for batch in shingle_batches]
    )
    _, first_indices = np.unique(
        min_hashes + (examples["label"].to_numpy() == 1), return_index=True
    )
    return examples.take(np.sort(first_indices))


def _tags_from_spans(words: Words, spans: pa.Array) -> RaggedArray:
    """Tag the words that start within an annotated span of their text."""
    text_offsets, starts = words.in_code_points(
        words.texts.bounds[:-1], words.starts.values
    )
    starts = RaggedArray(
        starts - words.starts.spread(text_offsets), words.starts.bounds
    )
    tags = RaggedArray(np.zeros(len(starts.values), bool), starts.bounds)
    for doc_tags, doc_starts, doc_spans in zip(tags, starts, spans.to_pylist()):
        for span in doc_spans or []:
            doc_tags |= (span["start"] <= doc_starts) & (doc_starts < span["end"])
    return tags


def _derive_weak_tags(
    batches: Sequence[Words], batch_labels: Sequence[np.ndarray]
) -> Iterator[RaggedArray]:
    """Yield tags for each batch, marking words in toxic texts that match a toxic word or stem."""
    word_hashes = [words.hashes() for words in batches]
    stems = [
        RaggedArray(words.prefixes(STEM_BYTES), words.starts.bounds)
        for words in batches
    ]
    toxic_words, toxic_stems = (
        _select_toxic_words(tokens, np.concatenate(batch_labels))
        for tokens in (word_hashes, stems)
    )
    for batch_hashes, batch_stems, labels in zip(word_hashes, stems, batch_labels):
        in_lexicon = np.isin(batch_hashes.values, toxic_words) | np.isin(
            batch_stems.values, toxic_stems
        )
        yield RaggedArray(in_lexicon & batch_hashes.spread(labels), batch_hashes.bounds)


def _summarize_marginals(marginals: RaggedArray) -> np.ndarray:
    """Return each text's maximum marginal and a log-scaled soft count of its toxic words.

    The count sums squared marginals, so small values in a long non-toxic text do not accumulate.
    """
    max_marginals = marginals.reduce(marginals.values, np.maximum)
    return np.column_stack(
        [max_marginals, np.log1p(marginals.reduce(marginals.values**2))]
    )


def _select_toxic_words(
    batches: Sequence[RaggedArray], is_toxic: np.ndarray
) -> np.ndarray:
    """Return the hashes of the words most predictive of a toxic document label."""
    distinct_batches = [batch.distinct() for batch in batches]
    docs = RaggedArray(
        np.concatenate([batch.values for batch in distinct_batches]),
        sizes_to_bounds(np.concatenate([batch.sizes for batch in distinct_batches])),
    )
    toxic_docs = docs.where(docs.spread(is_toxic))
    vocab, word_indices, toxic_counts = np.unique(
        toxic_docs.values, return_inverse=True, return_counts=True
    )
    sorted_hashes = np.sort(docs.values)
    doc_counts = np.searchsorted(sorted_hashes, vocab, "right") - np.searchsorted(
        sorted_hashes, vocab
    )

    base_rate = (len(word_indices) + 1) / (len(sorted_hashes) + 2)
    precision = toxic_counts / doc_counts
    log_ratio = toxic_counts * np.log(precision / base_rate)
    log_ratio += (doc_counts - toxic_counts) * np.log(
        np.maximum(1 - precision, 1e-9) / (1 - base_rate)
    )
    # Raise the threshold with the sample size, since more words could pass it by chance.
    eligible = (precision >= MIN_PRECISION) & (
        log_ratio >= np.log(MIN_RATIO + len(docs) / 8)
    )

    votes = np.zeros(len(vocab), int)
    for candidates in RaggedArray(word_indices, toxic_docs.bounds).where(
        eligible[word_indices]
    ):
        top_indices = candidates[
            np.argsort(-log_ratio[candidates], kind="stable")[:N_TOP_WORDS]
        ]
        votes[
            top_indices[
                log_ratio[top_indices]
                >= MIN_FRACTION_OF_BEST * log_ratio[top_indices[:1]]
            ]
        ] += 1
    return vocab[votes >= MIN_VOTES]
