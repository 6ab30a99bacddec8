"""Tests for I-Match lexicon selection, fingerprint invariance to edits, and similarity scores."""

import math
from collections import Counter

from pyspark.sql import functions as F

from houselights.llm import fingerprints
from houselights.llm.fingerprints import (
    build_lexicon,
    fingerprint_similarity,
    split_fingerprint,
    with_fingerprints,
)
from tests.llm.corpora import collect_by_doc_id, documents, generate_text, words

BACKGROUND_TEXTS = [f"the {generate_text(150, seed)}" for seed in range(100)]


def test_first_signatures_match_iff_lexicon_terms_match(spark):
    base = BACKGROUND_TEXTS[0]
    variants = [
        base.upper(),
        "“" + ", ".join(base.split()[::-1]),
        base[4:] + " typo",
        base[:500],
    ]
    texts = BACKGROUND_TEXTS + variants
    term_sets = [
        set(text.lower().replace(",", "").replace("“", "").split()) for text in texts
    ]
    doc_freqs = Counter(term for terms in term_sets for term in terms)
    lexicon_terms = {
        term
        for term, count in doc_freqs.items()
        if 1 <= math.log(len(texts) / count) <= 4
    }

    docs = documents(spark, texts)
    lexicon = build_lexicon(docs, min_idf=1, max_idf=4)
    assert lexicon.terms.count() == len(lexicon_terms)
    signatures = collect_by_doc_id(
        with_fingerprints(docs, lexicon), split_fingerprint("fingerprint")[0]
    )
    filtered_sets = [terms & lexicon_terms for terms in term_sets]
    assert [signatures.index(sig) for sig in signatures] == [
        filtered_sets.index(terms) for terms in filtered_sets
    ]
    assert signatures[-4:-1] == [signatures[0]] * 3


def test_similarity_decreases_as_more_words_are_replaced(spark):
    base_words = words(400, 500)
    replacement_words = words(400, 501)
    texts = [
        " ".join(base_words[n_replaced:] + replacement_words[:n_replaced])
        for n_replaced in (0, 20, 150, 400)
    ]
    lexicon = build_lexicon(documents(spark, BACKGROUND_TEXTS))
    fingerprinted_df = with_fingerprints(
        documents(spark, [*texts, "", None, "the"]), lexicon
    )
    doc_fingerprints = collect_by_doc_id(fingerprinted_df, "fingerprint")
    similarities = collect_by_doc_id(
        fingerprinted_df,
        fingerprint_similarity("fingerprint", F.lit(doc_fingerprints[0])),
    )
    assert (
        1
        == similarities[0]
        > similarities[1]
        > similarities[2]
        > similarities[3]
        >= similarities[4]
        == 0
    )
    assert collect_by_doc_id(
        fingerprinted_df,
        fingerprint_similarity("fingerprint", F.lit(doc_fingerprints[4])),
    )[4:] == [1, 1, 0]


def test_lexicon_over_broadcast_limit_produces_same_fingerprints(spark, monkeypatch):
    docs = documents(spark, [*BACKGROUND_TEXTS, BACKGROUND_TEXTS[0], "the", "", None])
    expected = collect_by_doc_id(
        with_fingerprints(docs, build_lexicon(docs)), "fingerprint"
    )
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", 10)
    lexicon = build_lexicon(docs)
    assert lexicon.index is None
    assert (
        collect_by_doc_id(with_fingerprints(docs, lexicon), "fingerprint") == expected
    )
