"""Report queries that run each operator with production settings on a folder of tables.

The folder contains `documents.parquet` and, where needed, `labels.parquet` (`doc_id`, `quality`,
`toxic`) and `pages.parquet` (`page_id`, `url`, `html`). Reports return digests instead of texts
and token ids, so that runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.llm import quality, url_filter
from houselights.llm.exact_dedup import mark_exact_duplicates
from houselights.llm.mixing import mix_sources
from houselights.llm.near_duplicates import mark_near_duplicates
from houselights.llm.packing import tokenize_and_split, pack_pieces
from houselights.llm.repeats import remove_repeats
from houselights.llm.toxicity import fit_toxicity_model, score_toxicity
from houselights.llm.training import is_held_out
from houselights.llm.url_filter import UrlRule
from houselights.sources.scratch import materialize

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read `doc_id` and `label_col` (as `label`) from the labels, excluding the held-out fold."""
    labels = read_table(spark, folder, "labels").where(~is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the copy retained by whitespace-normalized exact deduplication."""
    marked = mark_exact_duplicates(read_table(spark, folder))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a classifier on its URL's words.

    Word frequencies come from the text of the pages themselves. The pages are unlabelled, so hosts
    containing a seed word serve as training examples for the block class.
    """
    pages = read_table(spark, folder, "pages")
    host_words = url_filter.segment_hosts(pages, url_filter.count_words(pages, "html"))
    model = url_filter.fit_url_model(
        url_filter.label_by_seeds(pages, host_words), host_words
    )
    return url_filter.classify_urls(pages, host_words, model, URL_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        F.array_join("host_words", " ").alias("host_words"),
        "block_probability",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is in repeats of 400+ bytes, and a digest of the rest."""
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    return remove_repeats(read_table(spark, folder)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("remainder")).alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2("remainder", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality `score` and prediction. Training excludes `held_out` rows."""
    docs = read_table(spark, folder)
    model = quality.fit_quality_model(
        docs, read_training_labels(spark, folder, "quality")
    )
    scored = materialize(
        quality.with_strength(docs, model).select("doc_id", "strength")
    )
    predictions = quality.with_quality_predictions(
        scored, quality.compute_quantile_cutoff(scored, model)
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words `taken` from each document when sources are mixed by `SOURCE_WEIGHTS`."""
    allocation = mix_sources(read_table(spark, folder), SOURCE_WEIGHTS).account()
    return allocation.select("doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report toxicity `score`, prediction and `spans`. Training excludes `held_out` rows."""
    docs = read_table(spark, folder)
    model = fit_toxicity_model(docs, read_training_labels(spark, folder, "toxic"))
    spans = F.transform(
        "toxic_spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        F.array_join(spans, ",").alias("spans"),
    )


def tokenized_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces with `ids` and `ids_crc32`, using the production tokenizer.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_split(docs, tokenizer_file, END_OF_DOCUMENT).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece's position in packed sequences of at most 1,024 tokens."""
    return pack_pieces(
        tokenized_pieces(read_table(spark, folder), tokenizer_dir).drop("ids")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's cluster at Jaccard similarity >= 0.75 on five-word shingles."""
    marked = mark_near_duplicates(read_table(spark, folder))
    return marked.select("doc_id", "n_shingles", "component_id", "component_size")
