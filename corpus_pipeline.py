"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes the session, the previous stage's output, and the source table directory. All
stages but the last return documents with the same schema as their input. Null text is treated as
empty, null ids sort last, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from houselights.llm.exact_dedup import drop_exact_duplicates
from houselights.llm.mixing import mix_sources
from houselights.llm.near_duplicates import drop_near_duplicates
from houselights.llm.packing import pack_pieces
from houselights.llm.quality import drop_low_quality, fit_quality_model
from houselights.llm.queries import (
    SOURCE_WEIGHTS,
    read_table,
    tokenized_pieces,
    read_training_labels,
)
from houselights.sources.scratch import new_scratch_path, scratch_scope, write_and_scan


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filter documents with a quality model trained on the labelled documents in `folder`.

    Documents with no words are dropped, and identical texts always get the same decision.
    """
    model = fit_quality_model(
        read_table(spark, folder), read_training_labels(spark, folder, "quality")
    )
    return drop_low_quality(docs, model)


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest (the first on ties)."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Keep all blank texts."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Downsample or upsample documents so each source, including null, meets its target weight."""
    return mix_sources(docs, SOURCE_WEIGHTS).documents()


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position in a packed sequence.

    Upsampled documents are packed once per copy.
    """
    return pack_pieces(tokenized_pieces(docs))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the documents in `folder` and return the packed chunks.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor never recomputes a completed stage. Only the final output is retained.
    """
    output_path = new_scratch_path(spark, "packed")
    with scratch_scope(spark):
        docs = read_table(spark, folder)
        paths = [
            *[new_scratch_path(spark, name) for name, _ in STAGES[:-1]],
            output_path,
        ]
        for (_, stage), path in zip(STAGES, paths):
            with scratch_scope(spark):
                docs = write_and_scan(spark, stage(spark, docs, folder), path)
        return docs
