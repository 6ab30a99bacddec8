"""Near-duplicate detection with an exact Jaccard similarity join on word shingles.

Documents with identical shingle sets form an equivalence class, and only one representative per
class enters the join. Blocking on parity sketches guarantees, by the pigeonhole principle, that any
two similar sets share a bucket. Buckets are never expanded into candidate pairs:

1. Each set is verified against its *hub*, the most central set it shares a bucket with. This
   connects most of a near-duplicate cluster with one comparison per set.
2. Each hub's sets are partitioned into *cells* of bounded size. Cells that share a bucket and hold
   sets not yet known to be connected are compared in *tiles*, each a bounded unit of work.
3. Each tile prunes pairs by the Hamming distance of their sketches and verifies the rest, skipping
   pairs that are already connected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from houselights.llm.candidates import candidate_buckets, compute_set_metadata
from houselights.llm.corpus import (
    Corpus,
    lean_settings,
    filter_by_row_keys,
    text_or_empty,
    hint_hash_join,
)
from houselights.llm.parity import SMALL_SET_SIZE, Similarity, overlap
from houselights.llm.ragged import RaggedArray
from houselights.llm.text import text_udf
from houselights.operators.components import component_labels
from houselights.operators.joins import flag_matches, skew_safe_join
from houselights.sources.scratch import frees_scratch, materialize

# Target number of shingles per cell, at 8 bytes each. A set counts as at least `SMALL_SET_SIZE`.
CELL_SHINGLES = 1 << 16


class SimilarPairs(NamedTuple):
    """Members (`doc_id`, `class_id`, `n_shingles`) and edges (`class_a`, `class_b`, `jaccard`)."""

    members: DataFrame
    links: DataFrame


def mark_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Add `n_shingles`, `component_id`, `component_size` and `kept` to every document.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle yields a
    single shingle of all its words; a text with no words, including null, matches nothing. Each
    connected component of the similarity graph is identified by its smallest `doc_id`, and exactly
    one row with that id is marked `kept`. Shingles are compared by their 64-bit hashes.
    """
    corpus = Corpus.of(docs)
    return corpus.attach(_find_corpus_components(corpus, similarity))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the documents that `mark_near_duplicates` marks as `kept`, with the input schema."""
    corpus = Corpus.of(docs)
    return corpus.keep(_find_corpus_components(corpus, similarity).where("kept"))


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, and the documents in each set's class.

    A class is identified by its smallest `doc_id`, and `class_a` is the smaller id of a pair.
    Documents with no words belong to no class. A large near-duplicate cluster produces very many
    pairs, so prefer `mark_near_duplicates` if you only need the clusters.
    """
    texts = Corpus.of(docs).select("doc_id", text_or_empty().alias("text"))
    members, buckets = _build_classes_and_buckets(texts, similarity)
    sets = _assign_hubs(texts, buckets, similarity)
    singleton_labels = sets.select("row", "hub", "size", F.col("row").alias("label"))

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_all_edges(tile, similarity)

    tiles = _group_into_tiles(sets, singleton_labels, buckets)
    edges = tiles.applyInArrow(find_tile_edges, "a bigint, b bigint, jaccard double")
    for side in ("a", "b"):
        edges = skew_safe_join(
            edges, members.select("row", "doc_id").toDF(side, f"class_{side}"), side
        )
    class_ids = members.select("row", "doc_id").toDF("first", "class_id")
    class_members = skew_safe_join(members.where(F.col("size") > 0), class_ids, "first")
    return SimilarPairs(
        class_members.select("doc_id", "class_id", F.col("size").alias("n_shingles")),
        edges.select("class_a", "class_b", "jaccard"),
    )


def _find_corpus_components(corpus: Corpus, similarity: Similarity) -> DataFrame:
    with lean_settings(corpus.docs.sparkSession):
        return _find_text_components(
            corpus.select("doc_id", text_or_empty().alias("text")), similarity
        )


@frees_scratch
def _find_text_components(texts: DataFrame, similarity: Similarity) -> DataFrame:
    members, buckets = _build_classes_and_buckets(texts, similarity)
    sets = _assign_hubs(texts, buckets, similarity)
    initial_labels = materialize(_label_by_hub_similarity(sets, similarity))

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, similarity)

    edges = _group_into_tiles(sets, initial_labels, buckets).applyInArrow(
        find_tile_edges, "a bigint, b bigint"
    )
    hub_edges = initial_labels.where("is_hub").select("row", "label")
    merged = component_labels(edges.union(hub_edges)).toDF("label", "merged")

    labels = skew_safe_join(
        initial_labels.select(F.col("row").alias("first"), "label"), merged, "label"
    )
    members = skew_safe_join(members, labels, "first").select(
        "row",
        "doc_id",
        "size",
        F.coalesce("merged", "label", "first").alias("component"),
    )
    members = materialize(members)
    components = members.groupBy("component").agg(
        F.min("row").alias("first"),
        F.min("doc_id").alias("component_id"),
        F.count("*").alias("component_size"),
    )
    return skew_safe_join(members, components, "component").select(
        "row",
        F.col("size").alias("n_shingles"),
        "component_id",
        "component_size",
        (F.col("row") == F.col("first")).alias("kept"),
    )


def _build_classes_and_buckets(
    texts: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return members (`row`, `doc_id`, `size`, the class's `first` row) and candidate buckets."""
    metadata = materialize(compute_set_metadata(texts, similarity))
    classes = metadata.where(F.col("size") > 0).groupBy(
        "digest", "max_difference", "n_keys"
    )
    classes = materialize(
        classes.agg(F.min("row").alias("row"), F.count("*").alias("copies"))
    )
    members = skew_safe_join(
        metadata, classes.select("digest", F.col("row").alias("first")), "digest"
    )
    members = members.select(
        "row", "doc_id", "size", F.coalesce("first", "row").alias("first")
    )
    return members, candidate_buckets(texts.select("row", "text"), classes, similarity)


def _assign_hubs(
    texts: DataFrame, buckets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return `row`, `hub`, `is_hub`, `size` and `shingles` for each set that shares a bucket."""
    bucket_stats = buckets.groupBy("key").agg(
        F.max(F.struct("centrality", "row")).alias("leader"),
        F.count("*").alias("holders"),
    )
    shared_buckets = skew_safe_join(
        buckets, bucket_stats.where(F.col("holders") > 1), "key", "inner"
    )
    hubs = materialize(
        shared_buckets.groupBy("row").agg(F.max("leader")["row"].alias("hub"))
    )
    texts = filter_by_row_keys(texts, F.col("row"), hubs, "left_semi")
    hubs = flag_matches(
        hubs, hubs.select(F.col("hub").alias("row")).distinct(), "row", "is_hub"
    )
    shingles_udf = text_udf(
        lambda batch: similarity.shingles(batch).to_hashes(), "array<bigint>"
    )
    sets = texts.join(hint_hash_join(hubs), "row")
    sets = sets.select("row", "hub", "is_hub", shingles_udf("text").alias("shingles"))
    return materialize(sets.withColumn("size", F.size("shingles").cast("bigint")))


def _label_by_hub_similarity(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each set an initial component `label`: its hub if similar, otherwise its own row."""
    hubs = sets.where("is_hub").select("row", "shingles").toDF("hub", "of_hub")
    is_own_hub = F.col("row") == F.col("hub")
    n_shared = F.size(F.array_intersect("shingles", "of_hub")).cast("bigint")
    compared = skew_safe_join(sets.where(~is_own_hub), hubs, "hub", "inner").withColumn(
        "shared", n_shared
    )
    is_similar = similarity.holds(
        F.col("shared"), F.col("size") + F.size("of_hub") - F.col("shared")
    )
    label = F.when(is_similar, F.col("hub")).otherwise(F.col("row"))
    columns = ["row", "hub", "is_hub", "size"]
    labelled = compared.select(*columns, label.alias("label"))
    return labelled.union(sets.where(is_own_hub).select(*columns, "row"))


def _group_into_tiles(
    sets: DataFrame, labels: DataFrame, buckets: DataFrame
) -> GroupedData:
    """Group sets into tiles so that any two sharing a bucket but not a label share a tile.

    A tile holds the sets of one `host` cell, plus about one cell's worth of smaller guest cells.
    """
    members = materialize(_partition_into_cells(labels))
    cell_pairs = materialize(_meeting_cells(members, buckets))
    tile_counts = cell_pairs.groupBy("host").agg(
        F.ceil(F.sum("weight") / CELL_SHINGLES).alias("parts")
    )
    guests = skew_safe_join(cell_pairs, tile_counts, "host").select(
        "host", F.pmod("guest", "parts").alias("part"), F.col("guest").alias("cell")
    )
    hosts = guests.withColumn("cell", F.col("host")).distinct()
    assignments = guests.withColumn("is_host", F.lit(False)).union(
        hosts.select("*", F.lit(True))
    )
    assignments = materialize(assignments)
    assigned_rows = members.join(assignments.select("cell").distinct(), "cell").select(
        "row", "cell", "label"
    )
    cell_sets = sets.select("row", "shingles").join(assigned_rows, "row")
    return skew_safe_join(assignments, cell_sets, "cell", "inner").groupBy(
        "host", "part"
    )


def _partition_into_cells(labels: DataFrame) -> DataFrame:
    """Return `row`, `label`, `weight` and `cell`. Sets similar to their hub get separate cells."""
    members = labels.withColumns(
        {
            "linked": F.col("label") == F.col("hub"),
            "weight": F.greatest("size", F.lit(SMALL_SET_SIZE)),
        }
    )
    group_cols = ["hub", "linked"]
    cell_counts = members.groupBy(*group_cols).agg(
        F.ceil(F.sum("weight") / CELL_SHINGLES).alias("parts")
    )
    cell = F.xxhash64(*group_cols, F.pmod(F.xxhash64("row"), "parts"))
    return skew_safe_join(members, cell_counts, group_cols).select(
        "row", "label", "weight", cell.alias("cell")
    )


def _meeting_cells(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return candidate cell pairs: the larger as `host`, the smaller as `guest` with its `weight`.

    If two sets have different labels, at least one differs from their bucket's most common label.
    Each pair must therefore include a cell with a minority label, so an already connected cluster
    produces no pairs.
    """
    weights = members.groupBy("cell").agg(F.sum("weight").alias("weight"))
    cells = members.drop("weight").join(weights, "cell")
    cells = cells.select("row", "label", F.struct("weight", "cell").alias("cell"))
    bucket_cells = materialize(
        buckets.join(cells, "row").groupBy("key", "cell", "label").count()
    )
    label_stats = bucket_cells.groupBy("key").agg(
        F.max(F.struct("count", "label"))["label"].alias("dominant"),
        (F.min("label") < F.max("label")).alias("is_mixed"),
    )
    bucket_cells = skew_safe_join(
        bucket_cells, label_stats.where("is_mixed"), "key", "inner"
    )
    has_minority_label = F.bool_or(F.col("label") != F.col("dominant"))
    bucket_cells = materialize(
        bucket_cells.groupBy("key", "cell").agg(has_minority_label.alias("is_stray"))
    )
    minority_cells = bucket_cells.where("is_stray").select(
        "key", F.col("cell").alias("stray")
    )
    larger = F.greatest("cell", "stray")
    smaller = F.least("cell", "stray")
    pairs = skew_safe_join(bucket_cells, minority_cells, "key", "inner")
    pairs = pairs.select(larger["cell"], smaller["cell"], smaller["weight"])
    return pairs.toDF("host", "guest", "weight").distinct()


def _unpack_tile(tile: pa.Table) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return a tile's shingle sets, guest row indices and host row indices."""
    is_host = tile["is_host"].to_numpy()
    sets = RaggedArray.of_hashes(tile["shingles"].combine_chunks())
    return sets, np.flatnonzero(~is_host), np.flatnonzero(is_host)


def _find_spanning_edges(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return a spanning forest of the tile's similarity graph, as edges between labels."""
    sets, guests, hosts = _unpack_tile(tile)
    labels = tile["label"].to_numpy().copy()
    edges = []
    for guest, candidates in similarity.close_pairs(sets, guests, hosts):
        for host in candidates[labels[candidates] != labels[guest]].tolist():
            labels_differ = labels[host] != labels[guest]
            if labels_differ and similarity.holds(*overlap(sets[guest], sets[host])):
                edges.append((labels[guest], labels[host]))
                labels[labels == labels[guest]] = labels[host]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _find_all_edges(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return each similar guest-host pair exactly once, with its Jaccard similarity."""
    sets, guests, hosts = _unpack_tile(tile)
    rows = tile["row"].to_numpy()
    cells = tile["cell"].to_numpy()
    edges = []
    for guest, candidates in similarity.close_pairs(sets, guests, hosts):
        for host in candidates[
            (cells[candidates] != cells[guest]) | (rows[candidates] > rows[guest])
        ]:
            intersection_size, union_size = overlap(sets[guest], sets[host])
            if similarity.holds(intersection_size, union_size):
                a, b = sorted(rows[[guest, host]].tolist())
                edges.append(
                    {"a": a, "b": b, "jaccard": intersection_size / union_size}
                )
    schema = pa.schema({"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()})
    return pa.Table.from_pylist(edges, schema)
