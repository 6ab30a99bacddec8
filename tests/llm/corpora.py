"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import collect_rows

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

_SYLLABLES = "ka lo mi ren tu sha vel nor bi qua é ñu zo pe dri".split()


def words(count: int, seed: int) -> list[str]:
    """Generate random words of one to three syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace `num_replacements` randomly chosen words in the text with new tokens."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"new{rng.randrange(10**6)}"
    return " ".join(tokens)


# Covers null IDs, texts and sources; blank and very long texts; and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "a"),
    (3, " \t\n\x0b\x0c\r", "a"),
    (None, generate_text(90, 1), "b"),
    (None, None, "b"),
    (4, generate_text(120, 2), "a"),
    (4, generate_text(120, 2), "a"),
    (4, generate_text(30, 3), None),
    (-(2**63), "één 🎭 \x00 İSTANBUL\u00a0x", "é"),
    (2**63 - 1, generate_text(110_000, 4), "b"),
]


def documents(spark, rows):
    """Build a multi-partition DataFrame from texts or (doc_id, text, source) tuples."""
    records = [
        row if isinstance(row, tuple) else (i, row, "a") for i, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in records], SCHEMA
    )
    return spark.createDataFrame(table).coalesce(3)


def labels(spark, pairs):
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    rows = [dict(zip(schema.names, pair)) for pair in pairs]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def collect_by_doc_id(df, *columns):
    """Collect the given columns ordered by `doc_id`, as tuples or, for a single column, scalars."""
    rows = [row[1:] for row in sorted(collect_rows(df.select("doc_id", *columns)))]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def read_sample_column(folder, table, column):
    """Read a sample table column into a dictionary keyed by the table's first column."""
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def query_documents(query, folder):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        return connection.sql(query).fetchall()


def compute_holdout_accuracy(report_df, true_labels):
    """Return the prediction accuracy on the report's labelled holdout rows."""
    rows = collect_rows(report_df.where("held_out").select("doc_id", "predicted"))
    is_correct = [
        predicted == true_labels[doc_id]
        for doc_id, predicted in rows
        if doc_id in true_labels
    ]
    return sum(is_correct) / len(is_correct)
