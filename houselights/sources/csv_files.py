"""Lossless CSV reading and writing.

The dialect is RFC 4180 with LF line endings: a header, comma delimiters, and quotes escaped by
doubling. Null is written as an empty field and an empty string as `""`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from houselights.schema import TableSpec

# Quoted line breaks make a file unsplittable, so each is kept small enough for one task.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new folder of CSV files."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a table's CSV files. A header or record that does not match the schema fails the job."""
    reader = spark.read.schema(spec.schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        enableDateTimeParsingFallback=False,
        unescapedQuoteHandling="RAISE_ERROR",
        # Use a random null sentinel, because by default Spark also reads `""` as null.
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(path)
