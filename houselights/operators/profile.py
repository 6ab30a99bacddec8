"""Table and column statistics for reconciling a copy with its source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from houselights.operators.joins import union_with_label


def count_table_rows(
    tables: Mapping[str, DataFrame], label_col: str, count_col: str = "n_rows"
) -> DataFrame:
    """Return each table's name in `label_col` and row count in `count_col`, even if it is empty."""
    row_counts = {
        name: df.agg(F.count("*").alias(count_col)) for name, df in tables.items()
    }
    return union_with_label(row_counts, label_col)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ordinal, type, and exact row, null, distinct and character counts.

    All columns share one scan and one shuffle of their distinct values.
    """
    string_values = F.array(*[F.col(name).cast("string") for name in df.columns])
    grouped = df.select(F.posexplode(string_values).alias("place", "value")).groupBy(
        "place", "value"
    )
    stats = [
        _column_stats(col_index, field) for col_index, field in enumerate(df.schema)
    ]
    return (
        grouped.count()
        .agg(F.array(*stats).alias("columns"))
        .select(F.inline("columns"))
    )


def _column_stats(col_index: int, field: StructField) -> Column:
    def sum_for_column(amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("place") == col_index, amount)), F.lit(0))

    value, count = F.col("value"), F.col("count")
    is_string = F.lit(isinstance(field.dataType, StringType))
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(col_index + 1).alias("ordinal"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        sum_for_column(count).alias("n_rows"),
        sum_for_column(F.when(value.isNull(), count)).alias("n_null"),
        sum_for_column(F.when(value.isNotNull(), 1)).alias("n_distinct"),
        F.when(is_string, sum_for_column(F.length(value) * count)).alias("n_chars"),
    )
