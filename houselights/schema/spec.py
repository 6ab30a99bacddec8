"""Table specifications. Parquet has no constraints, so the jobs enforce those declared here."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from houselights.functions.logic import any_null
from houselights.functions.text import fold_name
from houselights.schema.domains import Domain


@dataclass(frozen=True)
class Field:
    """A column definition. Its `check` constraint fails only when false, so null always passes."""

    name: str
    domain: Domain
    required: bool = False
    check: Callable[[Column], Column] | None = None

    def value(self, df: DataFrame) -> Column:
        """Cast this column of `df` to its declared type, returning null for invalid values."""
        if isinstance(df.schema[self.name].dataType, StringType):
            return self.domain.parse(F.col(self.name))
        return F.col(self.name).try_cast(self.domain.data_type)


@dataclass(frozen=True)
class Key:
    """A unique constraint. A `folded` key is case- and accent-insensitive."""

    columns: tuple[str, ...]
    folded: bool = False

    def value(self, get_column: Callable[[str], Column] = F.col) -> Column:
        """Return the key as one column, or null (exempt from uniqueness) if any part is null."""
        key_cols = [
            (fold_name(get_column(name)) if self.folded else get_column(name)).alias(
                name
            )
            for name in self.columns
        ]
        return (
            key_cols[0]
            if len(key_cols) == 1
            else F.when(~any_null(key_cols), F.struct(*key_cols))
        )


@dataclass(frozen=True)
class ForeignKey:
    """A reference to the primary key of `parent`. Deletes and key updates cascade."""

    column: str
    parent: str


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and constraints."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...]
    unique: tuple[Key, ...] = ()
    references: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(f.name, f.domain.data_type) for f in self.fields]
        )

    @property
    def id_column(self) -> str:
        """The primary key column. Requires a single-column key, which every parent table has."""
        (column,) = self.primary_key
        return column

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select `extra_cols`, then the table's columns by name, cast to their declared types."""
        return df.select(
            *extra_cols, *[field.value(df).alias(field.name) for field in self.fields]
        )


def load_order(specs: Mapping[str, TableSpec]) -> list[list[str]]:
    """Topologically sort tables into levels, parents first. Tables in a level are independent."""
    sorter = TopologicalSorter(
        {name: [key.parent for key in spec.references] for name, spec in specs.items()}
    )
    sorter.prepare()
    levels = []
    while sorter.is_active():
        levels.append(list(sorter.get_ready()))
        sorter.done(*levels[-1])
    return levels
