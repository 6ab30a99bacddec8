"""Filter feed requests by table or change kind, and deduplicate redelivered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.schema import TABLES
from houselights.schema.feeds import DELETE_KINDS, LINK_FEEDS, REKEY_KINDS
from houselights.sources.tables import Tables


def get_feed_name(table: str) -> str:
    """Return the name of the feed that contains inserts for `table`."""
    return LINK_FEEDS.get(table, "entity_feed")


def filter_feed_for_table(feed: DataFrame, table: str) -> DataFrame:
    """Filter a table's batch or streaming feed to the rows that target that table."""
    return feed if table in LINK_FEEDS else feed.where(F.col("entity") == table)


def get_incoming_rows(
    tables: Tables, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return a table's deduplicated raw inserts, with `seq` and `columns` (all by default)."""
    incoming = filter_feed_for_table(tables[get_feed_name(table)], table)
    return incoming.select("seq", *(columns or TABLES[table].columns)).distinct()


def get_change_requests(tables: Tables, kind: str, *columns: str | Column) -> DataFrame:
    """Return deduplicated change requests of one kind, with `seq` and the given columns."""
    return (
        tables["change_feed"]
        .where(F.col("kind") == kind)
        .select("seq", *columns)
        .distinct()
    )


def get_ids_to_delete(tables: Tables, table: str) -> DataFrame:
    """Return the distinct non-null ids in a table's delete requests, whether or not they exist."""
    requests = tables["change_feed"].where(F.col("kind") == DELETE_KINDS[table])
    return requests.select(TABLES[table].id_column).dropna().distinct()


def get_rekey_requests(tables: Tables, table: str) -> DataFrame:
    """Return a table's primary key update requests as `seq`, `old_id` and `new_id`."""
    key = TABLES[table].id_column
    old_id = F.col(key).alias("old_id")
    new_id = F.col(f"new_{key}").alias("new_id")
    return get_change_requests(tables, REKEY_KINDS[table], old_id, new_id)
