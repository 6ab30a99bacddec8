"""Register the stored tables as a database in the Spark catalog, for use from SQL.

A database only exposes a folder's committed tables. Jobs commit to the folder and then update the
table locations in the catalog.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from houselights.schema import TABLES
from houselights.sources.folders import Folder
from houselights.sources.snapshots import publish_snapshot
from houselights.sources.tables import Tables, get_append_name, list_current_paths

_FOLDER_PROPERTY = "houselights.folder"

# A persistent view must be defined in SQL. This one is equivalent to `reports.event_summary`.
EVENT_SUMMARY_VIEW_DDL = """
CREATE OR REPLACE VIEW {database}.event_summary AS
WITH audience AS (
    SELECT event_id, count(*) AS attendees, count(rating) AS n_ratings,
           CAST(sum(rating) AS DECIMAL(19, 0)) AS rating_sum
    FROM {database}.attendance
    GROUP BY event_id
)
SELECT event_id, event_name, venue_name, activity_name, event_date, ticket_price,
       coalesce(audience.attendees, 0) AS attendees,
       CAST(round(try_divide(rating_sum, n_ratings), 2) AS DOUBLE) AS avg_rating,
       CAST(coalesce(audience.attendees, 0) * ticket_price AS DECIMAL(20, 2)) AS revenue
FROM {database}.live_event
JOIN {database}.venue USING (venue_id)
JOIN {database}.activity USING (activity_id)
LEFT JOIN audience USING (event_id)
"""


def create_tables(
    spark: SparkSession, database: str, location: str, replace: bool = False
) -> Tables:
    """Create the eight empty typed tables under `location`, and the `event_summary` view.

    The tables are external, so `replace` repoints existing ones without deleting their files.
    Replacing a managed table raises an error, because Spark would delete its files.
    """
    folder = Folder(spark, location)
    if {f"{name}.parquet" for name in TABLES} & set(folder.names()):
        raise ValueError(
            f"{location} already holds tables; give the database a new folder."
        )
    if not replace and (existing := _list_existing_tables(spark, database)):
        raise ValueError(f"{database} already has the tables {existing}.")
    check_replaceable(spark, database)
    for name in TABLES:
        (folder / f"{name}.parquet").create()
    return sync_database(spark, database, location)


def check_replaceable(spark: SparkSession, database: str) -> None:
    """Raise if any of the eight tables is not external, since managed tables own their files."""
    for name in _list_existing_tables(spark, database):
        if (
            spark.catalog.getTable(f"{_quote_identifier(database)}.{name}").tableType
            != "EXTERNAL"
        ):
            raise ValueError(
                f"{database}.{name} is not an external table, so it is not replaced."
            )


def sync_database(
    spark: SparkSession, database: str, location: str, tables: Iterable[str] = TABLES
) -> Tables:
    """Point a database at the committed tables in `location`, creating missing catalog objects.

    Each table switches atomically, so readers see either its old rows or its new ones.
    """
    folder = Folder(spark, location)
    quoted_db = _quote_identifier(database)
    paths = list_current_paths(spark, folder.qualified())
    existing = _list_existing_tables(spark, database)
    db_location = (folder / f"_{database}").qualified()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted_db} LOCATION {{home}}", home=db_location
    )
    for name in tables:
        table = f"{quoted_db}.{name}"
        # A table with appended data spans several folders, so match them with a single glob.
        relative_paths = [
            path.removeprefix(f"{folder.qualified()}/") for path in paths[name]
        ]
        table_location = (
            paths[name][0]
            if len(relative_paths) == 1
            else f"{folder.qualified()}/{{{','.join(relative_paths)}}}"
        )
        if name in existing:
            spark.sql(
                f"ALTER TABLE {table} SET LOCATION {{files}}", files=table_location
            )
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(
                table, table_location, "parquet", TABLES[name].schema
            )
        properties = f"TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {{folder}})"
        spark.sql(f"ALTER TABLE {table} SET {properties}", folder=folder.qualified())
    spark.sql(EVENT_SUMMARY_VIEW_DDL.format(database=quoted_db))
    return read_database(spark, database)


def get_table_folder(spark: SparkSession, database: str, table: str) -> str:
    """Return the folder that holds a catalog table's committed data."""
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {_quote_identifier(database)}.{table}").collect()
    )
    if _FOLDER_PROPERTY not in properties:
        raise ValueError(f"{database}.{table} was not created by this library.")
    return properties[_FOLDER_PROPERTY]


def read_database(spark: SparkSession, database: str) -> Tables:
    """Read the eight tables of a database into a mapping that any job accepts as its source."""
    return {name: read_table(spark, database, name) for name in TABLES}


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(f"{_quote_identifier(database)}.{table}")


def append_rows(database: str, table: str, df: DataFrame) -> None:
    """Append `df` by column name in one commit, without checking constraints or rewriting files."""
    spark = df.sparkSession
    folder = get_table_folder(spark, database, table)
    publish_snapshot(
        spark, folder, {get_append_name(table): df.to(TABLES[table].schema)}
    )
    sync_database(spark, database, folder, [table])


def _list_existing_tables(spark: SparkSession, database: str) -> list[str]:
    return [
        name
        for name in TABLES
        if spark.catalog.tableExists(f"{_quote_identifier(database)}.{name}")
    ]


def _quote_identifier(database: str) -> str:
    if not (database.isascii() and database.isidentifier()):
        raise ValueError(f"Not a database name: {database!r}")
    return f"`{database}`"
