"""Create and load a database in the Spark catalog for SQL users."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.concurrency import map_concurrently
from houselights.operators.admission import (
    reject_all_on_failure,
    judge,
    validate_initial_load,
)
from houselights.operators.constraints import primary_key_violations
from houselights.operators.profile import count_table_rows
from houselights.plans.loads import (
    select_accepted_rows,
    load_rows,
    select_rejected_rows,
    build_row_count_report,
)
from houselights.schema import TABLES, TODAY, load_order
from houselights.sources.catalog import (
    append_rows,
    check_replaceable,
    create_tables,
    get_table_folder,
    sync_database,
)
from houselights.sources.feeds import get_incoming_rows
from houselights.sources.runs import RESET
from houselights.sources.scratch import materialize, new_scratch_path
from houselights.sources.snapshots import new_snapshot
from houselights.sources.tables import Source, Tables, read_tables


def bootstrap_database(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    database: str | None = None,
    today: date = TODAY,
    strict: bool = False,
) -> DataFrame:
    """Rebuild a database from eight exported tables, enforcing all constraints and insert rules.

    Every run starts from eight empty tables in a new snapshot of `out_dir` and loads the exports
    parents first, in primary-key order. Rejected rows, and therefore their child rows, are written
    to `<table>_refused`. With `strict`, one rejected row rejects its table's entire insert. The old
    tables stay visible until the snapshot is committed, and an interrupted run is safe to retry.

    Returns the number of rows read, loaded and rejected for each table.
    """
    database = _resolve_database_name(spark, database, out_dir)
    exports = read_tables(spark, source)
    has_valid_keys = map_concurrently(
        spark, TABLES, lambda table: _has_valid_primary_keys(table, exports[table])
    )
    loaded = {
        name: spec.conform(exports[name].limit(0)) for name, spec in TABLES.items()
    }

    def load_table(table: str) -> Tables:
        validated = _validate_export(
            loaded, table, exports[table], has_valid_keys[table], today
        )
        validated = (
            reject_all_on_failure(validated) if strict else materialize(validated)
        )
        rejected = select_rejected_rows(validated).drop("seq")
        outputs = {
            table: select_accepted_rows(table, validated),
            f"{table}_refused": rejected,
        }
        return snapshot.write_all(outputs)

    with new_snapshot(spark, out_dir, run=RESET) as snapshot:
        for stage in load_order(TABLES):
            for written in map_concurrently(spark, stage, load_table).values():
                loaded.update(written)
    return build_row_count_report(
        rows_read={table: exports[table] for table in TABLES},
        rows_loaded=sync_database(spark, database, snapshot.folder),
        rows_refused={table: loaded[f"{table}_refused"] for table in TABLES},
    )


def copy_to_database(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Reset a database and restore trusted tables without validation; return the row counts.

    Unlike `bootstrap_database`, this keeps rows that violate an insert rule because of later edits.
    """
    database = _resolve_database_name(spark, database, out_dir)
    tables = read_tables(spark, source)
    with new_snapshot(spark, out_dir, run=RESET) as snapshot:
        snapshot.write_all(
            {name: tables[name].to(spec.schema) for name, spec in TABLES.items()}
        )
    return count_table_rows(
        sync_database(spark, database, snapshot.folder), "table_name"
    )


def load_feed_into_database(
    spark: SparkSession,
    source: Source,
    database: str | None = None,
    table: str = "attendance",
    today: date = TODAY,
    strict: bool = False,
) -> DataFrame:
    """Insert the source's feed for one table into a database; return each row's validation result.

    Without a `database`, this is a dry run on a copy of the stored tables that the rules depend on.
    """
    tables = read_tables(spark, source)
    if database is None:
        database = _generate_temp_database_name()
        create_tables(spark, database, new_scratch_path(spark, "output"))
        parents = [reference.parent for reference in TABLES[table].references]
        for name in [table, *parents, *(["venue"] if table == "attendance" else [])]:
            append_rows(database, name, tables[name])
    validated = checked_load(
        spark, database, table, get_incoming_rows(tables, table), today, strict
    )
    return validated.select("seq", *TABLES[table].primary_key, "accepted", "rule")


def checked_load(
    spark: SparkSession,
    database: str,
    table: str,
    incoming: DataFrame,
    today: date = TODAY,
    strict: bool = False,
) -> DataFrame:
    """Insert rows into a catalog table, enforcing all rules; return them with validation results.

    `incoming` has the table's columns, in any order, and a bigint `seq` that orders the rows.
    This runs a standard load into the database's folder, including quarantine, and is idempotent.
    """
    folder = get_table_folder(spark, database, table)
    validated = load_rows(spark, folder, table, incoming, folder, today, strict)
    sync_database(spark, database, folder, [table])
    return validated


def _resolve_database_name(
    spark: SparkSession, database: str | None, out_dir: str | None
) -> str:
    if not database:
        return _generate_temp_database_name()
    if not out_dir:
        raise ValueError("A named database needs an out_dir for its files.")
    check_replaceable(spark, database)
    return database


def _generate_temp_database_name() -> str:
    """Generate a random database name to avoid collisions with existing databases."""
    return f"houselights_trial_{uuid.uuid4().hex[:12]}"


def _has_valid_primary_keys(table: str, df: DataFrame) -> bool:
    spec = TABLES[table]
    return primary_key_violations(spec.conform(df), spec.primary_key).isEmpty()


def _validate_export(
    loaded: Tables, table: str, df: DataFrame, has_valid_keys: bool, today: date
) -> DataFrame:
    """Validate an export for insertion into its empty table in primary-key order.

    Rows that conflict over a name, slot or seat differ in their first key column, so that column
    can serve as `seq`. Only exports with primary key violations need to be sorted and numbered.
    """
    spec = TABLES[table]
    if has_valid_keys:
        incoming = df.withColumn("seq", F.col(spec.primary_key[0]).try_cast("bigint"))
        return validate_initial_load(loaded, table, incoming, today)
    sort_keys = [spec.field(name).value(df) for name in spec.primary_key]
    numbered = df.orderBy(*sort_keys, *spec.columns).withColumn(
        "seq", F.monotonically_increasing_id()
    )
    return judge(loaded, table, materialize(numbered), today)
