"""Read stored tables and feeds by name."""

from __future__ import annotations

import json
from collections import ChainMap
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from houselights.schema import FEED_SCHEMAS, TABLES
from houselights.sources.folders import Folder
from houselights.sources.scratch import materialize
from houselights.sources.snapshots import Snapshot, list_committed_snapshots

Tables = Mapping[str, DataFrame]
# Job input: a folder of Parquet tables, or DataFrames keyed by table name.
Source = str | Tables

_PARQUET_SUFFIX = ".parquet"
_ADDED_SUFFIX = ".added"
# Suffix of the JSON file that lists the data files a snapshot has rewritten for a table.
_RETIRED_SUFFIX = ".retired.json"


def read_tables(spark: SparkSession, source: Source) -> Tables:
    """Return the source's tables, keyed by name."""
    return source if isinstance(source, Mapping) else _FolderTables(spark, str(source))


def with_tables(tables: Tables, overrides: Tables) -> Tables:
    """Return a view of `tables` with entries added or replaced by `overrides`."""
    return ChainMap(dict(overrides), tables)


def get_append_name(table: str) -> str:
    """Return the name under which a snapshot stores rows appended to a table."""
    return f"{table}{_ADDED_SUFFIX}"


def is_in_place(spark: SparkSession, source: Source, out_dir: str | None) -> bool:
    """Return whether the output folder is the same as the source folder."""
    if isinstance(source, Mapping) or not out_dir:
        return False
    return Folder(spark, source).qualified() == Folder(spark, out_dir).qualified()


def prepare_append(
    source: Source, snapshot: Snapshot, table: str, df: DataFrame
) -> Tables:
    """Return the DataFrames to write to `snapshot` to append `df` to the source table.

    An in-place append writes only the new rows instead of rewriting the table.
    A table missing from the source is treated as empty.
    """
    if is_in_place(snapshot.spark, source, snapshot.folder):
        return {get_append_name(table): df}
    existing_df = read_tables(snapshot.spark, source).get(table)
    return {table: df if existing_df is None else existing_df.unionByName(df)}


def prepare_patch(
    source: Source,
    snapshot: Snapshot,
    table: str,
    full_df: DataFrame,
    deleted_keys: DataFrame,
    inserts_df: DataFrame | None = None,
) -> Tables:
    """Return the DataFrames to write to `snapshot` so that the stored table matches `full_df`.

    `full_df` is the source table minus the primary keys in `deleted_keys`, plus `inserts_df`. An
    in-place patch is copy-on-write: only files that contain a deleted key are rewritten, and they
    are recorded in the snapshot as retired.
    """
    spark, spec = snapshot.spark, TABLES[table]
    if not is_in_place(spark, source, snapshot.folder):
        return {table: full_df}
    key_cols = list(spec.primary_key)
    folder = Folder(spark, snapshot.folder)
    deleted_keys = materialize(deleted_keys.select(*key_cols))
    key_files_df = read_tables(spark, source)[table].select(
        *key_cols, "_metadata.file_path"
    )
    affected_files_df = (
        key_files_df.join(deleted_keys, key_cols, "left_semi")
        .select("file_path")
        .distinct()
    )
    files = sorted(folder.relative(uri) for (uri,) in affected_files_df.collect())
    Folder(spark, snapshot.path).write(f"{table}{_RETIRED_SUFFIX}", json.dumps(files))
    df = spark.read.schema(spec.schema).parquet(
        *[(folder / file).path for file in files]
    )
    df = df.join(deleted_keys, key_cols, "left_anti").select(*spec.columns)
    return {
        get_append_name(table): (
            df if inserts_df is None else df.union(inserts_df.select(*spec.columns))
        )
    }


def get_versioned_paths(
    spark: SparkSession, source: Source, table: str
) -> dict[str, str]:
    """Return a table's paths, each keyed by a version string that changes when it is rewritten.

    The result is empty if the source is a mapping of DataFrames.
    """
    paths = (
        []
        if isinstance(source, Mapping)
        else list_current_paths(spark, str(source))[table]
    )
    parts = [Folder(spark, path) for path in paths]
    return {f"{part.qualified()} {part.stamp()}": part.path for part in parts}


def get_declared_schema(name: str) -> StructType | str | None:
    """Return the schema of a stored table or feed, or None for other tables such as reports."""
    return TABLES[name].schema if name in TABLES else FEED_SCHEMAS.get(name)


def list_replaced_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths that later snapshots have superseded and that are eligible for expiry."""
    return _resolve_snapshot_paths(spark, folder)[1]


def list_current_paths(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Return the files and folders that currently make up each table."""
    return _resolve_snapshot_paths(spark, folder)[0]


class _FolderTables(Mapping):
    """A lazily loaded mapping of a folder's tables, with paths resolved at construction time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._paths = list_current_paths(spark, folder)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._paths:
            raise KeyError(f"{self._folder} holds no table named {name}")
        if name not in self._opened:
            schema = get_declared_schema(name)
            reader = self._spark.read.schema(schema) if schema else self._spark.read
            self._opened[name] = reader.parquet(*self._paths[name])
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._paths)

    def __len__(self) -> int:
        return len(self._paths)


def _resolve_snapshot_paths(
    spark: SparkSession, folder: str
) -> tuple[dict[str, list[str]], list[str]]:
    """Apply committed snapshots on top of the base folder and return current and replaced paths.

    `<name>.parquet` replaces a table, `<name>.added.parquet` appends to it, and
    `<name>.retired.json` removes files from it.
    """
    current, replaced = {}, []
    for layer in [
        folder,
        *(snapshot.path for snapshot in list_committed_snapshots(spark, folder)),
    ]:
        for entry in Folder(spark, layer).names():
            if entry.endswith(_ADDED_SUFFIX + _PARQUET_SUFFIX):
                name = entry.removesuffix(_ADDED_SUFFIX + _PARQUET_SUFFIX)
                current.setdefault(name, []).append(f"{layer}/{entry}")
            elif entry.endswith(_PARQUET_SUFFIX):
                name = entry.removesuffix(_PARQUET_SUFFIX)
                replaced += current.get(name, [])
                current[name] = [f"{layer}/{entry}"]
            elif entry.endswith(_RETIRED_SUFFIX):
                name, retired_json = entry.removesuffix(_RETIRED_SUFFIX), Folder(
                    spark, layer
                ).read(entry)
                retired = {f"{folder}/{file}" for file in json.loads(retired_json)}
                replaced += sorted(retired)
                current[name] = _exclude_retired_files(spark, current[name], retired)
    return current, replaced


def _exclude_retired_files(
    spark: SparkSession, paths: list[str], retired: set[str]
) -> list[str]:
    """Filter out retired files, expanding any folder that contains one into its other entries."""
    active_paths = []
    for path in paths:
        if retired_in_path := {file for file in retired if file.startswith(f"{path}/")}:
            names = [
                name for name in Folder(spark, path).names() if name[0] not in "._"
            ]
            entries = [f"{path}/{name}" for name in names]
            retired_in_subdirs = retired_in_path.difference(entries)
            active_paths += _exclude_retired_files(
                spark,
                [entry for entry in entries if entry not in retired_in_path],
                retired_in_subdirs,
            )
        elif path not in retired:
            active_paths.append(path)
    return active_paths
