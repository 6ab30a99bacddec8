"""Data repair jobs: deduplicate people and reconcile a mirror that has drifted from its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.concurrency import map_concurrently
from houselights.functions.exact import to_money
from houselights.operators.joins import flag_matches, skew_safe_join, union_with_label
from houselights.operators.partitions import aggregate_small_groups
from houselights.plans.audience import duplicate_people
from houselights.schema import TABLES, TableSpec
from houselights.schema.feeds import LINK_FEEDS
from houselights.sources.runs import commit_once
from houselights.sources.scratch import materialize
from houselights.sources.snapshots import Snapshot, new_snapshot
from houselights.sources.tables import Source, Tables, prepare_append, read_tables

_PERSON_ID_TABLES = [
    name for name, spec in TABLES.items() if "person_id" in spec.columns
]
_KEY_COLUMNS = ["person_id", "event_id", "venue_id", "activity_id", "phone_number"]


def merge_duplicate_people(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Merge each `duplicate_people` group into its lowest ID; return a summary per merged person.

    Phone, artist, booking and attendance rows are remapped to that ID. Rows that then share a
    primary key are merged, taking each column's first non-null value in order of old ID. Business
    rules do not block a merge. `merged_person_ids` maps each `old_person_id` to its `person_id`.
    """
    tables = read_tables(spark, source)

    def write_snapshot(snapshot: Snapshot) -> DataFrame:
        groups = materialize(duplicate_people(spark, tables))
        # The groups are joined to every table twice; avoid broadcasting via the driver each time.
        members = groups.hint("shuffle_hash")

        def merge_table(name: str) -> DataFrame:
            merged = materialize(
                _merge_duplicate_rows(tables[name], members, TABLES[name])
            )
            unaffected = skew_safe_join(tables[name], members, "person_id", "left_anti")
            snapshot.write(name, unaffected.unionByName(merged))
            return merged

        id_mapping = groups.select("person_id", "group_id").toDF(
            "old_person_id", "person_id"
        )
        snapshot.write_all(
            prepare_append(source, snapshot, "merged_person_ids", id_mapping)
        )
        return _summarize_merged_people(
            members, map_concurrently(spark, _PERSON_ID_TABLES, merge_table)
        )

    return commit_once(spark, source, out_dir, "merge people", [], write_snapshot)


def reconcile_mirror(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """List the keys that differ between the tables and their mirror, and write a mirror patch.

    The mirror consists of `mirror_booking`, `mirror_attendance` and `mirror_entity` (split by its
    `entity` column). Each key is reported as `missing`, `extra`, `repeated` or `changed` in the
    mirror. Comparisons are exact and null-safe. To sync the mirror, delete the keys in
    `<table>_patch_deletes` and insert `<table>_patch_inserts`. No input tables are modified.
    """
    tables = read_tables(spark, source)

    def reconcile_table(name: str) -> DataFrame:
        spec = TABLES[name]
        diff = materialize(
            _diff_against_mirror(tables[name], _get_mirror_table(tables, name), spec)
        )
        patch = {
            f"{name}_patch_deletes": diff.where(F.col("n_mirror") > 0).select(
                *spec.primary_key
            ),
            f"{name}_patch_inserts": diff.where("status != 'extra'").select(
                *spec.columns
            ),
        }
        snapshot.write_all(patch)
        return diff.select(*spec.primary_key, "status", "n_mirror", "changed_columns")

    with new_snapshot(spark, out_dir) as snapshot:
        report = union_with_label(map_concurrently(spark, TABLES, reconcile_table))
    return report.select(
        "table_name", *_KEY_COLUMNS, "status", "n_mirror", "changed_columns"
    )


def _merge_duplicate_rows(
    df: DataFrame, groups: DataFrame, spec: TableSpec
) -> DataFrame:
    """Remap the group members' rows to their group ID and merge them to one row per primary key."""
    remapped = skew_safe_join(df, groups, "person_id", "inner").withColumns(
        {"old_id": F.col("person_id"), "person_id": F.col("group_id")}
    )
    first_non_null_values = [
        F.min_by(name, F.when(F.isnotnull(name), F.col("old_id"))).alias(name)
        for name in spec.columns
        if name not in spec.primary_key
    ]
    return remapped.groupBy(*spec.primary_key).agg(*first_non_null_values)


def _summarize_merged_people(groups: DataFrame, merged: Tables) -> DataFrame:
    measures_by_table = {
        "phone": {"n_phones": F.count("*")},
        "booking": {"n_bookings": F.count("*"), "total_fees": F.sum("fee")},
        "attendance": {"n_attendance": F.count("*"), "rating_sum": F.sum("rating")},
    }
    people = merged["person"].join(groups, "person_id")
    people = flag_matches(
        people, merged["artist"].hint("merge"), "person_id", "is_artist"
    )
    for table, measures in measures_by_table.items():
        agg_exprs = [measure.alias(name) for name, measure in measures.items()]
        totals = merged[table].groupBy("person_id").agg(*agg_exprs)
        people = people.join(totals.hint("merge"), "person_id", "left")
    return people.select(
        "person_id",
        F.col("group_size").alias("n_records"),
        *["first_name", "surname1", "surname2", "email", "is_artist", "stage_name"],
        *[
            F.zeroifnull(name).alias(name)
            for name in ("n_phones", "n_bookings", "n_attendance")
        ],
        to_money(F.zeroifnull("total_fees")).alias("total_fees"),
        F.zeroifnull("rating_sum").alias("rating_sum"),
    )


def _get_mirror_table(tables: Tables, name: str) -> DataFrame:
    if name in LINK_FEEDS:
        return tables[f"mirror_{name}"]
    return tables["mirror_entity"].where(F.col("entity") == name)


def _diff_against_mirror(
    stored: DataFrame, mirror: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return mismatched keys with `status`, `n_mirror`, `changed_columns` and the stored values.

    Aggregates a union instead of joining, so keys that are heavily duplicated in the mirror are
    pre-aggregated before the shuffle. A column differs if it has multiple values, counting null.
    """
    value_columns = sorted(set(spec.columns) - set(spec.primary_key))
    combined = stored.select(*spec.columns, F.lit(True).alias("is_stored"))
    combined = combined.union(mirror.select(*spec.columns, F.lit(False)))
    is_stored = F.col("is_stored")
    n_stored = F.col("n_stored")
    n_mirror = F.col("n_mirror")
    diff_exprs = [
        F.when(
            (F.min(name) < F.max(name)) | F.count(name).between(1, F.count("*") - 1),
            name,
        )
        for name in value_columns
    ]
    key_stats = aggregate_small_groups(
        combined,
        spec.primary_key,
        F.count_if(is_stored).alias("n_stored"),
        F.count_if(~is_stored).alias("n_mirror"),
        F.concat_ws(",", *diff_exprs).alias("differing"),
        *[F.max(F.when(is_stored, F.col(name))).alias(name) for name in value_columns],
    )
    changed_columns = F.when(
        (n_stored > 0) & (F.col("differing") != ""), F.col("differing")
    )
    status = (
        F.when(n_mirror == 0, "missing")
        .when(n_stored == 0, "extra")
        .when(n_mirror > 1, "repeated")
        .when(changed_columns.isNotNull(), "changed")
    )
    return key_stats.withColumns(
        {"status": status, "changed_columns": changed_columns}
    ).dropna(subset="status")
