"""Tests for person deduplication and mirror table reconciliation."""

from houselights.operators.joins import union_with_label
from houselights.plans.repairs import merge_duplicate_people, reconcile_mirror
from houselights.schema import TABLES
from houselights.sources import scratch, snapshots
from houselights.sources.tables import read_tables, with_tables
from tests.builders import artist, booking, person, ticket
from tests.compare import assert_rows, get_physical_plan, collect_rows

LINK_TABLES = ("booking", "attendance")


def with_mirror(source, mirror):
    entities = union_with_label(
        {name: mirror[name] for name in TABLES if name not in LINK_TABLES}, "entity"
    )
    link_mirrors = {f"mirror_{name}": mirror[name] for name in LINK_TABLES}
    return with_tables(source, {"mirror_entity": entities, **link_mirrors})


def test_merge_keeps_first_non_null_value(spark, folder_of, out_dir):
    email = "a@x.example"
    tables_dir = folder_of(
        person=[
            person(1, surname1="", email=email),
            person(2, first_name="Ana", surname1="Roe", email=email.upper()),
            person(3, first_name="Anna", email=email),
            *[
                person(4),
                person(5, email="b@x.example"),
                person(6, email="b@x.example"),
            ],
        ],
        phone=[{"phone_number": f"{n:09}", "person_id": n or None} for n in range(4)],
        artist=[
            artist(2, stage_name=None, bio="Sings"),
            artist(3, bio="Dances"),
            artist(4),
        ],
        booking=[
            booking(2, 1, None),
            booking(3, 1, 30),
            booking(3, 2, 5),
            booking(4, 1, 9),
        ],
        attendance=[
            ticket(1, 1),
            ticket(2, 1, 0),
            ticket(3, 1, 5),
            ticket(3, 2, 4),
            ticket(4, 1),
        ],
    )
    assert_rows(
        merge_duplicate_people(spark, tables_dir, out_dir),
        [
            (1, 3, "Ana", "", None, email, True, "Artist 3", 3, 2, 2, 35, 4),
            (5, 2, None, None, None, "b@x.example", False, None, 0, 0, 0, 0, 0),
        ],
    )
    output_tables = read_tables(spark, out_dir)
    assert_rows(output_tables["person"].select("person_id"), [(1,), (4,), (5,)])
    assert_rows(output_tables["phone"].select("person_id"), [(None,), (1,), (1,), (1,)])
    assert_rows(
        output_tables["artist"], [(1, "Artist 3", "Sings"), (4, "Artist 4", None)]
    )
    assert_rows(output_tables["booking"], [(1, 1, 30), (1, 2, 5), (4, 1, 9)])
    assert_rows(output_tables["attendance"], [(1, 1, 0), (1, 2, 4), (4, 1, None)])
    assert_rows(
        output_tables["merged_person_ids"], [(1, 1), (2, 1), (3, 1), (5, 5), (6, 5)]
    )


def test_reconcile_classifies_each_difference_type(spark, folder_of):
    ana = person(3, first_name="Ana", email="a@x.example")
    source_dir = folder_of(person=[person(1), person(2), ana, person(4), person(5)])
    mirror_dir = folder_of(
        person=[
            person(1),
            ana | {"first_name": "ANA", "email": None},
            person(4),
            person(4),
        ]
        + [person(5), person(5, surname1="")],
        attendance=[ticket(1, None, 1), ticket(1, None, 2)],
    )
    report = reconcile_mirror(
        spark,
        with_mirror(*[read_tables(spark, path) for path in (source_dir, mirror_dir)]),
    )
    assert_rows(
        report.select(
            "table_name", "person_id", "status", "n_mirror", "changed_columns"
        ),
        [
            ("person", 2, "missing", 0, None),
            ("person", 3, "changed", 1, "email,first_name"),
            ("person", 4, "repeated", 2, None),
            ("person", 5, "repeated", 2, "surname1"),
            ("attendance", 1, "extra", 2, None),
        ],
    )


def test_patch_syncs_mirror_with_source(spark, small_sample, out_dir):
    assert not reconcile_mirror(spark, small_sample, out_dir).isEmpty()
    tables = read_tables(spark, small_sample)
    patch = read_tables(spark, out_dir)
    for name, spec in TABLES.items():
        entities = tables["mirror_entity"].where(f"entity = '{name}'")
        mirror_df = tables.get(f"mirror_{name}", entities).select(
            *spec.primary_key, *spec.columns
        )
        delete_keys, key_len = set(collect_rows(patch[f"{name}_patch_deletes"])), len(
            spec.primary_key
        )
        retained_rows = [
            row[key_len:]
            for row in collect_rows(mirror_df)
            if row[:key_len] not in delete_keys
        ]
        assert retained_rows and delete_keys
        assert_rows(
            tables[name], retained_rows + collect_rows(patch[f"{name}_patch_inserts"])
        )


def test_merge_duplicate_people_does_not_broadcast(spark, folder_of, monkeypatch):
    plans = []
    original_write_and_scan = scratch.write_and_scan

    def spy_write_and_scan(session, df, path):
        plans.append(get_physical_plan(df))
        return original_write_and_scan(session, df, path)

    for module in (scratch, snapshots):
        monkeypatch.setattr(module, "write_and_scan", spy_write_and_scan)
    duplicates = [person(person_id, email="a@x.example") for person_id in (1, 2)]
    merged = merge_duplicate_people(
        spark, folder_of(person=duplicates, attendance=[ticket(2, 1)])
    )
    assert plans and not any(
        "BroadcastExchange" in plan for plan in [*plans, get_physical_plan(merged)]
    )
    assert_rows(merged.select("person_id", "n_records", "n_attendance"), [(1, 2, 1)])
