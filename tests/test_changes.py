"""Check that deletes, rekeys and updates write tables consistent with their reported results."""

from random import Random

from houselights.operators.cascade import cascade_delete, cascade_update
from houselights.plans import cascades, edits
from houselights.plans.impact import plan_relocations
from houselights.schema import TABLES, Field, ForeignKey, TableSpec
from houselights.schema.domains import text
from houselights.sources.snapshots import publish_snapshot
from houselights.sources.tables import read_tables, list_replaced_paths
from tests import row_by_row
from tests.builders import (
    artist,
    audience,
    booking,
    change,
    event,
    feed,
    person,
    read_rows,
    venue,
)
from tests.compare import assert_rows, collect_rows, collect_rules
from tests.worlds import generate_dataset


def assert_tables(spark, folder, reference_db, table_names=TABLES):
    for table in table_names:
        assert_rows(read_tables(spark, folder)[table], reference_db.rows(table))


def test_deletes_match_row_by_row_reference(spark, odd_tables, out_dir):
    cascades.apply_deletes(spark, odd_tables, out_dir)
    data = read_rows(odd_tables)
    reference_db = row_by_row.ReferenceDatabase(data)
    for request in data["change_feed"]:
        if request["kind"].startswith("delete"):
            reference_db.change(request)
    assert_tables(spark, out_dir, reference_db)


def test_all_accepted_rekeys_are_applied(spark, small_sample, out_dir):
    cascades.apply_rekeys(spark, small_sample, out_dir)
    rejected_dfs = [
        df for name, df in read_tables(spark, out_dir).items() if "refused" in name
    ]
    rejected_seqs = {row[0] for df in rejected_dfs for row in collect_rows(df)}
    data = read_rows(small_sample)
    reference_db = row_by_row.ReferenceDatabase(data)
    for request in row_by_row.deduplicate_and_sort_by_seq(data["change_feed"]):
        if request["kind"].startswith("rekey") and request["seq"] not in rejected_seqs:
            assert reference_db.change(request) is None
    assert_tables(spark, out_dir, reference_db)


def test_rejected_rekeys_record_rejection_reason(spark, folder_of, out_dir):
    requests = [
        (1, 10),
        (1, 11),
        (2, 11),
        (3, 4),
        (4, 3),
        (5, None),
        (9, 12),
        (None, 13),
    ]
    source = folder_of(
        person=[person(person_id) for person_id in range(1, 6)],
        artist=[artist(1)],
        booking=[booking(1, 7)],
        change_feed=feed(
            *[person(old_id, new_person_id=new_id) for old_id, new_id in requests],
            kind="rekey_person",
        ),
    )
    cascades.cascade_update_people(spark, source, out_dir)
    output_tables = read_tables(spark, out_dir)
    reasons = [
        rule
        for *_, rule in collect_rows(
            output_tables["person_refused_rekeys"].orderBy("seq")
        )
    ]
    assert reasons == [
        "superseded",
        *["primary_key"] * 3,
        "not_null",
        "not_found",
        "not_found",
    ]
    assert_rows(output_tables["booking"], [(11, 7, 100)])


def test_small_in_place_changes_rewrite_only_affected_files(spark, folder_of):
    requests = feed(
        change("set_rating", person_id=35, event_id=1, new_rating=5),
        change("delete_person", person_id=1),
        change("rekey_person", person_id=2, new_person_id=99),
    )
    source = folder_of(
        person=[person(person_id) for person_id in range(40)], change_feed=requests
    )
    tickets = spark.range(0, 40, 1, 4).selectExpr(
        "id person_id", "1L event_id", "0 rating"
    )
    original_files = publish_snapshot(spark, source, {"attendance": tickets})[
        "attendance"
    ].inputFiles()
    edits.merge_ratings(spark, source, source)
    cascades.cascade_delete_people(spark, source, source)
    cascades.cascade_update_people(spark, source, source)

    attendance = read_tables(spark, source)["attendance"]
    assert_rows(
        attendance, [(n, 1, 5 if n == 35 else 0) for n in [0, 99, *range(3, 40)]]
    )
    assert len(set(original_files) & set(attendance.inputFiles())) == 2
    replaced_paths = list_replaced_paths(spark, source)
    assert sum(file.endswith(tuple(replaced_paths)) for file in original_files) == 2
    assert not any(
        path in file for path in replaced_paths for file in attendance.inputFiles()
    )


def test_cascades_support_custom_schema_with_string_keys(spark):
    def make_spec(name, *references):
        fields = [
            Field(column, text(3))
            for column in [name, *[fk.column for fk in references]]
        ]
        return TableSpec(name, tuple(fields), (name,), references=references)

    specs = {
        "hall": make_spec("hall"),
        "tier": make_spec("tier", ForeignKey("in_hall", "hall")),
        "seat": make_spec("seat", ForeignKey("in_tier", "tier")),
    }
    tables = {
        "hall": spark.sql("VALUES ('001'), ('002') AS t(hall)"),
        "tier": spark.sql("VALUES ('a', '001'), ('b', '002') AS t(tier, in_hall)"),
        "seat": spark.sql(
            "VALUES ('x', 'a'), ('y', 'b'), ('z', NULL) AS t(seat, in_tier)"
        ),
    }
    delete_results = cascade_delete(
        tables, {"hall": spark.sql("SELECT '001' AS hall")}, specs
    )
    assert_rows(delete_results["seat"].kept, [("y", "b"), ("z", None)])
    id_mapping = spark.sql("SELECT '001' AS old_id, '009' AS new_id")
    updated = cascade_update(tables, {"hall": id_mapping}, specs)
    assert_rows(updated["tier"].select("tier", "in_hall"), [("a", "009"), ("b", "002")])
    assert "seat" not in updated


def test_relocations_enforce_capacity_and_do_not_reuse_vacated_slots(
    spark, folder_of, out_dir
):
    moves = [(1, 4), (2, 5), (3, 5), (6, 1), (7, 4), (8, 99), (99, 1)]
    source = folder_of(
        venue=[venue(1), venue(2), venue(4, capacity=2), venue(5, capacity=1)],
        live_event=[
            event(
                event_id,
                venue_id=event_id if event_id < 3 else None,
                event_time="20:00:00",
            )
            for event_id in (1, 2, 3, 6, 7, 8)
        ],
        attendance=[
            row for event_id in (1, 2, 3) for row in audience(event_id, [None] * 2)
        ],
        change_feed=feed(
            *[change("move_event", event_id=e, new_venue_id=v) for e, v in moves]
        ),
    )
    expected_rules = [
        None,
        "capacity",
        None,
        "unique",
        "unique",
        "foreign_key",
        "not_found",
    ]
    assert (
        collect_rules(edits.relocate_events(spark, source, out_dir)) == expected_rules
    )
    event_venues = (
        read_tables(spark, out_dir)["live_event"]
        .select("event_id", "venue_id")
        .dropna()
    )
    assert_rows(event_venues, [(1, 4), (2, 2), (3, 5)])


def test_merge_ratings_is_idempotent(spark, folder_of):
    source = folder_of(**generate_dataset(seed=3, writes=2000))
    data = read_rows(source)
    reference_db = row_by_row.ReferenceDatabase(data)
    requests = row_by_row.deduplicate_and_sort_by_seq(
        r for r in data["change_feed"] if r["kind"] == "set_rating"
    )
    rejected = [
        (row["seq"], rule) for row in requests if (rule := reference_db.change(row))
    ]
    for _ in range(2):
        edits.merge_ratings(spark, source, source)
        assert_tables(spark, source, reference_db, ["attendance"])
    assert_rows(
        read_tables(spark, source)["rating_quarantine"].select("seq", "rule"), rejected
    )


def test_upserts_use_exact_comparison_and_are_idempotent(spark, folder_of):
    versions = [
        person(1, first_name="ANA"),
        person(1, email="nobody"),
        *map(person, [2, 3, 4]),
    ]
    source = folder_of(
        person=[person(1, first_name="Ana"), person(2), person(3, surname1="Roe")],
        entity_feed=feed(*versions, entity="person"),
    )
    first_run = edits.upsert_people(spark, source, source).select(
        "person_id", "outcome"
    )
    assert_rows(
        first_run, [(1, "updated"), (2, "unchanged"), (3, "updated"), (4, "inserted")]
    )
    assert_rows(
        edits.upsert_people(spark, source, source)[first_run.columns],
        collect_rows(first_run),
    )
    rerun = edits.upsert_people(spark, source).select(
        "first_name", "surname1", "outcome"
    )
    assert_rows(rerun, [("ANA", None, "unchanged"), *[(None, None, "unchanged")] * 3])
    quarantine = read_tables(spark, source)["person_quarantine"]
    assert_rows(quarantine.select("seq", "rule"), [(2, "check")])
