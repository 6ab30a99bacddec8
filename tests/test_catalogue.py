"""Check catalogue update results and output tables against the row-by-row reference."""

import pytest

from houselights.plans.catalogue import apply_schedule_changes, upsert_catalogue
from houselights.sources.tables import read_tables
from tests import row_by_row
from tests.builders import change, event, read_rows
from tests.compare import assert_rows
from tests.worlds import generate_dataset, with_orphans_and_duplicates


@pytest.fixture(scope="module")
def busy_tables(folder_of):
    return folder_of(
        **with_orphans_and_duplicates(generate_dataset(seed=6, writes=1500))
    )


@pytest.fixture(params=["small_sample", "busy_tables"])
def source(request):
    return request.getfixturevalue(request.param)


def test_schedule_changes_match_row_by_row_reference(spark, source, out_dir):
    data, expected = read_rows(source), []
    reference_db = row_by_row.ReferenceDatabase(data)
    table_by_kind = {"reschedule_event": "live_event", "resize_venue": "venue"}
    for request in row_by_row.deduplicate_and_sort_by_seq(
        row for row in data["change_feed"] if row["kind"] in table_by_kind
    ):
        table = table_by_kind[request["kind"]]
        rule = reference_db.change(request)
        key = row_by_row.primary_key(table, request)
        row = reference_db.tables[table].get(key, {})
        values = map(row.get, ["event_date", "event_time", "capacity"])
        expected.append(
            (request["seq"], request["kind"], *key, not rule, rule, *values)
        )

    assert_rows(apply_schedule_changes(spark, source, out_dir), expected)
    for table in table_by_kind.values():
        assert_rows(read_tables(spark, out_dir)[table], reference_db.rows(table))


def test_upserts_match_row_by_row_reference(spark, source, out_dir):
    outcomes = upsert_catalogue(spark, source, out_dir)

    data = read_rows(source)
    output_tables = read_tables(spark, out_dir)
    expected = []
    reference_db = row_by_row.ReferenceDatabase(data)
    for table in ("activity", "venue", "live_event", "artist"):
        upsert_results = [
            (
                row["seq"],
                table,
                *row_by_row.primary_key(table, row),
                *reference_db.upsert(table, row),
            )
            for row in row_by_row.offered(data, table)
        ]
        rejected = [(seq, rule) for seq, *_, rule in upsert_results if rule]
        assert_rows(output_tables[table], reference_db.rows(table))
        assert_rows(
            output_tables[f"{table}_quarantine"].select("seq", "rule"), rejected
        )
        expected += upsert_results
    assert_rows(outcomes, expected)
