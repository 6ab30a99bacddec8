"""Tests for snapshots, scratch storage and CSV files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from houselights.plans.transfer import import_csv_tables
from houselights.schema import TABLES
from houselights.sources.csv_files import read_csv
from houselights.sources.scratch import materialize, new_scratch_path, scratch_scope
from houselights.sources.snapshots import new_snapshot, publish_snapshot
from houselights.sources.tables import read_tables, list_replaced_paths
from tests.builders import event, person, read_rows, ticket
from tests.compare import assert_rows

# Synthetic values that CSV writers and readers are known to corrupt.
EDGE_CASE_STRINGS = [
    *[None, "", " ", " a ", "\t", "null", "\\N", "#x", "007", "a,b", ","],
    *['"', '""', '"a"', 'a"b', "\\", '\\"', "a\\"],
    *["\n", "\r", "a\r\nb", "\n\n", "\u2028", "\x00", "\ufeffa", "é", "e\u0301", "🎭"],
]


def test_failed_run_preserves_last_committed_snapshot(spark, out_dir):
    publish_snapshot(spark, out_dir, {"left": spark.range(1), "right": spark.range(1)})
    with pytest.raises(OSError), new_snapshot(spark, out_dir) as snapshot:
        snapshot.write("left", spark.range(2))
        raise OSError("stopped for the test")
    before = read_tables(spark, out_dir)

    publish_snapshot(spark, out_dir, {"left": spark.range(3)})
    after = read_tables(spark, out_dir)
    assert {name: df.count() for name, df in before.items()} == {"left": 1, "right": 1}
    assert {name: df.count() for name, df in after.items()} == {"left": 3, "right": 1}
    (replaced_path,) = list_replaced_paths(spark, out_dir)
    assert all(replaced_path in path for path in before["left"].inputFiles())


def test_missing_table_error_includes_table_name(spark, out_dir):
    with pytest.raises(KeyError, match="no table named person"):
        read_tables(spark, out_dir)["person"]


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "theirs").write_text("kept")
    with scratch_scope(session):
        files = materialize(session.range(3)).inputFiles()
        assert files and all(str(tmp_path) in path for path in files)
    assert [entry.name for entry in tmp_path.iterdir()] == ["theirs"]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")


def test_csv_round_trip_is_lossless(spark, folder_of, out_dir):
    source_dir = folder_of(
        person=[
            person(2**40 + n, first_name=t, email=t)
            for n, t in enumerate(EDGE_CASE_STRINGS)
        ],
        phone=[{"phone_number": text} for text in EDGE_CASE_STRINGS],
        live_event=[
            event(1, "-0.50", event_date=date(1, 1, 1)),
            event(2, "9999.99", venue_id=None),
        ],
        attendance=[ticket(1, 1), ticket(1, 2, 0)],
    )
    profile = import_csv_tables(spark, source_dir, out_dir)

    data, expected = read_rows(source_dir), []
    for table, spec in TABLES.items():
        source_rows = [tuple(row.values()) for row in data[table]]
        assert_rows(read_tables(spark, out_dir)[table], source_rows)
        for ordinal, field in enumerate(spec.schema, 1):
            data_type = field.dataType.simpleString()
            row_count = len(data[table])
            values = [
                row[field.name] for row in data[table] if row[field.name] is not None
            ]
            char_count = sum(map(len, values)) if data_type == "string" else None
            counts = row_count, row_count - len(values), len(set(values)), char_count
            expected.append((table, field.name, ordinal, data_type, *counts))
    assert_rows(profile, expected)


# Synthetic CSV files that are deliberately malformed.
@pytest.mark.parametrize(
    "content",
    [
        "person_id,event_id,rating\n1,2,five\n",
        "person_id,event_id,rating\n1,2\n",
        "person_id,event_id,rating\n1,2,3,4\n",
        "event_id,person_id,rating\n1,2,3\n",
    ],
    ids=["type", "short", "long", "header"],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    Path(tmp_path, "part.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), TABLES["attendance"]).collect()
