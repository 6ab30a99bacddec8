"""Tests for parsing job parameters and running jobs from the CLI."""

from datetime import date
from fractions import Fraction

from houselights.cli import build_parser, main
from houselights.learning.seasons import Season
from tests.builders import COMING, event, feed, ticket
from tests.compare import collect_rules


def test_options_are_parsed_by_their_declared_types():
    parse_args = build_parser().parse_args
    ingest_args = parse_args(
        ["ingest_feeds", "in", "--out-dir", "out", "--today", "2026-01-02", "--strict"]
    )
    assert (ingest_args.source, ingest_args.out_dir) == ("in", "out")
    assert (ingest_args.today, ingest_args.strict) == (date(2026, 1, 2), True)
    overlap_args = parse_args(
        ["activity_audience_overlap", "in", "--min-overlap", "0.3"]
    )
    assert overlap_args.min_overlap == Fraction(3, 10)
    season = parse_args(
        ["predict_return", "in", "--season", "2025-01-01/2025-05-31"]
    ).season
    assert season == Season(date(2025, 1, 1), date(2025, 5, 31))


def test_job_result_is_saved_or_printed(spark, folder_of, out_dir, capsys):
    source = folder_of(
        live_event=[event(1, event_date=COMING)],
        attendance_feed=feed(ticket(1, 1, rating=5)),
    )
    main(["admit_ratings", source, "--today", str(COMING), "--save", out_dir])
    assert collect_rules(spark.read.parquet(out_dir)) == [None]
    main(["admit_ratings", source])
    assert "future_rating" in capsys.readouterr().out
