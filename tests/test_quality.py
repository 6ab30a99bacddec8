"""The constraint audit reports exactly the violations injected into the stored tables."""

from houselights.plans.quality import audit_stored_constraints
from tests.builders import activity, artist, booking, event, person, ticket, venue
from tests.compare import assert_rows


def test_valid_tables_pass_all_constraints(spark, small_sample):
    by_rule = (
        audit_stored_constraints(spark, small_sample).groupBy("rule", "n_rows").count()
    )
    rule_counts = {
        "primary_key": 8,
        "unique": 4,
        "foreign_key": 8,
        "check": 5,
        "not_null": 6,
    }
    assert_rows(
        by_rule,
        [(rule, 0, count) for rule, count in (rule_counts | {"type": 34}).items()],
    )


def test_audit_counts_violations_per_constraint(spark, folder_of):
    tables_dir = folder_of(
        person=[
            person(1),
            person(2, email="nobody"),
            person(2, surname1="x" * 41),
            person(None),
        ],
        activity=[activity(1), activity(2, activity_name="ÁCTIVITY 1")],
        venue=[venue(1, capacity=0), venue(2, rent=None)],
        live_event=[event(1), event(2, venue_id=None), event(3, activity_id=9)],
        artist=[artist(1)],
        booking=[booking(1, 1), booking(2, 1), booking(2, 2, fee=None)],
        attendance=[ticket(1, 1, rating=6)],
    )
    assert_rows(
        audit_stored_constraints(spark, tables_dir).where("n_rows > 0"),
        [
            ("person", "primary_key", "person_id", 3),
            ("person", "check", "email", 1),
            ("person", "type", "surname1", 1),
            ("activity", "unique", "activity_name", 2),
            ("venue", "check", "capacity", 1),
            ("venue", "not_null", "rent", 1),
            ("live_event", "foreign_key", "activity_id", 1),
            ("booking", "foreign_key", "person_id", 2),
            ("attendance", "check", "rating", 1),
        ],
    )
