"""Tests for exact arithmetic, text key normalisation and column domain parsing."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from houselights.functions.exact import fraction_order, rounded_ratio
from houselights.functions.text import fold_name
from houselights.schema import domains


def evaluate(spark, rows, schema, column):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(column).collect()
    ]


@pytest.mark.parametrize("places", [2, 3])
def test_ratios_round_half_away_from_zero_without_double_rounding(spark, places):
    pairs = [
        *product(range(-45, 46), [1, 3, 8, 40, -40, 160, 2000]),
        (2**62, 2**61 + 1),
    ]
    step = Decimal(10) ** -places
    expected = [float((Decimal(a) / b).quantize(step, ROUND_HALF_UP)) for a, b in pairs]
    assert (
        evaluate(spark, pairs, "a long, b long", rounded_ratio("a", "b", places))
        == expected
    )


def test_ratio_is_null_for_zero_or_null_denominator(spark):
    for ratio_fn in (rounded_ratio, fraction_order):
        assert (
            evaluate(spark, [(1, 0), (1, None)], "a long, b long", ratio_fn("a", "b"))
            == [None] * 2
        )


def test_fraction_order_is_exact_beyond_double_precision(spark):
    large_int = 10**17
    pairs = [(large_int, large_int + 1), (large_int + 1, large_int + 2)]
    pairs += product([-7, -1, 0, 1, 400, 500], [-3, 2, 120, 150])
    sort_keys = evaluate(spark, pairs, "a long, b long", fraction_order("a", "b"))
    for (x, x_key), (y, y_key) in combinations(
        zip([Fraction(*p) for p in pairs], sort_keys), 2
    ):
        assert (x < y, x == y) == (x_key < y_key, x_key == y_key)


def test_fold_name_ignores_only_case_and_accents(spark):
    equivalence_classes = [
        ["Érica", "erica", "E\u0301RICA"],
        ["Érica "],
        ["Ñu Müller", "nu muller", "N\u0303U MU\u0308LLER"],
        ["nu\u00a0muller"],
        ["Straße", "STRASSE"],
        ["ΟΔΌΣ", "οδος", "οδοσ"],
        ["Việt", "VIET"],
        ["\u304c", "\u304b\u3099"],
        ["한가", "\u1112\u1161\u11ab\u1100\u1161"],
        ["하가"],
        ["\u0995\u09cb", "\u0995\u09c7\u09be"],
        ["kır", "Kır"],
        ["kir", "KİR"],
        ["🎭"],
        ["🎪"],
        [""],
    ]
    names = [
        (class_id, name)
        for class_id, spellings in enumerate(equivalence_classes)
        for name in spellings
    ]
    class_keys = evaluate(
        spark, names, "class int, name string", F.struct("class", fold_name("name"))
    )
    assert (
        len(set(class_keys))
        == len({key for _, key in class_keys})
        == len(equivalence_classes)
    )


@pytest.mark.parametrize(
    ("domain", "fits", "misfits"),
    [
        (
            domains.text(2),
            {"": "", "🎭🎭": "🎭🎭", " a": " a"},
            ["abc", "ab ", "e\u0301a"],
        ),
        (
            domains.INTEGER,
            {"-2147483648": -(2**31), "0" * 50 + "7": 7, "-0": 0},
            ["2147483648", "+1", " 1", "1\n", "1.0", "١", "", "9" * 6000],
        ),
        (
            domains.amount(6),
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0" * 50 + "9999.994" + "9" * 6000: Decimal("9999.99"),
                "0." + "0" * 100 + "1": Decimal("0.00"),
            },
            ["9999.995", "-10000", "1e2", ".5", "5.", "1,5", "", "9" * 6000],
        ),
        (
            domains.DATE,
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
            ["2026-02-29", "0000-01-01", "2026-7-1", "2026-07-01 ", "2026-07", ""],
        ),
        (
            domains.TIME,
            {"23:59:59": "23:59:59"},
            ["24:00:00", "19:60:00", "9:00:00", "19:00", ""],
        ),
    ],
    ids=["text", "integer", "amount", "date", "time"],
)
def test_domains_parse_valid_input_and_return_null_otherwise(
    spark, domain, fits, misfits
):
    rows = [(text,) for text in [*fits, *misfits]]
    parsed = evaluate(spark, rows, "text string", domain.parse(F.col("text")))
    assert parsed == [*fits.values(), *[None] * len(misfits)]
