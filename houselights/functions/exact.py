"""Exact arithmetic on counts and money, avoiding binary floating-point error.

In doubles, 41 / 40 is slightly less than 1.025 and 4 / 1.20 differs from 5 / 1.50. Reports apply
thresholds to rounded values and keep ties, so such errors would change which rows they return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIMB_BASE = 10**18


def to_decimal(value: str | Column) -> Column:
    """Cast an integer column to decimal, so that multiplication and division are exact."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(19,0)")


def to_money(amount: Column, precision: int = 20) -> Column:
    """Cast an amount to the fixed-scale decimal type used in reports."""
    return amount.cast(f"decimal({precision},2)")


def cents(amount_col: str) -> Column:
    """Convert a money column to integer cents."""
    return (F.col(amount_col) * 100).cast("bigint")


def cents_to_money(value: str | Column) -> Column:
    """Convert integer cents to a decimal money amount."""
    return to_money(to_decimal(value) * F.lit("0.01").cast("decimal(2,2)"))


def rounded_ratio(
    numerator: str | Column, denominator: str | Column, places: int = 2
) -> Column:
    """Divide two integers and return a double, rounding once, half away from zero.

    Returns null if the denominator is zero or null.
    """
    dividend = to_decimal(numerator)
    divisor = F.nullif(to_decimal(denominator), F.lit(0))
    half_units = F.call_function("div", dividend * (2 * 10**places), divisor)
    units = half_units - F.call_function("div", half_units, F.lit(2))
    return units / F.lit(float(10**places))


def percentage(part: str, total: str | Column) -> Column:
    """Return `part` as a percentage of `total` to two decimals; null unless `total` is positive."""
    return F.when(to_decimal(total) > 0, rounded_ratio(F.col(part) * 100, total))


def fraction_order(numerator: str | Column, denominator: str | Column) -> Column:
    """Build an exact sort key for the ratio of two integers, preserving ties.

    The key holds the integer part and the first 36 decimals, enough to distinguish any two
    fractions with denominators below 10^18. Returns null if the denominator is zero or null.
    """
    remainder = to_decimal(numerator)
    divisor = F.nullif(to_decimal(denominator), F.lit(0))
    limbs = []
    for name in ("integer_part", "high_decimals", "low_decimals"):
        limbs.append(F.call_function("div", remainder, divisor).alias(name))
        remainder = (remainder % divisor) * F.lit(_LIMB_BASE)
    return F.when(divisor.isNotNull(), F.struct(*limbs))
