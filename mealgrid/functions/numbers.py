"""Exact arithmetic, so that results do not depend on aggregation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_cents(price: str) -> Column:
    """Cast a floating-point price to a decimal with two places; NaN and infinities become null."""
    return F.expr(f"try_cast({price} AS decimal(28, 2))")


def price_desc_nulls_last(amount: str) -> Column:
    """Return a descending, nulls-last sort expression for :func:`round_to_cents` values.

    Casting to double preserves the order and makes comparisons much faster.
    """
    return F.desc_nulls_last(F.expr(f"double({amount})"))


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Divide two non-negative integers, rounding half up. Return null if the denominator is zero."""
    return F.expr(f"(2 * {numerator} + {denominator}) div nullif(2 * {denominator}, 0)")
