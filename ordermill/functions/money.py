"""Expressions for monetary amounts stored as integer cents.

Integer sums are exact, so results never depend on partitioning, and integers are cheaper to add
and shuffle than wide decimals. A bigint holds totals up to 9.2e16 currency units; beyond that,
Spark's default ANSI mode raises an overflow error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(price: Column) -> Column:
    """Convert a price to integer cents, rounding half up."""
    return (price.cast("decimal(14,2)") * 100).cast("long")


def to_amount(cents: Column | str) -> Column:
    """Convert cents to currency units, as the double nearest to the exact amount."""
    return F.try_divide(cents, F.lit(100.0))


def amount_per(cents: Column | str, count: Column | str) -> Column:
    """Return the unrounded average amount per item, or null if ``count`` is zero."""
    return F.try_divide(to_amount(cents), count)
