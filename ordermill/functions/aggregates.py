"""Aggregate expressions shared by several summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    if where is not None:
        value = F.when(where, F.col(value) if isinstance(value, str) else value)
    return F.coalesce(F.sum(value), F.lit(0))


def top_category(cents_col: str = "cents") -> Column:
    """Return the highest-revenue category in a group with one row per category.

    Ties go to the first category in code-point order. Rows with a null category or amount are
    ignored.
    """
    category = F.col("category")
    amount = F.col(cents_col)
    sort_key = F.when(
        category.isNotNull() & amount.isNotNull(), F.struct(-amount, category)
    )
    return F.min_by(category, sort_key)
