"""Expressions that label rows by the conditions they match."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. An empty iterable evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching condition, or ``otherwise`` if none match."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(otherwise))


def all_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all matching conditions as an array, in input order."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.array_compact(F.array(*labels))
