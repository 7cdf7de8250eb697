"""Build range predicates from a batch's keys to enable data skipping on large table scans."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.labels import any_of

_MAX_RANGES = 32

# Keys within this span fall in only a few row groups, so finer ranges would not improve pruning.
_NARROW_SPAN = 1 << 22


class KeyRanges(NamedTuple):
    """A range ``condition`` covering all ``rows`` non-null keys. ``scattered`` marks sparse keys."""

    condition: Column
    rows: int
    scattered: bool


def compute_key_ranges(batch: DataFrame, key: str) -> KeyRanges:
    """Compute the range of ``key`` in ``batch``, split into several if it is wide and sparse."""
    key_col = F.col(key)
    min_key, max_key, row_count = batch.agg(
        F.min(key_col), F.max(key_col), F.count(key_col)
    ).first()
    is_sparse = isinstance(min_key, int) and 2 * row_count < max_key - min_key
    ranges = [(min_key, max_key)]
    if is_sparse and max_key - min_key > _NARROW_SPAN:
        bucket = F.floor(key_col / ((max_key - min_key) / (_MAX_RANGES - 1))).alias(
            "stretch"
        )
        ranges = (
            batch.groupBy(bucket)
            .agg(F.min(key_col), F.max(key_col))
            .drop("stretch")
            .collect()
        )
    return KeyRanges(
        any_of(key_col.between(*bounds) for bounds in ranges), row_count, is_sparse
    )
