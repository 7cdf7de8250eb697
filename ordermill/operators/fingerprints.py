"""Content fingerprints that identify a batch regardless of file names or row order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.frames import union_by_name
from ordermill.scratch import materialize_and_measure


def fingerprint(*tables: DataFrame) -> str:
    """Return a short hash that changes when a row in any table is inserted, updated or deleted."""
    checksums = union_by_name(
        df.agg(F.lit(n).alias("n"), _checksum_aggregate(df))
        for n, df in enumerate(tables)
    )
    return _digest(sorted(checksums.collect()))


def materialize_and_fingerprint(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Materialize ``df`` and compute its fingerprint in a single pass."""
    materialized_df, metrics = materialize_and_measure(
        df, label, sums=_checksum_aggregate(df)
    )
    return materialized_df, _digest(metrics.items())


def _checksum_aggregate(df: DataFrame) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return F.concat_ws(" ", F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))).alias(
        "sums"
    )


def _digest(checksums: Iterable[tuple[object, str]]) -> str:
    return hashlib.sha256(
        ",".join(checksum for _, checksum in checksums).encode()
    ).hexdigest()[:20]
