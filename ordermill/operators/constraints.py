"""Validate raw rows against a table's declared constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.labels import any_of, first_label
from ordermill.functions.parsing import parse
from ordermill.operators.frames import with_match_flag
from ordermill.schemas import Field, Table

LOADED = "loaded"


def cast_field(field: Field) -> Column:
    """Cast the raw value to its declared type, returning null if it cannot be parsed."""
    return parse(F.col(field.name), field.type)


def cast_fields(fields: Sequence[Field]) -> list[Column]:
    return [cast_field(field).alias(field.name) for field in fields]


def is_unparseable(field: Field) -> Column:
    return F.col(field.name).isNotNull() & cast_field(field).isNull()


def is_too_long(field: Field) -> Column:
    return F.length(field.name) > field.max_length if field.max_length else F.lit(False)


def is_not_positive(field: Field) -> Column:
    return cast_field(field) <= 0 if field.positive else F.lit(False)


def is_not_allowed(field: Field) -> Column:
    return ~F.col(field.name).isin(*field.allowed) if field.allowed else F.lit(False)


def row_error_reason(fields: Sequence[Field]) -> Column:
    """Return the first row-level error (``missing``, ``type`` or ``check``), or null if valid."""
    return first_label(
        {
            "missing": any_of(
                F.col(field.name).isNull() for field in fields if field.required
            ),
            "type": any_of(
                is_too_long(field) | is_unparseable(field) for field in fields
            ),
            "check": any_of(
                is_not_positive(field) | is_not_allowed(field) for field in fields
            ),
        }
    )


def validate_rows(
    raw_df: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return each distinct raw row with its number of ``copies`` and its validation ``outcome``.

    The outcome is the first that applies: the row-level error; ``duplicate`` if a different valid
    row has the same value in a unique column, since there is no way to tell which is correct;
    ``orphan`` if a foreign key has no match in the loaded ``parents``; otherwise ``loaded``.
    """
    df = raw_df.groupBy(*table.columns).agg(F.count("*").alias("copies"))
    df = df.withColumn("fault", row_error_reason(table.fields))
    valid_df = df.filter(F.col("fault").isNull())
    duplicate_flags, orphan_flags = [], []
    for field in table.fields:
        if field.unique:
            duplicate_keys = (
                valid_df.groupBy(field.name).count().filter(F.col("count") > 1)
            )
            df = with_match_flag(df, duplicate_keys, field.name, f"shared_{field.name}")
            duplicate_flags.append(F.col(f"shared_{field.name}"))
        if field.parent:
            parent = parents[field.parent]
            df = with_match_flag(
                df, parent, field.name, f"known_{field.name}", unique=True
            )
            orphan_flags.append(~F.col(f"known_{field.name}"))
    key_outcome = first_label(
        {"duplicate": any_of(duplicate_flags), "orphan": any_of(orphan_flags)}, LOADED
    )
    return df.select(
        *table.columns, "copies", F.coalesce("fault", key_outcome).alias("outcome")
    )
