"""Schema constraint checks for a file drop, one per constraint type."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.labels import any_of, first_label
from ordermill.functions.text import ascii_lower
from ordermill.operators.constraints import (
    is_not_allowed,
    is_not_positive,
    is_too_long,
    is_unparseable,
)
from ordermill.operators.frames import union_by_name
from ordermill.schemas import ID, Field, Table
from ordermill.sources.shop import FileDrop


def count_nulls(drop: FileDrop) -> DataFrame:
    """Count the nulls in every required column, in one pass per table."""

    def build_null_stats(table: Table, field: Field) -> Column:
        null_count = F.count_if(F.col(field.name).isNull())
        return F.struct(
            *_location_columns(table, field),
            F.count("*").alias("row_count"),
            null_count.alias("null_count"),
            (null_count == 0).alias("passed"),
        )

    def count_table_nulls(table: Table, raw_df: DataFrame) -> DataFrame:
        null_stats = [
            build_null_stats(table, field) for field in table.fields if field.required
        ]
        return raw_df.agg(F.array(*null_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_by_name(
        count_table_nulls(table, raw_df) for table, raw_df in drop.items()
    )


def find_duplicate_keys(drop: FileDrop) -> DataFrame:
    """Find repeated values in unique columns. ``distinct_rows`` is 1 for exact duplicate rows."""
    return union_by_name(
        raw_df.filter(F.col(field.name).isNotNull())
        .groupBy(*table.columns)
        .count()
        .groupBy(field.name)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
        .select(
            *_location_columns(table, field),
            F.col(field.name).cast("string").alias("key_value"),
            "row_count",
            "distinct_rows",
        )
        for table, field, raw_df in _fields(drop, lambda field: field.unique)
    )


def find_orphaned_foreign_keys(drop: FileDrop) -> DataFrame:
    """Find foreign keys missing from the parent table, aggregating before the anti join."""
    return union_by_name(
        raw_df.filter(F.col(field.name).isNotNull())
        .groupBy(field.name)
        .agg(F.count("*").alias("row_count"))
        .join(drop[field.parent].select(field.name).distinct(), field.name, "left_anti")
        .select(
            *_location_columns(table, field),
            F.col(field.name).alias("missing_id"),
            "row_count",
        )
        for table, field, raw_df in _fields(
            drop, lambda field: field.parent is not None
        )
    )


def find_non_positive_values(drop: FileDrop) -> DataFrame:
    """Find parseable prices and quantities that are zero or negative."""
    return union_by_name(
        raw_df.filter(is_not_positive(field)).select(_violation_columns(table, field))
        for table, field, raw_df in _fields(drop, lambda field: field.positive)
    )


def find_type_violations(drop: FileDrop) -> DataFrame:
    """Find values that are ``too_long`` or ``unreadable`` (unparseable), in one pass per table."""

    def check_table(table: Table, raw_df: DataFrame) -> DataFrame:
        violations = {
            field: first_label(
                {"too_long": is_too_long(field), "unreadable": is_unparseable(field)}
            )
            for field in table.fields
            if field.type != ID
        }
        violation_structs = [
            F.struct(*_violation_columns(table, field), violation.alias("problem"))
            for field, violation in violations.items()
        ]
        invalid_df = raw_df.filter(
            any_of(violation.isNotNull() for violation in violations.values())
        )
        return invalid_df.select(F.inline(F.array(*violation_structs))).filter(
            F.col("problem").isNotNull()
        )

    return union_by_name(check_table(table, raw_df) for table, raw_df in drop.items())


def find_disallowed_values(raw_df: DataFrame, table: Table, column: str) -> DataFrame:
    """Find rows where ``column`` is not an allowed value, and suggest a correction.

    Suggestions only fix case and leading or trailing spaces; a misspelling gets none.
    """
    field = next(field for field in table.fields if field.name == column)
    normalised = ascii_lower(F.trim(column))
    suggestion = F.when(normalised.isin(*field.allowed), normalised).alias(
        f"suggested_{column}"
    )
    return raw_df.filter(is_not_allowed(field)).select(table.key, column, suggestion)


def _fields(
    drop: FileDrop, predicate: Callable[[Field], bool]
) -> Iterator[tuple[Table, Field, DataFrame]]:
    for table, raw_df in drop.items():
        for field in filter(predicate, table.fields):
            yield table, field, raw_df


def _location_columns(table: Table, field: Field) -> list[Column]:
    return [
        F.lit(table.raw_name).alias("table_name"),
        F.lit(field.name).alias("column_name"),
    ]


def _violation_columns(table: Table, field: Field) -> list[Column]:
    row_id = F.col(table.key).alias("row_id")
    raw_value = F.col(field.name).alias("raw_value")
    return [*_location_columns(table, field), row_id, raw_value]
