"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.session import shuffle_partitions


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def signed_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return rows only in ``old`` with a ``sign`` of -1, and rows only in ``new`` with 1."""
    signed = union_by_name(
        [old.withColumn("sign", F.lit(-1)), new.withColumn("sign", F.lit(1))]
    )
    return sum_by_key(signed, *old.columns).filter(F.col("sign") != 0)


def sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving their names."""
    sums = [F.sum(column).alias(column) for column in df.columns if column not in keys]
    return df.groupBy(*keys).agg(*sums)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table in a single query."""
    return union_by_name(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, avoiding a Python worker."""
    structs = [
        F.struct(
            *(
                F.lit(value.isoformat() if isinstance(value, datetime) else value)
                .cast(field.dataType)
                .alias(field.name)
                for value, field in zip(row, to_struct_type(schema), strict=True)
            )
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty. All columns are nullable."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in to_struct_type(schema)
    ]
    return spark.range(0).select(null_columns).limit(0)


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to rows with a potentially skewed key.

    Spark splits a skewed join key only when both sides come directly from a shuffle, and an
    aggregate on the join key would otherwise reuse its existing partitioning. Rebalancing also
    exposes the aggregate's final size, so Spark can broadcast it if it is small.
    """
    return aggregated_df.hint("rebalance")


def explode_range(
    df: DataFrame, output_col: str, end: Column, block_size: int = 1024
) -> DataFrame:
    """Repeat each row with ``output_col`` from 1 to ``end`` inclusive. ``end`` must be at least 1.

    Rows are first exploded into blocks of ``block_size`` values and repartitioned, so that a large
    ``end`` does not produce an oversized array or task.
    """
    blocks = df.withColumn(
        output_col, F.explode(F.sequence(F.lit(1), end, F.lit(block_size)))
    )
    repartitioned = blocks.repartition(
        shuffle_partitions(df.sparkSession), *blocks.columns
    )
    block_values = F.sequence(
        output_col, F.least(F.col(output_col) + block_size - 1, end)
    )
    return repartitioned.withColumn(output_col, F.explode(block_values))


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str, unique: bool = False
) -> DataFrame:
    """Add ``flag_col``, true if the row's ``key`` exists in ``lookup_df``. Null keys never match.

    Set ``unique`` to skip deduplication when ``lookup_df`` is a stored table with unique keys.
    """
    keys = (
        lookup_df.select(key)
        if unique
        else prepare_for_skew_join(lookup_df.select(key).distinct())
    )
    joined = df.join(keys.withColumn(flag_col, F.lit(True)), key, "left")
    return joined.select(*df.columns, F.col(flag_col).isNotNull().alias(flag_col))
