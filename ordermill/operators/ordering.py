"""Row numbers, running totals, lag/lead and exact quantiles for groups of any size.

A standard window processes each group in one task, and an unpartitioned window processes the whole
table in one. This module uses a standard window only for groups known to be small. Other groups are
range-partitioned into evenly sized slices. Each slice evaluates its own window, then combines the
result with aggregates of the other slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermill.operators.frames import prepare_for_skew_join
from ordermill.scratch import materialize, materialize_and_count

# Config key for the maximum number of rows of one group that a single task may process.
GROUP_ROWS_SETTING = "spark.ordermill.maxGroupRows"

_DEFAULT_GROUP_ROWS = "50000"
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class ExclusivePrefixSum:
    """The sum of ``value`` over the group's strictly preceding rows, or 0 for the first row."""

    value: Column

    def element(self, order_by: Sequence[Column | str]) -> Column:
        return self.value

    def of_slice(self, element: Column) -> Column:
        return F.sum(element)

    def over(self, element: Column, window: WindowSpec) -> Column:
        return F.sum(element).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def result(self, within_slice: Column, cross_slice: Column) -> Column:
        return F.zeroifnull(within_slice) + F.zeroifnull(cross_slice)


@dataclass(frozen=True)
class LagLead:
    """The lag of ``value`` within its group, or the lead if ``ahead``; null if no such row."""

    value: Column
    ahead: bool = False

    def element(self, order_by: Sequence[Column | str]) -> Column:
        return F.struct(F.struct(*order_by).alias("place"), self.value.alias("value"))

    def of_slice(self, element: Column) -> Column:
        return F.min(element) if self.ahead else F.max(element)

    def over(self, element: Column, window: WindowSpec) -> Column:
        return (F.lead(element) if self.ahead else F.lag(element)).over(window)

    def result(self, within_slice: Column, cross_slice: Column) -> Column:
        return F.coalesce(within_slice, cross_slice)["value"]


WindowFunction = ExclusivePrefixSum | LagLead


def with_window_columns(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    **window_funcs: WindowFunction,
) -> DataFrame:
    """Add a column per window function. ``order_by`` is ascending and must be unique per group."""
    if not group_by:
        return _apply_across_slices(rows, order_by, group_by, window_funcs)

    max_rows = int(rows.sparkSession.conf.get(GROUP_ROWS_SETTING, _DEFAULT_GROUP_ROWS))
    rows, count = materialize_and_count(rows, "groups")
    if count <= max_rows:
        return _apply_single_window(rows, order_by, group_by, window_funcs)

    sizes = rows.groupBy(*group_by).agg(F.count("*").alias("_rows"))
    skewed_keys = sizes.filter(F.col("_rows") > max_rows).select(
        F.struct(*group_by).alias("_group")
    )
    skewed_keys, count = materialize_and_count(skewed_keys, "crowded")
    if not count:
        return _apply_single_window(rows, order_by, group_by, window_funcs)

    join_condition = _null_safe_conditions(group_by, "_group")
    small_df, skewed_df = (
        rows.join(skewed_keys, join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return _apply_single_window(small_df, order_by, group_by, window_funcs).union(
        _apply_across_slices(skewed_df, order_by, group_by, window_funcs)
    )


def with_sliced_window_columns(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
    **window_funcs: WindowFunction,
) -> DataFrame:
    """Like ``with_window_columns``, but assume the groups are large and skip counting them."""
    return _apply_across_slices(rows, order_by, group_by, window_funcs)


def with_row_number(
    rows: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group."""
    if not group_by:
        return _with_global_row_number(rows, output_col, order_by)
    indexed = with_window_columns(
        rows, order_by, group_by, **{output_col: ExclusivePrefixSum(F.lit(1))}
    )
    return indexed.withColumn(output_col, F.col(output_col) + 1)


def exact_quantiles(
    rows: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return the values at ascending ranks ``ceil(q * n)`` for each non-null group of n values."""
    counts = (
        rows.filter(F.col(value_col).isNotNull()).groupBy(group_col, value_col).count()
    )
    ranked = with_window_columns(
        counts, [value_col], [group_col], below=ExclusivePrefixSum(F.col("count"))
    )
    sizes = ranked.groupBy(group_col).agg(F.sum("count").alias("size"))
    cumulative_count = F.col("below") + F.col("count")

    def quantile_value(q: Fraction) -> Column:
        reaches_rank = cumulative_count * q.denominator >= F.col("size") * q.numerator
        return F.min(F.when(reaches_rank, F.col(value_col)))

    return (
        ranked.join(prepare_for_skew_join(sizes), group_col)
        .groupBy(group_col)
        .agg(*(quantile_value(q).alias(name) for name, q in quantiles.items()))
    )


def _with_global_row_number(
    rows: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Number a whole table in one shuffle by numbering each slice and adding its offset."""
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        _SLICE_COLUMN: F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    sliced = materialize(sorted_df.withColumns(id_columns), "slices")

    # One row per partition regardless of table size, so the unpartitioned window stays small.
    slice_stats = sliced.groupBy(_SLICE_COLUMN).agg(
        F.count("*").alias("_rows"), F.max(output_col).alias("_last")
    )
    cumulative_count = F.sum("_rows").over(Window.orderBy(_SLICE_COLUMN))
    offsets = slice_stats.select(
        _SLICE_COLUMN, (cumulative_count - F.col("_last")).alias("_offset")
    )
    row_number = (F.col(output_col) + F.col("_offset")).alias(output_col)
    return sliced.join(F.broadcast(offsets), _SLICE_COLUMN).select(
        *rows.columns, row_number
    )


def _apply_single_window(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
    window_funcs: Mapping[str, WindowFunction],
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return rows.withColumns(
        {
            name: func.result(func.over(func.element(order_by), window), F.lit(None))
            for name, func in window_funcs.items()
        }
    )


def _apply_across_slices(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
    window_funcs: Mapping[str, WindowFunction],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
    partitioned = rows.repartitionByRange(*group_by, *order_by)
    sliced = materialize(
        partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()), "slices"
    )
    slice_keys = (_SLICE_COLUMN, *group_by)
    within_slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    cross_slice_window = Window.partitionBy(*group_by).orderBy(_SLICE_COLUMN)

    slice_aggs = []
    cross_slice_cols = []
    within_slice_cols = []
    result_cols = []
    for name, func in window_funcs.items():
        slice_aggs.append(func.of_slice(func.element(order_by)).alias(name))
        cross_slice_cols.append(func.over(F.col(name), cross_slice_window).alias(name))
        within_slice_cols.append(
            func.over(func.element(order_by), within_slice_window).alias(name)
        )
        result_cols.append(func.result(F.col(name), F.col("_beyond")[name]).alias(name))

    # Only a slice's first and last groups can span slices, so this has at most two rows per slice.
    spanning_groups = (
        sliced.groupBy(*slice_keys)
        .agg(*slice_aggs)
        .select(
            F.struct(*slice_keys).alias("_stretch"),
            F.struct(*cross_slice_cols).alias("_beyond"),
            F.count("*").over(Window.partitionBy(*group_by)).alias("_slices"),
        )
        .filter(F.col("_slices") > 1)
    )
    return (
        sliced.select("*", *within_slice_cols)
        .join(
            F.broadcast(spanning_groups),
            _null_safe_conditions(slice_keys, "_stretch"),
            "left",
        )
        .select(*rows.columns, *result_cols)
    )


def _null_safe_conditions(columns: Sequence[str], struct_col: str) -> list[Column]:
    return [F.col(name).eqNullSafe(F.col(struct_col)[name]) for name in columns]
