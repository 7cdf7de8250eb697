"""Approximate aggregates from mergeable sketches, where exact results need a large shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.periods import grain
from ordermill.functions.money import to_amount
from ordermill.functions.times import month_of
from ordermill.operators.lines import order_totals, valid_lines
from ordermill.sources.shop import Shop

# HyperLogLog with 2^14 registers: at most 16 KB, and a standard error of 0.8%.
SKETCH_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000
_ORDER_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def buyer_sketches(shop: Shop) -> DataFrame:
    """Return the exact ``line_count`` and an HLL sketch of ``buyers`` per month and category."""
    lines = valid_lines(shop)
    return lines.groupBy(month_of("order_date").alias("order_month"), "category").agg(
        F.count("*").alias("line_count"), _buyer_sketch()
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers by month and category, by category and overall."""
    return (
        sketches.rollup("category", "order_month")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
        .select(grain(), "order_month", "category", "line_count", "approx_buyers")
    )


def estimate_rolling_buyers(shop: Shop, window_days: Sequence[int]) -> DataFrame:
    """Estimate distinct buyers over each trailing window, for every day with sales.

    Each day's buyers are sketched once, and only the sketches are replicated to later days.
    """
    daily_sketches = (
        order_totals(shop, lines=F.count("*"))
        .groupBy("order_date")
        .agg(F.sum("lines").alias("lines"), _buyer_sketch())
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1))))
    )
    age = F.col("age")

    def estimate_active_buyers(days: int) -> Column:
        merged = F.hll_union_agg(F.when(age < days, F.col("buyers")))
        return F.hll_sketch_estimate(merged).alias(f"active_{days}d")

    return (
        daily_sketches.groupBy(F.date_add("order_date", age).alias("order_date"))
        .agg(
            F.sum(F.when(age == 0, F.col("lines"))).alias("line_count"),
            *map(estimate_active_buyers, window_days),
        )
        .filter(F.col("line_count").isNotNull())
    )


def estimate_order_value_quantiles(shop: Shop) -> DataFrame:
    """Return each month's order count and approximate median, p90 and p99 order value."""
    probabilities = list(_ORDER_QUANTILES.values())
    orders = order_totals(shop)
    monthly_stats = orders.groupBy(month_of("order_date").alias("order_month")).agg(
        F.count("*").alias("order_count"),
        F.percentile_approx("cents", probabilities, _QUANTILE_ACCURACY).alias("cents"),
    )
    return monthly_stats.withColumns(
        {name: to_amount(F.col("cents")[i]) for i, name in enumerate(_ORDER_QUANTILES)}
    ).drop("cents")


def find_heavy_hitters(items: DataFrame, share: float) -> DataFrame:
    """Return products in at least ``share`` of items; any false positives exceed ``share / 2``.

    Every task keeps a fixed number of counters (a frequent-items sketch), regardless of catalogue
    size. Frequencies are never underestimated, and are overestimated by less than ``share / 4``.
    """
    top_k = math.ceil(2 / share)
    num_counters = math.ceil(16 / share)
    # Merge sketches in two stages, so that no task has to merge one from every input split.
    sketches = items.groupBy((F.spark_partition_id() % 64).alias("tier")).agg(
        F.expr(f"approx_top_k_accumulate(product_id, {num_counters})").alias("sketch"),
        F.count("*").alias("lines"),
    )
    # Without a grouping key, Spark would try to merge the empty sketches of empty tasks, and fail.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("lines").alias("total_lines"),
    )
    return (
        merged.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_lines"
        )
        .toDF("product_id", "approx_lines", "total_lines")
        .filter(F.col("approx_lines") / F.col("total_lines") >= share)
    )


def _buyer_sketch() -> Column:
    return F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers")
