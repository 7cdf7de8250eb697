"""Detection of high-revenue customer outliers, and its sensitivity to the method used."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.money import to_amount
from ordermill.operators.frames import prepare_for_skew_join
from ordermill.operators.lines import SalesRule, order_totals, valid_lines
from ordermill.operators.ordering import exact_quantiles
from ordermill.operators.outliers import Moments, materialize_with_moments
from ordermill.operators.summaries import customer_totals
from ordermill.scratch import materialize, materialize_and_measure
from ordermill.sources.shop import Shop

_QUARTILES = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}

# Tukey's outer fence lies this many interquartile ranges above the third quartile.
_IQR_MULTIPLIER = 3


def find_revenue_outliers(shop: Shop) -> DataFrame:
    """Return the customers flagged as outliers in the summaries, with the underlying statistics."""
    revenue, stats = _compute_customer_revenue_stats(shop)
    mean = _double_literal(stats.mean)
    stddev = _double_literal(stats.stddev)
    amount = to_amount("cents")
    return revenue.filter(stats.is_outlier(F.col("cents"))).select(
        "customer_id",
        amount.alias("total_revenue"),
        mean.alias("mean_revenue"),
        stddev.alias("stddev_revenue"),
        _double_literal(stats.threshold).alias("threshold"),
        F.try_divide(amount - mean, stddev).alias("z_score"),
    )


def find_sigma_clipped_outliers(shop: Shop, max_passes: int) -> DataFrame:
    """Return the customers removed by iterative sigma clipping.

    An extreme account inflates the standard deviation and masks smaller outliers. The remaining
    customers are those within the previous threshold, so each pass is one filtered aggregate.
    """
    revenue, overall_stats = _compute_customer_revenue_stats(shop)
    cents = F.col("cents")
    inliers, pass_stats = revenue, [overall_stats]
    while len(pass_stats) < max_passes:
        inliers = inliers.filter(~pass_stats[-1].is_outlier(cents))
        stats = Moments.of(inliers)
        if stats == pass_stats[-1]:
            break
        pass_stats.append(stats)

    removals = []
    for pass_number, stats in enumerate(pass_stats, start=1):
        removal = F.struct(
            F.lit(pass_number).alias("removed_in_round"),
            _double_literal(stats.threshold).alias("threshold"),
        )
        removals.append(F.when(stats.is_outlier(cents), removal))
    return (
        revenue.withColumn("removal", F.coalesce(*removals))
        .filter(F.col("removal").isNotNull())
        .select("customer_id", to_amount(cents).alias("total_revenue"), "removal.*")
    )


def find_category_iqr_outliers(shop: Shop) -> DataFrame:
    """Return customers above a category's Tukey outer fence, which is robust to extreme values."""
    spending = materialize(
        valid_lines(shop)
        .groupBy("category", "customer_id")
        .agg(F.sum("cents").alias("cents")),
        "spending",
    )
    fences = exact_quantiles(spending, "category", "cents", _QUARTILES).withColumn(
        "fence", F.col("q3") + _IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    )
    return (
        spending.join(prepare_for_skew_join(fences), "category")
        .filter(F.col("cents") > F.col("fence"))
        .select(
            "category",
            "customer_id",
            to_amount("cents").alias("category_revenue"),
            *(to_amount(name).alias(name) for name in ("q1", "q3", "fence")),
        )
    )


def compute_cap_sensitivity(shop: Shop, caps: Sequence[int]) -> DataFrame:
    """Compute lines, orders, buyers, revenue and outliers per quantity cap, scanning items once."""
    order_aggs = {}
    customer_aggs = []
    global_aggs = {}
    for i, cap in enumerate(caps):
        within_cap = SalesRule(quantity_max=cap).within_cap
        lines_col, cents_col = f"lines_{i}", f"cents_{i}"
        order_aggs |= {
            lines_col: F.count_if(within_cap),
            cents_col: F.sum(F.when(within_cap, F.col("cents"))),
        }
        customer_aggs += [
            F.sum(lines_col).alias(lines_col),
            F.count(cents_col).alias(f"orders_{i}"),
            F.sum(cents_col).alias(cents_col),
        ]
        global_aggs |= Moments.aggregates(cents_col)
    orders = order_totals(shop, SalesRule(quantity_max=max(caps)), **order_aggs)
    customers, global_metrics = materialize_and_measure(
        orders.groupBy("customer_id").agg(*customer_aggs),
        "capped-totals",
        **global_aggs,
    )

    def build_cap_metrics(i: int) -> Column:
        cents = F.col(f"cents_{i}")
        stats = Moments.from_values(global_metrics, f"cents_{i}")
        return F.struct(
            F.lit(caps[i]).alias("quantity_max"),
            total(f"lines_{i}").alias("line_count"),
            total(f"orders_{i}").alias("total_orders"),
            F.count(cents).alias("buyer_count"),
            to_amount(total(cents)).alias("total_revenue"),
            F.count_if(stats.is_outlier(cents)).alias("outlier_count"),
        )

    cap_metrics = F.array(*map(build_cap_metrics, range(len(caps))))
    return customers.agg(cap_metrics.alias("caps")).select(F.inline("caps"))


def _compute_customer_revenue_stats(shop: Shop) -> tuple[DataFrame, Moments]:
    return materialize_with_moments(
        customer_totals(shop).select("customer_id", "cents")
    )


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")
