"""Customer analytics reports."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.aggregates import top_category, total
from ordermill.functions.money import amount_per, to_amount
from ordermill.functions.text import folded
from ordermill.functions.times import month_of, calendar_months_between
from ordermill.operators.lines import order_totals, valid_lines
from ordermill.operators.ordering import (
    LagLead,
    ExclusivePrefixSum,
    exact_quantiles,
    with_window_columns,
)
from ordermill.operators.summaries import (
    to_partial_aggregates,
    customer_totals,
    order_and_category_totals,
    profile_aggregates,
    with_revenue,
)
from ordermill.scratch import materialize
from ordermill.sources.shop import Shop

_QUINTILES = {f"fifth_{n}": Fraction(n, 5) for n in range(1, 5)}


def rank_customer_categories(shop: Shop) -> DataFrame:
    """Return revenue, orders, rank and share per customer and category. Rank 1 is top revenue."""
    category_totals = (
        valid_lines(shop)
        .groupBy("customer_id", "category")
        .agg(
            F.sum("cents").alias("cents"),
            F.count_distinct("order_id").alias("category_orders"),
        )
    )
    # Window partitions stay small: one row per category, regardless of the customer's order volume.
    window = Window.partitionBy("customer_id")
    return category_totals.select(
        "customer_id",
        "category",
        to_amount("cents").alias("category_revenue"),
        "category_orders",
        F.row_number()
        .over(window.orderBy(F.desc("cents"), "category"))
        .alias("category_rank"),
        F.try_divide("cents", F.sum("cents").over(window)).alias("revenue_share"),
    )


def compute_rfm_scores(shop: Shop, as_of: date) -> DataFrame:
    """Compute recency, frequency and monetary scores from 1 to 5 for all buyers up to ``as_of``.

    A score is 1, plus 1 for each full 20% of buyers who rank strictly lower. That equals 1 plus the
    number of quintile boundaries the buyer exceeds, so only twelve exact cut points are needed.
    """
    recency = F.datediff(F.lit(as_of), F.max("order_date"))
    shop_as_of = shop.with_orders(F.col("order_date") <= F.lit(as_of))
    buyers = materialize(customer_totals(shop_as_of, recency_days=recency), "buyers")
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("total_orders"),
        "monetary_score": F.col("cents"),
    }
    values = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    quintiles = exact_quantiles(values, "score", "merit", _QUINTILES)
    cut_points = {name: points for name, *points in quintiles.collect()}

    def compute_score(name: str) -> Column:
        return sum(
            ((metrics[name] > point).cast("int") for point in cut_points.get(name, [])),
            F.lit(1),
        )

    return buyers.select(
        "customer_id",
        "recency_days",
        "total_orders",
        to_amount("cents").alias("total_revenue"),
        *(compute_score(name).alias(name) for name in metrics),
    )


def summarise_cohorts(shop: Shop) -> DataFrame:
    """Return active customers and revenue by registration cohort and months since registration."""
    customer_cohorts = shop.customers.select(
        "customer_id", month_of("registration_date").alias("cohort_month")
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    activity = (
        order_totals(shop)
        .groupBy("customer_id", month_of("order_date").alias("order_month"))
        .agg(F.sum("cents").alias("cents"))
        .join(customer_cohorts, "customer_id")
        .withColumn(
            "month_offset", calendar_months_between("cohort_month", "order_month")
        )
        .filter(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count("*").alias("active_customers"), F.sum("cents").alias("cents"))
    )
    running_cents = F.sum("cents").over(
        Window.partitionBy("cohort_month").orderBy("month_offset")
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("active_share"),
        to_amount("cents").alias("revenue"),
        amount_per(running_cents, "cohort_size").alias("cumulative_value"),
    )


def build_order_history(shop: Shop) -> DataFrame:
    """Number each customer's orders and add days since the previous order and running totals."""
    history = with_window_columns(
        order_totals(shop).select("order_id", "customer_id", "order_date", "cents"),
        ["order_date", "order_id"],
        ["customer_id"],
        earlier_orders=ExclusivePrefixSum(F.lit(1)),
        earlier_cents=ExclusivePrefixSum(F.col("cents")),
        previous_date=LagLead(F.col("order_date")),
    )
    order_number = F.col("earlier_orders") + 1
    running_cents = F.col("earlier_cents") + F.col("cents")
    return history.select(
        "order_id",
        "customer_id",
        "order_date",
        to_amount("cents").alias("order_value"),
        order_number.alias("order_number"),
        F.datediff("order_date", "previous_date").alias("days_since_previous"),
        to_amount(running_cents).alias("running_revenue"),
        amount_per(running_cents, order_number).alias("running_avg_order_value"),
    )


def count_top_category_shifts(shop: Shop, year: int) -> DataFrame:
    """Count customers by their top category in the previous year and in ``year``.

    A null category means no purchases that year, so acquired and churned customers are included.
    """
    in_date_range = F.col("order_date").between(
        date(year - 1, 1, 1), date(year, 12, 31)
    )
    is_target_year = F.year("order_date") == year
    return (
        valid_lines(shop.with_orders(in_date_range))
        .groupBy("customer_id", "category")
        .agg(
            F.sum(F.when(~is_target_year, F.col("cents"))).alias("before"),
            F.sum(F.when(is_target_year, F.col("cents"))).alias("after"),
        )
        .groupBy("customer_id")
        .agg(
            top_category("before").alias("from_category"),
            top_category("after").alias("to_category"),
            F.sum("before").alias("before"),
            F.sum("after").alias("after"),
        )
        .groupBy("from_category", "to_category")
        .agg(
            F.count("*").alias("customer_count"),
            to_amount(total("before")).alias("revenue_before"),
            to_amount(total("after")).alias("revenue_after"),
        )
    )


def summarise_cities(shop: Shop) -> DataFrame:
    """Aggregate customers, buyers and sales by normalised city name. Null means unknown city."""
    customer_cities = shop.customers.select(
        "customer_id", folded("city").alias("city_key")
    )
    sales = (
        to_partial_aggregates(order_and_category_totals(valid_lines(shop)))
        .groupBy("customer_id", "category")
        .agg(F.sum("orders").alias("orders"), F.sum("cents").alias("cents"))
        .join(customer_cities, "customer_id")
    )
    # Union in all registered customers as rows with null sales, so cities without sales are kept.
    cities = (
        sales.unionByName(customer_cities, allowMissingColumns=True)
        .groupBy("city_key", "category")
        .agg(
            F.count_if(F.col("orders").isNull()).alias("customers"),
            F.count_if(F.col("orders") > 0).alias("buyers"),
            F.sum("orders").alias("orders"),
            F.sum("cents").alias("cents"),
        )
        .groupBy("city_key")
        .agg(
            F.sum("customers").alias("customer_count"),
            F.sum("buyers").alias("buyer_count"),
            *profile_aggregates(),
        )
    )
    return with_revenue(cities).select(
        "city_key",
        "customer_count",
        "buyer_count",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "top_category",
    )
