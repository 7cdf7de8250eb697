"""Sales per customer and per product. Each summary reads the order items once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import top_category, total
from ordermill.functions.money import amount_per, to_amount
from ordermill.operators.lines import (
    STANDARD_RULE,
    SalesRule,
    order_totals,
    sold_items,
    with_prices,
)
from ordermill.operators.outliers import materialize_with_moments
from ordermill.schemas import CUSTOMERS
from ordermill.sources.shop import Shop

SUMMARY_COLUMNS = (
    "customer_id",
    "customer_name",
    "total_orders",
    "total_revenue",
    "avg_order_value",
    "top_category",
)
FLAGGED_SUMMARY_COLUMNS = (
    "customer_id",
    "total_orders",
    "total_revenue",
    "avg_order_value",
    "is_outlier",
    "top_category",
    "customer_name",
)
FLAGGED_TOTALS_COLUMNS = (
    "customer_id",
    "total_orders",
    "total_revenue",
    "is_outlier",
    "customer_name",
)


def customer_totals(
    shop: Shop, rule: SalesRule = STANDARD_RULE, **figures: Column
) -> DataFrame:
    """Aggregate orders by customer id into ``total_orders``, ``cents`` and any extra ``figures``."""
    orders = order_totals(shop, rule).filter(F.col("customer_id").isNotNull())
    order_count = F.count("*") if shop.unique_orders else F.count_distinct("order_id")
    return orders.groupBy("customer_id").agg(
        order_count.alias("total_orders"),
        total("cents").alias("cents"),
        *(agg.alias(name) for name, agg in figures.items()),
    )


def order_and_category_totals(lines: DataFrame, *figures: Column) -> DataFrame:
    """Sum each customer's ``cents`` by order and by category in one pass over ``lines``.

    Rows with an ``order_id`` are order totals; the rest are category totals. Both are needed because
    an order can span categories. A high-volume customer does not skew either grouping set.
    """
    return (
        lines.filter(F.col("customer_id").isNotNull())
        .groupingSets(
            [["customer_id", "order_id"], ["customer_id", "category"]],
            "customer_id",
            "order_id",
            "category",
        )
        .agg(F.sum("cents").alias("cents"), *figures)
    )


def to_partial_aggregates(totals: DataFrame) -> DataFrame:
    """Make ``order_and_category_totals`` output additive across customers and batches.

    Each order becomes a row with a null category and ``orders`` set to 1. Only category rows keep
    their ``cents``.
    """
    is_order = F.col("order_id").isNotNull()
    additive_columns = {
        "orders": is_order.cast("long"),
        "cents": F.when(~is_order, F.col("cents")),
    }
    return totals.withColumns(additive_columns).drop("order_id")


def profile_aggregates() -> list[Column]:
    """Return the ``total_orders``, ``cents`` and ``top_category`` aggregate expressions.

    They expect partial aggregates with at most one row per category in each group.
    """
    return [
        total("orders").alias("total_orders"),
        total("cents").alias("cents"),
        top_category().alias("top_category"),
    ]


def customer_profiles(shop: Shop, rule: SalesRule = STANDARD_RULE) -> DataFrame:
    """Return ``total_orders``, ``cents`` and ``top_category`` per customer id.

    Orders are joined last, so each order's lines share a partition and are partially aggregated
    before the next shuffle.
    """
    priced_shop = replace(
        shop, order_items=with_prices(shop.order_items, shop.products)
    )
    partial_aggs = to_partial_aggregates(
        order_and_category_totals(sold_items(priced_shop, rule))
    )
    profiles = partial_aggs.groupBy("customer_id").agg(*profile_aggregates())
    return profiles.filter(F.col("top_category").isNotNull())


def with_revenue(totals: DataFrame) -> DataFrame:
    """Add ``total_revenue`` and the unrounded ``avg_order_value``."""
    return totals.withColumns(
        {
            "total_revenue": to_amount("cents"),
            "avg_order_value": amount_per("cents", "total_orders"),
        }
    )


def with_outlier_flag(totals: DataFrame) -> DataFrame:
    """Add ``is_outlier``, using a threshold computed from all rows of ``totals``."""
    totals, moments = materialize_with_moments(totals)
    return totals.withColumn("is_outlier", moments.is_outlier(F.col("cents")))


def with_customer_details(
    totals: DataFrame, customers: DataFrame, details: Sequence[str] = ()
) -> DataFrame:
    """Add ``customer_name`` and the ``details`` columns, dropping rows with no matching customer.

    Duplicate customer records produce duplicate rows, which the quality checks then catch.
    """
    customer_details = CUSTOMERS.conform(customers).select(
        "customer_id", "customer_name", *details
    )
    return totals.join(customer_details, "customer_id")


def customer_summary(shop: Shop, rule: SalesRule = STANDARD_RULE) -> DataFrame:
    """Return order count, revenue, average order value and top category per known buyer."""
    profiles = with_revenue(customer_profiles(shop, rule))
    return with_customer_details(profiles, shop.customers).select(*SUMMARY_COLUMNS)


def named_customer_totals(shop: Shop, rule: SalesRule = STANDARD_RULE) -> DataFrame:
    """Return the customer summary without ``top_category``, its most expensive column."""
    totals = with_revenue(customer_totals(shop, rule))
    return with_customer_details(totals, shop.customers).select(*SUMMARY_COLUMNS[:-1])


def flagged_customer_summary(shop: Shop, rule: SalesRule = STANDARD_RULE) -> DataFrame:
    """Return the customer summary with an outlier flag.

    Buyers missing from the customers table still count towards the threshold.
    """
    profiles = with_revenue(with_outlier_flag(customer_profiles(shop, rule)))
    return with_customer_details(profiles, shop.customers).select(
        *FLAGGED_SUMMARY_COLUMNS
    )


def flagged_customer_totals(
    shop: Shop, rule: SalesRule = STANDARD_RULE, details: Sequence[str] = ()
) -> DataFrame:
    """Return the flagged summary without the average or top category, plus customer ``details``."""
    totals = with_revenue(with_outlier_flag(customer_totals(shop, rule)))
    return with_customer_details(totals, shop.customers, details).select(
        *FLAGGED_TOTALS_COLUMNS, *details
    )


def product_summary(shop: Shop, rule: SalesRule = STANDARD_RULE) -> DataFrame:
    """Return order count, units and revenue for each product with sales.

    Each product has a single price, so the products table is joined one-to-one after aggregation.
    """
    items = sold_items(shop, rule)
    totals = items.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
    )
    return totals.join(shop.products, "product_id").select(
        "product_id",
        "product_name",
        "category",
        "total_orders",
        "total_quantity",
        (F.col("total_quantity") * F.col("unit_price"))
        .cast("double")
        .alias("total_revenue"),
    )
