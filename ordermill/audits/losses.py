"""Audits of the rows that the customer summary silently drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.labels import first_label
from ordermill.functions.times import month_of
from ordermill.operators.frames import row_counts, with_match_flag
from ordermill.operators.lines import STANDARD_RULE, SalesRule, item_totals, with_prices
from ordermill.operators.outliers import materialize_with_moments
from ordermill.sources.shop import Shop


def find_dropped_lines(shop: Shop, rule: SalesRule = STANDARD_RULE) -> DataFrame:
    """Return the lines excluded from the summary, with value and first matching ``reason``."""
    dropped = _with_drop_reason(shop, rule).filter(F.col("reason").isNotNull())
    return dropped.select(
        *shop.order_items.columns, "reason", F.col("line_total").cast("double")
    )


def compute_control_totals(shop: Shop, rule: SalesRule = STANDARD_RULE) -> DataFrame:
    """Aggregate all order lines by month and ``outcome`` (``summarised`` or the drop reason).

    Each line is counted once, and the summarised amounts add up to the customer summary's revenue.
    The month is null for unknown orders, and the amount is null for unknown products.
    """
    outcome = F.coalesce("reason", F.lit("summarised")).alias("outcome")
    return (
        _with_drop_reason(shop, rule)
        .groupBy(month_of("order_date").alias("order_month"), outcome)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("line_total").cast("double").alias("amount"),
        )
    )


def find_dropped_customers(shop: Shop, rule: SalesRule = STANDARD_RULE) -> DataFrame:
    """Return registered customers that have no valid order line, with the ``reason``."""
    order_stats = (
        shop.orders.join(item_totals(shop, rule), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("placed"),
            F.count_if(rule.order_counts).alias("standing"),
            F.count_if(rule.order_counts & F.col("cents").isNotNull()).alias("sold"),
        )
    )
    reason = first_label(
        {
            "no_orders": F.col("placed").isNull(),
            "all_cancelled": F.col("standing") == 0,
        },
        otherwise="no_valid_lines",
    )
    return (
        shop.customers.join(order_stats, "customer_id", "left")
        .filter(F.zeroifnull("sold") == 0)
        .select(
            "customer_id",
            "customer_name",
            "registration_date",
            F.zeroifnull("placed").alias("orders_placed"),
            reason.alias("reason"),
        )
    )


def count_rows_per_stage(shop: Shop, rule: SalesRule = STANDARD_RULE) -> DataFrame:
    """Count the rows left after each ``stage`` of the outlier-flagging refresh, in one join."""
    # Null out over-cap quantities (data entry errors) so their lines count but add no revenue.
    items = shop.order_items.withColumn(
        "quantity", F.when(rule.within_cap, F.col("quantity"))
    )
    per_order = (
        with_prices(items, shop.products, "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("items"),
            F.count("unit_price").alias("priced"),
            F.count("cents").alias("valid"),
            F.sum("cents").alias("cents"),
        )
    )
    line_stages = {
        "with_order": total("items"),
        "with_product": total("priced"),
        "not_cancelled": total("priced", where=rule.order_counts),
        "within_cap": total("valid", where=rule.order_counts),
    }
    per_customer = (
        per_order.join(shop.orders, "order_id")
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(rule.order_counts, F.col("cents"))).alias("cents"),
            *(count.alias(stage) for stage, count in line_stages.items()),
        )
    )
    # Customers with no valid lines have null cents, so they do not affect the outlier statistics.
    per_customer, moments = materialize_with_moments(
        with_match_flag(
            per_customer, shop.customers, "customer_id", "known", unique=True
        )
    )
    has_valid_lines = F.col("within_cap") > 0
    is_known_buyer = has_valid_lines & F.col("known")
    counts = per_customer.agg(
        *(total(stage).alias(stage) for stage in line_stages),
        F.count_if(has_valid_lines).alias("summarised"),
        F.count_if(is_known_buyer).alias("named"),
        F.count_if(is_known_buyer & moments.is_outlier(F.col("cents"))).alias(
            "flagged"
        ),
    )
    source_counts = row_counts(shop.tables).withColumnRenamed("table_name", "stage")
    return source_counts.unionByName(
        counts.unpivot([], counts.columns, "stage", "row_count")
    )


def _with_drop_reason(shop: Shop, rule: SalesRule) -> DataFrame:
    """Return all order lines with prices and the first matching drop ``reason``, if any."""
    orders = with_match_flag(
        shop.orders, shop.customers, "customer_id", "known_customer", unique=True
    )
    reasons = {
        "unknown_order": F.col("known_customer").isNull(),
        "unknown_product": F.col("unit_price").isNull(),
        "cancelled": ~rule.order_counts,
        "over_cap": ~rule.within_cap,
        "unknown_customer": ~F.col("known_customer"),
    }
    lines = with_prices(
        shop.order_items.join(orders, "order_id", "left"), shop.products, "left"
    )
    return lines.withColumn("reason", first_label(reasons))
