"""Daily and monthly sales reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.labels import first_label
from ordermill.functions.money import to_amount
from ordermill.functions.times import month_of, calendar_months_between
from ordermill.operators.lines import item_totals, order_totals, valid_lines
from ordermill.schemas import ORDER_STATUSES
from ordermill.sources.shop import Shop

# Exactly 52 weeks, so year-over-year comparisons use the same weekday.
YEAR_IN_DAYS = 364


def grain() -> Column:
    """Label each row's aggregation level. A null ``order_month`` or ``category`` means all."""
    by_month = F.col("order_month").isNotNull()
    by_category = F.col("category").isNotNull()
    levels = {
        "month_category": by_month & by_category,
        "month": by_month,
        "category": by_category,
    }
    return first_label(levels, otherwise="total").alias("grain")


def build_month_category_cube(shop: Shop) -> DataFrame:
    """Compute exact orders, buyers, units and revenue by month and category, with all subtotals.

    A cube with two distinct counts would copy every line twelve times before its first shuffle. An
    order has one month and one customer, so lines roll up to orders and orders to customers
    instead, and both distinct counts become plain counts.
    """
    sums = [F.sum("quantity").alias("quantity"), F.sum("cents").alias("cents")]
    order_keys = ["order_id", "customer_id", "order_month"]
    buyer_keys = ["customer_id", "category"]
    return (
        valid_lines(shop)
        .withColumn("order_month", month_of("order_date"))
        .groupingSets([order_keys, [*order_keys, "category"]], *order_keys, "category")
        .agg(*sums)
        .groupingSets(
            [buyer_keys, [*buyer_keys, "order_month"]], *buyer_keys, "order_month"
        )
        .agg(F.count("*").alias("orders"), *sums)
        .groupBy("order_month", "category")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.count("*").alias("buyer_count"),
            F.sum("quantity").alias("total_quantity"),
            to_amount(F.sum("cents")).alias("total_revenue"),
        )
        .select(grain(), "*")
    )


def compute_daily_trend(shop: Shop) -> DataFrame:
    """Compute daily revenue per category, with trailing 7/28-day sums and the year-ago value."""
    daily_totals = (
        valid_lines(shop)
        .groupBy("category", "order_date")
        .agg(F.sum("cents").alias("cents"))
    )
    # Window partitions stay small: one row per day, regardless of the category's sales volume.
    window = Window.partitionBy("category").orderBy(F.unix_date("order_date"))

    def sum_revenue(start_offset: int, end_offset: int) -> Column:
        return to_amount(
            F.sum("cents").over(window.rangeBetween(start_offset, end_offset))
        )

    return daily_totals.select(
        "category",
        "order_date",
        to_amount("cents").alias("revenue"),
        sum_revenue(-6, 0).alias("revenue_7d"),
        sum_revenue(-27, 0).alias("revenue_28d"),
        sum_revenue(-YEAR_IN_DAYS, -YEAR_IN_DAYS).alias("revenue_year_ago"),
    )


def compute_status_mix(shop: Shop) -> DataFrame:
    """Compute monthly order counts by status, and the value of cancelled and processing orders."""
    has_status = {status: F.col("status") == status for status in ORDER_STATUSES}
    return (
        shop.orders.join(item_totals(shop), "order_id", "left")
        .groupBy(month_of("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            *(
                F.count_if(has_status[status]).alias(status)
                for status in ORDER_STATUSES
            ),
            (F.count_if(has_status["cancelled"]) / F.count("*")).alias(
                "cancellation_rate"
            ),
            to_amount(total("cents", where=has_status["cancelled"])).alias(
                "cancelled_value"
            ),
            to_amount(total("cents", where=has_status["processing"])).alias(
                "processing_value"
            ),
        )
    )


def build_revenue_bridge(shop: Shop) -> DataFrame:
    """Break down the month-over-month revenue change by customer segment.

    ``new`` customers buy for the first time, and ``returning`` ones after an inactive month or
    more. Customers active in both months are ``growing`` or ``shrinking``, and those active only in
    the previous month are ``lapsed``. The five components sum exactly to the total change.
    """
    month = F.col("order_month")
    cents = F.col("cents")
    # Window partitions stay small: one row per month, regardless of the customer's order volume.
    window = Window.partitionBy("customer_id").orderBy(month)
    monthly_spend = (
        order_totals(shop)
        .groupBy("customer_id", month_of("order_date").alias("order_month"))
        .agg(F.sum(cents).alias("cents"))
        .withColumns(
            {
                "gap": calendar_months_between(F.lag(month).over(window), month),
                "rise": cents - F.lag(cents).over(window),
                "stays": calendar_months_between(
                    month, F.lead(month).over(window)
                ).eqNullSafe(1),
            }
        )
    )
    gap, delta = F.col("gap"), F.col("rise")
    # Each row is emitted twice: for its own month, and as the baseline for the next month.
    is_baseline = F.col("months_on") == 1
    metrics = {
        "previous_revenue": total(cents, where=is_baseline),
        "from_new": total(cents, where=~is_baseline & gap.isNull()),
        "from_returning": total(cents, where=~is_baseline & (gap > 1)),
        "from_growing": total(delta, where=~is_baseline & (gap == 1) & (delta > 0)),
        "from_shrinking": total(delta, where=~is_baseline & (gap == 1) & (delta < 0)),
        "from_lapsed": total(-cents, where=is_baseline & ~F.col("stays")),
        "revenue": total(cents, where=~is_baseline),
    }
    return (
        monthly_spend.withColumn("months_on", F.explode(F.lit([0, 1])))
        .groupBy(F.add_months(month, "months_on").alias("order_month"))
        .agg(*(to_amount(metric).alias(name) for name, metric in metrics.items()))
    )
