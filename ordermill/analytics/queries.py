"""Analytics reports exposed as named queries. Each takes the location of the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import (
    affinity,
    customers,
    estimates,
    identities,
    lifecycle,
    outliers,
    periods,
    products,
)
from ordermill.operators.changes import orders_as_of
from ordermill.operators.lines import valid_lines
from ordermill.operators.similarity import find_similar_customers
from ordermill.operators.summaries import customer_summary
from ordermill.schemas import ORDER_CHANGES, ORDER_ITEMS
from ordermill.sources.locations import output_store, read_table
from ordermill.sources.shop import read_sales, read_shop


def customer_category_revenue(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write revenue per customer and category, sorted by customer and category rank.

    The revenue shares show whether the top category is a clear preference or a near tie.
    """
    ranked = customers.rank_customer_categories(read_sales(spark, source))
    store = output_store(spark, output_dir)
    store.replace(
        "customer_category_revenue", ranked.orderBy("customer_id", "category_rank")
    )
    return store.read("customer_category_revenue")


def customer_summary_as_of(
    spark: SparkSession, source: str, moment: datetime = datetime(2025, 1, 15)
) -> DataFrame:
    """Return the point-in-time customer summary as of ``moment``, using current prices.

    Use it to explain a previously published figure. An order is included from its insert time in
    the change log, falling back to its order date. Orders with no logged change by ``moment`` keep
    their stored status.
    """
    shop = read_shop(spark, source)
    changes = read_table(spark, source, ORDER_CHANGES)
    return customer_summary(
        replace(shop, orders=orders_as_of(shop.orders, changes, moment))
    )


def customer_rfm(
    spark: SparkSession, source: str, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    The scores are used for campaign targeting. Each is a quintile, with 5 the best, and ties get
    the same score. Orders after ``as_of`` are excluded.
    """
    return customers.compute_rfm_scores(read_sales(spark, source), as_of)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention for each registration-month cohort.

    Retention rate and cumulative revenue per customer show whether newer cohorts are worth as much
    as earlier ones were at the same age.
    """
    return customers.summarise_cohorts(read_shop(spark, source))


def customer_order_sequence(spark: SparkSession, source: str) -> DataFrame:
    """Number each customer's orders, with the time between orders and cumulative revenue.

    Shows how soon first-time buyers reorder. The totals in a customer's last row match the full
    refresh.
    """
    return customers.build_order_history(read_sales(spark, source))


def top_category_shifts(
    spark: SparkSession, source: str, year: int = 2024
) -> DataFrame:
    """Count transitions in customers' top category between the previous year and ``year``.

    Returns one row per pair of categories. Null means no purchases in that year, so acquired and
    churned customers are included.
    """
    return customers.count_top_category_shifts(read_sales(spark, source), year)


def city_analytics(spark: SparkSession, source: str) -> DataFrame:
    """Summarise customers, orders, revenue and the top category for each city.

    City names are matched ignoring case and leading or trailing spaces. Customers with no city are
    grouped under null.
    """
    return customers.summarise_cities(read_shop(spark, source))


def duplicate_customer_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group duplicate customer accounts and sum the revenue of each group.

    Duplicates make one customer look like several smaller ones. Accounts are linked transitively
    by matching mailbox, or by matching name and city. Returns one row per account.
    """
    return identities.group_linked_accounts(read_shop(spark, source))


def lookalike_customers(
    spark: SparkSession,
    source: str,
    min_products: int = 5,
    similarity: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Find all pairs of customers with similar sets of purchased products.

    Useful for recommendations and for spotting duplicate accounts. A pair must have a Jaccard
    index of at least ``similarity``, and each customer must have bought at least ``min_products``
    products.
    """
    return find_similar_customers(
        valid_lines(read_sales(spark, source)), min_products, similarity
    )


def revenue_outliers(spark: SparkSession, source: str) -> DataFrame:
    """List customers whose revenue is more than three standard deviations above the mean.

    These are the customers flagged in the summaries. Each row includes the statistics behind the
    flag and the customer's z-score.
    """
    return outliers.find_revenue_outliers(read_sales(spark, source))


def outlier_clipping(
    spark: SparkSession, source: str, max_passes: int = 10
) -> DataFrame:
    """Find revenue outliers by iterative sigma clipping.

    One very large account can inflate the standard deviation and mask other outliers. Each customer
    is listed with the pass that removed them and that pass's threshold.
    """
    return outliers.find_sigma_clipped_outliers(read_sales(spark, source), max_passes)


def robust_category_outliers(spark: SparkSession, source: str) -> DataFrame:
    """List high-spending outliers in each category using the interquartile range (IQR).

    Unlike the mean, quartiles are robust to outliers. The upper fence is Q3 + 3 * IQR.
    """
    return outliers.find_category_iqr_outliers(read_sales(spark, source))


def quantity_cap_sensitivity(
    spark: SparkSession, source: str, caps: Sequence[int] = (5, 20, 100, 500, 1000)
) -> DataFrame:
    """Show what other quantity caps would do to the totals and the outliers.

    Run it before changing a specification's ``quantity_max``. There is one row for each of
    ``caps``.
    """
    return outliers.compute_cap_sensitivity(read_sales(spark, source), caps)


def revenue_cube(spark: SparkSession, source: str) -> DataFrame:
    """Report orders, buyers, units and revenue by month and category, with all subtotals.

    ``grain`` identifies each row's aggregation level. Distinct order and buyer counts are
    recomputed at each level, since an order or buyer can span categories.
    """
    return periods.build_month_category_cube(read_sales(spark, source))


def daily_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report daily revenue per category, with rolling totals and a year-over-year comparison.

    Rolling totals smooth out weekends, and a 52-week offset keeps weekdays aligned. Days without
    sales are omitted.
    """
    return periods.compute_daily_trend(read_sales(spark, source))


def monthly_status_mix(spark: SparkSession, source: str) -> DataFrame:
    """Break down each month's orders by status, with the cancelled and unshipped value.

    Shows the revenue lost to cancellations and how much reported revenue is still at risk.
    """
    return periods.compute_status_mix(read_sales(spark, source))


def monthly_revenue_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Attribute monthly revenue changes to new, reactivated, retained and churned customers.

    A flat total can hide churn that is offset by acquisition. The month after the last sale is
    also included, with all customers churned.
    """
    return periods.build_revenue_bridge(read_sales(spark, source))


def fulfilment_times(spark: SparkSession, source: str) -> DataFrame:
    """Compute shipping lead times for each week's new orders.

    The median and 90th percentile are exact, and reveal slow orders that a mean would hide.
    Unshipped orders are counted but excluded from the lead times.
    """
    return lifecycle.compute_shipping_lead_times(
        read_table(spark, source, ORDER_CHANGES)
    )


def status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count order status transitions and flag those that remove or restore revenue.

    Their frequency and delay indicate how soon after a load its totals need correcting.
    """
    return lifecycle.summarise_status_transitions(
        read_table(spark, source, ORDER_CHANGES)
    )


def daily_order_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Compute the daily backlog of orders and revenue that are reported but not yet shipped.

    A growing backlog is revenue at risk. Returns one row per calendar day. Orders stored as
    processing that predate the change log form the opening balance, each from its order date.
    """
    return lifecycle.compute_daily_backlog(
        read_sales(spark, source), read_table(spark, source, ORDER_CHANGES)
    )


def top_products_per_category(
    spark: SparkSession, source: str, places: int = 10
) -> DataFrame:
    """List the top products by revenue for each category and month.

    Returns the top ``places`` ranks with each product's share of category revenue, which shows how
    concentrated that revenue is.
    """
    return products.rank_monthly_best_sellers(read_sales(spark, source), places)


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Assign ABC classes by cumulative revenue share, and identify unsold products.

    Class A covers the first 80% of revenue and needs the tightest inventory control, B the next
    15%, and C the rest.
    """
    return products.assign_abc_classes(read_sales(spark, source))


def product_pairs(spark: SparkSession, source: str, min_orders: int = 5) -> DataFrame:
    """Find pairs of products that are bought together, with confidence and lift.

    Confidence is the fraction of one product's orders that contain the other. Lift above 1 means
    they co-occur more often than by chance. Pairs in fewer than ``min_orders`` orders are excluded.
    """
    return affinity.compute_association_rules(
        valid_lines(read_sales(spark, source)), min_orders
    )


def frequent_baskets(
    spark: SparkSession, source: str, min_orders: int = 10
) -> DataFrame:
    """Find all frequent itemsets of three or more products.

    These are candidates for bundles. An itemset must appear in at least ``min_orders`` orders and
    has no maximum size.
    """
    return affinity.find_frequent_itemsets(
        valid_lines(read_sales(spark, source)), min_orders
    )


def product_centrality(spark: SparkSession, source: str, steps: int = 20) -> DataFrame:
    """Rank products by weighted PageRank on the co-purchase graph.

    A central product drives sales of others, so a stockout costs more than its own revenue. The
    scores sum to 1.
    """
    return affinity.compute_pagerank(valid_lines(read_sales(spark, source)), steps)


def approx_distinct_buyers(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write a buyer sketch per month and category, and roll them up to estimate distinct buyers.

    Distinct counts are not additive, but sketches can be merged. Any combination of months or
    categories can then be estimated to within about 1% without rescanning orders.
    """
    store = output_store(spark, output_dir)
    store.replace("buyer_sketches", estimates.buyer_sketches(read_sales(spark, source)))
    return estimates.estimate_distinct_buyers(store.read("buyer_sketches"))


def approx_rolling_active_customers(
    spark: SparkSession, source: str, days: Sequence[int] = (30, 90)
) -> DataFrame:
    """Estimate rolling distinct buyers per trading day, for each window length in ``days``.

    Exact counts would replicate every buyer for each day of each window. Merging daily sketches is
    accurate to about 1%.
    """
    return estimates.estimate_rolling_buyers(read_sales(spark, source), days)


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each month's median and upper percentiles of order value.

    A few wholesale orders skew the mean far above the typical order. Each estimate is an actual
    order value, with a rank error of at most 0.01%.
    """
    return estimates.estimate_order_value_quantiles(read_sales(spark, source))


def approx_heavy_products(
    spark: SparkSession, source: str, share: float = 0.002
) -> DataFrame:
    """Find the heavy-hitter products in the order lines, in one pass and fixed memory.

    These are the hot keys of any join on products. Every product that accounts for at least
    ``share`` of all order lines is listed, regardless of order status.
    """
    return estimates.find_heavy_hitters(read_table(spark, source, ORDER_ITEMS), share)
