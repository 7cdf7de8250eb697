"""Order lines that count as sales, priced at the product's current price.

These joins use no hints. Spark broadcasts a side only when its measured size is below the
session's threshold, and splits skewed partitions when it falls back to a shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.money import to_cents
from ordermill.schemas import ORDER_ITEMS, ORDERS
from ordermill.sources.shop import Shop

LINE_COLUMNS = (
    *ORDER_ITEMS.columns,
    *ORDERS.columns[1:],
    "category",
    "unit_price",
    "line_total",
)


@dataclass(frozen=True)
class SalesRule:
    """Filters that define a sale: an excluded order status and a quantity cap for entry errors."""

    excluded_status: str = "cancelled"
    quantity_max: int = 100

    @property
    def order_counts(self) -> Column:
        """True unless the status exactly matches the excluded one. A null status passes."""
        return ~F.col("status").eqNullSafe(self.excluded_status)

    @property
    def within_cap(self) -> Column:
        return F.col("quantity") <= self.quantity_max


STANDARD_RULE = SalesRule()


def with_prices(items: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    """Join items to products and add each line's value as ``line_total`` and ``cents``."""
    priced_products = products.withColumn("unit_cents", to_cents(F.col("unit_price")))
    amount_columns = {
        "line_total": F.col("quantity") * F.col("unit_price"),
        "cents": F.col("quantity") * F.col("unit_cents"),
    }
    return (
        items.join(priced_products, "product_id", how)
        .withColumns(amount_columns)
        .drop("unit_cents")
    )


def with_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join items to their orders, dropping items with no matching order."""
    return items.join(orders, "order_id")


def sold_items(shop: Shop, rule: SalesRule = STANDARD_RULE) -> DataFrame:
    """Return the items that pass ``rule``, joined to their orders but not yet priced."""
    items = shop.order_items.filter(rule.within_cap)
    return with_orders(items, shop.orders.filter(rule.order_counts))


def valid_lines(shop: Shop, rule: SalesRule = STANDARD_RULE) -> DataFrame:
    """Return one row per sold item, with its order and product columns.

    Items with no matching order or product are dropped. A matching customer is not required.
    """
    return with_prices(sold_items(shop, rule), shop.products)


def item_totals(
    shop: Shop, rule: SalesRule = STANDARD_RULE, **extra_aggs: Column
) -> DataFrame:
    """Aggregate priced items by order id into ``cents`` and any ``extra_aggs``, ignoring status.

    Partial aggregation runs before the shuffle, so an order of any size shuffles only a few rows,
    and a later join to the orders reuses the partitioning.
    """
    items = with_prices(shop.order_items.filter(rule.within_cap), shop.products)
    return items.groupBy("order_id").agg(
        total("cents").alias("cents"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )


def order_totals(
    shop: Shop, rule: SalesRule = STANDARD_RULE, **extra_aggs: Column
) -> DataFrame:
    """Return one row per order with a valid line: its columns, ``cents`` and any ``extra_aggs``."""
    return item_totals(shop, rule, **extra_aggs).join(
        shop.orders.filter(rule.order_counts), "order_id"
    )
