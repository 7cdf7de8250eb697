"""Assign sequential surrogate keys to orders and items for loading into a new store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermill.operators.ordering import with_row_number
from ordermill.sources.store import Store

RENUMBERED_ORDERS = "renumbered_orders"
RENUMBERED_ITEMS = "renumbered_order_items"


def renumber(orders: DataFrame, items: DataFrame, store: Store) -> None:
    """Number orders by date and items by new order id, both from 1, and store the results.

    Both tables keep their original ids alongside ``new_order_id`` and ``new_item_id``. Items with
    no matching order are dropped.
    """
    store.replace(
        RENUMBERED_ORDERS,
        with_row_number(orders, "new_order_id", ["order_date", "order_id"]),
    )
    order_id_mapping = store.read(RENUMBERED_ORDERS, "order_id").select(
        "order_id", "new_order_id"
    )
    matched_items = items.join(order_id_mapping, "order_id")
    store.replace(
        RENUMBERED_ITEMS,
        with_row_number(matched_items, "new_item_id", ["new_order_id", "item_id"]),
    )
