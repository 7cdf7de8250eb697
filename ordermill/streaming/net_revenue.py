"""Daily net revenue per category, updated incrementally from the order change log."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordermill.functions.money import to_amount
from ordermill.maintenance.order_book import OrderCdcTable
from ordermill.operators.frames import sum_by_key
from ordermill.operators.lines import STANDARD_RULE, SalesRule, valid_lines
from ordermill.scratch import cached
from ordermill.session import run_concurrently
from ordermill.sources.folder import FolderStore
from ordermill.sources.shop import Shop
from ordermill.streaming.running import for_each_batch

_GROUP_COLUMNS = ["order_date", "category"]
_SCHEMA = "order_date date, category string, total_orders bigint, cents bigint"


class NetCategoryRevenue:
    """Maintains order counts and revenue per day and category.

    When an order changes, its old version is retracted and its new version added, so only that
    order's lines are recomputed. A (day, category) row is deleted when its order count reaches zero.
    """

    name = "net_category_revenue"

    def __init__(
        self, store: FolderStore, shop: Shop, rule: SalesRule = STANDARD_RULE
    ) -> None:
        self.store = store
        self.shop, self.rule = shop, rule
        self.book = OrderCdcTable(store, f"{self.name}_orders")
        self.table = store.keyed(self.name, _SCHEMA, _GROUP_COLUMNS)

    def follow(self, changes: DataFrame) -> DataStreamWriter:
        """Initialize any missing tables from the shop's orders, then apply ``changes``."""
        snapshot = replace(
            self.shop, orders=self.shop.orders.withColumn("sign", F.lit(1))
        )
        run_concurrently(
            self.store.spark,
            [
                lambda: self.book.start_from(self.shop.orders),
                lambda: self.table.start_from(self._signed_figures(snapshot)),
            ],
        )
        return for_each_batch(changes, self.store, self.name, self._apply)

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .withColumn("net_revenue", to_amount("cents"))
            .drop("cents")
        )

    def _apply(self, changes: DataFrame, batch_id: str) -> None:
        self.book.merge(changes, batch_id)
        with (
            cached(self.book.revisions(batch_id)) as revisions,
            cached(self._signed_figures(self.shop.narrowed_to(revisions))) as deltas,
        ):
            stored = self.table.lookup(deltas, before=batch_id)
            updated_totals = sum_by_key(stored.unionByName(deltas), *_GROUP_COLUMNS)
            self.table.upsert(
                updated_totals, batch_id, remove=F.col("total_orders") == 0
            )

    def _signed_figures(self, signed_shop: Shop) -> DataFrame:
        lines = valid_lines(
            signed_shop.with_orders(F.col("order_date").isNotNull()), self.rule
        )
        order_totals = lines.groupBy(
            *_GROUP_COLUMNS, "order_id", F.col("sign").alias("total_orders")
        ).agg(F.sum(F.col("sign") * F.col("cents")).alias("cents"))
        net_totals = sum_by_key(order_totals.drop("order_id"), *_GROUP_COLUMNS)
        return net_totals.filter((F.col("total_orders") != 0) | (F.col("cents") != 0))
