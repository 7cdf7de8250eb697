"""Revenue by month and category, recomputed only for months with changed orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import to_amount
from ordermill.functions.times import month_of
from ordermill.operators.frames import prepare_for_skew_join, with_match_flag
from ordermill.operators.lines import STANDARD_RULE, SalesRule, valid_lines
from ordermill.scratch import materialize
from ordermill.sources.folder import FolderStore
from ordermill.sources.shop import Shop

_MONTH = "order_month"
_SCHEMA = "order_month date, category string, total_orders bigint, total_revenue double"


class MonthlyRevenue:
    """The stored revenue table, partitioned by month."""

    def __init__(self, store: FolderStore, rule: SalesRule = STANDARD_RULE) -> None:
        self.rule = rule
        self.table = store.keyed(
            "monthly_revenue", _SCHEMA, [_MONTH], partition_by=[_MONTH]
        )

    def start_from(self, shop: Shop) -> None:
        self.table.start_from(self._figures(shop))

    def backfill(self, shop: Shop, revisions_df: DataFrame, batch: str) -> None:
        """Rebuild the old and new month partitions of all revised orders in a single upsert.

        ``shop`` must contain the current orders. Other partitions are not rewritten, and a
        partition with no remaining sales is deleted.
        """
        months_df = _with_month(revisions_df).select(_MONTH).dropna().distinct()
        orders_df = _with_month(shop.orders).join(
            prepare_for_skew_join(months_df), _MONTH, "left_semi"
        )
        rebuilt_df = self._figures(shop.narrowed_to(materialize(orders_df, "orders")))
        self.table.upsert(
            months_df.join(rebuilt_df, _MONTH, "left"),
            batch,
            remove=F.col("total_orders").isNull(),
        )

    def with_rebuilt_flag(self, batch: str) -> DataFrame:
        """Return all rows, with a ``rebuilt`` flag marking the months rewritten by ``batch``."""
        return with_match_flag(
            self.table.read(), self.table.written_by(batch), _MONTH, "rebuilt"
        )

    def _figures(self, shop: Shop) -> DataFrame:
        lines_df = _with_month(valid_lines(shop, self.rule))
        return lines_df.groupBy(_MONTH, "category").agg(
            F.count_distinct("order_id").alias("total_orders"),
            to_amount(F.sum("cents")).alias("total_revenue"),
        )


def _with_month(orders_df: DataFrame) -> DataFrame:
    return orders_df.withColumn(_MONTH, month_of("order_date"))
