"""Streaming ingestion of raw order lines into a typed table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordermill.functions.labels import any_of, first_label
from ordermill.functions.parsing import parse
from ordermill.operators.frames import create_empty_df, union_by_name, with_match_flag
from ordermill.operators.lines import STANDARD_RULE, SalesRule
from ordermill.schemas import QUANTITY
from ordermill.scratch import cached
from ordermill.sources.folder import FolderStore
from ordermill.sources.shop import build_order_id_prefilter
from ordermill.streaming.running import deduplicate_stream, for_each_stateful_batch

ACCEPTED = "accepted"
ACCEPTED_TABLE = "accepted_order_items"
QUARANTINE_TABLE = "refused_order_items"

_ID_COLUMNS = ("item_id", "order_id", "product_id")
_SCHEMA = """
    item_id bigint, order_id bigint, product_id bigint, raw_quantity string, quantity int,
    outcome string
"""


class OrderItemRouter:
    """Deduplicates and validates raw lines, routing each to the accepted or quarantine table."""

    name = "item_intake"

    def __init__(
        self,
        store: FolderStore,
        orders: DataFrame,
        products: DataFrame,
        rule: SalesRule = STANDARD_RULE,
    ) -> None:
        self.store = store
        self.orders = orders
        self.products = products
        self.rule = rule

    def follow(self, raw_items: DataFrame) -> DataStreamWriter:
        deduplicated = deduplicate_stream(raw_items, raw_items.columns)
        return for_each_stateful_batch(deduplicated, self.store, self.name, self._route)

    def read(self) -> DataFrame:
        """Return the accepted and quarantined lines, each with its ``outcome``."""
        empty_df = create_empty_df(self.store.spark, _SCHEMA)
        tables = filter(self.store.exists, (ACCEPTED_TABLE, QUARANTINE_TABLE))
        return union_by_name([empty_df, *map(self.store.read, tables)])

    def _route(self, raw_items: DataFrame, batch_id: str) -> None:
        is_accepted = F.col("outcome") == ACCEPTED
        with cached(self._judged(raw_items)) as classified_items:
            self.store.append(
                ACCEPTED_TABLE, classified_items.filter(is_accepted), batch_id
            )
            self.store.append(
                QUARANTINE_TABLE, classified_items.filter(~is_accepted), batch_id
            )

    def _judged(self, raw_items: DataFrame) -> DataFrame:
        items = raw_items.withColumnRenamed("quantity", "raw_quantity")
        items = items.withColumn("quantity", parse(F.col("raw_quantity"), QUANTITY))
        orders = self.orders.transform(build_order_id_prefilter(items))
        items = with_match_flag(items, orders, "order_id", "known_order")
        items = with_match_flag(items, self.products, "product_id", "known_product")
        rejection_rules = {
            "missing": any_of(
                F.col(name).isNull() for name in (*_ID_COLUMNS, "raw_quantity")
            ),
            "type": F.col("quantity").isNull(),
            "not_positive": F.col("quantity") <= 0,
            "orphan": ~(F.col("known_order") & F.col("known_product")),
            "over_cap": ~self.rule.within_cap,
        }
        outcome = first_label(rejection_rules, otherwise=ACCEPTED).alias("outcome")
        return items.select(*_ID_COLUMNS, "raw_quantity", "quantity", outcome)
