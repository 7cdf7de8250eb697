"""Merge a price list into the catalogue and restate revenue for affected customers.

Order lines do not store prices. Revenue uses current prices, so an update changes historical totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import top_category
from ordermill.functions.labels import first_label
from ordermill.functions.money import to_amount
from ordermill.functions.parsing import parse
from ordermill.operators.frames import with_match_flag
from ordermill.operators.lines import with_prices
from ordermill.schemas import PRICE, PRODUCTS
from ordermill.session import run_concurrently
from ordermill.sources.folder import FolderStore

QUARANTINE = "price_quarantine"

_SUMMARY_SCHEMA = "customer_id bigint, total_revenue double, top_category string"


class PricedSummary:
    """The stored catalogue, and each customer's revenue and top category at current prices."""

    def __init__(self, store: FolderStore) -> None:
        self.store = store
        self.catalogue = store.keyed(PRODUCTS.name, PRODUCTS.schema, [PRODUCTS.key])
        self.summary = store.keyed("customer_revenue", _SUMMARY_SCHEMA, ["customer_id"])

    def start_from(self, sold_items_df: DataFrame, products_df: DataFrame) -> None:
        initial_products_df = products_df.withColumn("repriced", F.lit(False))
        run_concurrently(
            self.store.spark,
            [
                lambda: self.catalogue.start_from(products_df),
                lambda: self.summary.start_from(
                    _summarise_at_prices(sold_items_df, initial_products_df)
                ),
            ],
        )

    def merge(
        self, raw_products_df: DataFrame, sold_items_df: DataFrame, batch: str
    ) -> None:
        """Reprice existing products that have exactly one distinct valid price in the list."""
        run_concurrently(
            self.store.spark,
            [
                lambda: self.catalogue.upsert(
                    self._repriced(raw_products_df, batch), batch
                ),
                lambda: self.store.append(
                    QUARANTINE, _get_rejected_prices(raw_products_df), batch
                ),
            ],
        )
        products_df = self.catalogue.read()
        repriced_df = self.catalogue.written_by(batch)
        products_df = with_match_flag(
            products_df, repriced_df, PRODUCTS.key, "repriced", unique=True
        )
        self.summary.upsert(
            _summarise_at_prices(sold_items_df, products_df).filter("repriced"), batch
        )

    def restatement(self, batch: str) -> DataFrame:
        """Return old and new metrics for customers who bought a product repriced by ``batch``."""
        old_df = self.summary.read(before=batch)
        new_df = self.summary.written_by(batch)
        return (
            old_df.toDF("customer_id", "old_revenue", "old_top_category")
            .join(
                new_df.toDF("customer_id", "new_revenue", "new_top_category"),
                "customer_id",
            )
            .select(
                "customer_id",
                "old_revenue",
                "new_revenue",
                "old_top_category",
                "new_top_category",
            )
        )

    def _repriced(self, raw_products_df: DataFrame, batch: str) -> DataFrame:
        updates_df = _get_price_updates(raw_products_df).filter(~F.col("conflicting"))
        products_df = self.catalogue.read(before=batch).join(updates_df, PRODUCTS.key)
        changed_df = products_df.filter(F.col("new_price") != F.col("unit_price"))
        return changed_df.withColumn("unit_price", F.col("new_price"))


def _with_valid_price(raw_products_df: DataFrame) -> DataFrame:
    price = parse(F.col("unit_price"), PRICE)
    return raw_products_df.withColumn("usable", F.when(price > 0, price))


def _get_price_updates(raw_products_df: DataFrame) -> DataFrame:
    return (
        _with_valid_price(raw_products_df)
        .groupBy(PRODUCTS.key)
        .agg(
            F.min("usable").alias("new_price"),
            (F.min("usable") != F.max("usable")).alias("conflicting"),
        )
    )


def _get_rejected_prices(raw_products_df: DataFrame) -> DataFrame:
    conflicts_df = _get_price_updates(raw_products_df).filter("conflicting")
    df = with_match_flag(
        _with_valid_price(raw_products_df), conflicts_df, PRODUCTS.key, "conflicting"
    )
    reason = first_label(
        {"unusable": F.col("usable").isNull(), "conflict": F.col("conflicting")}
    )
    return df.select(PRODUCTS.key, "unit_price", reason.alias("reason")).dropna(
        subset="reason"
    )


def _summarise_at_prices(sold_items_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Aggregate sales per customer at the given prices, flagging any ``repriced`` purchase."""
    any_repriced = F.bool_or("repriced").alias("repriced")
    return (
        with_prices(sold_items_df, products_df)
        .groupBy("customer_id", "category")
        .agg(F.sum("cents").alias("cents"), any_repriced)
        .groupBy("customer_id")
        .agg(
            to_amount(F.sum("cents")).alias("total_revenue"),
            top_category().alias("top_category"),
            any_repriced,
        )
    )
