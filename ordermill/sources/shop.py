"""Container and readers for the shop's source tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.frames import row_counts
from ordermill.operators.key_ranges import compute_key_ranges
from ordermill.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    Table,
)
from ordermill.sources.locations import open_store, read_tables
from ordermill.sources.store import Store

# Maps Shop fields to their table definitions, in field order.
SOURCES = {
    "order_items": ORDER_ITEMS,
    "orders": ORDERS,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
}

# Maximum number of order IDs to broadcast: a few tens of megabytes as a hash table.
MAX_BROADCAST_IDS = 1_000_000

# An unvalidated file drop: maps each table definition to its raw DataFrame.
FileDrop = dict[Table, DataFrame]


@dataclass(frozen=True)
class Shop:
    """Lazily evaluated source tables. Each needs only the columns used by the current job.

    ``unique_orders`` indicates that order IDs are unique, as declared for a stored orders table.
    It lets the totals skip a distinct count, about a third of their cost. ``known_sizes`` caches
    the row counts reported by a database when its tables were opened.
    """

    order_items: DataFrame
    orders: DataFrame
    products: DataFrame
    customers: DataFrame | None = None
    unique_orders: bool = False
    known_sizes: Mapping[DataFrame, int] = field(default_factory=dict)

    @classmethod
    def from_store(cls, store: Store) -> Shop:
        tables = store.read_declared(*SOURCES.values())
        return cls(*tables, unique_orders=True, known_sizes=store.known_sizes)

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The available DataFrames, keyed by table name."""
        dfs = {table.name: getattr(self, source) for source, table in SOURCES.items()}
        return {name: df for name, df in dfs.items() if df is not None}

    def sizes(self) -> dict[str, int]:
        """Return each table's row count, reusing cached counts to avoid extra database scans."""
        counts = {name: self.known_sizes.get(df) for name, df in self.tables.items()}
        uncounted_dfs = {
            name: df for name, df in self.tables.items() if counts[name] is None
        }
        return counts | dict(
            row_counts(uncounted_dfs).collect() if uncounted_dfs else ()
        )

    def with_orders(self, condition: Column) -> Shop:
        """Return a copy with orders filtered by ``condition``."""
        return replace(self, orders=self.orders.filter(condition))

    def narrowed_to(self, orders: DataFrame) -> Shop:
        """Return a copy with the given batch of ``orders`` and prefiltered order items.

        Some items belonging to other orders may remain.
        """
        items = self.order_items.transform(build_order_id_prefilter(orders))
        return replace(self, orders=orders, order_items=items)


def build_order_id_prefilter(batch_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free filter that drops most rows whose ``order_id`` is not in ``batch_df``.

    Joining a batch to a large table would scan and shuffle the entire table. Order IDs increase
    over time, so range predicates let Parquet statistics or a database index skip most of it.
    Outlier IDs can make those ranges sparse. In that case a semi join on the IDs is also applied,
    provided their count is within the broadcast limit.
    """
    ids_df = batch_df.select("order_id")
    ranges = compute_key_ranges(ids_df, "order_id")

    def apply_prefilter(df: DataFrame) -> DataFrame:
        in_range_df = df.filter(ranges.condition)
        if not ranges.scattered or ranges.rows > MAX_BROADCAST_IDS:
            return in_range_df
        return in_range_df.join(F.broadcast(ids_df), "order_id", "left_semi").select(
            df.columns
        )

    return apply_prefilter


def read_shop(spark: SparkSession, location: str) -> Shop:
    """Read order items, orders, products and customers."""
    return Shop.from_store(open_store(spark, location))


def read_sales(spark: SparkSession, location: str) -> Shop:
    """Read order items, orders and products, for jobs that do not need customer details."""
    return Shop(
        *read_tables(spark, location, ORDER_ITEMS, ORDERS, PRODUCTS), unique_orders=True
    )


def read_file_drop(spark: SparkSession, location: str, *tables: Table) -> FileDrop:
    """Read the given tables in raw form, defaulting to all four shop tables."""
    tables = tables or SHOP_TABLES
    return dict(
        zip(tables, read_tables(spark, location, *(table.raw for table in tables)))
    )
