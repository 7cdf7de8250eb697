"""Jobs that are stopped, resumed and repeated end where one clean run does."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ordermill.catalogue import definition, discover_queries
from ordermill.loading.queries import (
    shop_bulk_load,
    signup_bulk_load,
    valid_lines_table,
)
from ordermill.maintenance.queries import monthly_backfill, price_change_restatement
from ordermill.schemas import ORDER_CHANGES, PRODUCTS, SHOP_TABLES
from ordermill.sources.folder import FolderStore
from ordermill.sources.keyed_table import KeyedTable
from ordermill.sources.locations import open_store
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.shops import SMALL_SHOP, write_tables

# The write after which each job is stopped: in the middle of a batch, where it has several.
FAILURE_POINTS = {
    "shop_bulk_load": 5,
    "signup_bulk_load": 1,
    "customers_upsert": 2,
    "shop_drop_merge": 8,
    "price_change_restatement": 3,
    "orders_merge_changes": 2,
    "customer_totals_upsert": 3,
    "late_change_corrections": 3,
    "monthly_backfill": 3,
    "stream_customer_analytics": 4,
    "stream_item_quarantine": 4,
    "stream_status_windows": 3,
    "stream_order_line_join": 5,
    "stream_net_category_revenue": 6,
    "stream_customer_sessions": 3,
    "stream_overdue_orders": 4,
}


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward_shop, tmp_path_factory):
    """Each selected job, side by side: stopped after one of its writes, resumed, and repeated."""
    writes_left = {}

    def stopping(write, folder_of):
        def write_and_stop(self, *arguments, **options):
            write(self, *arguments, **options)
            writes_left[folder_of(self)] -= 1
            if writes_left[folder_of(self)] == 0:
                raise Stopped

        return write_and_stop

    def interrupt(name, output):
        query = discover_queries()[name]
        with pytest.raises((Stopped, StreamingQueryException)):
            query(spark, awkward_shop, output)
        for _ in range(2):
            assert_matches_sql(
                query(spark, awkward_shop, output), definition(name), awkward_shop
            )

    items = [
        item
        for item in request.session.items
        if "interrupted_runs" in item.fixturenames
    ]
    outputs = {
        item.callspec.params["name"]: str(tmp_path_factory.mktemp("job"))
        for item in items
    }
    writes_left.update(
        {output: FAILURE_POINTS[name] for name, output in outputs.items()}
    )
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        in_parent = stopping(
            KeyedTable._commit, lambda table: str(Path(table.path).parent)
        )
        patch.setattr(KeyedTable, "_commit", in_parent)
        for write in (FolderStore.replace, FolderStore.append):
            patch.setattr(
                FolderStore, write.__name__, stopping(write, lambda store: store.folder)
            )
        return {
            name: pool.submit(interrupt, name, output)
            for name, output in outputs.items()
        }


def test_a_backfill_drops_an_emptied_month_and_leaves_others_files_alone(
    spark, tmp_path
):
    output = tmp_path / "out"
    now = datetime(2024, 3, 1)
    quiet = write_tables(tmp_path / "quiet", SMALL_SHOP | {ORDER_CHANGES: []})
    monthly_backfill(spark, quiet, str(output))
    stored = {
        path: path.stat().st_mtime_ns for path in output.rglob("order_month=*/part-*")
    }

    moved = [(1, now, "update", 100, 1, date(2023, 12, 5), "completed")]
    source = write_tables(tmp_path / "moved", SMALL_SHOP | {ORDER_CHANGES: moved})
    table = monthly_backfill(spark, source, str(output))
    assert collect_sorted_rows(table.select("order_month", "rebuilt").distinct()) == [
        (date(2023, 12, 1), True),
        (date(2024, 2, 1), False),
    ]
    assert stored and stored == {path: path.stat().st_mtime_ns for path in stored}


def test_every_raw_row_is_loaded_or_quarantined(spark, awkward_shop, store):
    source = open_store(spark, awkward_shop)
    shop_bulk_load(spark, awkward_shop, store.folder)
    for table in SHOP_TABLES:
        loaded = store.read(table.name)
        quarantine = store.read(f"{table.name}_quarantine")
        quarantined = quarantine.agg(F.sum("copies")).first()[0]
        assert loaded.schema == table.schema
        assert loaded.count() + quarantined == source.read(table.raw_name).count()
        assert (
            quarantine.select(table.columns)
            .subtract(source.read(table.raw_name))
            .isEmpty()
        )


def test_every_signup_line_is_loaded_or_quarantined(spark, awkward_shop, store):
    loaded = signup_bulk_load(spark, awkward_shop, store.folder)
    quarantine = store.read("signup_lines_quarantine")
    lines = open_store(spark, awkward_shop).read("signup_lines")
    assert collect_sorted_rows(quarantine.drop("reason")) == collect_sorted_rows(
        lines.join(loaded, "line_id", "left_anti")
    )
    reasons = {row.reason for row in quarantine.collect()}
    assert reasons == {"malformed", "missing", "type", "duplicate"}


def test_unusable_and_conflicting_prices_are_quarantined(spark, store, tmp_path):
    prices = [
        (10, "21"),
        (10, "22"),
        (11, "ask"),
        (11, "2.5"),
        (11, " 2.499"),
        (12, "0.004"),
    ]
    price_list = [(product, None, None, price) for product, price in prices]
    source = write_tables(tmp_path / "shop", SMALL_SHOP | {PRODUCTS.raw: price_list})
    assert collect_sorted_rows(
        price_change_restatement(spark, source, store.folder)
    ) == [
        (1, 70.0, 40.0, "Games", "Books"),
        (2, 40.0, 25.0, "Books", "Books"),
    ]
    assert collect_sorted_rows(store.read("price_quarantine")) == [
        (10, "21", "conflict"),
        (10, "22", "conflict"),
        (11, "ask", "unusable"),
        (12, "0.004", "unusable"),
    ]


def test_one_month_of_valid_lines_can_be_read_alone(spark, corner_shop, store):
    valid_lines_table(spark, corner_shop, store.folder)
    january = spark.read.parquet(f"{store.path('valid_lines')}/order_month=2024-01-01")
    assert collect_sorted_rows(january.select("item_id")) == [(1,), (2,)]
