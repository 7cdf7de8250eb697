"""Task count scales with table size, so per-task sorts and hash tables stay bounded."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from ordermill.analytics import queries as analytics
from ordermill.maintenance.monthly import MonthlyRevenue
from ordermill.operators import baskets, lines, summaries
from ordermill.schemas import ORDER_ITEMS, ORDERS
from ordermill.session import limit_task_size
from ordermill.sources.folder import FolderStore
from ordermill.sources.shop import read_sales
from ordermill.streaming.net_revenue import NetCategoryRevenue
from tests.shops import SMALL_SHOP, write_tables

PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def narrow(spark, monkeypatch):
    """Return a session with two shuffle partitions that treats a table of a few KB as large."""
    monkeypatch.setattr("ordermill.session._STORED_BYTES_PER_SLICE", 4000)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def order_slices(capsys):
    """Return a function that gets the minimum partition count of a plan's ``order_id`` shuffles."""

    def get_min_partition_count(df):
        df.explain()
        plan = capsys.readouterr().out
        return min(
            map(int, re.findall(r"hashpartitioning\(order_id#\d+L, (\d+)\)", plan))
        )

    return get_min_partition_count


def test_joined_rows_per_task_stay_bounded_with_8x_input(narrow, tmp_path):
    narrow.conf.set(PARTITION_SIZE_SETTING, "1k")
    narrow.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")

    def get_max_rows_per_task(num_orders):
        tables = {
            ORDERS: [(n, 1, date(2024, 1, 1), "shipped") for n in range(num_orders)],
            ORDER_ITEMS: [(n, n, 10, 1) for n in range(num_orders)],
        }
        shop = read_sales(
            narrow, write_tables(tmp_path / str(num_orders), SMALL_SHOP | tables)
        )
        partition_sizes = dict(
            lines.sold_items(shop).groupBy(F.spark_partition_id()).count().collect()
        )
        assert sum(partition_sizes.values()) == num_orders
        return max(partition_sizes.values())

    small_input_max = get_max_rows_per_task(1000)
    large_input_max = get_max_rows_per_task(8000)
    assert large_input_max < 2 * small_input_max


def test_largest_table_determines_partition_settings_unless_explicitly_configured(
    narrow,
):
    for stored_bytes in (40_000, 400_000, 20_000):
        limit_task_size(narrow, stored_bytes)
    assert (
        narrow.conf.get(INITIAL_PARTITIONS_SETTING),
        narrow.conf.get(PARTITION_SIZE_SETTING),
    ) == ("100", "16MB")
    narrow.conf.set(INITIAL_PARTITIONS_SETTING, "7")
    narrow.conf.set(PARTITION_SIZE_SETTING, "1GB")
    limit_task_size(narrow, 4_000_000)
    assert (
        narrow.conf.get(INITIAL_PARTITIONS_SETTING),
        narrow.conf.get(PARTITION_SIZE_SETTING),
    ) == ("7", "1GB")


def test_net_revenue_scales_shuffle_partitions(
    narrow, awkward_shop, tmp_path, order_slices
):
    shop = read_sales(narrow, awkward_shop)
    revised_shop = shop.narrowed_to(shop.orders.withColumn("sign", F.lit(1)))
    revenue = NetCategoryRevenue(FolderStore(narrow, str(tmp_path)), shop)
    assert order_slices(revenue._signed_figures(revised_shop)) > 2


def test_product_summary_scales_shuffle_partitions(narrow, awkward_shop, order_slices):
    assert order_slices(summaries.product_summary(read_sales(narrow, awkward_shop))) > 2


def test_monthly_revenue_scales_shuffle_partitions(
    narrow, awkward_shop, tmp_path, order_slices
):
    revenue = MonthlyRevenue(FolderStore(narrow, str(tmp_path)))
    assert order_slices(revenue._figures(read_sales(narrow, awkward_shop))) > 2


def test_source_query_aggregation_scales_shuffle_partitions(
    narrow, awkward_shop, order_slices
):
    store = FolderStore(narrow, awkward_shop)
    items_df = store.query_declared("SELECT * FROM order_items", ORDER_ITEMS)
    assert order_slices(items_df.groupBy("order_id").count()) > 2


def test_basket_grouping_scales_shuffle_partitions(narrow, awkward_shop, order_slices):
    valid_lines_df = lines.valid_lines(read_sales(narrow, awkward_shop))
    assert (
        order_slices(valid_lines_df) > 2
        and order_slices(baskets.Baskets.of(valid_lines_df, 1).members) > 2
    )


def test_city_analytics_scales_shuffle_partitions(narrow, awkward_shop, order_slices):
    assert order_slices(analytics.city_analytics(narrow, awkward_shop)) > 2


def test_period_totals_scale_shuffle_partitions(narrow, awkward_shop, order_slices):
    shop = read_sales(narrow, awkward_shop)
    filtered_shop = shop.narrowed_to(shop.orders.filter("order_date <= '2024-09-30'"))
    assert (
        order_slices(
            summaries.order_and_category_totals(lines.valid_lines(filtered_shop))
        )
        > 2
    )


def test_revenue_cube_scales_shuffle_partitions(narrow, awkward_shop, order_slices):
    assert order_slices(analytics.revenue_cube(narrow, awkward_shop)) > 2


def test_customer_summary_as_of_scales_shuffle_partitions(
    narrow, awkward_shop, order_slices
):
    assert order_slices(analytics.customer_summary_as_of(narrow, awkward_shop)) > 2


def test_top_products_per_category_scales_shuffle_partitions(
    narrow, awkward_shop, order_slices
):
    assert order_slices(analytics.top_products_per_category(narrow, awkward_shop)) > 2
