"""Test that metrics from different jobs reconcile with each other."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ordermill.analytics import queries as analytics
from ordermill.audits import queries as audits
from ordermill.audits.drift import compute_distribution_drift
from ordermill.operators.frames import union_by_name, sum_by_key
from ordermill.operators.summaries import (
    customer_summary,
    customer_totals,
    product_summary,
)
from ordermill.schemas import ORDER_CHANGES, PRODUCTS
from ordermill.sources.shop import read_shop
from tests.comparison import collect_sorted_rows
from tests.shops import SMALL_SHOP, SMALL_SHOP_SUMMARY, write_tables


@pytest.fixture
def shop(spark, refunding_shop):
    return read_shop(spark, refunding_shop)


def cents(df, column):
    return sum(round(100 * row[column]) for row in df.collect())


def test_revenue_reconciles_by_customer_product_and_month(spark, refunding_shop, shop):
    [total_cents] = customer_totals(shop).agg(F.sum("cents")).first()
    assert cents(product_summary(shop), "total_revenue") == total_cents
    assert (
        cents(analytics.monthly_revenue_bridge(spark, refunding_shop), "revenue")
        == total_cents
    )


def test_deltas_over_adjacent_periods_sum_to_full_refresh(shop):
    in_first_period = F.col("order_date") <= date(2024, 11, 30)
    deltas_df = union_by_name(
        customer_totals(shop.with_orders(period))
        for period in (in_first_period, ~in_first_period)
    )
    assert collect_sorted_rows(
        sum_by_key(deltas_df, "customer_id")
    ) == collect_sorted_rows(customer_totals(shop))


def test_control_totals_match_item_count_and_published_revenue(
    spark, refunding_shop, shop
):
    totals_df = audits.revenue_control_totals(spark, refunding_shop)
    assert totals_df.agg(F.sum("line_count")).first()[0] == shop.order_items.count()
    summarised_df = totals_df.filter("outcome = 'summarised'")
    assert cents(summarised_df, "amount") == cents(
        customer_summary(shop), "total_revenue"
    )


def test_every_customer_is_summarised_or_listed_without_revenue(
    spark, refunding_shop, shop
):
    customer_dfs = [
        customer_summary(shop),
        audits.customers_without_revenue(spark, refunding_shop),
    ]
    ids_df = union_by_name(df.select("customer_id") for df in customer_dfs)
    assert collect_sorted_rows(ids_df) == collect_sorted_rows(
        shop.customers.select("customer_id")
    )


def test_revenue_bridge_reconciles_month_over_month(spark, refunding_shop):
    expected_previous = 0
    for _, *amounts in collect_sorted_rows(
        analytics.monthly_revenue_bridge(spark, refunding_shop)
    ):
        previous, *changes, revenue = (round(100 * amount) for amount in amounts)
        assert (previous, previous + sum(changes)) == (expected_previous, revenue)
        expected_previous = revenue


def test_point_in_time_summary_excludes_later_changes(spark, tmp_path):
    inserted_at = datetime(2024, 2, 1, 9)
    cancelled_at = datetime(2024, 3, 1, 9)
    changes = [
        (1, inserted_at, "insert", 102, 2, date(2024, 2, 1), "processing"),
        (2, cancelled_at, "update", 104, 4, date(2024, 2, 2), "cancelled"),
    ]
    source = write_tables(tmp_path, SMALL_SHOP | {ORDER_CHANGES: changes})
    ada, bo, di = SMALL_SHOP_SUMMARY
    ada_in_january = (1, "Ada", 1, 30.0, 30.0, "Books")
    ada_on_feb_1 = (1, "Ada", 2, 40.0, 20.0, "Books")
    expected = {
        datetime(2024, 1, 9, 23, 59): [],
        datetime(2024, 1, 10): [ada_in_january],
        datetime(2024, 2, 1): [ada_on_feb_1],
        inserted_at: [ada_on_feb_1, bo],
        datetime(2024, 3, 1): [ada, bo, di],
        cancelled_at: [ada, bo],
    }
    for as_of, summary in expected.items():
        assert (
            collect_sorted_rows(analytics.customer_summary_as_of(spark, source, as_of))
            == summary
        )


@pytest.mark.parametrize(("factor", "drifted"), [(1, []), (100, ["unit_price"])])
def test_prices_exported_in_cents_are_flagged_as_drift(
    spark, larger_shop, factor, drifted
):
    products_df = read_shop(spark, larger_shop).products
    exported_df = products_df.withColumn(
        "unit_price", (F.col("unit_price") * factor).cast("string")
    )
    report = compute_distribution_drift(
        {PRODUCTS: products_df}, {PRODUCTS: exported_df}
    ).collect()
    assert [row.column_name for row in report if row.drifted] == drifted
