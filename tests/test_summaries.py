import statistics
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ordermill.loading.bulk import build_unvalidated_shop
from ordermill.operators.checks import QualityError, run_checks
from ordermill.operators.lines import SalesRule
from ordermill.operators.outliers import Moments
from ordermill.operators.summaries import (
    customer_summary,
    customer_totals,
    flagged_customer_totals,
    product_summary,
    with_outlier_flag,
)
from ordermill.plans.jobs import FULL_REFRESH
from ordermill.sources.shop import Shop, read_file_drop, read_shop
from ordermill.steps.queries import sort_category_revenue
from tests.comparison import collect_sorted_rows
from tests.shops import SMALL_SHOP_SUMMARY, create_dataframe

SUMMARY_SCHEMA = """
    customer_id bigint, customer_name string, total_orders bigint, total_revenue double,
    avg_order_value double, top_category string
"""


def make_single_sale(spark, status="shipped", quantity=2):
    """Build a one-sale shop with only the columns the summary needs.

    The price is an integer and the customer name is in the ``name`` column.
    """
    return Shop(
        create_dataframe(
            spark, [(1, 7, quantity)], "order_id long, product_id long, quantity long"
        ),
        create_dataframe(
            spark, [(1, 5, status)], "order_id long, customer_id long, status string"
        ),
        create_dataframe(
            spark,
            [(7, "Maps", 30)],
            "product_id long, category string, unit_price long",
        ),
        create_dataframe(spark, [(5, "Noa")], "customer_id long, name string"),
    )


def test_customer_summary_matches_hand_calculated_values(spark, corner_shop):
    assert (
        collect_sorted_rows(customer_summary(read_shop(spark, corner_shop)))
        == SMALL_SHOP_SUMMARY
    )


def test_product_summary_matches_hand_calculated_values(spark, corner_shop):
    assert collect_sorted_rows(product_summary(read_shop(spark, corner_shop))) == [
        (10, "Atlas", "Books", 2, 2, 40.0),
        (11, "Dice", "Games", 3, 6, 60.0),
        (12, "Nails", "Tools & DIY", 2, 104, 260.0),
    ]


@pytest.mark.parametrize(
    ("status", "quantity", "counts"),
    [
        ("cancelled", 1, False),
        ("Cancelled", 1, True),
        (None, 1, True),
        ("shipped", 100, True),
        ("shipped", 101, False),
        ("shipped", None, False),
    ],
)
def test_sales_are_filtered_by_status_and_quantity(spark, status, quantity, counts):
    expected = (
        [(5, "Noa", 1, 30.0 * quantity, 30.0 * quantity, "Maps")] if counts else []
    )
    assert (
        collect_sorted_rows(customer_summary(make_single_sale(spark, status, quantity)))
        == expected
    )


def test_sales_rule_is_configurable(spark):
    rule = SalesRule(excluded_status="shipped", quantity_max=500)
    assert (
        customer_summary(make_single_sale(spark, "cancelled", 500), rule).count() == 1
    )
    assert customer_summary(make_single_sale(spark, "shipped", 1), rule).count() == 0


def test_duplicate_order_doubles_revenue_but_is_counted_once(spark):
    shop = make_single_sale(spark)
    shop = replace(shop, orders=shop.orders.union(shop.orders))
    assert collect_sorted_rows(customer_summary(shop)) == [
        (5, "Noa", 1, 120.0, 120.0, "Maps")
    ]
    assert collect_sorted_rows(flagged_customer_totals(shop)) == [
        (5, 1, 120.0, False, "Noa")
    ]


def test_duplicate_orders_in_raw_file_drop_are_counted_once(spark, awkward_shop):
    shop = build_unvalidated_shop(read_file_drop(spark, awkward_shop))
    deduplicated = replace(shop, orders=shop.orders.distinct())
    duplicated = replace(shop, orders=shop.orders.union(shop.orders))
    counts = [
        collect_sorted_rows(customer_totals(variant).drop("cents"))
        for variant in (deduplicated, duplicated)
    ]
    assert counts[0] and counts[0] == counts[1]


def test_categories_are_sorted_by_descending_revenue_per_customer(
    scattered, corner_shop
):
    rows = [row[:2] for row in sort_category_revenue(scattered, corner_shop).collect()]
    assert rows[:5] == [
        (1, "Games"),
        (1, "Books"),
        (1, "Tools & DIY"),
        (2, "Books"),
        (2, "Games"),
    ]


@pytest.mark.parametrize(
    ("cents", "flagged"),
    [
        pytest.param([1000] * 10 + [100_000], [100_000], id="eleven customers"),
        pytest.param([1000] * 9 + [100_000], [], id="ten are too few"),
        pytest.param([100_000] * 10 + [1000], [], id="low revenue"),
        pytest.param([10] * 11, [], id="all equal"),
        pytest.param([10] * 17 + [7, 13], [], id="exactly on the threshold"),
        pytest.param([10] * 18 + [7, 13], [13], id="just over the threshold"),
        pytest.param(
            [4 * 10**18] * 11 + [4 * 10**18 + 1], [4 * 10**18 + 1], id="beyond doubles"
        ),
    ],
)
def test_outliers_strictly_exceed_mean_plus_three_sample_stddevs(spark, cents, flagged):
    totals_df = create_dataframe(spark, [(amount,) for amount in cents], "cents long")
    threshold = (statistics.mean(cents) + 3 * statistics.stdev(cents)) / 100
    assert Moments.of(totals_df).threshold == pytest.approx(threshold)
    assert [
        row.cents for row in with_outlier_flag(totals_df).filter("is_outlier").collect()
    ] == flagged


def test_single_customer_is_not_an_outlier(spark):
    assert collect_sorted_rows(
        with_outlier_flag(create_dataframe(spark, [(5,)], "cents long"))
    ) == [(5, False)]


@pytest.mark.parametrize(
    ("extra_rows", "failing"),
    [
        ([], []),
        ([(9, None, 1, 1.0)], ["No Nulls"]),
        ([(None, "X", 1, 1.0)], ["No Nulls"]),
        ([(None, "X", 1, 1.0)] * 2, ["No Nulls", "Unique IDs"]),
        ([(9, "X", 1, 0.0)], ["Revenue > 0"]),
        ([(9, "X", 1, None)], ["Revenue > 0"]),
        ([(9, "X", 1, float("nan"))], ["Revenue > 0"]),
        ([(1, "X", 1, 1.0)], ["Unique IDs"]),
        ([(1, "X", 0, -1.0)], ["Revenue > 0", "Unique IDs", "Orders > 0"]),
    ],
)
def test_quality_checks_detect_violations_and_raise_first_failure(
    spark, extra_rows, failing
):
    rows = SMALL_SHOP_SUMMARY + [(*row, 1.0, "Books") for row in extra_rows]
    check_results = run_checks(
        create_dataframe(spark, rows, SUMMARY_SCHEMA),
        "customer_id",
        FULL_REFRESH.checks,
    )
    assert [
        label for label, passed in check_results.by_label().items() if not passed
    ] == failing
    if failing:
        with pytest.raises(QualityError, match=failing[0]):
            check_results.require_passed()


def test_empty_summary_passes_quality_checks(spark):
    summary_df = create_dataframe(spark, SMALL_SHOP_SUMMARY, SUMMARY_SCHEMA).filter(
        F.lit(False)
    )
    assert run_checks(summary_df, "customer_id", FULL_REFRESH.checks).passed
