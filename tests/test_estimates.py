"""Test approximate aggregations against exact results."""

import pytest
from pyspark.sql import functions as F

from ordermill.analytics import queries
from ordermill.analytics.estimates import find_heavy_hitters
from tests.comparison import fetch_sql_rows


@pytest.fixture(params=["larger_shop", "refunding_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_buyers(spark, shop):
    exact = fetch_sql_rows(
        shop,
        """SELECT order_month, category, count(*), count(DISTINCT customer_id)
           FROM ${valid_lines_table} GROUP BY ROLLUP (category, order_month)""",
    )
    estimates = queries.approx_distinct_buyers(spark, shop).collect()
    assert {row[1:4]: row.approx_buyers for row in estimates} == {
        row[:3]: approx_count(row[3]) for row in exact
    }
    assert {
        (row.grain, row.order_month is None, row.category is None) for row in estimates
    } == {
        ("month_category", False, False),
        ("category", True, False),
        ("total", True, True),
    }


def test_rolling_buyers(spark, shop):
    exact = fetch_sql_rows(
        shop,
        """WITH lines AS ${valid_lines}
           SELECT day, count(*) FILTER (order_date = day),
                  count(DISTINCT customer_id) FILTER (order_date > day - 30),
                  count(DISTINCT customer_id)
           FROM (SELECT DISTINCT order_date AS day FROM lines)
           JOIN lines ON order_date BETWEEN day - 89 AND day
           GROUP BY day""",
    )
    estimates = queries.approx_rolling_active_customers(spark, shop).collect()
    assert {row[:2]: row[2:] for row in estimates} == {
        row[:2]: approx_count(row[2:]) for row in exact
    }


def test_order_value_quantiles(spark, shop):
    values_by_month = dict(
        fetch_sql_rows(
            shop,
            """SELECT date_trunc('month', order_date)::DATE, list(order_value ORDER BY order_value)
               FROM ${customer_order_sequence} GROUP BY ALL""",
        )
    )
    estimates = queries.approx_order_value_quantiles(spark, shop).collect()
    assert {row[0]: row[1] for row in estimates} == {
        m: len(values) for m, values in values_by_month.items()
    }
    for month, count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                n
                for n, value in enumerate(values_by_month[month], start=1)
                if value == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.001 * count + 1
            )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_counters(scattered):
    total_lines = 1_000_000
    injected_counts = {-1: 333_000, -2: 2_000, -3: 999}
    items_df = scattered.range(
        total_lines - sum(injected_counts.values()), numPartitions=5
    ).toDF("product_id")
    for product_id, line_count in injected_counts.items():
        items_df = items_df.union(scattered.range(line_count).select(F.lit(product_id)))
    heavy_hitters = find_heavy_hitters(items_df.repartition(5), share=0.002).collect()
    assert {row.product_id: row.approx_lines for row in heavy_hitters} == {
        product_id: pytest.approx(injected_counts[product_id], abs=0.0005 * total_lines)
        for product_id in (-1, -2)
    }
    assert {row.total_lines for row in heavy_hitters} == {total_lines}
