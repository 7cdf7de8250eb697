"""Test the physical plan properties that determine whether a job scales on a large cluster."""

import re
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermill.analytics import affinity
from ordermill.analytics import queries as analytics
from ordermill.analytics.customers import rank_customer_categories
from ordermill.operators.frames import explode_range, with_match_flag
from ordermill.operators.summaries import (
    customer_summary,
    customer_totals,
    product_summary,
)
from ordermill.plans.ledger import is_after_watermark
from ordermill.scratch import cached
from ordermill.sources.keyed_table import KeyedTable
from ordermill.sources.shop import read_shop
from tests.comparison import collect_sorted_rows
from tests.shops import create_dataframe


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def nodes(plan_text, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "summarise", [customer_summary, customer_totals, product_summary]
)
def test_summary_scans_items_once_with_pushdown_and_pruning(
    scattered, corner_shop, plan, summarise
):
    plan_text = plan(summarise(read_shop(scattered, corner_shop)))
    assert (
        plan_text.count(
            "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:int>"
        )
        == 1
    )
    assert "item_id" not in plan_text and "email" not in plan_text
    assert "LessThanOrEqual(quantity,100)" in plan_text
    assert "Not(EqualNullSafe(status,cancelled))" in plan_text
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition|Window", plan_text)


def test_totals_shuffle_items_orders_and_customers_once_each(
    scattered, corner_shop, plan
):
    shop = read_shop(scattered, corner_shop)
    hinted_shop = replace(shop, products=shop.products.hint("broadcast"))
    assert nodes(plan(customer_totals(hinted_shop)), "Exchange") == 3


def test_incremental_run_pushes_filters_down_to_orders_and_items(
    spark, corner_shop, plan
):
    shop = read_shop(spark, corner_shop)
    new_orders_df = shop.orders.filter(is_after_watermark(datetime(2024, 2, 2, 9)))
    plan_text = plan(customer_totals(shop.narrowed_to(new_orders_df)))
    assert "GreaterThan(order_date,2024-02-02)" in plan_text
    assert plan_text.count("GreaterThanOrEqual(order_id,105)") == 2


@pytest.mark.parametrize(("limit", "broadcasts"), [(2, 1), (1, 0)])
def test_batch_order_ids_are_broadcast_only_within_limit(
    scattered, corner_shop, plan, monkeypatch, limit, broadcasts
):
    monkeypatch.setattr("ordermill.sources.shop.MAX_BROADCAST_IDS", limit)
    shop = read_shop(scattered, corner_shop)
    totals_df = customer_totals(
        shop.narrowed_to(shop.orders.filter("order_id IN (100, 106)"))
    )
    assert nodes(plan(totals_df), "BroadcastExchange") == broadcasts
    assert collect_sorted_rows(totals_df) == [(1, 2, 6000)]


def test_lookup_pushes_down_key_ranges_for_data_skipping(scattered, tmp_path, plan):
    table = KeyedTable(scattered, str(tmp_path), "id bigint", ["id"])
    table.start_from(scattered.range(0, 9_000_000, 1000).repartition(4))
    ids_per_file = sorted(
        pq.read_table(path)["id"].to_pylist() for path in tmp_path.rglob("part-*")
    )
    assert len(ids_per_file) == 3 and sum(ids_per_file, []) == list(
        range(0, 9_000_000, 1000)
    )

    keys = [(1000,), (8_998_000,), (8_999_000,)]
    matched_df = table.lookup(create_dataframe(scattered, keys, "id bigint"))
    [pushed_filters] = re.findall("PushedFilters: .*", plan(matched_df))
    assert "And(GreaterThanOrEqual(id,1000),LessThanOrEqual(id,1000))" in pushed_filters
    assert (
        "And(GreaterThanOrEqual(id,8998000),LessThanOrEqual(id,8999000))"
        in pushed_filters
    )
    assert collect_sorted_rows(matched_df) == keys


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def test_explode_range_distributes_large_range_across_partitions(scattered):
    exploded_df = explode_range(scattered.range(1), "place", F.lit(50_001))
    assert tuple(
        exploded_df.agg(F.count_distinct("place"), F.max("place")).first()
    ) == (50_001, 50_001)
    assert (
        len(counts := count_rows_per_partition(exploded_df)) == 3
        and sum(counts) == 50_001
    )


def test_hub_product_edges_are_cached_across_partitions(scattered, monkeypatch):
    counts = []

    def count_and_cache(edges_df):
        counts.extend(count_rows_per_partition(edges_df.filter("product_id = 0")))
        return cached(edges_df)

    monkeypatch.setattr(affinity, "cached", count_and_cache)
    product_id_col = F.explode(F.array(F.lit(0), "id")).alias("product_id")
    lines_df = scattered.range(1, 20_001).select(
        F.col("id").alias("order_id"), product_id_col
    )
    hub = affinity.compute_pagerank(lines_df, 2).filter("product_id = 0").first()
    assert len(counts) == 3 and max(counts) < 0.6 * sum(counts)
    assert hub.score == pytest.approx((0.15 + 0.85 * (0.15 * 20_000 + 0.85)) / 20_001)


def test_top_products_are_limited_before_shuffle(scattered, corner_shop, plan):
    plan_text = plan(analytics.top_products_per_category(scattered, corner_shop))
    assert "row_number(), 10, Partial" in plan_text


@pytest.fixture
def skew_sensitive(spark):
    """Return a session with AQE skew thresholds low enough to trigger on a few kilobytes."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "500",
    }.items():
        session.conf.set(name, value)
    return session


def test_hot_order_triggers_skew_join(skew_sensitive, awkward_shop, plan):
    shop = read_shop(skew_sensitive, awkward_shop)
    repartitioned_shop = replace(
        shop,
        order_items=shop.order_items.repartition(4),
        products=shop.products.hint("broadcast"),
    )
    ranked_df = rank_customer_categories(repartitioned_shop)
    ranked_df.collect()
    assert "Join(skew=true)" in plan(ranked_df)


def test_hot_key_triggers_skew_join_against_aggregate(skew_sensitive, plan):
    skewed_df = skew_sensitive.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    flagged_df = with_match_flag(
        skewed_df, skew_sensitive.range(999).selectExpr("id % 99 key"), "key", "found"
    )
    assert sum(row.found for row in flagged_df.collect()) == 10_066
    assert "Join(skew=true)" in plan(flagged_df)
