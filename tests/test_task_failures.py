"""Tasks that fail partway through and are retried do not affect results."""

from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ordermill.catalogue import definition
from ordermill.operators.ordering import with_row_number
from ordermill.plans.jobs import OUTLIER_REFRESH
from ordermill.plans.runner import Destination, run_job
from ordermill.scratch import materialize_and_measure
from ordermill.sources.shop import read_shop
from tests.comparison import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def flaky(spark):
    """Yield a DataFrame transform that fails each task's first attempt after emitting all rows."""
    retries = spark.sparkContext.accumulator(0)

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")
        retries.add(1)

    yield lambda df: df.mapInArrow(fail_once, df.schema)
    assert retries.value > 0


def test_metrics_count_each_materialized_row_once(spark, flaky):
    df = flaky(spark.range(90_000, numPartitions=3))
    materialized_df, metrics = materialize_and_measure(
        df, "test", count=F.count("*"), sum=F.sum("id")
    )
    assert metrics == {"count": 90_000, "sum": sum(range(90_000))}
    assert materialized_df.count() == 90_000


def test_row_numbers_have_no_gaps(scattered, flaky):
    numbered_df = with_row_number(
        flaky(scattered.range(300, numPartitions=3)), "n", ["id"]
    )
    assert collect_sorted_rows(numbered_df) == [(n, n + 1) for n in range(300)]


def test_refresh_output_is_unaffected_by_task_retries(
    spark, awkward_shop, store, flaky
):
    shop = read_shop(spark, awkward_shop)
    shop = replace(
        shop, order_items=flaky(shop.order_items), customers=flaky(shop.customers)
    )
    run_job(OUTLIER_REFRESH, shop, Destination(store, store.folder))
    published_df = store.read(OUTLIER_REFRESH.table)
    assert_matches_sql(
        published_df, definition("customer_analytics_outliers"), awkward_shop
    )
