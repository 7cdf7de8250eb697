"""Named query entry points for the models.

Each query reads the shop's tables from ``source`` and writes its model and metrics report to
``output_dir``. If ``output_dir`` is omitted, the files are temporary and last only as long as the
application.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.models.anomalies import compute_anomaly_scores
from ordermill.models.cancellations import predict_cancellation_probabilities
from ordermill.models.categories import predict_categories
from ordermill.models.demand import forecast_demand
from ordermill.models.next_quarter import predict_repeat_probabilities, forecast_revenue
from ordermill.models.recommendations import recommend_products
from ordermill.models.segments import segment_customers
from ordermill.schemas import ORDER_ITEMS, ORDERS, PRODUCTS
from ordermill.sources.locations import output_store, read_tables
from ordermill.sources.shop import read_sales, read_shop

THIRD_QUARTER_END = date(2024, 9, 30)


def customer_segments(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    today: date = date(2025, 1, 1),
    segments: int = 5,
) -> DataFrame:
    """Cluster customers by recency, order count and revenue.

    Unlike fixed RFM scores, the segments are learned from the data. Segment ids are unordered.
    Recency is measured as of ``today``.
    """
    store = output_store(spark, output_dir)
    return segment_customers(read_sales(spark, source), today, segments, store)


def product_recommendations(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    cutoff: date = THIRD_QUARTER_END,
    offers: int = 10,
) -> DataFrame:
    """Recommend products that each customer has not yet bought, based on purchase history.

    Only purchases up to ``cutoff`` are used for training. The report counts how many recommended
    products were bought later, compared with a best-seller baseline.
    """
    store = output_store(spark, output_dir)
    return recommend_products(read_sales(spark, source), cutoff, offers, store)


def repeat_purchase_model(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    cutoff: date = THIRD_QUARTER_END,
) -> DataFrame:
    """Predict which customers will buy again next quarter, to identify churn risk.

    Every customer with an order by ``cutoff`` gets a probability. The report compares the ranking
    with a recency-only baseline.
    """
    return predict_repeat_probabilities(
        read_sales(spark, source), cutoff, output_store(spark, output_dir)
    )


def customer_value_forecast(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    cutoff: date = THIRD_QUARTER_END,
) -> DataFrame:
    """Predict each customer's revenue in the next quarter.

    The forecast estimates the value of retaining a customer. The report compares its error with a
    naive baseline that repeats the quarter before ``cutoff``.
    """
    return forecast_revenue(
        read_sales(spark, source), cutoff, output_store(spark, output_dir)
    )


def cancellation_risk(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    cutoff: date = THIRD_QUARTER_END,
) -> DataFrame:
    """Score new orders by their risk of cancellation.

    Orders count as revenue once placed, so the scores estimate how much of it will be reversed. The
    model trains on orders up to ``cutoff`` and scores all later ones.
    """
    orders, items = read_tables(spark, source, ORDERS, ORDER_ITEMS)
    return predict_cancellation_probabilities(
        orders, items, cutoff, output_store(spark, output_dir)
    )


def category_demand_forecast(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 11, 30),
) -> DataFrame:
    """Forecast each category's daily units for the next four weeks.

    Stock is ordered in advance, and a flat average misses weekend and seasonal effects. The forecast
    starts the day after ``cutoff``, and the report compares its error with a flat-average baseline.
    """
    return forecast_demand(
        read_sales(spark, source), cutoff, output_store(spark, output_dir)
    )


def product_category_model(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on product names and suggest a category for each product in a file drop.

    Wrong or missing categories distort category revenue and customers' favourite categories, so
    mismatches should be reviewed. The report gives the accuracy on held-out products.
    """
    products, incoming = read_tables(spark, source, PRODUCTS, PRODUCTS.raw)
    return predict_categories(products, incoming, output_store(spark, output_dir))


def customer_anomaly_scores(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    today: date = date(2024, 12, 31),
) -> DataFrame:
    """Score customers for anomalies in order rate, baskets, quantities or cancellations.

    The revenue flag misses abusive accounts with low spend. Each customer gets a score, its top
    contributing signal, and a flag.
    """
    return compute_anomaly_scores(
        read_shop(spark, source), today, output_store(spark, output_dir)
    )
