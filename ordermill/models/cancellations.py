"""Predict the probability that an order will be cancelled."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.models.artifacts import write_model_metrics, save_and_reload
from ordermill.models.probabilities import (
    fit_logistic,
    evaluate_ranking,
    with_probability,
)
from ordermill.operators.frames import prepare_for_skew_join
from ordermill.scratch import materialize
from ordermill.sources.folder import FolderStore

# Pseudo-count of orders for smoothing a customer's cancellation rate towards the global rate.
_PRIOR_ORDERS = 5


def predict_cancellation_probabilities(
    orders_df: DataFrame, items_df: DataFrame, cutoff: date, store: FolderStore
) -> DataFrame:
    """Score orders after ``cutoff`` using their line count and customer history up to that date.

    Each training order is excluded from its own customer history to prevent target leakage.
    """
    is_training = F.col("order_date") <= F.lit(cutoff)
    orders_df = orders_df.withColumn("label", F.col("status") == "cancelled")
    count_aggs = [F.count("*").alias("placed"), F.count_if("label").alias("cancelled")]
    global_counts = orders_df.filter(is_training).agg(*count_aggs).first()
    prior_rate = (global_counts.cancelled + 1) / (global_counts.placed + 2)

    history_df = prepare_for_skew_join(
        orders_df.filter(is_training).groupBy("customer_id").agg(*count_aggs)
    )
    own_order_count = is_training.cast("long")
    own_label = (is_training & F.col("label")).cast("long")
    features_df = materialize(
        orders_df.join(items_df.groupBy("order_id").count(), "order_id", "left")
        .join(history_df, "customer_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "label",
            F.zeroifnull("count").alias("line_count"),
            (F.zeroifnull("placed") - own_order_count).alias("placed"),
            (F.zeroifnull("cancelled") - own_label).alias("cancelled"),
        ),
        "orders",
    )
    smoothed_rate = (F.col("cancelled") + _PRIOR_ORDERS * prior_rate) / (
        F.col("placed") + _PRIOR_ORDERS
    )
    features = [smoothed_rate, F.log(smoothed_rate), F.log1p("line_count")]
    model = save_and_reload(
        fit_logistic(features_df.filter(is_training), features),
        store,
        "cancellation_risk",
    )
    scored_df = with_probability(model, features_df.filter(~is_training), features)

    baseline_rate = F.coalesce(F.try_divide("cancelled", "placed"), F.lit(prior_rate))
    write_model_metrics(
        store, "cancellation_risk", evaluate_ranking(scored_df, baseline_rate)
    )
    return scored_df.select("order_id", "customer_id", "line_count", "probability")
