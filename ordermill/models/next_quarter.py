"""Predict each customer's repeat purchase probability and revenue for the next quarter.

Both models train on a historical snapshot: features are computed as of one quarter before the
cutoff, and labels come from the quarter ending at the cutoff.
"""

from __future__ import annotations

import math
from datetime import date, timedelta
from itertools import pairwise

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.money import amount_per, to_amount
from ordermill.models.artifacts import (
    write_model_metrics,
    save_and_reload,
    with_features,
)
from ordermill.models.probabilities import (
    fit_logistic,
    evaluate_ranking,
    with_probability,
)
from ordermill.operators.lines import order_totals
from ordermill.scratch import materialize
from ordermill.sources.folder import FolderStore
from ordermill.sources.shop import Shop

QUARTER_DAYS = 92

# Lower bounds, in days, of the age buckets for past order counts. The last bucket is unbounded.
_AGE_BUCKET_STARTS = (0, 30, QUARTER_DAYS, 183)
_AGE_BUCKETS = {
    f"orders_from_{bounds[0]}": bounds
    for bounds in pairwise((*_AGE_BUCKET_STARTS, math.inf))
}


def predict_repeat_probabilities(
    shop: Shop, cutoff: date, store: FolderStore
) -> DataFrame:
    """Predict next-quarter purchase probability for each customer with an order by ``cutoff``."""
    train_df, scoring_df = _build_feature_snapshots(shop, cutoff)
    features = [
        F.log1p(name) for name in ("recency_days", "past_orders", *_AGE_BUCKETS)
    ]
    features.append(F.exp(-F.col("recency_days") / 365))
    model = save_and_reload(fit_logistic(train_df, features), store, "repeat_purchase")
    scored = with_probability(model, scoring_df, features)
    write_model_metrics(
        store, "repeat_purchase", evaluate_ranking(scored, -F.col("recency_days"))
    )
    return scored.select("customer_id", "recency_days", "past_orders", "probability")


def forecast_revenue(shop: Shop, cutoff: date, store: FolderStore) -> DataFrame:
    """Forecast next-quarter revenue for each customer with an order by ``cutoff``.

    The forecast is the customer's average order value times a weighted count of their past orders.
    """
    train_df, scoring_df = _build_feature_snapshots(shop, cutoff)
    features = [F.col(bucket) * F.col("order_value") for bucket in _AGE_BUCKETS]
    model = save_and_reload(
        _fit_revenue_model(train_df, features), store, "customer_value"
    )
    predicted = F.round(F.greatest("prediction", F.lit(0.0)), 2).alias(
        "predicted_revenue"
    )
    scored = model.transform(with_features(scoring_df, features))

    actual = F.col("next_quarter_revenue")
    metrics = scored.agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(predicted - actual)).alias("model_mae"),
        F.avg(F.abs(F.col("last_quarter_revenue") - actual)).alias("baseline_mae"),
        F.sum(predicted).alias("predicted_total"),
        F.sum(actual).alias("true_total"),
    )
    write_model_metrics(store, "customer_value", metrics.first().asDict())
    return scored.select("customer_id", "last_quarter_revenue", predicted)


def _fit_revenue_model(
    train_df: DataFrame, features: list[Column]
) -> LinearRegressionModel:
    # Downweight large accounts: their variance is highest, so one could dominate an unweighted fit.
    weight = 1 / (1 + F.abs("order_value") + F.abs(sum(features)))
    examples = with_features(train_df, features).select(
        F.col("next_quarter_revenue").alias("label"), weight.alias("weight"), "features"
    )
    # Synthetic rows add a weak prior for shops with no history: last quarter's revenue repeats.
    prior_features = [
        F.col("id") * int(end <= QUARTER_DAYS) for _, end in _AGE_BUCKETS.values()
    ]
    prior = with_features(
        train_df.sparkSession.range(2, numPartitions=1), prior_features
    )
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, regParam=1e-6, standardization=False
    )
    return regression.fit(
        examples.union(prior.select(sum(prior_features), F.lit(1), "features"))
    )


def _build_feature_snapshots(shop: Shop, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Build features and next-quarter labels as of a quarter before ``cutoff`` and ``cutoff``."""
    age = F.col("age")
    is_past = age >= 0
    in_next_quarter = age.between(-QUARTER_DAYS, -1)
    snapshot_dates = [cutoff - timedelta(QUARTER_DAYS), cutoff]
    snapshots = materialize(
        order_totals(shop)
        .withColumn("day", F.explode(F.lit(snapshot_dates)))
        .withColumn("age", F.datediff("day", "order_date"))
        .groupBy("day", "customer_id")
        .agg(
            F.min(F.when(is_past, age)).alias("recency_days"),
            F.count_if(is_past).alias("past_orders"),
            amount_per(total("cents", where=is_past), F.count_if(is_past)).alias(
                "order_value"
            ),
            *(
                F.count_if(age.between(start, end - 1)).alias(name)
                for name, (start, end) in _AGE_BUCKETS.items()
            ),
            to_amount(total("cents", is_past & (age < QUARTER_DAYS))).alias(
                "last_quarter_revenue"
            ),
            to_amount(total("cents", in_next_quarter)).alias("next_quarter_revenue"),
            F.bool_or(in_next_quarter).alias("label"),
        )
        .filter(F.col("past_orders") > 0),
        "snapshots",
    )
    train_df, scoring_df = (
        snapshots.filter(F.col("day") == F.lit(day)) for day in snapshot_dates
    )
    return train_df, scoring_df
