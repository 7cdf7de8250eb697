"""Detect customers with anomalous purchasing behaviour, independent of revenue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.operators.lines import STANDARD_RULE
from ordermill.scratch import materialize
from ordermill.sources.folder import FolderStore
from ordermill.sources.shop import Shop

MODEL_TABLE = "normal_behaviour"

# Each signal is a rate, defined by its (numerator, denominator) columns.
SIGNALS = {
    "orders_per_month": ("orders", "months"),
    "lines_per_order": ("lines", "orders"),
    "units_per_line": ("units", "lines"),
    "cancelled_share": ("cancelled", "orders"),
}

# Score quantities using a signed log transform per line. This dampens a single data entry error,
# while larger orders still score higher and refunds are not counted as purchases.
_SCORING_SIGNALS = SIGNALS | {"units_per_line": ("magnitudes", "lines")}

# Standard threshold for a robust z-score (Iglewicz and Hoaglin, 1993).
ANOMALY_THRESHOLD = 3.5

# Pseudo-count for smoothing each rate towards the typical rate, so that one unusual order carries
# less weight than fifty.
_PRIOR_WEIGHT = 3

# Z-score of the 95th percentile of a normal distribution.
_P95_Z_SCORE = 1.645

# Lower bound on the log-scale deviation, so that small differences in low-variance signals do not
# produce high scores.
_MIN_DEVIATION = 0.1


def compute_anomaly_scores(
    shop: Shop, as_of_date: date, store: FolderStore
) -> DataFrame:
    """Return behaviour rates and an anomaly score for each customer with at least one order.

    ``anomaly_score`` is the highest robust z-score of the log rates, floored at zero, and
    ``main_signal`` names that rate. The baseline uses medians and percentiles to resist outliers.
    Cancelled orders and quantities over the cap are included because they also reflect behaviour.
    """
    features_df = materialize(_build_behaviour_features(shop, as_of_date), "behaviour")
    store.replace(MODEL_TABLE, _fit_baseline(features_df))
    baseline = store.read(MODEL_TABLE).first()

    def score_signal(signal: str) -> Column:
        prior_rate, centre, deviation = (
            F.lit(value).cast("double") for value in baseline[signal]
        )
        score = F.greatest(
            (_smoothed_log_rate(signal, prior_rate) - centre) / deviation, F.lit(0.0)
        )
        return F.struct(
            score.alias("anomaly_score"), F.lit(signal).alias("main_signal")
        )

    return (
        features_df.withColumn("highest", F.greatest(*map(score_signal, SIGNALS)))
        .select(
            "customer_id",
            F.col("orders").alias("orders_placed"),
            *(
                F.try_divide(*columns).alias(signal)
                for signal, columns in SIGNALS.items()
            ),
            "highest.*",
        )
        .withColumn("is_anomaly", F.col("anomaly_score") > ANOMALY_THRESHOLD)
    )


def _build_behaviour_features(shop: Shop, as_of_date: date) -> DataFrame:
    units = F.col("quantity").cast("long")
    signed_log_units = F.signum(units) * F.log1p(F.abs(units))
    baskets_df = (
        shop.order_items.join(shop.products, "product_id", "left_semi")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum(units).alias("units"),
            F.sum(signed_log_units).alias("magnitudes"),
        )
    )
    # Prefer the registration date when available, because some orders have placeholder dates.
    tenure_days = F.datediff(
        F.lit(as_of_date), F.coalesce("registration_date", "first_order")
    )
    return (
        shop.orders.join(baskets_df, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(~STANDARD_RULE.order_counts).alias("cancelled"),
            total("lines").alias("lines"),
            total("units").alias("units"),
            total("magnitudes").alias("magnitudes"),
            F.min("order_date").alias("first_order"),
        )
        .join(
            shop.customers.select("customer_id", "registration_date"),
            "customer_id",
            "left",
        )
        .withColumn("months", F.greatest(tenure_days / 30, F.lit(1.0)))
    )


def _smoothed_log_rate(signal: str, prior_rate: Column) -> Column:
    """Return a customer's rate on a log scale, smoothed towards ``prior_rate``.

    Shares use log-odds, because a value capped at 1 could never score as an outlier.
    """
    numerator, denominator = map(F.col, _SCORING_SIGNALS[signal])
    rate = (numerator + _PRIOR_WEIGHT * prior_rate) / (denominator + _PRIOR_WEIGHT)
    if _SCORING_SIGNALS[signal] != SIGNALS[signal]:
        return rate
    return F.log(rate / (1 - rate) if signal.endswith("_share") else rate)


def _fit_baseline(features_df: DataFrame) -> DataFrame:
    """Return one row of per-signal ``typical`` rate and log-scale ``centre`` and ``deviation``."""
    # A pseudo-count of 0.5 keeps the typical rate positive when most customers have a zero count.
    rates = [
        (F.col(numerator) + 0.5) / (F.col(denominator) + 1)
        for numerator, denominator in _SCORING_SIGNALS.values()
    ]
    medians = features_df.agg(
        *(F.percentile_approx(rate, 0.5) for rate in rates)
    ).first()

    def build_signal_stats(signal: str, median: float | None) -> Column:
        prior_rate = F.lit(median).cast("double")
        quantiles = F.percentile_approx(
            _smoothed_log_rate(signal, prior_rate), [0.5, 0.95]
        )
        deviation = F.greatest(
            (quantiles[1] - quantiles[0]) / _P95_Z_SCORE, F.lit(_MIN_DEVIATION)
        )
        return F.struct(
            prior_rate.alias("typical"),
            quantiles[0].alias("centre"),
            deviation.alias("deviation"),
        ).alias(signal)

    return features_df.agg(*map(build_signal_stats, SIGNALS, medians))
