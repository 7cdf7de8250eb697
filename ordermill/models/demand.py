"""Forecast daily unit demand per category.

Daily sales per category are too noisy to model directly, so the forecast is top-down: weekly and
yearly seasonality are estimated shop-wide, then units are allocated by category share. All history
is used, with exponential decay. Outliers are not clipped, as median levels resist one-day spikes.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.periods import YEAR_IN_DAYS
from ordermill.functions.aggregates import total
from ordermill.models.artifacts import write_model_metrics
from ordermill.operators.lines import valid_lines
from ordermill.scratch import materialize
from ordermill.sources.folder import FolderStore
from ordermill.sources.shop import Shop

FORECAST_TABLE = "category_demand_forecast"
HORIZON_DAYS = 28

# Decay half-lives in days for the demand level, category shares and seasonal patterns.
_LEVEL_HALF_LIFE = 28
_SHARE_HALF_LIFE = 91
_PATTERN_HALF_LIFE = 365


def forecast_demand(shop: Shop, cutoff: date, store: FolderStore) -> DataFrame:
    """Store and return a 28-day forecast after ``cutoff``, with a trailing 28-day mean baseline."""
    age = F.col("age")
    daily_df = materialize(
        valid_lines(shop)
        .groupBy("category", F.datediff(F.lit(cutoff), "order_date").alias("age"))
        .agg(F.sum("quantity").alias("units")),
        "daily-units",
    )
    history_df = daily_df.filter(age >= 0)
    # Cast to decimal so that the sum does not depend on summation order.
    decayed_units = (F.col("units") * F.pow(0.5, age / _SHARE_HALF_LIFE)).cast(
        "decimal(24,6)"
    )
    categories_df = history_df.groupBy("category").agg(
        (total("units", where=age < HORIZON_DAYS) / HORIZON_DAYS).alias(
            "baseline_units"
        ),
        F.greatest(F.sum(decayed_units), F.lit(0)).alias("recent"),
    )
    total_decayed_units = categories_df.agg(F.sum("recent").cast("double")).scalar()
    share = F.zeroifnull(F.try_divide("recent", total_decayed_units))
    forecast_ages = F.explode(F.sequence(F.lit(-1), F.lit(-HORIZON_DAYS)))
    forecast_date = F.date_sub(F.lit(cutoff), age).alias("forecast_date")
    # Safe to collect: one row per calendar day, regardless of order volume.
    units_by_age = dict(
        history_df.groupBy(age).agg(F.greatest(F.sum("units"), F.lit(0))).collect()
    )
    predicted_units = (
        share * F.lit(forecast_weekday_units(units_by_age))[F.pmod(age, F.lit(7))]
    )
    store.replace(
        FORECAST_TABLE,
        categories_df.withColumn("age", forecast_ages).select(
            "category",
            forecast_date,
            "baseline_units",
            predicted_units.alias("predicted_units"),
        ),
    )
    forecast_df = store.read(FORECAST_TABLE)

    actual_units = F.zeroifnull("units")
    actuals_df = daily_df.select("category", forecast_date, "units")
    metrics_df = forecast_df.join(
        actuals_df, ["category", "forecast_date"], "left"
    ).agg(
        F.sum(actual_units).alias("true_units"),
        F.sum(F.abs(F.col("predicted_units") - actual_units)).alias(
            "model_absolute_error"
        ),
        F.sum(F.abs(F.col("baseline_units") - actual_units)).alias(
            "baseline_absolute_error"
        ),
    )
    write_model_metrics(store, "category_demand", metrics_df.first().asDict())
    return forecast_df


def forecast_weekday_units(units_by_age: Mapping[int, float]) -> list[float]:
    """Forecast shop-wide units for each weekday, indexed by age in days modulo 7.

    History is split into four-week blocks. The recent level is multiplied by a seasonal factor:
    the ratio of the next block's level to the smoothed level at the same point in previous years.
    """
    blocks = np.zeros(
        (max(units_by_age, default=0) // HORIZON_DAYS + 1, HORIZON_DAYS // 7, 7)
    )
    blocks.flat[list(units_by_age)] = list(units_by_age.values())
    weekday_factors = _weekday_factors(blocks.reshape(-1, 7))
    is_trading_day = weekday_factors > 0
    levels = np.array(
        [
            _robust_mean(block[:, is_trading_day] / weekday_factors[is_trading_day])
            for block in blocks
        ]
    )

    def estimate_level(block_index: int) -> float:
        weights = _decay_weights(
            len(levels) - block_index, HORIZON_DAYS, _LEVEL_HALF_LIFE
        )
        return float(np.average(levels[block_index:], weights=weights))

    blocks_per_year = YEAR_IN_DAYS // HORIZON_DAYS
    # Use a previous year only if the shop had sales in the block before its reference block.
    yearly_lags = [
        lag
        for lag in range(blocks_per_year, len(levels) - 1, blocks_per_year)
        if levels[lag + 1]
    ]
    weights = _decay_weights(len(levels), HORIZON_DAYS, _PATTERN_HALF_LIFE)
    reference_level = sum(weights[lag] * estimate_level(lag) for lag in yearly_lags)
    seasonal_factor = (
        sum(weights[lag] * levels[lag - 1] for lag in yearly_lags) / reference_level
        if reference_level
        else 1
    )
    return (seasonal_factor * estimate_level(0) * weekday_factors).tolist()


def _weekday_factors(weeks: np.ndarray) -> np.ndarray:
    """Return weekday demand relative to an average day, normalising each week by its total."""
    totals = weeks.sum(axis=1, keepdims=True)
    shares = _decay_weights(len(weeks), 7, _PATTERN_HALF_LIFE) @ (
        weeks / np.where(totals, totals, 1)
    )
    return shares / shares.mean() if shares.any() else np.ones(7)


def _robust_mean(daily_units: np.ndarray) -> float:
    """Return the Hodges-Lehmann estimate, or the mean if sparse sales make that estimate zero."""
    return float(
        np.median(np.add.outer(daily_units, daily_units)) / 2 or daily_units.mean()
    )


def _decay_weights(count: int, step_days: int, half_life: int) -> np.ndarray:
    return 0.5 ** (np.arange(count) * step_days / half_life)
