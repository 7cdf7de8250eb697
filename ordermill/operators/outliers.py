"""Detect revenue outliers: values strictly above the mean plus three sample standard deviations."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.scratch import materialize_and_measure

OUTLIER_STDDEVS = 3


@dataclass(frozen=True)
class Moments:
    """The exact count, sum and sum of squares of amounts in cents.

    Floating-point rounding depends on partitioning, so a customer could be flagged in one run but
    not the next. Integer arithmetic keeps the result deterministic.
    """

    count: int
    sum: int
    squares: int

    @staticmethod
    def aggregates(column: str = "cents") -> dict[str, Column]:
        """Return the named aggregates of ``column`` whose results ``from_values`` expects."""
        decimal_expr = f"CAST({column} AS DECIMAL(19, 0))"
        # Sum the squares in high and low parts so that neither overflows Spark's widest decimal.
        return {
            f"{column}_count": F.count(column),
            f"{column}_sum": F.expr(f"sum({decimal_expr})"),
            f"{column}_high": F.expr(f"sum({decimal_expr} * shiftright({column}, 32))"),
            f"{column}_low": F.expr(f"sum({decimal_expr} * ({column} & {2**32 - 1}))"),
        }

    @classmethod
    def from_values(
        cls, metrics: Mapping[str, int | Decimal], column: str = "cents"
    ) -> Moments:
        suffixes = ("count", "sum", "high", "low")
        count, total, high, low = (
            int(metrics[f"{column}_{suffix}"] or 0) for suffix in suffixes
        )
        return cls(count, total, (high << 32) + low)

    @classmethod
    def of(cls, totals: DataFrame) -> Moments:
        """Compute the moments of the ``cents`` column."""
        agg_exprs = [agg.alias(name) for name, agg in cls.aggregates().items()]
        return cls.from_values(totals.agg(*agg_exprs).first().asDict())

    @property
    def mean(self) -> float | None:
        return self.sum / (100 * self.count) if self.count else None

    @property
    def stddev(self) -> float | None:
        if self.count < 2:
            return None
        return math.sqrt(self._scatter / (self.count * (self.count - 1))) / 100

    @property
    def threshold(self) -> float | None:
        return None if self.count < 2 else self.mean + OUTLIER_STDDEVS * self.stddev

    @property
    def limit_cents(self) -> int | None:
        """The threshold rounded down to whole cents, which is the largest non-outlier amount."""
        if self.count < 2:
            return None
        scaled_margin = math.isqrt(
            OUTLIER_STDDEVS**2 * self.count * self._scatter // (self.count - 1)
        )
        return (self.sum + scaled_margin) // self.count

    def is_outlier(self, cents: Column) -> Column:
        """Test whether ``cents`` exceeds the threshold; always false with fewer than two values."""
        return F.lit(False) if self.count < 2 else cents > self.limit_cents

    @property
    def _scatter(self) -> int:
        return self.count * self.squares - self.sum**2


def materialize_with_moments(totals: DataFrame) -> tuple[DataFrame, Moments]:
    """Materialize ``totals`` and return it with the moments of its ``cents`` column."""
    materialized, metrics = materialize_and_measure(
        totals, "totals", **Moments.aggregates()
    )
    return materialized, Moments.from_values(metrics)


def materialize_with_outlier_count(summary: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``summary`` and return it with the number of rows flagged as outliers."""
    is_outlier = (
        F.col("is_outlier") if "is_outlier" in summary.columns else F.lit(False)
    )
    materialized, metrics = materialize_and_measure(
        summary, "summary", outliers=F.count_if(is_outlier)
    )
    return materialized, metrics["outliers"]


def outlier_details(summary: DataFrame) -> DataFrame:
    """Return the id and revenue of each customer flagged as an outlier."""
    return summary.filter("is_outlier").select("customer_id", "total_revenue")
