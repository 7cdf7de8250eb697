"""Data quality checks on a summary, evaluated in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.frames import create_literal_df

# Labels for the standard checks, in order. Reports use one of these two formats.
DISPLAY_LABELS = ("No Nulls", "Revenue > 0", "Unique IDs")
IDENTIFIER_LABELS = ("No_Nulls", "Revenue_Positive", "Unique_IDs")


class QualityError(ValueError):
    """Raised when a summary fails a data quality check."""


@dataclass(frozen=True)
class RowCheck:
    """A SQL condition that every row must satisfy. A null result counts as a violation."""

    label: str
    condition: str

    def violations_per_key(self) -> Column:
        return F.count_if(~F.coalesce(F.expr(self.condition), F.lit(False)))


@dataclass(frozen=True)
class UniqueKeyCheck:
    """A uniqueness check. Each row after the first for a key, including null, is a violation."""

    label: str

    def violations_per_key(self) -> Column:
        return F.count("*") - 1


Check = RowCheck | UniqueKeyCheck

ORDERS_POSITIVE = RowCheck("Orders > 0", "total_orders > 0")


def standard_checks(
    entity: str = "customer", labels: Sequence[str] = DISPLAY_LABELS
) -> tuple[Check, ...]:
    """Build customer or product checks: non-null ids and names, positive revenue, unique ids."""
    not_null_label, positive_label, unique_label = labels
    return (
        RowCheck(
            not_null_label, f"{entity}_id IS NOT NULL AND {entity}_name IS NOT NULL"
        ),
        # Spark treats NaN as greater than any number.
        RowCheck(positive_label, "total_revenue > 0 AND NOT isnan(total_revenue)"),
        UniqueKeyCheck(unique_label),
    )


class CheckResult(NamedTuple):
    """The result of one check. ``first_id`` is the lowest key that violates it."""

    check_name: str
    rows_checked: int
    violations: int
    first_id: int | None
    passed: bool


_CHECK_RESULT_SCHEMA = """
    check_name string, rows_checked bigint, violations bigint, first_id bigint, passed boolean
"""
_CHECK_METRICS_SQL = """struct(
    {n} AS place, zeroifnull(sum(rows)) AS rows_checked, zeroifnull(sum(check_{n})) AS violations,
    min(id) FILTER (WHERE check_{n} > 0) AS first_id
)"""


@dataclass(frozen=True)
class ValidationResult:
    """The results of all checks on a summary, in check order."""

    outcomes: tuple[CheckResult, ...]

    @property
    def rows_checked(self) -> int:
        return self.outcomes[0].rows_checked

    @property
    def passed(self) -> bool:
        return all(result.passed for result in self.outcomes)

    def by_label(self) -> dict[str, bool]:
        return {result.check_name: result.passed for result in self.outcomes}

    def require_passed(self) -> None:
        """Raise ``QualityError`` for the first failed check, if any."""
        for result in self.outcomes:
            if not result.passed:
                raise QualityError(
                    f"check '{result.check_name}' failed for {result.violations} "
                    f"of {result.rows_checked} rows"
                )

    def as_table(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(spark, self.outcomes, _CHECK_RESULT_SCHEMA)


def compute_check_results(
    summary: DataFrame, key: str, checks: Sequence[Check]
) -> DataFrame:
    """Return one ``CheckResult`` row per check. An empty summary passes all checks."""
    per_key = summary.groupBy(F.col(key).alias("id")).agg(
        F.count("*").alias("rows"),
        *(
            check.violations_per_key().alias(f"check_{n}")
            for n, check in enumerate(checks)
        ),
    )
    metrics_sql = ", ".join(_CHECK_METRICS_SQL.format(n=n) for n in range(len(checks)))
    label = F.lit([check.label for check in checks])[F.col("place")].alias("check_name")
    passed = F.expr("violations = 0 AS passed")
    results = per_key.selectExpr(f"array({metrics_sql}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )
    return results.select(label, "rows_checked", "violations", "first_id", passed)


def run_checks(
    summary: DataFrame, key: str, checks: Sequence[Check]
) -> ValidationResult:
    """Run the checks eagerly and collect the results."""
    return ValidationResult(
        tuple(
            CheckResult(*row)
            for row in compute_check_results(summary, key, checks).collect()
        )
    )
