"""JSON quality reports. Each job type has its own layout, which downstream consumers rely on."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.checks import (
    IDENTIFIER_LABELS,
    DISPLAY_LABELS,
    ValidationResult,
)
from ordermill.operators.outliers import outlier_details
from ordermill.sources.json_files import read_json, write_json

OUTLIER_SCHEMA = "customer_id bigint, total_revenue double"


@dataclass(frozen=True)
class ReportLayout:
    """The JSON keys of a report, in output order. Dot notation denotes a nested key.

    ``labels`` holds the names of the standard checks in this report type.
    """

    time: str
    rows: str
    verdicts: str
    outlier_count: str | None
    outliers: str
    labels: tuple[str, ...] = DISPLAY_LABELS

    def arranged(
        self, timestamp: Any, row_count: Any, results: Any, count: Any, outliers: Any
    ) -> dict:
        """Build a report document from the given values using this layout's keys."""
        keys = (self.time, self.rows, self.verdicts, self.outlier_count, self.outliers)
        document: dict[str, Any] = {}
        for key, value in zip(keys, (timestamp, row_count, results, count, outliers)):
            if key:
                parent, _, child = key.rpartition(".")
                (document.setdefault(parent, {}) if parent else document)[child] = value
        return document


REFRESH_LAYOUT = ReportLayout(
    time="etl_timestamp",
    rows="total_records_checked",
    verdicts="validation_results",
    outlier_count="outlier_summary.count",
    outliers="outlier_summary.details",
)
INCREMENTAL_LAYOUT = ReportLayout(
    time="timestamp",
    rows="total_records",
    verdicts="checks",
    outlier_count=None,
    outliers="flagged_outliers",
)
CONFIGURED_LAYOUT = ReportLayout(
    time="timestamp",
    rows="total_records",
    verdicts="checks",
    outlier_count="outliers_found",
    outliers="flagged_outliers",
    labels=IDENTIFIER_LABELS,
)


def write_report(
    summary: DataFrame,
    count: int,
    verdict: ValidationResult,
    layout: ReportLayout,
    path: str,
    moment: datetime,
) -> None:
    """Overwrite ``path`` with a JSON report of all ``count`` outliers, sorted by customer ID."""
    timestamp = moment.isoformat(timespec="microseconds")
    document = layout.arranged(
        timestamp, verdict.rows_checked, verdict.by_label(), count, []
    )
    outliers = outlier_details(summary).orderBy("customer_id") if count else None
    write_json(summary.sparkSession, path, document, outliers)


def read_report(spark: SparkSession, path: str, layout: ReportLayout) -> DataFrame:
    """Read and flatten a standard-checks report, repeating its metrics on each outlier row.

    A report without outliers yields a single row with null customer ID and revenue.
    """
    check_types = dict.fromkeys(layout.labels, "boolean")
    types = layout.arranged("string", "bigint", check_types, "bigint", "array<string>")
    document, outliers = read_json(spark, path, _struct_ddl(types), OUTLIER_SCHEMA)
    metrics = [F.col(layout.time), F.col(layout.rows)]
    for label, name in zip(layout.labels, IDENTIFIER_LABELS):
        metrics.append(F.col(layout.verdicts)[label].alias(name.lower()))
    if layout.outlier_count:
        metrics.append(F.col(layout.outlier_count).alias("outlier_count"))

    placeholder = spark.range(1, numPartitions=1).filter(~outliers.exists()).drop("id")
    df = outliers.unionByName(placeholder, allowMissingColumns=True)
    report = document.select(F.struct(*metrics)).scalar()
    return df.withColumn("report", report).select("report.*", *outliers.columns)


def _struct_ddl(types: dict[str, Any] | str) -> str:
    if isinstance(types, str):
        return types
    fields = ", ".join(
        f"`{name}`: {_struct_ddl(field_type)}" for name, field_type in types.items()
    )
    return f"struct<{fields}>"
