"""The standard customer jobs."""

from __future__ import annotations

from ordermill.operators.checks import ORDERS_POSITIVE, standard_checks
from ordermill.operators.summaries import (
    customer_summary,
    flagged_customer_summary,
    flagged_customer_totals,
    named_customer_totals,
)
from ordermill.plans.reports import (
    CONFIGURED_LAYOUT,
    INCREMENTAL_LAYOUT,
    REFRESH_LAYOUT,
)
from ordermill.plans.runner import Job
from ordermill.schemas import RUN_LEDGER

# Full refresh of the customer summary. A failed check raises an error.
FULL_REFRESH = Job(
    summarise=customer_summary,
    checks=(*standard_checks(), ORDERS_POSITIVE),
    table="customer_analytics",
    csv_path="customer_analytics.csv",
    strict=True,
)

# Full refresh of the summary with an outlier flag and a quality report.
OUTLIER_REFRESH = Job(
    summarise=flagged_customer_summary,
    checks=standard_checks(),
    table="customer_analytics_v2",
    csv_path="customer_analytics_v2.csv",
    report_layout=REFRESH_LAYOUT,
)

# Incremental load of new orders. Each run appends to the outlier refresh's table, so a customer
# can have several rows. The CSV and the report cover only the latest run.
INCREMENTAL = Job(
    summarise=flagged_customer_totals,
    checks=standard_checks(),
    table=OUTLIER_REFRESH.table,
    csv_path=OUTLIER_REFRESH.csv_path,
    report_layout=INCREMENTAL_LAYOUT,
    ledger_table=RUN_LEDGER.name,
    incremental=True,
    skip_empty=True,
)

# Incremental load into a dedicated table, with each row tagged with its run's start time.
SCHEDULED_INCREMENTAL = Job(
    summarise=named_customer_totals,
    checks=standard_checks(),
    table="customer_deltas",
    ledger_table="customer_deltas_runs",
    start_column="run_start",
    incremental=True,
    skip_empty=True,
)

# Full refresh from unvalidated sources. Its ledger shows which runs the quality checks blocked.
GATED_REFRESH = Job(
    summarise=named_customer_totals,
    checks=standard_checks(),
    table="gated_customer_totals",
    csv_path="gated_customer_totals.csv",
    report_layout=REFRESH_LAYOUT,
    report_path="gated_customer_totals_quality_report.json",
    ledger_table="gated_customer_totals_runs",
)

# Customer totals after a file drop has been merged into the shop's tables.
MERGED_REFRESH = Job(
    summarise=lambda shop: named_customer_totals(shop).drop("avg_order_value"),
    checks=standard_checks(),
    table="merged_customer_totals",
    csv_path="merged_customer_totals.csv",
)


def configured_refresh(table: str, csv_path: str) -> Job:
    """Build a full refresh job that writes the flagged totals to ``table`` and ``csv_path``."""
    return Job(
        summarise=flagged_customer_totals,
        checks=standard_checks(labels=CONFIGURED_LAYOUT.labels),
        table=table,
        csv_path=csv_path,
        report_layout=CONFIGURED_LAYOUT,
        report_path=f"{table}_quality_report.json",
        skip_empty=True,
    )
