"""JSON job specifications: source queries, filters, refresh mode, checks and targets."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ordermill.operators.checks import (
    IDENTIFIER_LABELS,
    Check,
    RowCheck,
    standard_checks,
)
from ordermill.operators.lines import STANDARD_RULE, SalesRule
from ordermill.operators.summaries import flagged_customer_totals, product_summary
from ordermill.plans.jobs import configured_refresh
from ordermill.plans.runner import Clock, Destination, Job, RunResult, run_job
from ordermill.plans.settings import SettingsError, validate_object, read_settings
from ordermill.schemas import CUSTOMERS
from ordermill.session import run_concurrently
from ordermill.sources.shop import SOURCES, Shop
from ordermill.sources.store import Store, validate_identifier

_OPTIONAL_KEYS = {
    "description": str,
    "kind": str,
    "filters": dict,
    "incremental": bool,
    "customer_columns": list,
    "validation_checks": dict,
}


@dataclass(frozen=True)
class JobSpec:
    """A validated specification: one SQL query per source and the job to run on the results."""

    queries: dict[str, str]
    job: Job
    has_own_checks: bool

    @classmethod
    def load(cls, path: str | Path) -> JobSpec:
        return cls.parse(read_settings(path))

    @classmethod
    def parse(cls, document: Any) -> JobSpec:
        required = {"sources": dict, "target": dict}
        spec = validate_object(document, "the specification", required, _OPTIONAL_KEYS)
        queries = _parse_source_queries(spec["sources"])
        kind = spec.get("kind", "customer" if "customers" in queries else "product")
        rule = _parse_sales_rule(spec.get("filters", {}))
        if kind == "product":
            summarise = partial(product_summary, rule=rule)
        elif kind == "customer" and "customers" in queries:
            customer_columns = _parse_customer_columns(spec.get("customer_columns", []))
            summarise = partial(
                flagged_customer_totals, rule=rule, details=customer_columns
            )
        else:
            raise SettingsError(
                "kind must be 'product', or 'customer' with a customers source"
            )

        target = validate_object(
            spec["target"], "target", {"db_table": str, "csv_path": str}
        )
        table = validate_identifier(target["db_table"])
        incremental = spec.get("incremental", False)
        job = replace(
            configured_refresh(table, target["csv_path"]),
            summarise=summarise,
            key=f"{kind}_id",
            checks=_parse_checks(spec.get("validation_checks", {}), kind),
            incremental=incremental,
            skip_empty=incremental,
            # A shared ledger would let one job's run advance another job's watermark.
            ledger_table=f"{table}_runs" if incremental else None,
        )
        return cls(queries, job, has_own_checks=bool(spec.get("validation_checks")))

    def read_sources(self, source: Store) -> Shop:
        reads = [
            partial(source.query_declared, sql, SOURCES[n])
            for n, sql in self.queries.items()
        ]
        tables = dict(zip(self.queries, run_concurrently(source.spark, reads)))
        return Shop(**tables, known_sizes=source.known_sizes)

    def run(
        self, source: Store, destination: Destination, clock: Clock = datetime.now
    ) -> RunResult:
        shop = self.read_sources(source)
        if self.has_own_checks:
            self._try_checks(shop)
        return run_job(self.job, shop, destination, clock)

    def _try_checks(self, shop: Shop) -> None:
        """Fail fast on invalid checks by resolving them against a summary with no orders."""
        summary = self.job.summarise(shop.with_orders(F.lit(False)))
        for check in self.job.checks:
            try:
                summary.agg(check.violations_per_key())
            except AnalysisException as error:
                raise SettingsError(
                    f"check {check.label}: {error.getMessage()}"
                ) from error


def _parse_source_queries(sources: Any) -> dict[str, str]:
    required = {"order_items": dict, "orders": dict, "products": dict}
    validate_object(sources, "sources", required, {"customers": dict})
    return {
        name: validate_object(source, f"source {name}", {"query": str})["query"]
        for name, source in sources.items()
    }


def _parse_sales_rule(filters: Any) -> SalesRule:
    validate_object(filters, "filters", optional={"status": str, "quantity_max": int})
    return SalesRule(
        excluded_status=filters.get("status", STANDARD_RULE.excluded_status),
        quantity_max=filters.get("quantity_max", STANDARD_RULE.quantity_max),
    )


def _parse_customer_columns(columns: list[Any]) -> tuple[str, ...]:
    available = [
        name
        for name in CUSTOMERS.columns
        if name not in ("customer_id", "customer_name")
    ]
    if any(column not in available for column in columns):
        raise SettingsError(f"customer_columns may only list {', '.join(available)}")
    return tuple(dict.fromkeys(columns))


def _parse_checks(conditions: dict[str, Any], kind: str) -> tuple[Check, ...]:
    validate_object(conditions, "validation_checks", dict.fromkeys(conditions, str))
    custom_checks = tuple(
        RowCheck(label, condition) for label, condition in conditions.items()
    )
    return custom_checks or standard_checks(kind, IDENTIFIER_LABELS)
