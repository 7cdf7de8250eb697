"""Command-line interface. Exits with status 0 only if the job ran and all its checks passed."""

from __future__ import annotations

import argparse
import inspect
import logging
import shlex
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from ordermill.catalogue import discover_queries
from ordermill.loading import sql_scripts
from ordermill.loading.bulk import (
    load_file_drop,
    count_load_outcomes,
    build_unvalidated_shop,
)
from ordermill.loading.extract import column_profile, copy_shop
from ordermill.operators.checks import QualityError
from ordermill.plans.config import LOG_FORMAT, Config, run_configured
from ordermill.plans.jobs import (
    FULL_REFRESH,
    GATED_REFRESH,
    INCREMENTAL,
    OUTLIER_REFRESH,
    SCHEDULED_INCREMENTAL,
)
from ordermill.plans.ledger import SUCCESS
from ordermill.plans.periods import publish_periods
from ordermill.plans.runner import Destination, run_job, run_on_store
from ordermill.plans.settings import SettingsError, read_settings
from ordermill.plans.spec import JobSpec
from ordermill.plans.spec_folder import run_spec_folder
from ordermill.session import build_session, tune_shuffle_partitions
from ordermill.sources import files
from ordermill.sources.folder import FolderStore
from ordermill.sources.locations import open_store, output_store
from ordermill.sources.shop import Shop, read_file_drop
from ordermill.sources.store import SchemaError, Store

log = logging.getLogger(__name__)

Command = Callable[[argparse.Namespace], bool]


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format=LOG_FORMAT)
    logging.getLogger("ordermill").setLevel(logging.INFO)
    try:
        return 0 if args.command(args) else 1
    except (QualityError, SchemaError, SettingsError) as error:
        log.error("%s", error)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    connection_parser = argparse.ArgumentParser(add_help=False)
    connection_parser.add_argument(
        "--connection",
        metavar="FILE",
        help="JSON file of JDBC options, such as user and password",
    )
    connection_parser.add_argument(
        "--single-csv",
        action="store_true",
        help="write one sorted CSV file instead of part files",
    )
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--source", required=True, help="folder, database URL or catalog:NAMESPACE"
    )
    io_parser.add_argument(
        "--output", required=True, help="folder for the files that the job writes"
    )
    store_parser = argparse.ArgumentParser(
        add_help=False, parents=[io_parser, connection_parser]
    )
    store_parser.add_argument(
        "--target",
        help="where tables go; by default a source database, or else the output folder",
    )

    parser = argparse.ArgumentParser(
        prog="ordermill", description="Order analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        help_text: str,
        command: Command,
        *parents: argparse.ArgumentParser,
        **defaults: Any,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=command, **defaults)
        return subparser

    add_command(
        "refresh",
        "publish the customer summary",
        _cmd_publish,
        store_parser,
        job=FULL_REFRESH,
    )
    add_command(
        "outliers",
        "publish it with outlier flags",
        _cmd_publish,
        store_parser,
        job=OUTLIER_REFRESH,
    )
    add_command(
        "incremental",
        "append the totals of new orders",
        _cmd_publish,
        store_parser,
        job=INCREMENTAL,
    )
    add_command(
        "scheduled",
        "append them stamped by run",
        _cmd_publish,
        store_parser,
        job=SCHEDULED_INCREMENTAL,
    )
    for name, help_text in {
        "configured": "run the refresh that a configuration file describes",
        "chain": "run outliers, incremental and configured in turn",
    }.items():
        add_command(
            name, help_text, _cmd_run_config, connection_parser, chain=name == "chain"
        ).add_argument("config")
    add_command(
        "spec", "run a JSON job specification", _cmd_run_spec, store_parser
    ).add_argument("spec")
    add_command(
        "specs", "run every specification in a folder", _cmd_run_specs, store_parser
    ).add_argument("folder")

    periods_parser = add_command(
        "periods",
        "publish totals for a closed period and since",
        _cmd_periods,
        store_parser,
    )
    periods_parser.add_argument("table")
    periods_parser.add_argument(
        "--closed-until", required=True, type=date.fromisoformat, metavar="DATE"
    )

    load_parser = add_command(
        "load", "load a file drop into typed tables", _cmd_load, store_parser
    )
    load_parser.add_argument(
        "--publish", action="store_true", help="then publish the customer summary"
    )
    gate_parser = add_command(
        "gate",
        "publish straight from a file drop if the checks pass",
        _cmd_gate,
        store_parser,
    )
    gate_parser.add_argument(
        "--strict", action="store_true", help="stop at the first failed check"
    )
    add_command(
        "extract",
        "copy the four tables to the output folder",
        _cmd_extract,
        store_parser,
    )
    add_command(
        "dump", "write the four tables as PostgreSQL scripts", _cmd_dump, store_parser
    )
    add_command(
        "restore",
        "load the tables that a folder of scripts inserts",
        _cmd_restore,
        store_parser,
    )

    query_parser = add_command(
        "query", "run a named query and store its result", _cmd_query, io_parser
    )
    query_parser.add_argument("name")
    query_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    add_command("list", "list the named queries", _cmd_list)
    add_command(
        "describe", "explain a named query and its parameters", _cmd_describe
    ).add_argument("name")
    return parser


def _get_options(given: argparse.Namespace) -> dict[str, str]:
    options = read_settings(given.connection) if given.connection else {}
    return {name: str(value) for name, value in options.items()}


def _open_source(location: str, options: Mapping[str, str] | None = None) -> Store:
    source = open_store(build_session(), location, options)
    if isinstance(source, FolderStore):
        tune_shuffle_partitions(
            source.spark, lambda: files.size(source.spark, source.folder)
        )
    return source


def _open(given: argparse.Namespace) -> tuple[Store, Destination]:
    options = _get_options(given)
    source = _open_source(given.source, options)
    destination = Destination.beside(source, given.output, given.single_csv)
    if given.target:
        destination = replace(
            destination, store=open_store(source.spark, given.target, options)
        )
    _require_distinct_locations(source, destination.store)
    return source, destination


def _require_distinct_locations(source: Store, target: Store) -> None:
    """Reject the source folder as a target, since some jobs would overwrite their input tables."""
    if isinstance(source, FolderStore) and isinstance(target, FolderStore):
        if files.same_path(source.spark, source.folder, target.folder):
            raise SettingsError(
                f"{target.folder} is the source; tables must go to another folder"
            )


def _cmd_publish(given: argparse.Namespace) -> bool:
    return run_on_store(given.job, *_open(given)).verdict.passed


def _cmd_run_config(given: argparse.Namespace) -> bool:
    config = Config.load(given.config)
    options = _get_options(given)
    jobs = config.chain if given.chain else [config.refresh]
    spark = _open_source(config.db_url, options).spark
    results = run_configured(
        spark, config, jobs, options=options, single_csv=given.single_csv
    )
    return all(result.verdict.passed for result in results)


def _cmd_run_spec(given: argparse.Namespace) -> bool:
    spec = JobSpec.load(given.spec)
    return spec.run(*_open(given)).verdict.passed


def _cmd_run_specs(given: argparse.Namespace) -> bool:
    outcomes = list(run_spec_folder(given.folder, *_open(given)))
    return all(outcome.status == SUCCESS for outcome in outcomes)


def _cmd_periods(given: argparse.Namespace) -> bool:
    source, destination = _open(given)
    publish_periods(
        Shop.from_store(source), destination.store, given.table, given.closed_until
    )
    return True


def _cmd_load(given: argparse.Namespace) -> bool:
    source, destination = _open(given)
    shop = load_file_drop(read_file_drop(source.spark, given.source), destination.store)
    for table, outcome, row_count in sorted(
        count_load_outcomes(destination.store).collect()
    ):
        log.info("%s: %d rows %s", table, row_count, outcome)
    return not given.publish or run_job(FULL_REFRESH, shop, destination).verdict.passed


def _cmd_gate(given: argparse.Namespace) -> bool:
    source, destination = _open(given)
    shop = build_unvalidated_shop(read_file_drop(source.spark, given.source))
    return run_job(
        replace(GATED_REFRESH, strict=given.strict), shop, destination
    ).verdict.passed


def _cmd_extract(given: argparse.Namespace) -> bool:
    given.target = given.target or given.output
    source, destination = _open(given)
    for column_stats in column_profile(copy_shop(source, destination.store)).collect():
        log.info("%s.%s: %d rows, %d nulls, %d distinct values", *column_stats)
    return True


def _cmd_dump(given: argparse.Namespace) -> bool:
    source, destination = _open(given)
    sql_scripts.dump(
        Shop.from_store(source), files.join(destination.folder, sql_scripts.DUMP)
    )
    return True


def _cmd_restore(given: argparse.Namespace) -> bool:
    _, destination = _open(given)
    sql_scripts.restore(given.source, destination.store)
    return True


def _resolve_query(name: str) -> tuple[Callable[..., DataFrame], dict[str, Any]]:
    """Look up a query by name and return it with its parameter defaults."""
    query = discover_queries().get(name)
    if query is None:
        raise SettingsError(
            f"there is no query {name}; the command 'list' shows them all"
        )
    _, _, *parameters = inspect.signature(query).parameters.values()
    return query, {parameter.name: parameter.default for parameter in parameters}


def _cmd_query(given: argparse.Namespace) -> bool:
    query, params = _resolve_query(given.name)
    if "output_dir" in params:
        params["output_dir"] = given.output
    for name, _, raw_value in (setting.partition("=") for setting in given.set):
        try:
            params[name] = _parse_as_type_of(params[name], raw_value)
        except (KeyError, ValueError) as error:
            raise SettingsError(
                f"{given.name} cannot take {name}={raw_value}"
            ) from error

    source = _open_source(given.source)
    store = output_store(source.spark, given.output)
    table = f"{given.name}_result"
    _require_distinct_locations(source, store)
    store.replace(table, query(source.spark, given.source, **params))
    log.info("wrote %d rows to %s", store.read(table).count(), store.path(table))
    return True


def _parse_as_type_of(default: Any, raw_value: str) -> Any:
    if isinstance(default, tuple):
        return tuple(
            _parse_as_type_of(default[0], part) for part in raw_value.split(",")
        )
    if isinstance(default, bool):
        return {"true": True, "false": False}[raw_value.lower()]
    if isinstance(default, date):
        return type(default).fromisoformat(raw_value)
    return type(default)(raw_value)


def _cmd_list(given: argparse.Namespace) -> bool:
    for name, query in discover_queries().items():
        print(f"{name:33}{inspect.getdoc(query).splitlines()[0]}")
    return True


def _cmd_describe(given: argparse.Namespace) -> bool:
    query, defaults = _resolve_query(given.name)
    defaults.pop("output_dir", None)
    print(inspect.getdoc(query))
    if defaults:
        print("\nParameters, with their defaults:")
    for name, value in defaults.items():
        text = ",".join(map(str, value)) if isinstance(value, tuple) else str(value)
        print(f"  --set {name}={shlex.quote(text)}")
    return True
