"""Discovery of named queries and their reference SQL definitions.

A named query is a public function taking ``(spark, source, ...)`` in a package's ``queries``
module. If it can be expressed in SQL, the package's ``sql`` folder has a file of the same name.
The SQL targets DuckDB, reads views named after the tables, and serves as an independent check.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_ROOT = Path(__file__).parent

PACKAGES = (
    "plans",
    "loading",
    "audits",
    "maintenance",
    "analytics",
    "streaming",
    "models",
    "steps",
)


def discover_queries(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions of the given packages (default: all), keyed by name."""
    modules = [
        import_module(f"ordermill.{package}.queries")
        for package in packages or PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def has_sql_definition(name: str) -> bool:
    return any(_ROOT.glob(f"*/sql/{name}.sql"))


def definition(name: str) -> str:
    """Read the SQL definition for ``name`` and expand its references."""
    [path] = _ROOT.glob(f"*/sql/{name}.sql")
    return expand_sql_references(path.read_text(encoding="utf-8"))


def expand_sql_references(sql: str) -> str:
    """Replace each ``${name}`` in ``sql`` with the named SQL definition as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{definition(match[1])})", sql)
