"""Read and validate JSON settings files, with actionable error messages."""

from __future__ import annotations

import json
from collections.abc import Mapping
from pathlib import Path
from typing import Any

_JSON_TYPE_NAMES = {
    str: "non-empty text",
    int: "a whole number",
    bool: "true or false",
    dict: "an object",
    list: "a list",
}


class SettingsError(ValueError):
    """A configuration or a job specification is missing, incomplete or malformed."""


def read_settings(path: str | Path) -> Any:
    """Parse a JSON file from the driver's local filesystem."""
    try:
        return json.loads(Path(path).read_text(encoding="utf-8-sig"))
    except (OSError, ValueError) as error:
        raise SettingsError(f"cannot read {path}: {error}") from error


def validate_object(
    value: Any,
    context: str,
    required: Mapping[str, type] | None = None,
    optional: Mapping[str, type] | None = None,
) -> dict[str, Any]:
    """Validate that ``value`` is a JSON object with the given keys and types, and return it.

    Unknown keys are rejected so that a misspelt filter is not silently ignored.
    """
    required = required or {}
    expected = {**required, **(optional or {})}
    if not isinstance(value, dict):
        raise SettingsError(f"{context} must be an object")
    if missing := [key for key in required if key not in value]:
        raise SettingsError(f"{context} lacks {', '.join(missing)}")
    for key, member in value.items():
        if key not in expected:
            raise SettingsError(f"{context} has the unknown key {key!r}")
        if type(member) is not expected[key] or member == "":
            raise SettingsError(
                f"{key} in {context} must be {_JSON_TYPE_NAMES[expected[key]]}"
            )
    return value
