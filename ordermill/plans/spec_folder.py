"""Run all job specifications in a folder, continuing past individual failures."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

from ordermill.plans.ledger import FAILED, SUCCESS
from ordermill.plans.runner import Clock, Destination
from ordermill.plans.settings import SettingsError
from ordermill.plans.spec import JobSpec
from ordermill.sources.store import Store

log = logging.getLogger(__name__)


class JobOutcome(NamedTuple):
    job_name: str
    status: str
    rows_processed: int


def run_spec_folder(
    folder: str | Path,
    source: Store,
    destination: Destination,
    clock: Clock = datetime.now,
) -> Iterator[JobOutcome]:
    """Run the JSON specs in filename order, yielding each outcome before starting the next job.

    A job that is invalid, fails validation or cannot write is logged and leaves its table and CSV
    unchanged. A folder with no specs raises ``SettingsError``, since the path is probably wrong.
    """
    paths = sorted(Path(folder).glob("*.json"))
    if not paths:
        raise SettingsError(f"{folder} holds no JSON specification")
    for path in paths:
        try:
            result = JobSpec.load(path).run(source, destination, clock)
            result.verdict.require_passed()
        except Exception as error:
            log.error(
                "%s failed: %s", path.stem, str(error).strip().partition("\n\tat ")[0]
            )
            yield JobOutcome(path.stem, FAILED, 0)
        else:
            yield JobOutcome(path.stem, SUCCESS, result.rows_loaded)
