"""A refresh job whose source, outputs and log file are set in a JSON configuration file."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, fields
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from ordermill.plans.jobs import INCREMENTAL, OUTLIER_REFRESH, configured_refresh
from ordermill.plans.runner import Clock, Destination, Job, RunResult, run_on_store
from ordermill.plans.settings import validate_object, read_settings
from ordermill.sources import files
from ordermill.sources.locations import open_store
from ordermill.sources.store import validate_identifier

LOG_FORMAT = "%(asctime)s %(levelname)s %(message)s"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Config:
    """Settings from a configuration file. ``db_url`` is any location ``open_store`` accepts."""

    db_url: str
    output_dir: str
    log_file: str
    target_table: str
    csv_filename: str

    @classmethod
    def load(cls, path: str | Path) -> Config:
        required_fields = {field.name: str for field in fields(cls)}
        config = cls(**validate_object(read_settings(path), str(path), required_fields))
        validate_identifier(config.target_table)
        return config

    @property
    def refresh(self) -> Job:
        return configured_refresh(self.target_table, self.csv_filename)

    @property
    def chain(self) -> list[Job]:
        """The outlier refresh, the incremental append to its table, and the configured refresh."""
        return [OUTLIER_REFRESH, INCREMENTAL, self.refresh]


def run_configured(
    spark: SparkSession,
    config: Config,
    jobs: list[Job],
    clock: Clock = datetime.now,
    options: Mapping[str, str] | None = None,
    single_csv: bool = False,
) -> list[RunResult]:
    """Run ``jobs`` in order on the configured source, logging every stage to the configured file.

    A job that fails its checks loads nothing and does not block later jobs.
    """
    results = []
    with _log_to_file(spark, config.log_file) as handler:
        source = open_store(spark, config.db_url, options)
        destination = Destination.beside(source, config.output_dir, single_csv)
        for job in jobs:
            results.append(run_on_store(job, source, destination, clock))
            handler.flush()
    return results


class _SharedFileHandler(logging.Handler):
    """A buffered handler that appends to a log file on any file system.

    Object stores do not support appends, so each flush rewrites the file.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(logging.INFO)
        self.setFormatter(logging.Formatter(LOG_FORMAT))
        self._spark, self._path = spark, path
        self._waiting = ""

    def emit(self, record: logging.LogRecord) -> None:
        self._waiting += self.format(record) + "\n"

    def flush(self) -> None:
        buffered_text, self._waiting = self._waiting, ""
        if buffered_text:
            file_exists = files.exists(self._spark, self._path)
            existing_text = (
                files.read_text(self._spark, self._path) if file_exists else ""
            )
            files.write_text(self._spark, self._path, existing_text + buffered_text)


@contextmanager
def _log_to_file(spark: SparkSession, path: str) -> Iterator[logging.Handler]:
    package_logger = logging.getLogger("ordermill")
    handler = _SharedFileHandler(spark, path)
    original_level = package_logger.level
    package_logger.addHandler(handler)
    package_logger.setLevel(min(package_logger.getEffectiveLevel(), logging.INFO))
    try:
        yield handler
    except Exception as error:
        log.critical("the run stopped: %s", error)
        raise
    finally:
        package_logger.removeHandler(handler)
        package_logger.setLevel(original_level)
        handler.flush()
