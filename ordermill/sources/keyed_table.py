"""A merge-on-read Parquet table that supports upserts and deletes in labelled batches.

Plain Parquet has no ``MERGE``, so each batch writes only its changed rows to a separate folder and
reads resolve the latest rows per key. A marker file commits the batch: interrupted writes are never
visible, and replayed batches are detected by label. Files are sorted by key so that lookups can
skip those outside the requested key ranges. Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.operators.frames import to_struct_type, create_empty_df
from ordermill.operators.key_ranges import compute_key_ranges
from ordermill.sources import files

log = logging.getLogger(__name__)

_COMMIT = "commit"
_REMOVED = "removed"

# Label for full snapshot commits. Batch labels cannot contain a plus sign, so it never collides.
_SNAPSHOT = "+snapshot"


class KeyedTable:
    """A merge-on-read table at ``path``. Keys need not be unique but must not contain nulls.

    After ``max_batches`` batches, the table is compacted into a snapshot to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        max_batches: int = 24,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.key = list(key)
        self.partition_by = partition_by
        self.max_batches = max_batches
        markers = files.list_names(spark, f"{path}/_commits")
        self._labels = [marker.partition("-")[2] for marker in markers]

    @property
    def exists(self) -> bool:
        return bool(self._labels)

    @property
    def batches(self) -> list[str]:
        """The labels of the applied batches, oldest first."""
        return [label for label in self._labels if label != _SNAPSHOT]

    def has_applied(self, batch: str) -> bool:
        if batch in self._labels:
            log.info("%s: batch %s has been applied before", self.path, batch)
        return batch in self._labels

    def start_from(self, df: DataFrame) -> None:
        """Write ``df`` as the initial snapshot. No-op if the table already exists."""
        if not self.exists:
            self._commit(df, _SNAPSHOT)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current state, or the state just prior to batch ``before`` if it was applied.

        Jobs based on ``read(before=batch)`` produce the same result when rerun.
        """
        commits = self._live(before)
        df = self._scan(commits[:1])
        if delta_commits := commits[1:]:
            # The base commit is by far the largest, so anti-join it instead of ranking it.
            changes_df = self._scan(delta_commits)
            latest_df = (
                self._latest(changes_df) if len(delta_commits) > 1 else changes_df
            )
            df = df.join(changes_df, self.key, "left_anti").unionByName(latest_df)
        return self._visible(df)

    def lookup(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Return the rows matching ``keys_df``, resolving versions for those keys only."""
        commits = self._live(before)
        if not commits:
            return create_empty_df(self.spark, self.schema)
        in_range_df = self._scan(commits).filter(
            compute_key_ranges(keys_df, self.key[0]).condition
        )
        matched_df = in_range_df.join(
            keys_df.select(self.key).distinct(), self.key, "left_semi"
        )
        return self._visible(
            self._latest(matched_df) if len(commits) > 1 else matched_df
        )

    def upsert(self, df: DataFrame, batch: str, remove: Column | None = None) -> None:
        """Insert or replace all rows for the keys in ``df``, unless ``batch`` was already applied.

        Rows matching ``remove`` are tombstones: they supersede their key's previous rows but are
        excluded from reads.
        """
        if not re.fullmatch(r"[\w-]+", batch):
            raise ValueError(
                f"a batch label consists of letters, digits and dashes, not {batch!r}"
            )
        if self.has_applied(batch):
            return
        self._commit(df, batch, remove)
        if len(self._live()) > self.max_batches:
            self._commit(self.read(), _SNAPSHOT)

    def written_by(self, batch: str) -> DataFrame:
        """Return the rows written by an applied batch, including tombstones."""
        return self._scan([self._labels.index(batch)]).select(self.schema.names)

    def kept_by(self, batch: str) -> DataFrame:
        """Return the rows written by an applied batch, excluding tombstones."""
        return self._visible(self._scan([self._labels.index(batch)]))

    def superseded_folders(self) -> list[str]:
        """Return commit folders not needed to read the current state or replay the latest batch.

        The table never deletes files itself; a retention job can remove these.
        """
        required_commits = self._live(before=self.batches[-1] if self.batches else None)
        return [self._folder(commit) for commit in range(required_commits.start)]

    def _live(self, before: str | None = None) -> range:
        """Return the commits that form the current state, or that prior to batch ``before``."""
        labels = list(takewhile(lambda label: label != before, self._labels))
        snapshots = [
            commit for commit, label in enumerate(labels) if label == _SNAPSHOT
        ]
        return range(max(snapshots, default=0), len(labels))

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(*self.key).orderBy(F.desc(_COMMIT)))
        return (
            versions_df.withColumn("_recency", rank)
            .filter("_recency = 1")
            .drop("_recency")
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col(_REMOVED)).select(self.schema.names)

    def _folder(self, commit: int) -> str:
        return f"{self.path}/{_COMMIT}={commit}"

    def _scan(self, commits: Sequence[int]) -> DataFrame:
        schema = (
            StructType(list(self.schema)).add(_REMOVED, "boolean").add(_COMMIT, "long")
        )
        if not commits:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, commits))

    def _commit(self, df: DataFrame, label: str, remove: Column | None = None) -> None:
        commit = len(self._labels)
        is_tombstone = F.lit(False) if remove is None else remove.eqNullSafe(True)
        typed_cols = [F.col(field.name).cast(field.dataType) for field in self.schema]
        df = df.select(*typed_cols, is_tombstone.alias(_REMOVED))
        sort = df.orderBy if label == _SNAPSHOT else df.sortWithinPartitions
        writer = sort(self.key).write.partitionBy(*self.partition_by)
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(commit), "overwrite"
        )
        files.write_text(self.spark, f"{self.path}/_commits/{commit:010d}-{label}", "")
        self._labels.append(label)
