"""Upsert incremental file drops into stored tables while enforcing their constraints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.labels import first_label
from ordermill.loading.bulk import (
    accepted_rows,
    load_in_dependency_order,
    quarantine_table_name,
    rejected_rows,
)
from ordermill.operators.constraints import LOADED, validate_rows
from ordermill.operators.fingerprints import fingerprint
from ordermill.operators.frames import prepare_for_skew_join, with_match_flag
from ordermill.schemas import Field, Table
from ordermill.scratch import materialize, release
from ordermill.sources.folder import FolderStore
from ordermill.sources.shop import FileDrop, Shop


class MergedTable:
    """A merge target table with a quarantine table for rejected raw rows."""

    def __init__(self, store: FolderStore, declared: Table) -> None:
        self.store, self.declared = store, declared
        self.table = store.keyed(declared.name, declared.schema, [declared.key])

    def merge(
        self, raw_df: DataFrame, batch: str, parents: Mapping[Table, DataFrame]
    ) -> None:
        """Upsert the raw rows that pass validation and quarantine the rest. Never deletes rows.

        In addition to the bulk load checks, a row is rejected if one of its unique values belongs
        to another stored row, with an outcome such as ``email_taken``. Does nothing if ``batch``
        has already been applied.
        """
        if self.table.has_applied(batch):
            return
        validated_df = validate_rows(raw_df, self.declared, parents)
        for field in self.declared.fields[1:]:
            if field.unique:
                validated_df = self._refusing_taken(validated_df, field)
        validated_df = materialize(validated_df, "screened")
        self.store.append(
            quarantine_table_name(self.declared), rejected_rows(validated_df), batch
        )
        accepted_df = accepted_rows(validated_df, self.declared)
        self.table.upsert(accepted_df.subtract(self.table.lookup(accepted_df)), batch)
        release(validated_df)

    def with_actions(self, batch: str) -> DataFrame:
        """Return all rows, labelled as ``inserted``, ``updated`` or ``unchanged`` by ``batch``."""
        written_df = self.table.written_by(batch)
        replaced_df = self.table.lookup(written_df, before=batch)
        df = with_match_flag(
            self.table.read(), written_df, self.declared.key, "written", unique=True
        )
        df = with_match_flag(
            df, replaced_df, self.declared.key, "replaced", unique=True
        )
        action = first_label(
            {"updated": F.col("replaced"), "inserted": F.col("written")},
            otherwise="unchanged",
        )
        return df.select(*self.declared.columns, action.alias("action"))

    def _refusing_taken(self, validated_df: DataFrame, field: Field) -> DataFrame:
        key_col = F.col(self.declared.key)
        by_value = self.table.read().groupBy(field.name)
        owners_df = by_value.agg(
            F.min(key_col).alias("first_owner"), F.max(key_col).alias("last_owner")
        )
        has_conflict = (F.col("first_owner") != key_col) | (
            F.col("last_owner") != key_col
        )
        reject_reason = F.when(
            (F.col("outcome") == LOADED) & has_conflict, f"{field.name}_taken"
        )
        joined_df = validated_df.join(
            prepare_for_skew_join(owners_df), field.name, "left"
        )
        return joined_df.withColumn(
            "outcome", F.coalesce(reject_reason, "outcome")
        ).select(validated_df.columns)


def merge_file_drop(drop: FileDrop, original: Shop, store: FolderStore) -> Shop:
    """Merge all four raw tables into stored copies of ``original``, and return the merged shop.

    Each table records the drop's fingerprint, so a rerun skips the tables already merged.
    """
    merge = partial(_merge_table, drop, fingerprint(*drop.values()), original, store)
    return load_in_dependency_order(store.spark, merge)


def _merge_table(
    drop: FileDrop,
    batch: str,
    original: Shop,
    store: FolderStore,
    declared: Table,
    parents: Mapping[Table, DataFrame],
) -> DataFrame:
    target = MergedTable(store, declared)
    target.table.start_from(original.tables[declared.name])
    target.merge(drop[declared], batch, parents)
    return target.table.read()
