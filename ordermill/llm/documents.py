"""Shared helpers for document operators: row keys, the holdout split and deduplication."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.scratch import materialize, materialize_and_measure, release

# Number of text hash buckets, small enough that any set of bucket IDs can be broadcast.
_TEXT_BUCKETS = 1 << 22


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a key that identifies a document without carrying its text. Keys sort by ``doc_id``.

    The text hash only distinguishes rows with a null or duplicate ID. Unlike a row number, the key
    is deterministic across passes and task retries.
    """
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("variant")).alias("key")


def is_held_out() -> Column:
    """Flag rows in the third of IDs held out from training. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


@contextmanager
def distinct_texts(documents: DataFrame) -> Iterator[DataFrame]:
    """Yield the distinct ``text`` values for reuse in a ``with`` block, treating null as empty.

    Only buckets containing a duplicate hash are shuffled and materialized. Full texts are compared
    within those buckets, so hash collisions cannot merge different texts.
    """
    texts = documents.select(text_or_empty().alias("text"))
    duplicate_hashes = (
        texts.groupBy(F.xxhash64("text").alias("hash"))
        .count()
        .filter(F.col("count") > 1)
    )
    buckets = duplicate_hashes.select(
        F.pmod("hash", F.lit(_TEXT_BUCKETS)).alias("bucket")
    ).distinct()
    buckets = materialize(buckets, "buckets")
    join_condition = F.pmod(F.xxhash64("text"), F.lit(_TEXT_BUCKETS)) == F.col("bucket")
    deduplicated = texts.join(
        F.broadcast(buckets), join_condition, "left_semi"
    ).distinct()
    deduplicated = materialize(deduplicated, "compared")
    try:
        yield texts.join(F.broadcast(buckets), join_condition, "left_anti").union(
            deduplicated
        )
    finally:
        release(buckets, deduplicated)


def apply_dedup_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``documents`` to the rows marked as kept, preserving all columns.

    ``decisions`` must have a ``key`` and ``kept`` for every row. If several rows share a kept key,
    one is retained. Only keys with rows to drop are joined, which avoids shuffling the texts when
    there are few duplicates.
    """
    key_counts = decisions.groupBy("key", "kept").agg(F.count("*").alias("rows"))
    affected_keys, metrics = materialize_and_measure(
        key_counts.filter(~F.col("kept") | (F.col("rows") > 1)),
        "losing",
        repeated=F.count_if("kept"),
    )
    keyed_docs = documents.select(row_key(), F.struct("*").alias("row"))
    retained = keyed_docs.join(affected_keys, "key", "left_anti")
    if metrics["repeated"]:
        duplicates = keyed_docs.join(affected_keys.filter("kept"), "key", "left_semi")
        retained = retained.union(
            duplicates.groupBy("key").agg(F.min_by("row", F.to_json("row")))
        )
    return retained.select("row.*")
