"""Exact deduplication by deterministic block naming, using only Spark's built-in operators.

Texts are split into fixed-size blocks. Sorting groups equal blocks and assigns each distinct block
an integer ID (the ``name`` column). Adjacent IDs are then paired and the pairs assigned IDs in the
same way, until each text is reduced to one ID (Karp, Miller and Rosenberg, 1972). Hashes are used
only to partition blocks, never to test equality, so different texts cannot share a content ID.

The texts are shuffled once. Each later round shuffles half as many small rows as the previous one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.documents import row_key, text_or_empty, apply_dedup_decisions
from ordermill.operators.frames import prepare_for_skew_join, union_by_name
from ordermill.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
    release,
)
from ordermill.session import shuffle_partitions

BLOCK_BYTES = 2048

# An ID packs the bucket number above the rank within that bucket. Spark ranks are 32-bit integers.
_BUCKETS = 1 << 24
_RANK_BITS = 32
_PADDING_ID = -1

# Skewed content is salted across buckets once it would fill this fraction of a shuffle partition.
_BUCKETS_PER_PARTITION = 4
_MIN_BUCKET_SIZE = 64


def group_exact_duplicates(
    documents: DataFrame, *extra_cols: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Assign each row of ``doc_id`` and ``text`` to a group of rows with identical text.

    Returns ``doc_id``, ``keep_id`` (the group's largest ID), ``group_size``, ``kept``,
    ``extra_cols`` and the row's ``key``. Null text is treated as empty, and null IDs sort lowest.
    Rows with the same ID and text are all counted and get the same result. Empty input produces
    empty output.
    """
    if block_bytes < 1:
        raise ValueError("a block holds at least one byte")
    num_blocks = _block_count(text_or_empty(), block_bytes).alias("width")
    doc_metadata, metrics = materialize_and_measure(
        documents.select(row_key(), num_blocks, *extra_cols),
        "rows",
        blocks=F.sum("width"),
    )
    content_ids = _compute_content_ids(
        _split_into_blocks(documents, block_bytes), metrics["blocks"] or 0
    )
    members = materialize(doc_metadata.join(content_ids, "key"), "members")
    release(doc_metadata, content_ids)

    groups = members.groupBy("identity").agg(
        F.max("key").alias("keep"), F.count("*").alias("size")
    )
    return members.join(prepare_for_skew_join(groups), "identity").select(
        "key.doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("key") == F.col("keep")).alias("kept"),
        *doc_metadata.columns[2:],
        "key",
    )


def drop_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest ``doc_id``."""
    return apply_dedup_decisions(
        documents, group_exact_duplicates(documents, block_bytes=block_bytes)
    )


def _block_count(content: Column, block_bytes: int) -> Column:
    """Count the blocks in ``content``. Empty text counts as one block so that it gets an ID."""
    return F.greatest(F.ceil(F.octet_length(content) / block_bytes), F.lit(1)).cast(
        "int"
    )


def _split_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    encoded = documents.select(row_key(), text_or_empty().cast("binary").alias("bytes"))
    num_blocks = _block_count(F.col("bytes"), block_bytes)
    exploded = encoded.withColumn(
        "position", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    content = F.substring("bytes", F.col("position") * block_bytes + 1, block_bytes)
    return exploded.select(
        "key", num_blocks.alias("width"), "position", content.alias("content")
    )


def _compute_content_ids(nodes: DataFrame, count: int) -> DataFrame:
    """Return each key's final ID with its round number, as IDs are only unique within a round."""
    round_results, scratch_tables = [], []
    while count or not round_results:
        node_ids, count = _name(nodes, count, scratch_tables)
        content_id = F.struct(F.lit(len(round_results)).alias("round"), "name").alias(
            "identity"
        )
        round_results.append(
            node_ids.filter(F.col("width") == 1).select("key", content_id)
        )
        nodes = _pair_adjacent_ids(node_ids.filter(F.col("width") > 1))
    content_ids = materialize(union_by_name(round_results).distinct(), "identities")
    release(*scratch_tables)
    return content_ids


def _pair_adjacent_ids(node_ids: DataFrame) -> DataFrame:
    """Pair adjacent IDs to form the next round's content, padding an unpaired last ID."""
    pair_fields = [
        F.max(
            F.when(F.col("position") % 2 == parity, F.col("name")).otherwise(
                _PADDING_ID
            )
        ).alias(label)
        for parity, label in enumerate(("left", "right"))
    ]
    return node_ids.groupBy(
        "key",
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("position", 1).alias("position"),
    ).agg(F.struct(*pair_fields).alias("content"))


def _name(
    nodes: DataFrame, count: int, scratch_tables: list[DataFrame]
) -> tuple[DataFrame, int]:
    """Replace each node's ``content`` with an ID in ``name``, and count the next round's nodes.

    ``count`` is an upper bound on the number of input nodes. The tables backing the result are
    appended to ``scratch_tables``.
    """
    target_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(nodes.sparkSession)
    bucket_size = max(_MIN_BUCKET_SIZE, count // target_buckets)
    nodes = nodes.withColumn("route", F.xxhash64("content"))
    salt_counts = nodes.groupBy("route").agg(
        F.ceil(F.count("*") / bucket_size).alias("ways")
    )
    # Fewer than ``target_buckets`` hashes can exceed ``bucket_size``, and together they need under
    # twice as many salts. That bounds both broadcasts below by the number of shuffle partitions.
    hot_keys, num_hot_keys = materialize_and_count(
        salt_counts.filter(F.col("ways") > 1), "crowded"
    )

    salt = F.pmod(F.xxhash64("key", "position"), F.col("ways"))
    bucketed = nodes.join(F.broadcast(hot_keys), "route", "left").withColumn(
        "bucket", F.pmod(F.xxhash64("route", salt), F.lit(_BUCKETS))
    )
    bucket_window = Window.partitionBy("bucket").orderBy("content")
    node_id = F.shiftleft("bucket", _RANK_BITS) + F.dense_rank().over(bucket_window)
    is_first = F.row_number().over(bucket_window) == F.rank().over(bucket_window)
    skewed_content = F.when(is_first & F.col("ways").isNotNull(), F.col("content"))
    node_ids, metrics = materialize_and_measure(
        bucketed.select(
            "key",
            "width",
            "position",
            node_id.alias("name"),
            skewed_content.alias("spread"),
        ),
        "names",
        pairs=F.count_if((F.col("width") > 1) & (F.col("position") % 2 == 0)),
    )
    release(hot_keys)
    scratch_tables.append(node_ids)
    return _merge_ids_across_buckets(node_ids) if num_hot_keys else node_ids, metrics[
        "pairs"
    ]


def _merge_ids_across_buckets(node_ids: DataFrame) -> DataFrame:
    """Map content that was salted across several buckets to the lowest of its IDs."""
    id_mapping = node_ids.filter(F.col("spread").isNotNull()).select(
        "name", F.min("name").over(Window.partitionBy("spread")).alias("lowest")
    )
    joined = node_ids.join(F.broadcast(id_mapping), "name", "left")
    return joined.withColumn("name", F.coalesce("lowest", "name"))
