"""Read and write token ids as Arrow IPC stream files of fixed-length sequences.

Documents are concatenated in ascending id order across shards, which tasks write in parallel.
Each row of a shard is one sequence:

* ``ids``: a fixed-size list of unsigned integers;
* ``mask``: a fixed-size list of booleans, false only for the padding in a shard's last sequence;
* ``ends``: the ``doc_id`` and ``stop`` offset of each document that ends in the sequence.

The files are uncompressed, so a trainer can memory-map them for zero-copy access to any sequence.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm import workers
from ordermill.llm.tokens import Vocabulary, as_binary
from ordermill.llm.workers import Batches

_SHARD_SCHEMA = "file string, place long, tokens long, sequences long, documents long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
) -> DataFrame:
    """Tokenize the ``text`` column, write shards to a new ``folder`` and return the manifest.

    The manifest lists each shard's ``path``, sort position (``place``), counts and global offsets
    (``first_token`` and ``first_sequence``). A null or empty text produces only the EOS token, and
    a long text spans multiple sequences. Null ids sort first. Rows with duplicate ids are all
    written, in a deterministic order. Empty input produces no shards.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds at least one token")
    folder = workers.resolve_output_folder(documents.sparkSession, folder)
    texts = documents.select(
        F.col("doc_id").cast("long"), workers.sanitise_utf8("text").alias("text")
    )
    texts = texts.withColumn("tie", F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    write_fn = partial(
        _write_shard, folder, vocabulary, vocabulary.id_type(), sequence_length
    )

    # The unpartitioned window only sees one row per task, regardless of corpus size.
    preceding_shards = Window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards = workers.map_batches(sorted_texts, write_fn, _SHARD_SCHEMA).withColumns(
        {
            "first_token": F.zeroifnull(F.sum("tokens").over(preceding_shards)),
            "first_sequence": F.zeroifnull(F.sum("sequences").over(preceding_shards)),
        }
    )
    return workers.write_manifest(shards, folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read tokenized documents from a folder of shards.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens``, and ``ids`` as
    little-endian uint32 values. Padding is excluded from offsets, counts and ids.
    """
    shards = workers.read_manifest(spark, folder).select("path", "first_token")
    return workers.map_batches(
        workers.repartition_by_file(shards), _read_shards, _DOCUMENT_SCHEMA
    )


class TokenShard(Sequence):
    """Random-access shard reader: ``shard[n]`` returns a view of a sequence's ids and mask."""

    def __init__(self, path: str) -> None:
        with workers.memory_map_file(path) as source:
            self._batches = list(pa.ipc.open_stream(source))
        self._starts = list(accumulate(map(len, self._batches), initial=0))

    def __len__(self) -> int:
        return self._starts[-1]

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        index = range(len(self))[index]
        batch_idx = bisect_right(self._starts, index) - 1
        batch = self._batches[batch_idx]
        row_idx = index - self._starts[batch_idx]
        return batch["ids"][row_idx].values, batch["mask"][row_idx].values


def _write_shard(
    folder: str,
    vocabulary: Vocabulary,
    id_type: np.dtype,
    length: int,
    batches: Batches,
) -> Batches:
    sequence_batches = _iter_sequence_batches(
        vocabulary.encode(batches), id_type, length
    )
    if (first_batch := next(sequence_batches, None)) is None:
        return
    name = workers.unique_file_name(".arrows")
    counts = dict.fromkeys(("tokens", "sequences", "documents"), 0)
    with (
        workers.create_file(f"{folder}/{name}") as sink,
        pa.ipc.new_stream(sink, first_batch.schema) as writer,
    ):
        for batch in chain([first_batch], sequence_batches):
            writer.write_batch(batch)
            counts["tokens"] += batch["mask"].values.true_count
            counts["sequences"] += batch.num_rows
            counts["documents"] += len(batch["ends"].values)
    partition_id = TaskContext.get().partitionId()
    yield pa.RecordBatch.from_pylist([{"file": name, "place": partition_id, **counts}])


def _iter_sequence_batches(
    encoded: Iterable[tuple[pa.RecordBatch, np.ndarray, np.ndarray]],
    id_type: np.dtype,
    length: int,
) -> Batches:
    """Yield batches of full sequences, carrying leftover tokens forward and padding at the end."""
    ids = np.empty(0, id_type)
    end_offsets = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for batch, batch_ids, token_counts in encoded:
        end_offsets = np.concatenate([end_offsets, len(ids) + np.cumsum(token_counts)])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        ids = np.concatenate([ids, batch_ids.astype(id_type)])
        if num_tokens := len(ids) // length * length:
            num_docs = np.searchsorted(end_offsets, num_tokens, "right")
            yield _build_sequence_batch(
                ids[:num_tokens], end_offsets[:num_docs], doc_ids[:num_docs], length
            )
            ids = ids[num_tokens:]
            end_offsets = end_offsets[num_docs:] - num_tokens
            doc_ids = doc_ids[num_docs:]
    if len(ids):
        yield _build_sequence_batch(ids, end_offsets, doc_ids, length)


def _build_sequence_batch(
    ids: np.ndarray, end_offsets: np.ndarray, doc_ids: pa.Array, length: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % length)
    ids, mask = np.pad(ids, padding), np.pad(np.ones(len(ids), bool), padding)
    row_indices, last_positions = np.divmod(end_offsets - 1, length)
    ends = pa.StructArray.from_arrays(
        [doc_ids, pa.array(last_positions + 1, pa.int32())], ["doc_id", "stop"]
    )
    list_offsets = np.searchsorted(
        row_indices, np.arange(len(ids) // length + 1)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "ids": pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
            "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            "ends": pa.ListArray.from_arrays(list_offsets, ends),
        }
    )


def _read_shards(shards: Batches) -> Batches:
    for shard in workers.records(shards):
        with workers.open_file(shard["path"]) as source:
            yield from _reassemble_documents(
                pa.ipc.open_stream(source), shard["first_token"]
            )


def _reassemble_documents(
    sequence_batches: Iterable[pa.RecordBatch], start_offset: int
) -> Batches:
    ids = np.empty(0, np.uint32)
    for batch in sequence_batches:
        ends = batch["ends"]
        length = batch["ids"].type.list_size
        row_indices = ends.value_parent_indices().to_numpy()
        end_offsets = (
            len(ids) + row_indices * length + ends.values.field("stop").to_numpy()
        )
        ids = np.concatenate(
            [ids, batch["ids"].values.filter(batch["mask"].values).to_numpy()]
        )
        if len(end_offsets):
            token_counts = np.diff(end_offsets, prepend=0)
            yield pa.record_batch(
                {
                    "doc_id": ends.values.field("doc_id"),
                    "start": start_offset + end_offsets - token_counts,
                    "n_tokens": token_counts,
                    "ids": as_binary(ids, token_counts),
                }
            )
            ids = ids[end_offsets[-1] :]
            start_offset = start_offset + end_offsets[-1]
