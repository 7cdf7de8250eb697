"""Sequence packing: combine documents into training sequences with little padding.

Documents longer than a sequence are split into pieces. ``cutting_stock`` chooses packing patterns
from the histogram of piece lengths. The pieces are then ranked by length, and each is assigned to
the slot that the plan reserves for its rank. Only the histogram is collected to the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.cutting_stock import Pattern, Split, solve_cutting_stock, plan_splits
from ordermill.llm.tokens import Vocabulary, as_binary
from ordermill.llm.workers import Batches, sanitise_utf8, map_batches
from ordermill.operators.ordering import with_row_number
from ordermill.scratch import materialize, release

SEQUENCE_LENGTH = 2048

# Lengths are bucketed into at most this many size classes. This bounds the size of the linear
# program, at the cost of less than one bucket width of padding per piece.
_SIZE_CLASSES = 256

# Pieces up to this length are bundled into exact multiples of the bucket width to avoid padding.
_TINY_PIECE_THRESHOLD = 32

_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"


class _RankRanges(NamedTuple):
    """A range lookup from rank to group number, with ``sharing`` consecutive ranks per group."""

    first_ranks: np.ndarray
    first_numbers: np.ndarray
    sharing: np.ndarray

    def number(self, ranks: np.ndarray) -> np.ndarray:
        index = np.searchsorted(self.first_ranks, ranks, "right") - 1
        return (
            self.first_numbers[index]
            + (ranks - self.first_ranks[index]) // self.sharing[index]
        )


def pack_documents(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    max_waste: float = 0.02,
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Tokenise each ``text``, split it into pieces and ``pack`` them into sequences.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` as little-endian unsigned 32-bit integers,
    ``doc_tokens``, ``sequence_id`` and ``offset``. ``condense`` can replace the token ids with a
    smaller representation before they are materialized. A document that fits in one sequence is not
    split unless the best plan would waste more than a ``max_waste`` fraction of the sequences, in
    which case a second pass splits some documents further.

    Null or empty texts encode to just the EOS token. Rows with null or duplicate ids are processed
    normally, so a document upsampled by mixing is packed once per copy. Empty input returns an
    empty DataFrame.
    """
    texts_df = documents_df.select(
        F.col("doc_id").cast("long"), sanitise_utf8("text").alias("text")
    )

    def build_pieces(splits: Sequence[Mapping[int, Split]]) -> DataFrame:
        hash_cols = {
            f"lot_{n}": F.hash("doc_id", F.lit(n)) / 2**32 + 0.5
            for n in range(len(splits))
        }
        encode_batches = partial(_encode_and_split, vocabulary, capacity, splits)
        return condense(
            map_batches(texts_df.withColumns(hash_cols), encode_batches, _PIECE_SCHEMA)
        )

    materialized_df, items, plan = _plan_packing(build_pieces([]), capacity)
    if splits := plan_splits(plan, min(_SIZE_CLASSES, capacity), max_waste):
        release(materialized_df)
        materialized_df, items, plan = _plan_packing(build_pieces(splits), capacity)
    return _place_pieces(materialized_df, items, plan)


def pack(pieces_df: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces_df`` must have a ``length`` between 1 and ``capacity``. Existing ``sequence_id`` and
    ``offset`` columns are replaced, and all others are preserved. The result does not depend on how
    the input is partitioned.
    """
    return _place_pieces(*_plan_packing(pieces_df, capacity))


def assemble_sequences(
    packed_df: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per ``sequence_id``.

    Returns the ``ids``, the number of non-padding ``tokens`` and the pieces' start ``offsets``.
    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("tokens")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded_length = F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(
        capacity
    )
    padded_ids = F.rpad(
        ids, (padded_length * 4).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    offsets = F.col("parts.offset").alias("offsets")
    return sequences_df.select(
        "sequence_id", padded_ids.alias("ids"), "tokens", offsets
    )


def _plan_packing(
    pieces_df: DataFrame, capacity: int
) -> tuple[DataFrame, _RankRanges, dict[Pattern, int]]:
    """Return the materialized pieces, the lookup from piece rank to item, and the packing plan."""
    input_row = F.struct("*").alias("given")
    materialized_df = materialize(
        pieces_df.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("piece"),
            F.col("length").cast("long"),
            F.xxhash64(input_row).alias("lot"),
            input_row,
        ),
        "pieces",
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every length must lie between 1 and {capacity}")
    items, demand = _items(histogram, capacity)
    return (
        materialized_df,
        items,
        solve_cutting_stock(demand, min(_SIZE_CLASSES, capacity)),
    )


def _items(
    histogram: Mapping[int, int], capacity: int
) -> tuple[_RankRanges, Counter[int]]:
    """Group pieces into cutting stock items, each a single piece or a bundle of tiny pieces.

    Returns a lookup from piece rank (by length) to item rank (by size class), and the number of
    items in each size class.
    """
    num_classes = min(_SIZE_CLASSES, capacity)
    groups = []
    first_rank = 1
    for length, count in sorted(histogram.items()):
        bundle_size = capacity // num_classes if length <= _TINY_PIECE_THRESHOLD else 1
        for num_items, pieces_per_item in zip(
            divmod(count, bundle_size), (bundle_size, 1)
        ):
            if num_items:
                size = -(-length * pieces_per_item * num_classes // capacity)
                groups.append((size, first_rank, pieces_per_item, num_items))
                first_rank += num_items * pieces_per_item

    demand: Counter[int] = Counter()
    ranges = []
    for size, first_rank, pieces_per_item, num_items in sorted(groups):
        ranges.append((first_rank, demand.total() + 1, pieces_per_item))
        demand[size] += num_items
    return _RankRanges(*np.array(sorted(ranges), np.int64).reshape(-1, 3).T), demand


def _place_pieces(
    pieces_df: DataFrame, items: _RankRanges, plan: Mapping[Pattern, int]
) -> DataFrame:
    ranked_df = with_row_number(
        pieces_df.drop("given"), "rank", ["length", "lot", "piece"]
    )
    assigned_df = map_batches(
        ranked_df.select("piece", "length", "rank"),
        partial(_assign_sequence_ids, items, _build_sequence_ranges(plan)),
        "piece long, length long, rank long, sequence_id long",
    )
    # Window partitions stay small: a sequence has no more pieces than there are size classes.
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("rank"))
    )
    offsets_df = assigned_df.select(
        "piece", "sequence_id", (end_offset - F.col("length")).alias("offset")
    )
    return pieces_df.join(offsets_df, "piece").select(
        "given.*", "sequence_id", "offset"
    )


def _encode_and_split(
    vocabulary: Vocabulary,
    capacity: int,
    splits: Sequence[Mapping[int, Split]],
    batches: Batches,
) -> Batches:
    for batch, ids, counts in vocabulary.encode(batches):
        doc_indices, lengths = _split_lengths(
            np.arange(len(counts)), counts, np.full(len(counts), capacity)
        )
        for split_round, splits_by_size in enumerate(splits):
            unit_hashes = batch[f"lot_{split_round}"].to_numpy()[doc_indices]
            doc_indices, lengths = _split_lengths(
                doc_indices,
                lengths,
                _compute_split_sizes(lengths, unit_hashes, splits_by_size, capacity),
            )
        starts = (
            np.cumsum(lengths) - lengths - (np.cumsum(counts) - counts)[doc_indices]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "ids": as_binary(ids, lengths),
                "doc_tokens": counts[doc_indices],
            }
        )


def _split_lengths(
    doc_indices: np.ndarray, lengths: np.ndarray, split_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Chunk each length by its split size, returning the pieces' document indices and lengths."""
    num_splits, remainders = np.divmod(lengths - 1, split_sizes)
    piece_lengths = np.repeat(split_sizes, num_splits + 1)
    piece_lengths[np.cumsum(num_splits + 1) - 1] = remainders + 1
    return np.repeat(doc_indices, num_splits + 1), piece_lengths


def _compute_split_sizes(
    lengths: np.ndarray,
    unit_hashes: np.ndarray,
    splits_by_size: Mapping[int, Split],
    capacity: int,
) -> np.ndarray:
    """Return each piece's split size in tokens, or ``capacity`` if not sampled for splitting."""
    num_classes = min(_SIZE_CLASSES, capacity)
    lookup = np.array(
        [
            splits_by_size.get(size, Split(0.0, num_classes))
            for size in range(num_classes + 1)
        ]
    )
    fractions, split_sizes = lookup[-(-lengths * num_classes // capacity)].T
    return np.where(
        unit_hashes < fractions,
        split_sizes.astype(np.int64) * capacity // num_classes,
        capacity,
    )


def _build_sequence_ranges(plan: Mapping[Pattern, int]) -> _RankRanges:
    """Build the lookup from item rank to sequence id, with one range per size in each pattern."""
    ranges, start_id = [], 0
    for pattern, repeats in plan.items():
        ranges += [
            (size, start_id, slots, repeats) for size, slots in Counter(pattern).items()
        ]
        start_id += repeats
    _, start_ids, slots, repeats = np.array(sorted(ranges), np.int64).reshape(-1, 4).T
    return _RankRanges(
        np.cumsum(slots * repeats) - slots * repeats + 1, start_ids, slots
    )


def _assign_sequence_ids(
    items: _RankRanges, sequences: _RankRanges, batches: Batches
) -> Batches:
    for batch in batches:
        sequence_ids = sequences.number(items.number(batch["rank"].to_numpy()))
        yield batch.append_column("sequence_id", pa.array(sequence_ids))
