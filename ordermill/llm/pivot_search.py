"""Hamming-distance similarity search over 64-bit fingerprints, using pivot-based partitioning.

Each fingerprint's Hamming distances to fixed pivots are its coordinates. By the triangle inequality,
two fingerprints within ``r`` bits differ by at most ``r`` in every coordinate. This bound enables:

* Partitioning: a set is split at a coordinate's mean into two cells that overlap by ``r``, which
  prunes cross-cell pairs without losing a match. Spark splits until each cell fits in a task, and
  the task continues splitting locally.
* Filtering: within each leaf, a pair is pruned if its largest coordinate difference exceeds ``r``.
  The exact Hamming distance is computed only for the remaining candidates.

For ``r = 2``, each side of a split holds 60% of the rows, so the cost grows as ``n ** 1.36``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ordermill.llm.workers import map_groups
from ordermill.operators.frames import union_by_name
from ordermill.scratch import materialize, materialize_and_count, release

# Above this distance, the overlap of a split is as wide as a coordinate's standard deviation.
MAX_SUPPORTED_DISTANCE = 3

_TABLE_PIVOTS = 32
_SPLITS_PER_ROUND = 6
_DISTANCE_STDDEV = 4.0

# The leaf size at which a task stops splitting, and the batch size for pairwise comparisons.
_LEAF_ROWS = 192
_MAX_PENDING_EDGES = 1 << 20


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have a ``fingerprint`` column of distinct values. Each task receives at
    most ``cell_rows`` of them, unless splitting would not reduce its work, and returns a spanning
    forest.
    """
    cells = fingerprints.select(F.lit(0).cast("long").alias("cell"), "fingerprint")
    cells = materialize(cells, "cells")
    final_cells, temp_dfs = [], []
    while True:
        first_pivot = _TABLE_PIVOTS + _SPLITS_PER_ROUND * len(final_cells)
        pivots = (
            _generate_pivots(first_pivot, _SPLITS_PER_ROUND).view(np.int64).tolist()
        )
        distances = [
            F.bit_count(F.col("fingerprint").bitwiseXOR(pivot)) for pivot in pivots
        ]
        oversized = _find_oversized_cells(cells, distances, max_distance, cell_rows)
        oversized, num_oversized = materialize_and_count(oversized, "crowded")
        temp_dfs += [cells, oversized]
        if not num_oversized:
            break
        final_cells.append(cells.join(oversized, "cell", "left_anti"))
        cells = materialize(
            _split_cells(cells.join(oversized, "cell"), distances, max_distance),
            "cells",
        )

    link_fn = partial(_link_cell, max_distance)
    edges = map_groups(
        union_by_name([*final_cells, cells]), "cell", link_fn, "one long, other long"
    )
    edges = materialize(edges, "links")
    release(*temp_dfs)
    return edges


def find_close_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield all index pairs within ``max_distance`` bits as 2 x N arrays. Pairs may repeat."""
    distances = np.bitwise_count(
        _generate_pivots(0, _TABLE_PIVOTS)[:, None] ^ fingerprints
    ).astype(np.int8)
    for indices in _split_into_leaves(distances, max_distance):
        leaf_distances = distances.take(indices, axis=1)
        for start in range(0, len(indices), _LEAF_ROWS):
            diffs = (
                leaf_distances[:, start : start + _LEAF_ROWS, None]
                - leaf_distances[:, None, start:]
            )
            left, right = np.nonzero(
                np.abs(diffs, out=diffs).max(axis=0) <= max_distance
            )
            pairs = indices[start + np.stack([left, right])[:, left < right]]
            pair_distances = np.bitwise_count(
                fingerprints[pairs[0]] ^ fingerprints[pairs[1]]
            )
            yield pairs[:, pair_distances <= max_distance]


def _generate_pivots(first: int, count: int) -> np.ndarray:
    """Generate pseudorandom 64-bit pivots that are deterministic across machines and runs."""
    return np.array(
        [xxh64_intdigest(b"pivot", seed) for seed in range(first, first + count)],
        np.uint64,
    )


def _find_oversized_cells(
    cells: DataFrame, distances: list[Column], max_distance: int, cell_rows: int
) -> DataFrame:
    """Return the cells to split, with their mean pivot distances and required split counts."""
    cell_stats = cells.groupBy("cell").agg(
        F.count("*").alias("rows"),
        F.array(*map(F.avg, distances)).alias("means"),
        F.sqrt(sum(map(F.var_pop, distances)) / len(distances)).alias("spread"),
    )
    # A split reduces the candidate pairs only if its overlap is narrower than the spread.
    oversized = cell_stats.where(
        (F.col("rows") > cell_rows) & (F.col("spread") > 0.8 * max_distance)
    )
    side_fraction = (1 + math.erf(max_distance / _DISTANCE_STDDEV / math.sqrt(8))) / 2
    num_splits = F.ceil(
        F.log(cell_rows / 2 / F.col("rows")) / math.log(min(side_fraction, 0.9))
    )
    return oversized.select("cell", "means", num_splits.alias("cuts"))


def _split_cells(
    cells: DataFrame, distances: list[Column], max_distance: int
) -> DataFrame:
    """Assign each fingerprint to the low side, the high side, or both sides of each split."""
    for pivot_idx, distance in enumerate(distances):
        offset = distance - F.floor(F.col("means")[pivot_idx] - max_distance / 2)
        sides = (
            F.when((offset <= 0) | (F.col("cuts") <= pivot_idx), F.lit([0]))
            .when(offset <= max_distance, F.lit([0, 1]))
            .otherwise(F.lit([1]))
        )
        cells = cells.withColumn("side", F.explode(sides))
        cells = cells.withColumn("cell", F.xxhash64("cell", "side"))
    return cells.select("cell", "fingerprint")


def _split_into_leaves(
    distances: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Repeatedly split a cell on its highest-variance coordinate while that reduces comparisons."""
    stack = [np.arange(distances.shape[1])]
    while stack:
        indices = stack.pop()
        if len(indices) > _LEAF_ROWS:
            sample = distances.take(indices[:: len(indices) // _LEAF_ROWS], axis=1)
            coordinate = distances[sample.var(axis=1).argmax()].take(indices)
            threshold = math.floor(coordinate.mean() - max_distance / 2)
            sides = [
                indices[coordinate <= threshold + max_distance],
                indices[coordinate > threshold],
            ]
            if sum(len(side) ** 2 for side in sides) < len(indices) ** 2:
                stack += sides
                continue
        yield indices


def _link_cell(max_distance: int, cell: pd.DataFrame) -> pd.DataFrame:
    fingerprints = cell["fingerprint"].to_numpy()
    roots = np.arange(len(cell))
    pending_edges = []
    num_pending = 0
    for pairs in find_close_pairs(fingerprints.view(np.uint64), max_distance):
        if num_pending > _MAX_PENDING_EDGES:
            roots = _merge_components(roots, np.hstack(pending_edges))
            pending_edges = []
            num_pending = 0
        pending_edges.append(pairs)
        num_pending += pairs.shape[1]
    roots = _merge_components(roots, np.hstack(pending_edges))
    has_parent = roots != np.arange(len(cell))
    return pd.DataFrame(
        {"one": fingerprints[has_parent], "other": fingerprints[roots[has_parent]]}
    )


def _merge_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Union the components linked by ``pairs``, mapping each index to its component's minimum."""
    while (pairs := roots[pairs[:, roots[pairs[0]] != roots[pairs[1]]]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
