"""Exact top-k inner product search over a sharded M-tree index.

Vectors are distributed round-robin into shards of bounded size, and each shard is indexed once.
Each task searches one shard for one block of queries, and only its top ``k`` hits per query are
shuffled. Shards and blocks are the same size, which minimises data replication for a given task
memory budget.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.mtree import MTree, Page
from ordermill.llm.workers import round_robin_index, map_groups, ship_library
from ordermill.scratch import materialize, materialize_and_measure, release

_PAGE_SCHEMA = (
    "shard int, page int, is_leaf boolean, targets array<long>, vectors array<long>, "
    "parent_distances array<double>, covering_radii array<double>"
)
_HIT_SCHEMA = "query long, query_id long, vec_id long, score long"
_MAX_TASKS = 1 << 18

# Total number of vector elements per shard or query block (16 MB).
_VALUES_PER_TASK = 1 << 21

# Inner products of vectors with squared norms below this limit cannot overflow int64.
_MAX_SQUARED_NORM = 9.2e18


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise ``embedding`` elementwise as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows are dropped if the id, the embedding or any element is null, if any element is not finite,
    or if the norm is large enough that a score could overflow int64.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid = embeddings.where(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    vector = F.transform(scaled, lambda x: F.floor(x))
    return valid.select(F.col("vec_id").cast("long"), vector.alias("vector"))


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index that stores one M-tree per shard in ``pages``."""

    pages: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_values: int = _VALUES_PER_TASK,
        page_size: int = 256,
    ) -> VectorIndex:
        """Index ``vec_id`` and integer ``vector`` rows, with about ``shard_values`` elements per shard."""
        if page_size < 2:
            raise ValueError("a page holds at least two entries")
        numbered = vectors.select("vec_id", "vector", round_robin_index().alias("turn"))
        materialized, metrics = materialize_and_measure(
            numbered, "vectors", values=_matrix_size()
        )
        num_shards = max(1, math.ceil(metrics["values"] / shard_values))
        sharded = materialized.withColumn(
            "shard", (F.col("turn") % num_shards).cast("int")
        )
        pages = map_groups(
            sharded, "shard", partial(_build_shard_index, page_size), _PAGE_SCHEMA
        )
        index = cls(materialize(pages, "pages"), num_shards)
        release(materialized)
        return index

    def search(
        self, queries: DataFrame, k: int, block_values: int = _VALUES_PER_TASK
    ) -> DataFrame:
        """Find the top ``k`` matches for each (``vec_id``, ``vector``) query, excluding its own id.

        Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, breaking ties by smallest
        id. Shorter vectors are zero-padded. Queries are deduplicated, but duplicate indexed rows
        are ranked separately. The result is empty if there are no queries or no indexed rows.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        ship_library(queries.sparkSession)
        id_columns = {
            "query": F.monotonically_increasing_id(),
            "turn": round_robin_index(),
        }
        distinct_queries = queries.select("vec_id", "vector").distinct()
        numbered = distinct_queries.withColumns(id_columns)
        numbered, metrics = materialize_and_measure(
            numbered, "queries", values=_matrix_size()
        )
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_blocks = math.ceil(
            max(metrics["values"] / block_values, 2 * parallelism / self.shards)
        )

        pages = self.pages.withColumn("block", _explode_range(num_blocks))
        query_blocks = numbered.withColumn(
            "block", (F.col("turn") % num_blocks).cast("int")
        )
        query_blocks = query_blocks.withColumn("shard", _explode_range(self.shards))
        # Each (shard, block) pair is compute-heavy for its size, so Spark must not coalesce partitions.
        keys = ("shard", "block")
        num_partitions = min(self.shards * num_blocks, _MAX_TASKS)
        pages, query_blocks = (
            df.repartition(num_partitions, *keys).groupBy(*keys)
            for df in (pages, query_blocks)
        )
        hits = pages.cogroup(query_blocks).applyInPandas(
            lambda tree, block: _search_shard(tree, block, k), _HIT_SCHEMA
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        )
        ranked = hits.withColumn("rank", rank).where(F.col("rank") <= k)
        return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix_size() -> Column:
    """Return an aggregate for the number of elements in a dense matrix of all the vectors."""
    return F.count("*") * F.greatest(F.max(F.size("vector")), F.lit(1))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector[:width]
    return matrix


def _build_shard_index(page_size: int, shard: pd.DataFrame) -> pd.DataFrame:
    vectors = _to_matrix(shard["vector"], max(1, shard["vector"].map(len).max()))
    tree = MTree.load(shard["vec_id"].to_numpy(), vectors, page_size)
    pages = pd.DataFrame(
        [page._replace(vectors=page.vectors.ravel()) for page in tree.pages]
    )
    return pages.assign(shard=shard["shard"].iloc[0], page=pages.index)


def _search_shard(pages: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    hits = []
    if len(pages) and len(queries):
        flat_pages = map(
            Page._make, pages.sort_values("page")[list(Page._fields)].to_numpy()
        )
        tree = MTree(
            [
                p._replace(vectors=p.vectors.reshape(len(p.targets), -1))
                for p in flat_pages
            ]
        )
        vectors = _to_matrix(queries["vector"], tree.pages[0].vectors.shape[1])
        for query_key, query_id, vector in zip(
            queries["query"], queries["vec_id"], vectors
        ):
            hits += [
                (query_key, query_id, *hit)
                for hit in tree.search(vector, k, query_id)[0]
            ]
    return pd.DataFrame(
        hits, columns=["query", "query_id", "vec_id", "score"], dtype=np.int64
    )
