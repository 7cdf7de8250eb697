"""Connected components by alternating star contraction.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
iteration halves long paths, and no step collects a node's full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.frames import prepare_for_skew_join
from ordermill.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the lowest id in its component.

    Roots have no row of their own in the result.
    """
    src, dst = edges.columns
    links = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    links = materialize(
        links.filter(F.col("node") != F.col("root")).distinct(), "links"
    )
    while not _is_star_forest(links):
        previous = links
        links = materialize(_merge_roots(_compress_paths(links)), "links")
        release(previous)
    return links


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        links.groupBy("node").agg(F.min("root").alias("lowest"))
    )


def _compress_paths(links: DataFrame) -> DataFrame:
    """Replace each link's root with that root's lowest parent, if it has one."""
    root_parents = _min_root_per_node(links).withColumnRenamed("node", "root")
    return links.join(root_parents, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _merge_roots(links: DataFrame) -> DataFrame:
    """Link each node and all its other roots to its lowest root."""
    return (
        links.join(_min_root_per_node(links), "node")
        .select(
            F.explode(F.array("node", "root")).alias("node"),
            F.col("lowest").alias("root"),
        )
        .filter(F.col("node") != F.col("root"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and is not itself a root."""
    endpoints = links.unpivot([], ["node", "root"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        F.bool_or(F.col("role") == "node").alias("is_node"), F.count("*").alias("links")
    )
    return degrees.filter(F.col("is_node") & (F.col("links") > 1)).isEmpty()
