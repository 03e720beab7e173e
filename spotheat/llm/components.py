"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum followed by a join, so no task has to collect a node's neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from spotheat.llm.corpus import Scratch


def find_connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the smallest id in its component. Roots get no row."""
    src_col, dst_col = edges.columns
    current_edges = scratch.table(
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(current_edges):
        large_star_edges = scratch.table(
            current_edges.join(
                scratch.lookup(
                    _min_root_per_node(current_edges).withColumnRenamed("node", "root")
                ),
                "root",
                "left",
            )
            .select("node", coalesce("lowest", "root").alias("root"))
            .distinct()
        )
        node_to_relink = when(col("root") == col("lowest"), col("node")).otherwise(
            col("root")
        )
        current_edges = scratch.table(
            large_star_edges.join(
                scratch.lookup(_min_root_per_node(large_star_edges)), "node"
            )
            .select(node_to_relink.alias("node"), col("lowest").alias("root"))
            .distinct()
        )
    return current_edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every id appears either only as a root, or just once as a leaf."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_node", "id"))
    return (
        endpoints.groupBy("id")
        .agg(((F.max("is_node") == 1) & (count("*") > 1)).alias("odd"))
        .filter("odd")
        .isEmpty()
    )
