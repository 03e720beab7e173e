"""Group directly or transitively adjacent locations so that they can share one forecast."""

from __future__ import annotations

from decimal import Decimal
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from spotheat.operators.scaling import broadcast_if_small, checkpoint


def find_adjacent_groups(
    locations: DataFrame,
    latitude_tolerance: Decimal = Decimal("0.001"),
    longitude_tolerance: Decimal = Decimal("0.002"),
) -> DataFrame:
    """Return each location with its ``group_id`` (the group's minimum location id) and ``group_size``.

    Two locations are adjacent if both coordinates differ by at most their tolerance. Locations are binned
    into grid cells of exactly that size, so even a dense cell is grouped without pairwise comparisons.
    Only neighboring cells are compared, and connected components are computed at the cell level.
    """
    cell = struct(
        floor(col("latitude") / lit(latitude_tolerance)).cast("bigint").alias("row"),
        floor(col("longitude") / lit(longitude_tolerance))
        .cast("bigint")
        .alias("column"),
    )
    binned_df = locations.select(
        "location_id", "latitude", "longitude", cell.alias("node")
    )
    cells_df = binned_df.groupBy("node").agg(
        F.min("location_id").alias("least_id"), F.count("*").alias("size")
    )
    labeled_df = cells_df.join(
        components(
            _find_adjacent_cells(binned_df, latitude_tolerance, longitude_tolerance)
        ),
        "node",
        "left",
    )
    labeled_df = checkpoint(
        labeled_df.withColumn("component", coalesce("component", "node"))
    )
    groups_df = labeled_df.groupBy("component").agg(
        F.min("least_id").alias("group_id"), F.sum("size").alias("group_size")
    )
    grouped_cells_df = labeled_df.join(broadcast_if_small(groups_df), "component")
    return binned_df.join(grouped_cells_df, "node").select(
        "location_id", "group_id", "group_size"
    )


def components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` in the undirected edge list ``(node, other)`` with its connected ``component``.

    Uses randomized contraction: each iteration maps every node to the lowest-hashed among itself and its neighbors,
    using a new seed, and merges nodes that share a representative. The graph shrinks by a constant fraction each time,
    so even a long path takes O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component analysis").
    """
    edges = checkpoint(_symmetrize_edges(edges))
    mappings = []
    for seed in count():
        if edges.isEmpty():
            break
        min_endpoint = least(
            *(_ranked(col_name, seed) for col_name in ("node", "other"))
        )
        mapping_df = edges.groupBy("node").agg(
            F.min(min_endpoint)["node"].alias("component")
        )
        mappings.append(mapping_df)
        edges = checkpoint(_contract_edges(edges, mapping_df))

    labels_df = edges.select("node", col("other").alias("component"))
    for mapping_df in reversed(mappings):
        parent_labels_df = labels_df.toDF("component", "merged_into")
        labels_df = mapping_df.join(parent_labels_df, "component", "left").select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels_df


def _ranked(col_name: str, seed: int) -> Column:
    return struct(
        xxhash64(col_name, lit(seed)).alias("rank"), col(col_name).alias("node")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward_edge = struct("node", "other")
    reverse_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(forward_edge, reverse_edge)))


def _contract_edges(edges: DataFrame, mapping_df: DataFrame) -> DataFrame:
    return (
        edges.join(mapping_df, "node")
        .join(mapping_df.toDF("other", "other_component"), "other")
        .select(col("component").alias("node"), col("other_component").alias("other"))
        .filter(col("node") != col("other"))
        .distinct()
    )


def _find_adjacent_cells(
    binned_df: DataFrame, latitude_tolerance: Decimal, longitude_tolerance: Decimal
) -> DataFrame:
    """Return the pairs of neighboring cells that are linked by at least one pair of adjacent locations.

    Each cell is aggregated to an outline: the minimum and maximum longitude for each distinct latitude.
    Stored coordinates have four decimal places, so the default tolerance allows at most ten segments per cell.
    """
    outlines_df = (
        binned_df.groupBy("node", "latitude")
        .agg(F.min("longitude").alias("west"), F.max("longitude").alias("east"))
        .groupBy("node")
        .agg(collect_list(struct("latitude", "west", "east")).alias("outline"))
    )
    forward_neighbors = [
        struct(
            (col("node.row") + row_offset).alias("row"),
            (col("node.column") + col_offset).alias("column"),
        )
        for row_offset, col_offset in ((0, 1), (1, -1), (1, 0), (1, 1))
    ]

    def is_within_tolerance(segment: Column, other: Column) -> Column:
        longitude_gap = greatest(
            other["west"] - segment["east"], segment["west"] - other["east"]
        )
        return (
            F.abs(segment["latitude"] - other["latitude"]) <= latitude_tolerance
        ) & (longitude_gap <= longitude_tolerance)

    is_adjacent = exists(
        "outline",
        lambda segment: exists(
            "other_outline", lambda other: is_within_tolerance(segment, other)
        ),
    )
    return (
        outlines_df.withColumn("other", explode(array(*forward_neighbors)))
        .join(outlines_df.toDF("other", "other_outline"), "other")
        .filter(is_adjacent)
        .select("node", "other")
    )
