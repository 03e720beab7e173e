"""Exact nearest-neighbour search on the sphere, without a distance limit or a cross join.

Candidates are indexed in a hierarchy of map tiles. Each query point starts at the root and descends
by equi-joins, pruning at each level the tiles that cannot contain anything nearer than its best
candidate so far. It visits only a few tiles per level, however dense or remote the candidates are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    broadcast,
    call_function,
    col,
    cos,
    count,
    explode,
    greatest,
    lit,
    radians,
    sequence,
    shiftleft,
    sin,
    sqrt,
    struct,
)

from spotheat.operators.scaling import BROADCAST_ROWS, broadcast_if_small, checkpoint

EARTH_RADIUS_M = 6_371_000
STEPS_PER_DEGREE = 10_000

# Each level splits a tile into an 8x8 grid. The descent stops once no tile holds more than 64 positions.
_LEVEL_BITS = 3
_TILES_PER_SPLIT = 4**_LEVEL_BITS
# Distances are rounded to whole metres, so a candidate up to a metre farther may still win the tie-break on id.
_TIE_MARGIN_M = 1.001

_POSITION_COLUMNS = ["latitude", "longitude"]
_AXES = ("x", "y", "z")


def find_nearest_locations(
    query_locations: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Find each query location's ``nearest_location_id`` among ``candidates`` and its ``distance_m``.

    Ties are broken by lowest id. Both columns are null if there are no candidates.
    """
    # Deduplicate by position, since locations with the same coordinates are interchangeable.
    sites = checkpoint(
        candidates.groupBy(_POSITION_COLUMNS)
        .agg(F.min("location_id").alias("nearest_location_id"))
        .select(
            "nearest_location_id",
            _to_cartesian().alias("site"),
            *(_to_grid_steps(name) for name in _POSITION_COLUMNS),
        )
    )
    query_locations = checkpoint(
        query_locations.select("location_id", *_POSITION_COLUMNS)
    )
    origins = (
        query_locations.select(_POSITION_COLUMNS)
        .distinct()
        .withColumn("origin", _to_cartesian())
    )
    distance = (
        F.round(_great_circle_distance_m("origin", "site"))
        .cast("bigint")
        .alias("distance_m")
    )
    nearest = (
        _shortlist_candidates(origins, sites)
        .groupBy(_POSITION_COLUMNS)
        .agg(F.min(struct(distance, "nearest_location_id")).alias("nearest"))
    )
    return query_locations.join(
        broadcast_if_small(nearest), _POSITION_COLUMNS, "left"
    ).select("location_id", "nearest.nearest_location_id", "nearest.distance_m")


def _shortlist_candidates(origins: DataFrame, sites: DataFrame) -> DataFrame:
    """Pair each origin with the few sites that could be its nearest neighbour."""
    bounds = sites.agg(
        *(agg_fn(name) for name in _POSITION_COLUMNS for agg_fn in (F.min, F.max))
    ).first()
    south, north, west, east = (bound or 0 for bound in bounds)
    root_level = max(north - south, east - west).bit_length() // _LEVEL_BITS + 1

    def get_tile_id(level: Column) -> Column:
        row, column = (
            call_function("shiftright", col(name) - offset, level * _LEVEL_BITS)
            for name, offset in zip(_POSITION_COLUMNS, (south, west))
        )
        return shiftleft(row, 32) + column

    level = col("level")
    tiles = checkpoint(
        sites.withColumn("level", explode(sequence(lit(1), lit(root_level))))
        .groupBy(
            "level",
            get_tile_id(level + 1).alias("tile"),
            get_tile_id(level).alias("child"),
        )
        .agg(
            count("*").alias("sites"),
            struct(*(F.min(f"site.{axis}").alias(axis) for axis in _AXES)).alias("low"),
            struct(*(F.max(f"site.{axis}").alias(axis) for axis in _AXES)).alias(
                "high"
            ),
            F.min("site").alias("witness"),
        )
    )
    level_stats = tiles.groupBy("level").agg(
        count("*").alias("tiles"), F.max("sites").alias("fullest")
    )
    stats_by_level = {row.level: row for row in level_stats.collect()}

    current_level = root_level
    frontier = origins.withColumn(
        "tile", tiles.filter(level == root_level).select("child").scalar()
    )
    while (
        current_level in stats_by_level
        and stats_by_level[current_level].fullest > _TILES_PER_SPLIT
    ):
        current_level -= 1
        children = tiles.filter(level == current_level)
        can_broadcast = stats_by_level[current_level].tiles <= BROADCAST_ROWS
        frontier = _expand_frontier(
            frontier, broadcast(children) if can_broadcast else children.hint("merge")
        )
    return frontier.join(
        sites.select(
            "nearest_location_id", "site", get_tile_id(lit(current_level)).alias("tile")
        ),
        "tile",
    )


def _expand_frontier(frontier: DataFrame, children: DataFrame) -> DataFrame:
    """Replace each origin's tiles with the child tiles that may still contain its nearest site.

    Euclidean distance orders sites as great-circle distance does. The distance to a tile's bounding box is a lower
    bound for its sites, and the distance to any tile's sample site (``witness``) is an upper bound for the nearest.
    """
    lower_bound = _length(
        greatest(
            col(f"low.{axis}") - col(f"origin.{axis}"),
            col(f"origin.{axis}") - col(f"high.{axis}"),
            lit(0.0),
        )
        for axis in _AXES
    )
    upper_bound = _length(
        col(f"origin.{axis}") - col(f"witness.{axis}") for axis in _AXES
    )
    return (
        frontier.join(children, "tile")
        .select(
            *_POSITION_COLUMNS,
            "origin",
            "child",
            lower_bound.alias("at_least"),
            upper_bound.alias("at_most"),
        )
        .withColumn(
            "best", F.min("at_most").over(Window.partitionBy(_POSITION_COLUMNS))
        )
        .filter(col("at_least") <= col("best") + _TIE_MARGIN_M)
        .select(*_POSITION_COLUMNS, "origin", col("child").alias("tile"))
    )


def _to_grid_steps(degrees_col: str) -> Column:
    return (col(degrees_col) * STEPS_PER_DEGREE).cast("bigint").alias(degrees_col)


def _to_cartesian() -> Column:
    """Return Earth-centred Cartesian coordinates in metres, avoiding special cases at the poles and the date line."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    unit_vector = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    return struct(
        *(
            (component * EARTH_RADIUS_M).alias(axis)
            for axis, component in zip(_AXES, unit_vector)
        )
    )


def _great_circle_distance_m(from_col: str, to_col: str) -> Column:
    """Return the great-circle distance, using a formula that is numerically stable for nearby and antipodal points."""
    diff_norm = _length(
        col(f"{from_col}.{axis}") - col(f"{to_col}.{axis}") for axis in _AXES
    )
    sum_norm = _length(
        col(f"{from_col}.{axis}") + col(f"{to_col}.{axis}") for axis in _AXES
    )
    return atan2(diff_norm, sum_norm) * (2 * EARTH_RADIUS_M)


def _length(components: Iterable[Column]) -> Column:
    return sqrt(sum(component * component for component in components))
