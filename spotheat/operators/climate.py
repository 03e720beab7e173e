"""Climate zones: k-means over the level and the swing of each location's temperatures.

MLlib's k-means starts from a random sample that depends on the partitioning and may leave a cluster
empty. Zones must be stable from day to day, so this one starts from a coarse histogram and adds up
in decimals, which gives the same zones on any cluster and in any row order.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    greatest,
    hypot,
    lit,
    sqrt,
    struct,
)

from spotheat.functions.rules import DEFAULT_RULES, Rules
from spotheat.operators.scaling import checkpoint

type Centre = tuple[float, float]

_FEATURE_COLUMNS = ("mean_temp_c", "spread_c")
_HISTOGRAM_BINS = 32
_NUM_INITIALIZATIONS = 8


def compute_climate_features(
    staging: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per location, the mean and the population standard deviation of its plausible temperatures."""
    temperature = col("temperature_c")
    hours = count("*")
    total = F.sum(temperature)
    scaled_variance = F.sum(temperature * temperature) * hours - total * total
    return (
        staging.filter(rules.plausible())
        .groupBy("location_id")
        .agg(
            (total / hours).cast("double").alias("mean_temp_c"),
            (sqrt(scaled_variance) / hours).alias("spread_c"),
        )
    )


def assign_climate_zones(
    points: DataFrame, zones: int = 4, tolerance_c: float = 0.005
) -> DataFrame:
    """``climate_points`` with their ``zone``, numbered from the coldest, and that zone's centre.

    Every point lies in the zone of its nearest centre, and every centre within ``tolerance_c`` of the
    mean of its members: by default half the precision of a stored temperature. There are fewer zones
    only if there are fewer distinct points.
    """
    points = checkpoint(points)
    centres = _init_centroids(points, zones)
    while centres:
        found = _compute_zone_stats(points, centres)
        means = [_to_centroid(zone.mean) for zone in found]
        divisible = [zone for zone in found if zone.coldest != zone.warmest]
        if len(found) < zones and divisible:
            largest = max(divisible, key=lambda zone: zone.members)
            means.remove(_to_centroid(largest.mean))
            means += [_to_centroid(largest.coldest), _to_centroid(largest.warmest)]
        elif (
            len(found) == len(centres)
            and max(map(math.dist, means, centres)) <= tolerance_c
        ):
            break
        centres = sorted(means)
    return points.withColumn("nearest", _nearest(centres or [(0.0, 0.0)])).select(
        *points.columns,
        "nearest.zone",
        "nearest.centre_mean_c",
        "nearest.centre_spread_c",
    )


def _to_decimal(axis: str) -> Column:
    return col(axis).cast("decimal(18,9)")


def _nearest(centres: list[Centre]) -> Column:
    level, swing = (col(axis) for axis in _FEATURE_COLUMNS)
    options = [
        struct(
            hypot(level - mean, swing - spread).alias("distance"),
            lit(zone).alias("zone"),
            lit(mean).alias("centre_mean_c"),
            lit(spread).alias("centre_spread_c"),
        )
        for zone, (mean, spread) in enumerate(centres, start=1)
    ]
    return array_min(array(*options))


def _to_centroid(point: Row) -> Centre:
    return float(point[0]), float(point[1])


def _compute_zone_stats(points: DataFrame, centres: list[Centre]) -> list[Row]:
    """One pass over all points: the mean, the extremes and the size of each zone that has members."""
    point = struct(*(_to_decimal(axis) for axis in _FEATURE_COLUMNS))
    zones = points.groupBy(_nearest(centres)["zone"].alias("zone")).agg(
        struct(*(avg(_to_decimal(axis)) for axis in _FEATURE_COLUMNS)).alias("mean"),
        F.min(point).alias("coldest"),
        F.max(point).alias("warmest"),
        count("*").alias("members"),
    )
    return sorted(zones.collect())


def _init_centroids(points: DataFrame, zones: int) -> list[Centre]:
    """Centres that suit a histogram of about a thousand bins, so that few passes over the points remain."""
    extent = greatest(
        *(F.max(axis) - F.min(axis) for axis in _FEATURE_COLUMNS), lit(1e-6)
    )
    width = points.agg(extent / _HISTOGRAM_BINS).scalar()
    histogram = (
        points.withColumn(
            "bin", struct(*(floor(col(axis) / width) for axis in _FEATURE_COLUMNS))
        )
        .groupBy("bin")
        .agg(
            *(avg(_to_decimal(axis)).cast("double") for axis in _FEATURE_COLUMNS),
            count("*"),
        )
        .drop("bin")
    )
    bins = np.array(sorted(histogram.collect()), dtype=float).reshape(-1, 3)
    places, weights = bins[:, :2], bins[:, 2]
    if len(places) > zones:
        random = np.random.default_rng(0)
        starts = (
            random.choice(places, zones, replace=False, p=weights / weights.sum())
            for _ in range(_NUM_INITIALIZATIONS)
        )
        _, places = min(
            (_run_weighted_kmeans(places, weights, start) for start in starts),
            key=lambda fit: fit[0],
        )
    return sorted(_to_centroid(place) for place in places)


def _run_weighted_kmeans(
    places: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Weighted k-means on the histogram: the summed squared distance and the centres that reach it."""
    error = np.inf
    while True:
        distances = ((places[:, None] - centres) ** 2).sum(axis=2)
        error, before = weights @ distances.min(axis=1), error
        if error >= before:
            return error, centres
        nearest = distances.argmin(axis=1)
        members = (nearest == zone for zone in np.unique(nearest))
        centres = np.array(
            [np.average(places[own], axis=0, weights=weights[own]) for own in members]
        )
