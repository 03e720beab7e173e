"""Tests for nearest-location search and adjacency groups against brute-force references."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from spotheat.operators.adjacency import find_adjacent_groups
from spotheat.operators.nearest import find_nearest_locations
from spotheat.tables import LOCATIONS
from tests.physical import get_physical_plan
from tests.rows import create_df, location, values


def generate_coordinates(rng, count, lat_range, lon_range):
    return [
        (round(rng.uniform(*lat_range), 4), round(rng.uniform(*lon_range), 4))
        for _ in range(count)
    ]


def assign_location_ids(positions):
    return {f"{index:05}": position for index, position in enumerate(positions)}


def create_locations_df(locations):
    return create_df(
        LOCATIONS,
        [
            location(key, latitude=lat, longitude=lon)
            for key, (lat, lon) in locations.items()
        ],
    )


def haversine_metres(origin, destination):
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, position) for position in (origin, destination)
    )
    lat_term = math.sin((lat2 - lat1) / 2) ** 2
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(
        2 * 6_371_000 * math.asin(math.sqrt(max(0, min(1, lat_term + lon_term))))
    )


AREAS = {
    "one country": [((57, 60), (21, 29))],
    "a dense town and a thin countryside": [((58, 58.004), (25, 25.004))] * 2
    + [((57, 60), (21, 29))],
    "poles, date line and impossible degrees": [
        ((89, 91), (-180, 180)),
        ((-1, 1), (179, 181)),
        ((-900, 900),) * 2,
    ],
}


@pytest.mark.parametrize("areas", AREAS.values(), ids=AREAS)
def test_nearest_location_matches_brute_force(spark, cluster_like, areas):
    rng = random.Random(3)
    candidates = assign_location_ids(
        position
        for area in areas
        for position in generate_coordinates(rng, 1200 // len(areas), *area)
    )
    distant_positions = [(-58, -155), (25, 58), (0, -179.9999), (-90, 0), (-90, 0)]
    queries = assign_location_ids(
        [
            *distant_positions,
            *(
                position
                for area in areas
                for position in generate_coordinates(rng, 40, *area)
            ),
        ]
    )
    expected = [
        (
            query_id,
            *min(
                (haversine_metres(origin, destination), candidate_id)
                for candidate_id, destination in candidates.items()
            ),
        )
        for query_id, origin in queries.items()
    ]
    result_df = find_nearest_locations(
        create_locations_df(queries), create_locations_df(candidates)
    )
    assert "NestedLoopJoin" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)
    assert (
        values(result_df, "location_id", "distance_m", "nearest_location_id")
        == expected
    )


def test_nearest_location_finds_antipode_and_returns_nulls_without_candidates(spark):
    queries_df = create_locations_df({"a": (58, 25)})
    assert values(
        find_nearest_locations(queries_df, create_locations_df({"z": (-58, -155)}))
    ) == [("a", "z", 20_015_087)]
    assert values(find_nearest_locations(queries_df, create_locations_df({}))) == [
        ("a", None, None)
    ]


def brute_force_groups(locations):
    grid_coords = np.rint(np.array(list(locations.values())) * 10_000)
    adjacency_matrix = (np.abs(grid_coords[:, None] - grid_coords) <= (10, 20)).all(
        axis=2
    )
    labels, previous_labels = np.arange(len(locations)), None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency_matrix, labels, len(locations)).min(axis=1),
            labels,
        )
    keys = list(locations)
    group_sizes = Counter(labels)
    return [(key, keys[label], group_sizes[label]) for key, label in zip(keys, labels)]


def test_adjacent_groups_match_brute_force_across_equator_and_prime_meridian(
    spark, cluster_like
):
    positions = generate_coordinates(
        random.Random(5), 700, (-0.015, 0.015), (-0.03, 0.03)
    )
    boundary_positions = [
        (1, 1),
        (1.001, 0.998),
        (2, 2),
        (2.0011, 2),
        (3, 3),
        (3, 3.0021),
    ]
    locations = assign_location_ids(
        [*positions, *boundary_positions, *[positions[0]] * 350]
    )
    assert values(
        find_adjacent_groups(create_locations_df(locations))
    ) == brute_force_groups(locations)


def test_long_chain_forms_single_group(spark):
    locations = assign_location_ids(
        (round(50 + step / 1000, 4), round(20 - step / 500, 4)) for step in range(2000)
    )
    assert (
        values(
            find_adjacent_groups(create_locations_df(locations)),
            "group_id",
            "group_size",
        )
        == [("00000", 2000)] * 2000
    )


def test_isolated_locations_form_singleton_groups(spark):
    assert values(
        find_adjacent_groups(create_locations_df({"a": (1, 1), "b": (2, 2)}))
    ) == [("a", "a", 1), ("b", "b", 1)]
    assert find_adjacent_groups(create_locations_df({})).isEmpty()
