"""Tests for sketches, sampled estimates and climate zone clustering against exact results."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from spotheat import Inputs
from spotheat.operators import climate, estimates
from spotheat.plans import models
from spotheat.plans.common import current_days
from spotheat.tables import STAGING
from tests.awkward_data import generate_edge_case_tables
from tests.comparison import run_sql
from tests.rows import create_df, hour, values, write_inputs


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, tmp_path):
    return (
        data_root / "sf0.01"
        if request.param == "sample"
        else write_inputs(tmp_path, generate_edge_case_tables(seed=2))
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    daily_savings = values(
        current_days(Inputs(spark, str(data_dir))), "forecast_date", "savings_eur"
    )
    actual = values(models.approx_savings_quantiles(spark, str(data_dir)))
    months = sorted({"*", *(f"{date:%Y-%m}" for date, _ in daily_savings)})
    assert [row[:2] for row in actual] == [
        (month, pct) for month in months for pct in (5, 25, 50, 75, 95)
    ]
    for month, percentile, row_count, value in actual:
        group = np.array(
            [
                savings
                for date, savings in daily_savings
                if month in ("*", f"{date:%Y-%m}")
            ]
        )
        assert row_count == len(group) and value in group
        tolerance = 0.01 * row_count + 1
        assert (
            (group < value).sum() + 1 - tolerance
            <= row_count * percentile / 100
            <= (group <= value).sum() + tolerance
        )


def test_approx_distinct_counts_are_within_three_percent(spark, data_dir):
    exact = run_sql(
        """SELECT coalesce(strftime(forecast_time, '%Y-%m'), '*'), count(*),
            count(DISTINCT location_id), count(DISTINCT (location_id, forecast_time))
        FROM weather_hourly_raw GROUP BY ROLLUP (strftime(forecast_time, '%Y-%m')) ORDER BY 1""",
        data_dir,
    )
    assert values(models.approx_distinct_coverage(spark, str(data_dir))) == [
        (
            month,
            row_count,
            pytest.approx(location_count, rel=0.03),
            pytest.approx(hour_count, rel=0.03),
        )
        for month, row_count, location_count, hour_count in map(
            dict.values, exact.to_pylist()
        )
    ]


def test_sampled_cost_is_within_sampling_error(spark, data_dir):
    exact = run_sql(
        """SELECT run_id, count(*), sum(price_eur_mwh / 200), sum((price_eur_mwh / 200) ** 2)
        FROM weather_hourly_raw WHERE price_eur_mwh IS NOT NULL AND temperature_c NOT BETWEEN 7 AND 23
        GROUP BY run_id ORDER BY run_id""",
        data_dir,
    )
    actual = values(models.sampled_cost_estimate(spark, str(data_dir)))
    for row, (run_id, row_count, total_cost, sum_of_squares) in zip(
        actual, map(dict.values, exact.to_pylist()), strict=True
    ):
        assert row[:2] == (run_id, row_count)
        assert abs(row[2] - row_count / 10) <= 5 + 1.5 * row_count**0.5
        assert abs(row[3] - total_cost) <= 20 * sum_of_squares**0.5


def test_sampled_cost_ignores_row_order_and_scales_by_sampling_fraction(spark):
    one_euro_rows = [hour(time, 0, 200) for time in range(2000)]
    ((_, row_count, sample_size, estimate, std_error),) = actual = values(
        estimates.estimate_cost_from_sample(create_df(STAGING, one_euro_rows))
    )
    assert (row_count, estimate, std_error) == (
        2000,
        10 * sample_size,
        pytest.approx((90 * sample_size) ** 0.5),
    )
    assert (
        values(
            estimates.estimate_cost_from_sample(
                create_df(STAGING, one_euro_rows[::-1]).repartition(7)
            )
        )
        == actual
    )
    assert values(
        estimates.estimate_cost_from_sample(
            create_df(STAGING, one_euro_rows), Decimal(1)
        )
    ) == [("r1", 2000, 2000, 2000, 0)]


def test_climate_clusters_are_converged_compact_and_deterministic(
    spark, settings, data_dir
):
    actual = values(models.cluster_climate_zones(spark, str(data_dir)))
    matrix = np.array([row[1:] for row in actual])
    points = matrix[:, :2]
    zones = matrix[:, 2]
    assigned_centroids = matrix[:, 3:]
    centroids = np.unique(assigned_centroids, axis=0)
    assert len(centroids) == 4
    for zone, centroid in enumerate(centroids, start=1):
        assert (assigned_centroids[zones == zone] == centroid).all()
        assert np.linalg.norm(points[zones == zone].mean(axis=0) - centroid) <= 0.005
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) + 1 == zones
    ).all()
    assert ((points - assigned_centroids) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2

    settings(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert values(models.cluster_climate_zones(spark, str(data_dir))) == actual


def test_climate_features_ignore_out_of_range_and_null_temperatures(spark):
    staging_df = create_df(
        STAGING,
        [
            hour(0, 1, None),
            hour(1, 5),
            hour(2, 999),
            hour(3, None),
            hour(0, 999, location_id="b"),
        ],
    )
    assert values(climate.compute_climate_features(staging_df)) == [("a", 3, 2)]


@pytest.mark.parametrize(
    ("temperatures", "zones"),
    [
        ([], []),
        ([5, 5, 5], [1, 1, 1]),
        ([1, 1, 2, 3], [1, 1, 2, 3]),
        ([-50, 0, 0.01, 0.01, 0.02], [1, 2, 3, 3, 4]),
    ],
)
def test_zone_count_is_reduced_only_with_too_few_distinct_points(
    spark, temperatures, zones
):
    staging_df = create_df(
        STAGING,
        [
            hour(0, temperature, location_id=str(n))
            for n, temperature in enumerate(temperatures)
        ],
    )
    actual = values(
        climate.assign_climate_zones(climate.compute_climate_features(staging_df)),
        "mean_temp_c",
        "zone",
    )
    assert actual == list(zip(temperatures, zones))
