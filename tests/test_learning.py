"""Tests for the ML models: holdout accuracy, data leakage and degenerate training sets."""

from __future__ import annotations

import math

import pytest

from spotheat.operators import history, learning
from spotheat.plans import models
from spotheat.tables import HOUR_KEY, RUNS, STAGING
from tests.comparison import assert_matches_sql
from tests.rows import at_hour, create_df, hour, run, values

HOLDOUT_SQL = """
    WITH versions AS (
        SELECT run_id, location_id, forecast_time, temperature_c::DOUBLE AS temperature_c,
            first_value(temperature_c::DOUBLE) OVER newest_first AS final_temp_c
        FROM weather_hourly_raw JOIN load_runs r USING (run_id)
        WHERE status = 'success' AND abs(temperature_c) <= 50
        WINDOW newest_first AS (PARTITION BY location_id, forecast_time ORDER BY r.fetched_at DESC, run_id DESC)
        QUALIFY row_number() OVER newest_first > 1 AND forecast_time > timezone('Europe/Tallinn', r.fetched_at)
    )
    SELECT * FROM versions QUALIFY forecast_time::DATE > max(forecast_time::DATE) OVER () - 7
"""

PRICE_ROLES_SQL = """
    SELECT forecast_time,
        CASE
            WHEN count(price_eur_mwh) = 0 THEN 'unpriced'
            WHEN forecast_time::DATE > max(if(count(price_eur_mwh) > 0, forecast_time::DATE, NULL)) OVER () - 28
                THEN 'test'
            ELSE 'train'
        END AS role,
        avg(price_eur_mwh) AS known_price_eur_mwh
    FROM weather_hourly_raw JOIN load_runs USING (run_id)
    WHERE status = 'success'
    GROUP BY forecast_time
"""


@pytest.fixture(params=["sf0.001", "sf0.01"])
def data_dir(request, data_root):
    return data_root / request.param


def test_corrected_forecasts_have_lower_mae_than_raw_forecasts(spark, data_dir):
    result = models.learn_forecast_correction(spark, str(data_dir))
    assert_matches_sql(result.drop("predicted_temp_c"), HOLDOUT_SQL, data_dir)
    pdf = result.toPandas()
    corrected_mae, raw_mae = (
        (pdf[name] - pdf.final_temp_c).abs().mean()
        for name in ("predicted_temp_c", "temperature_c")
    )
    assert corrected_mae <= 0.9 * raw_mae


def test_flip_risk_beats_constant_baseline_on_auc_and_brier_score(spark, data_dir):
    result = models.learn_action_flip_risk(spark, str(data_dir))
    flipped_expr = "(temperature_c < 7, temperature_c > 23) <> (final_temp_c < 7, final_temp_c > 23) AS flipped"
    expected_sql = f"SELECT {', '.join(HOUR_KEY)}, {flipped_expr} FROM ({HOLDOUT_SQL})"
    assert_matches_sql(result.drop("flip_probability"), expected_sql, data_dir)
    pdf = result.toPandas()
    num_positives = pdf.flipped.sum()
    num_negatives = (~pdf.flipped).sum()
    auc = (
        pdf.flip_probability.rank()[pdf.flipped].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert pdf.flip_probability.between(0, 1).all()
    assert auc >= 0.85
    assert ((pdf.flip_probability - pdf.flipped) ** 2).mean() < pdf.flipped.var(ddof=0)


def test_estimated_prices_beat_training_mean_baseline(spark, data_dir):
    result = models.learn_missing_prices(spark, str(data_dir))
    assert_matches_sql(
        result.drop("predicted_price_eur_mwh"), PRICE_ROLES_SQL, data_dir
    )
    pdf = result.toPandas()
    known_prices = pdf.known_price_eur_mwh
    is_test = pdf.role == "test"
    baseline_mae = (
        (known_prices[is_test] - known_prices[pdf.role == "train"].mean()).abs().mean()
    )
    assert pdf.predicted_price_eur_mwh.map(math.isfinite).all()
    assert (known_prices - pdf.predicted_price_eur_mwh)[
        is_test
    ].abs().mean() <= 0.8 * baseline_mae


def make_forecast_revisions(temps_by_hour):
    """Build forecast revisions from a mapping of hour to ``(early, final)`` temperatures."""
    staging_rows = [
        hour(time, value, run_id=run_id)
        for time, pair in temps_by_hour.items()
        for run_id, value in zip(("early", "final"), pair)
    ]
    return history.get_forecast_revisions(
        create_df(STAGING, staging_rows),
        create_df(RUNS, [run("early", -10), run("final", -5)]),
    )


def collect_predictions(temps_by_hour):
    temperatures = values(
        learning.correct_forecasts(make_forecast_revisions(temps_by_hour)),
        "predicted_temp_c",
    )
    return temperatures, values(
        learning.predict_flip_risks(make_forecast_revisions(temps_by_hour)),
        "flip_probability",
    )


def test_predictions_are_independent_of_holdout_labels_and_partitioning(
    spark, settings
):
    biased_temps = {
        time: (time % 13 + 2, time % 13 + time % 3 - 1) for time in range(200)
    }
    temperatures, risks = collect_predictions({**biased_temps, 1000: (8, 6)})
    assert temperatures == [pytest.approx(6, abs=0.5)] and risks[0] > 0.5
    settings(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert collect_predictions({**biased_temps, 1000: (8, 40)}) == (temperatures, risks)


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ({}, ([8], [0])),
        ({0: (15, 14), 1: (999, 3), 2: (3, None)}, ([7], [0])),
        ({0: (7, 6)}, ([7], [1])),
    ],
    ids=["nothing", "one steady example", "one flipped example"],
)
def test_degenerate_training_set_yields_finite_predictions(spark, training, expected):
    assert collect_predictions({**training, 1000: (8, 6)}) == expected


def test_predictions_are_empty_without_examples(spark):
    assert collect_predictions({-50: (1, 2)}) == ([], [])


def test_price_model_is_fitted_on_training_hours_only(spark):
    def collect_estimates(*staging_rows):
        estimates_df = learning.estimate_prices(
            create_df(STAGING, list(staging_rows)), create_df(RUNS, [run()])
        )
        return values(estimates_df, "forecast_time", "role", "predicted_price_eur_mwh")

    holdout_rows = hour(1000, 999, 500), hour(1001, 5, None)
    assert collect_estimates(*holdout_rows) == [
        (at_hour(1000), "test", None),
        (at_hour(1001), "unpriced", None),
    ]
    assert [row[1:] for row in collect_estimates(hour(0, None, 40), *holdout_rows)] == [
        ("train", 40),
        ("test", 40),
        ("unpriced", 40),
    ]
    assert collect_estimates() == []
