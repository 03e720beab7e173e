"""Regression models that predict the temperature, decision and price that later runs will report.

Each model is trained on historical data only and applied to the most recent, held-out days. Training
rows are pre-aggregated by feature values, so MLlib iterates over a weighted summary whose size does
not grow with the number of locations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    cos,
    count,
    date_sub,
    exp,
    greatest,
    least,
    lit,
    median,
    percentile,
    rint,
    sin,
    tanh,
    weekday,
    when,
)

from spotheat.functions.money import exact_mean
from spotheat.functions.rules import DEFAULT_RULES, Rules
from spotheat.operators import ledger
from spotheat.operators.history import flipped
from spotheat.operators.marts import with_date
from spotheat.operators.scaling import checkpoint, materialize
from spotheat.tables import HOUR_KEY

# Forecast errors grow with lead time and level off over about this many hours.
ERROR_GROWTH_HOURS = 48
# Cap on the margin to a threshold. Beyond it, all decisions are equally unlikely to flip.
SAFE_MARGIN_C = 6.0
# Round coefficients to this many decimals to mask nondeterministic summation order across tasks.
_WEIGHT_DECIMALS = 6


def split_train_test(
    revisions: DataFrame, test_days: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Split ``history.get_forecast_revisions`` rows with a positive lead time into train and test sets by date."""
    examples = materialize(with_date(revisions.filter(col("lead_hours") > 0)))
    last_date = examples.agg(F.max("forecast_date")).first()[0]
    is_test = col("forecast_date") > date_sub(lit(last_date).cast("date"), test_days)
    features_df = examples.withColumns(
        {"hour": F.hour("forecast_time"), "lead": ceil("lead_hours")}
    )
    return features_df.filter(~is_test), features_df.filter(is_test)


def correct_forecasts(revisions: DataFrame) -> DataFrame:
    """Return the test set forecasts with their bias-corrected temperature as ``predicted_temp_c``."""
    train_df, test_df = split_train_test(revisions)
    prediction = _fit_correction_model(train_df).alias("predicted_temp_c")
    return test_df.select(*HOUR_KEY, "temperature_c", "final_temp_c", prediction)


def predict_flip_risks(revisions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the test set forecasts with the probability that their action differs in the final forecast.

    The features combine the bias-corrected temperature's margin within its action band and the
    typical noise at its lead time.
    """
    train_df, test_df = split_train_test(revisions)
    corrected_temp = _fit_correction_model(train_df)
    lower_margin = corrected_temp - rules.heating_below_c
    upper_margin = rules.ventilation_above_c - corrected_temp
    band_margin = (
        when(rules.heats(), -lower_margin)
        .when(rules.ventilates(), -upper_margin)
        .otherwise(least(lower_margin, upper_margin))
    )
    model_columns = {
        "margin": rint(least(band_margin, lit(SAFE_MARGIN_C)) * 10) / 10,
        "growth": rint(_error_growth() * 10) / 10,
        "flipped": flipped(rules),
    }
    weighted_df = (
        train_df.withColumns(model_columns)
        .groupBy("margin", "growth", col("flipped").cast("double").alias("label"))
        .agg(count("*").alias("weight"))
    )
    margin, growth = col("margin"), col("growth")
    tanh_margin = tanh(margin / 2)
    features = [margin, tanh_margin, growth, tanh_margin * growth]
    log_odds = _fit_linear_predictor(
        LogisticRegression(regParam=1e-4, maxIter=30), weighted_df, features
    )
    probability = coalesce(1 / (1 + exp(-log_odds)), lit(0.0))
    return test_df.withColumns(model_columns).select(
        *HOUR_KEY, "flipped", probability.alias("flip_probability")
    )


def estimate_prices(
    staging: DataFrame,
    runs: DataFrame,
    test_days: int = 28,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate each forecast hour's price from the hour of day, a weekend flag and the mean fleet temperature.

    ``role`` marks each hour as ``train``, ``test`` or ``unpriced`` (no known price).
    """
    temperature = when(rules.plausible(), col("temperature_c"))
    known_price = col("known_price_eur_mwh")
    hours = checkpoint(
        with_date(staging.join(ledger.get_successful_runs(runs), "run_id", "left_semi"))
        .groupBy("forecast_date", "forecast_time")
        .agg(
            exact_mean(F.sum("price_eur_mwh"), count("price_eur_mwh"))
            .cast("double")
            .alias("known_price_eur_mwh"),
            exact_mean(F.sum(temperature), count(temperature))
            .cast("double")
            .alias("fleet_temp_c"),
        )
    )
    last_priced_date = (
        hours.filter(known_price.isNotNull()).agg(F.max("forecast_date")).first()[0]
    )
    is_test = col("forecast_date") > date_sub(
        lit(last_priced_date).cast("date"), test_days
    )
    role = (
        when(known_price.isNull(), "unpriced").when(is_test, "test").otherwise("train")
    )
    prediction = _fit_price_model(hours.filter(role == "train"))
    return hours.select(
        "forecast_time",
        role.alias("role"),
        known_price,
        prediction.alias("predicted_price_eur_mwh"),
    )


def _fit_correction_model(train_df: DataFrame) -> Column:
    """Fit the forecast error on hour of day and lead time, and return the bias-corrected temperature."""
    error = col("temperature_c") - col("final_temp_c")
    weighted_df = train_df.groupBy("hour", "lead").agg(
        exact_mean(F.sum(error), count("*")).cast("double").alias("label"),
        count("*").alias("weight"),
    )
    fourier_terms = _daily_fourier_terms(col("hour"), harmonics=2)
    growth = _error_growth()
    features = [growth, *fourier_terms, *(term * growth for term in fourier_terms)]
    expected_error = _fit_linear_predictor(
        LinearRegression(regParam=1e-3, solver="normal"), weighted_df, features
    )
    return col("temperature_c").cast("double") - coalesce(expected_error, lit(0.0))


def _fit_price_model(train_df: DataFrame) -> Column:
    """Fit weekday and weekend daily profiles plus a linear temperature term, and return the predicted price.

    Prices are clipped to the 1st and 99th percentiles, since rare spikes do not represent typical hours.
    """
    stats = train_df.agg(
        percentile("known_price_eur_mwh", 0.01).alias("low"),
        percentile("known_price_eur_mwh", 0.99).alias("high"),
        median("fleet_temp_c").alias("temperature"),
    ).first()
    clipped_price = greatest(
        lit(stats.low), least("known_price_eur_mwh", lit(stats.high))
    )
    weighted_df = train_df.withColumns({"label": clipped_price, "weight": lit(1)})
    fourier_terms = _daily_fourier_terms(F.hour("forecast_time"), harmonics=4)
    is_weekend = (weekday("forecast_date") >= 5).cast("double")
    temperature = coalesce("fleet_temp_c", lit(stats.temperature or 0.0))
    features = [
        temperature,
        is_weekend,
        *fourier_terms,
        *(term * is_weekend for term in fourier_terms),
    ]
    return _fit_linear_predictor(
        LinearRegression(regParam=1e-2, solver="normal"), weighted_df, features
    )


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    weighted_df: DataFrame,
    features: Sequence[Column],
) -> Column:
    """Fit ``label`` weighted by ``weight`` and return the linear predictor as a column, or null for empty input.

    Returning a plain column expression lets inference run inside Spark's generated code.
    """
    feature_vector = array_to_vector(array(*features)).alias("features")
    train_df = checkpoint(weighted_df.select("label", "weight", feature_vector))
    if train_df.isEmpty():
        return lit(None).cast("double")
    model = estimator.setWeightCol("weight").fit(train_df)
    intercept, *weights = (
        round(float(value), _WEIGHT_DECIMALS)
        for value in (model.intercept, *model.coefficients)
    )
    return sum(
        (feature * weight for feature, weight in zip(features, weights)), lit(intercept)
    )


def _daily_fourier_terms(hour: Column, harmonics: int) -> list[Column]:
    angles = [hour * (2 * math.pi * cycles / 24) for cycles in range(1, harmonics + 1)]
    return [trig_fn(angle) for angle in angles for trig_fn in (sin, cos)]


def _error_growth() -> Column:
    return 1 - exp(-col("lead") / ERROR_GROWTH_HOURS)
