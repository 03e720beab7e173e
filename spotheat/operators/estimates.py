"""Fast approximate fleet-wide aggregates using mergeable sketches and sampling."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    shiftrightunsigned,
    sqrt,
    trunc,
    xxhash64,
)

from spotheat.functions.clock import month_of
from spotheat.functions.labels import ALL
from spotheat.functions.money import sum_where
from spotheat.functions.rules import DEFAULT_RULES, Rules
from spotheat.operators.marts import filter_priced_hours, with_date
from spotheat.tables import HOUR_KEY

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
SKETCH_BITS = 15


def estimate_savings_quantiles(
    daily_metrics: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of daily savings, per month and overall. Results are observed values, not interpolated."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        daily_metrics.withColumn("month", trunc("forecast_date", "month"))
        .rollup("month")
        .agg(
            count("*").alias("location_days"),
            percentile_approx("savings_eur", probabilities, QUANTILE_ACCURACY).alias(
                "savings_eur"
            ),
        )
    )
    return (
        quantiles.withColumn("percentile", lit(list(percentiles)))
        .select(
            _month_label(),
            "location_days",
            inline(arrays_zip("percentile", "savings_eur")),
        )
        .select("month", "percentile", "location_days", "savings_eur")
    )


def estimate_distinct_coverage(staging: DataFrame) -> DataFrame:
    """Estimate the number of distinct locations and location-hours in staging, per month and overall.

    Staging is scanned once and its rows are never shuffled: overall counts come from merging the monthly sketches.
    """
    sketch_keys = {
        "locations": ["location_id"],
        "location_hours": ["location_id", "forecast_time"],
    }
    monthly_sketches = (
        with_date(staging)
        .groupBy(trunc("forecast_date", "month").alias("month"))
        .agg(
            count("*").alias("staged_rows"),
            *(
                hll_sketch_agg(xxhash64(*key), SKETCH_BITS).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
    )
    estimates = monthly_sketches.rollup("month").agg(
        F.sum("staged_rows").alias("staged_rows"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_keys),
    )
    return estimates.select(_month_label(), "staged_rows", *sketch_keys)


def estimate_cost_from_sample(
    staging: DataFrame,
    share: Decimal = Decimal("0.1"),
    seed: int = 0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate each run's rule-based cost by sampling its action hours with probability ``share``.

    Returns the Horvitz-Thompson estimate and its standard error. Rows are sampled by key hash, so the
    sample is deterministic regardless of row order, partitioning or task retries.
    """
    if not 0 < share <= 1:
        raise ValueError("share must lie above 0 and at most at 1")
    key_hash = shiftrightunsigned(xxhash64(*HOUR_KEY, lit(seed)), 11)
    is_sampled = col("drawn")
    cost = rules.cost(col("price_eur_mwh"))
    variance = sum_where(is_sampled, cost * cost).cast("double") * float(
        (1 - share) / share**2
    )
    return (
        filter_priced_hours(staging)
        .filter(rules.acts())
        .withColumn("drawn", key_hash < int(share * 2**53))
        .groupBy("run_id")
        .agg(
            count("*").alias("action_hours"),
            count_if(is_sampled).alias("sampled_hours"),
            (sum_where(is_sampled, cost) / lit(share)).alias("estimated_cost_eur"),
            sqrt(variance).alias("standard_error_eur"),
        )
    )


def _month_label() -> Column:
    return coalesce(month_of("month"), lit(ALL)).alias("month")
