"""Running totals of demand and cost per county, updated while a run's rows are still arriving."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from spotheat import tables
from spotheat.functions.money import sum_where
from spotheat.functions.rules import DEFAULT_RULES, Rules
from spotheat.operators.locations import fill_defaults, with_attributes
from spotheat.operators.marts import filter_usable_hours
from spotheat.operators.scaling import checkpoint, fits_broadcast
from spotheat.session import run_concurrently
from spotheat.sources.warehouse import Draft, Warehouse, get_partition_labels
from spotheat.streaming.runner import has_changed, publish_batches
from spotheat.tables import Table, required

COUNTY_COSTS = Table(
    "mart.county_daily_costs",
    [
        required("run_id", tables.TEXT),
        required("county", tables.TEXT),
        required("forecast_date", tables.DATE),
        required("forecast_hours", tables.BIGINT),
        required("heating_hours", tables.BIGINT),
        required("ventilation_hours", tables.BIGINT),
        required("rule_based_cost_eur", DecimalType(28, 5)),
        required("continuous_cost_eur", DecimalType(28, 5)),
    ],
    key=["run_id", "county", "forecast_date"],
    partitioning=tables.BY_FORECAST_WEEK,
)

_METRIC_FIELDS = COUNTY_COSTS.fields[len(COUNTY_COSTS.key) :]

# Metrics for locations that are not yet in the location dimension. Each batch appends its own rows.
UNPLACED_COSTS = Table(
    "monitor.unplaced_costs",
    [
        *(field for field in tables.DAILY.fields if field.name in tables.DAY_KEY),
        *_METRIC_FIELDS,
    ],
    key=tables.DAY_KEY,
)


def aggregate_location_costs(
    staging_df: DataFrame, rules: Rules = DEFAULT_RULES, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate hour counts and exact costs per run, location and date. Results are additive across batches."""
    return (
        filter_usable_hours(staging_df)
        .groupBy(*tables.DAY_KEY, *also_by)
        .agg(
            count("*").alias("forecast_hours"),
            count_if(rules.heats()).alias("heating_hours"),
            count_if(rules.ventilates()).alias("ventilation_hours"),
            rules.cost(sum_where(rules.acts(), "price_eur_mwh")).alias(
                "rule_based_cost_eur"
            ),
            rules.cost(F.sum("price_eur_mwh")).alias("continuous_cost_eur"),
        )
    )


def follow_costs(
    warehouse: Warehouse,
    staged: DataFrame,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Update ``COUNTY_COSTS`` from a stream of staged rows, adding each batch to the stored totals.

    Rows are attributed to their location's county at processing time. Metrics for unmatched locations stay in
    ``UNPLACED_COSTS`` until the dimension record arrives. If the county lookup can be broadcast, each task
    aggregates directly by county, so memory use and shuffle size do not grow with the number of locations.
    """

    def process_batch(batch_df: DataFrame) -> list[Draft]:
        counties_df = fill_defaults(warehouse.read(tables.LOCATIONS)).select(
            "location_id", "county"
        )
        if fits_broadcast(counties_df):
            daily_df = aggregate_location_costs(
                _assign_counties(batch_df, broadcast(counties_df)),
                rules,
                also_by=["county"],
            )
        else:
            daily_df = _assign_counties(
                aggregate_location_costs(batch_df, rules), counties_df
            )
        daily_df = daily_df.withColumns(
            {
                field.name: col(field.name).cast(field.dataType)
                for field in _METRIC_FIELDS
            }
        )
        write_unmatched = warehouse.append
        if has_changed(warehouse, "costs", [tables.LOCATIONS]):
            daily_df, write_unmatched = (
                daily_df.unionByName(
                    _assign_counties(warehouse.read(UNPLACED_COSTS), counties_df)
                ),
                warehouse.replace,
            )
        subtotals_df = checkpoint(_sum_by_county(daily_df, "location_id"))

        matched_df = subtotals_df.filter(col("county").isNotNull()).drop("location_id")
        affected_weeks = get_partition_labels(COUNTY_COSTS, matched_df)
        totals_df = _sum_by_county(
            warehouse.read(COUNTY_COSTS, affected_weeks).unionByName(matched_df)
        )
        return run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(COUNTY_COSTS, totals_df, affected_weeks),
            lambda: write_unmatched(
                UNPLACED_COSTS, subtotals_df.filter(col("county").isNull())
            ),
        )

    return publish_batches(
        warehouse, "costs", staged, process_batch, every, waits_for=[tables.LOCATIONS]
    )


def _assign_counties(df: DataFrame, counties_df: DataFrame) -> DataFrame:
    """Add ``county`` with a left join and set ``location_id`` to null on rows that have a county."""
    joined_df = with_attributes(df, counties_df, "county", how="left")
    return joined_df.withColumn(
        "location_id", when(col("county").isNull(), col("location_id"))
    )


def _sum_by_county(df: DataFrame, *also_by: str) -> DataFrame:
    return df.groupBy(*COUNTY_COSTS.key, *also_by).agg(
        *(F.sum(field.name).alias(field.name) for field in _METRIC_FIELDS)
    )
