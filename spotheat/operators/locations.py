"""The location dimension, synced from a master list. Attributes are overwritten (SCD Type 1); rows are never deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
)

from spotheat.functions import labels
from spotheat.tables import LOCATIONS

ATTRIBUTES = [column for column in LOCATIONS.columns if column not in LOCATIONS.key]
DEFAULT_DISPLAY_ORDER = 999


def filter_active(locations: DataFrame) -> DataFrame:
    """Return the active locations. A null ``is_active`` counts as inactive."""
    return locations.filter("is_active")


def display_order() -> list[Column | str]:
    """Return the sort order in which locations are displayed and requested."""
    return [asc_nulls_last("display_order"), "location_name", "location_id"]


def unlisted(locations: DataFrame, location_list: DataFrame) -> DataFrame:
    """Return the stored locations that are no longer in the master list."""
    return locations.join(location_list, "location_id", "left_anti")


def fill_defaults(locations: DataFrame) -> DataFrame:
    """Fill in defaults for empty strings and for nulls in rows that predate a column."""
    return locations.withColumns(
        {
            "country": labels.text_or_default("country", labels.DEFAULT_COUNTRY),
            "county": labels.text_or_default("county", labels.UNKNOWN_COUNTY),
            "location_type": labels.text_or_default(
                "location_type", labels.DEFAULT_LOCATION_TYPE
            ),
        }
    ).fillna({"display_order": DEFAULT_DISPLAY_ORDER, "is_active": False})


def apply_location_list(locations: DataFrame, location_list: DataFrame) -> DataFrame:
    """Upsert the master list into the dimension and mark unlisted locations as inactive."""
    deactivated = unlisted(locations, location_list).withColumn("is_active", lit(False))
    return fill_defaults(location_list.unionByName(deactivated))


def preview_sync_changes(
    locations: DataFrame, location_list: DataFrame, staging: DataFrame
) -> DataFrame:
    """Return the change a sync would make to each location, along with its staged row count."""
    stored = locations.select("location_id", struct(*ATTRIBUTES).alias("stored"))
    listed = location_list.select("location_id", struct(*ATTRIBUTES).alias("listed"))
    staged_counts = staging.groupBy("location_id").agg(count("*").alias("staged_rows"))
    changed_columns = labels.concat_matching_labels(
        {
            name: ~col(f"stored.{name}").eqNullSafe(col(f"listed.{name}"))
            for name in ATTRIBUTES
        }
    )
    outcome = (
        when(col("stored").isNull(), "new")
        .when(col("listed").isNull(), "unlisted")
        .when(changed_columns != "", "changed")
        .otherwise("same")
    )
    return (
        stored.join(listed, "location_id", "full")
        .join(staged_counts, "location_id", "left")
        .select(
            "location_id",
            outcome.alias("outcome"),
            when(outcome == "changed", changed_columns).alias("changed_columns"),
            coalesce("staged_rows", lit(0)).alias("staged_rows"),
        )
    )


def filter_known(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the rows whose location is in the dimension, active or not."""
    return df.join(locations, "location_id", "left_semi")


def with_attributes(
    df: DataFrame, locations: DataFrame, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Join the dimension's current ``attributes`` to ``df``, replacing any columns of the same name."""
    return df.drop(*attributes).join(
        locations.select("location_id", *attributes), "location_id", how
    )


def with_county(df: DataFrame, locations: DataFrame, how: str = "left") -> DataFrame:
    """Join ``county`` from the dimension, using a placeholder where it is missing."""
    enriched_df = with_attributes(df, locations, "county", how=how)
    return enriched_df.withColumn(
        "county", labels.text_or_default("county", labels.UNKNOWN_COUNTY)
    )


def covered(locations: DataFrame, df: DataFrame) -> DataFrame:
    """Return the locations with at least one row in ``df``."""
    return locations.join(
        df.select("location_id").distinct(), "location_id", "left_semi"
    )


def find_uncovered(locations: DataFrame, df: DataFrame) -> DataFrame:
    """Return the locations with no rows in ``df``."""
    return locations.join(
        df.select("location_id").distinct(), "location_id", "left_anti"
    )
