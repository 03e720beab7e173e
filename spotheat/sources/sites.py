"""The default location master list for warehouses without one, and matching demo scenario plans."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from spotheat.functions.labels import DEFAULT_COUNTRY, DEFAULT_LOCATION_TYPE
from spotheat.tables import LOCATION_LIST, SCENARIO_PLANS

# Five Estonian towns: id, name, county, latitude, longitude and display order.
TOWNS = [
    ("tallinn", "Tallinn", "Harju maakond", "59.4370", "24.7536", 10),
    ("tartu", "Tartu", "Tartu maakond", "58.3776", "26.7290", 20),
    ("parnu", "Pärnu", "Pärnu maakond", "58.3859", "24.4971", 30),
    ("kohtla-jarve", "Kohtla-Järve", "Ida-Viru maakond", "59.3986", "27.2731", 40),
    ("kuressaare", "Kuressaare", "Saare maakond", "58.2520", "22.4869", 50),
]

# Daily demo schedule for each town: heating hours, ventilation hours and tariff offset.
DEMO_SCHEDULES = {
    "tallinn": (range(0, 5), range(13, 17), 0),
    "tartu": (range(0, 7), (), 2),
    "parnu": ((), range(11, 18), -2),
    "kohtla-jarve": (range(0, 8), range(14, 17), 4),
    "kuressaare": (range(4, 6), range(15, 19), -4),
}


def build_default_location_list(spark: SparkSession) -> DataFrame:
    """Build a location master list of the five default towns, all marked active."""
    rows = [
        (
            location_id,
            name,
            DEFAULT_COUNTRY,
            county,
            DEFAULT_LOCATION_TYPE,
            Decimal(lat),
            Decimal(lon),
            order,
            True,
        )
        for location_id, name, county, lat, lon, order in TOWNS
    ]
    return spark.createDataFrame(rows, LOCATION_LIST.schema)


def build_demo_plans(spark: SparkSession) -> DataFrame:
    """Build scenario plans that cover every action across the default towns, regardless of the weather."""
    rows = [
        (
            location_id,
            list(heating_hours),
            list(ventilation_hours),
            Decimal(tariff_offset),
        )
        for location_id, (
            heating_hours,
            ventilation_hours,
            tariff_offset,
        ) in DEMO_SCHEDULES.items()
    ]
    return spark.createDataFrame(rows, SCENARIO_PLANS.schema)
