"""Sync the location dimension with the master list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spotheat.errors import NoActiveLocations
from spotheat.jobs.publishing import publish_atomically
from spotheat.operators.constraints import require_constraints
from spotheat.operators.locations import filter_active, apply_location_list
from spotheat.sources.warehouse import Warehouse
from spotheat.tables import LOCATION_LIST, LOCATIONS


def sync_locations(warehouse: Warehouse, location_list: DataFrame) -> DataFrame:
    """Merge the master list into the dimension and return the result.

    A list with nulls or duplicate ids is rejected before anything is written.
    """
    require_constraints(location_list, LOCATION_LIST)
    publish_atomically(
        warehouse,
        lambda: warehouse.replace(
            LOCATIONS, apply_location_list(warehouse.read(LOCATIONS), location_list)
        ),
    )
    return warehouse.read(LOCATIONS)


def require_active_locations(locations: DataFrame) -> None:
    """Raise ``NoActiveLocations`` if no location is active."""
    if filter_active(locations).isEmpty():
        raise NoActiveLocations("The location dimension has no active row.")
