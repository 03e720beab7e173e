"""Tests for syncing the location dimension."""

from __future__ import annotations

import pytest

from spotheat.errors import ConstraintError
from spotheat.jobs.locations import sync_locations
from spotheat.sources.sites import build_default_location_list
from spotheat.tables import LOCATIONS
from tests.rows import create_df, location, reopen_warehouse, publish_tables, values


def test_sync_upserts_deactivates_and_fills_defaults(spark, warehouse):
    retired_location = location(
        "old-site", country="", county="", location_type=" ", display_order=None
    )
    publish_tables(
        warehouse, {LOCATIONS: [location("tartu", is_active=False), retired_location]}
    )
    synced = values(sync_locations(warehouse, build_default_location_list(spark)))
    assert [row[0] for row in synced] == [
        "kohtla-jarve",
        "kuressaare",
        "old-site",
        "parnu",
        "tallinn",
        "tartu",
    ]
    assert synced[2] == (
        "old-site",
        "OLD-SITE",
        "Eesti",
        "Täpsustamata",
        " ",
        58,
        25,
        999,
        False,
    )
    assert synced[5] == (
        "tartu",
        "Tartu",
        "Eesti",
        "Tartu maakond",
        "asula",
        58.3776,
        26.729,
        20,
        True,
    )
    assert (
        values(sync_locations(warehouse, build_default_location_list(spark))) == synced
    )


@pytest.mark.parametrize(
    ("listed", "rule"),
    [
        ([location("b"), location("b")], "key_unique_in_batch"),
        ([location("b", county=None)], "not_null_county"),
        ([location(None)], "not_null_location_id"),
    ],
)
def test_invalid_locations_are_rejected_before_writing(warehouse, listed, rule):
    publish_tables(warehouse, {LOCATIONS: [location("a")]})
    with pytest.raises(ConstraintError, match=rf"refused: {rule} \(1\)$"):
        sync_locations(warehouse, create_df(LOCATIONS, listed))
    assert values(
        reopen_warehouse(warehouse).read(LOCATIONS), "location_id", "is_active"
    ) == [("a", True)]
    assert warehouse.unused_folders(LOCATIONS) == []
