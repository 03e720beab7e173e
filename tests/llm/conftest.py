"""Fixtures for the corpus tests."""

from __future__ import annotations

import pytest

from spotheat.llm.exchange import FAN_OUT_SETTING


@pytest.fixture
def relayed(spark):
    """Force routing through relays, even with few blocks, for the duration of a test."""
    spark.conf.set(FAN_OUT_SETTING, 1)
    yield
    spark.conf.unset(FAN_OUT_SETTING)


@pytest.fixture(params=["direct", "relayed"])
def either_routing(request) -> None:
    """Run a test once without relays and once with them."""
    if request.param == "relayed":
        request.getfixturevalue("relayed")
