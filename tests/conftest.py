"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from spotheat import Warehouse, build_session
from spotheat.tables import Table
from tests.physical import CLUSTER_LIKE_CONF


@pytest.fixture(scope="session")
def spark():
    conf = {
        # A time zone with different DST transitions exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xms2g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def cluster_like(settings) -> None:
    """Configure Spark to process small inputs like large ones for the duration of a test."""
    settings(CLUSTER_LIKE_CONF)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Inject a one-time failure after a job writes the given table but before it publishes it."""

    def inject_failure(table: Table) -> None:
        original_publish = Warehouse.publish

        def publish_or_fail(self, *drafts, **options):
            if any(draft.name == table.name for draft in drafts):
                monkeypatch.setattr(Warehouse, "publish", original_publish)
                raise InterruptedError("stopped by the test")
            original_publish(self, *drafts, **options)

        monkeypatch.setattr(Warehouse, "publish", publish_or_fail)

    return inject_failure
