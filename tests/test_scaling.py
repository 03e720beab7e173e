"""Tests for the operators that spread large groups across tasks, and the shared checkpoint directory they use."""

from __future__ import annotations

import random
from itertools import groupby
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import desc, lit, repeat, spark_partition_id

from spotheat.operators.scaling import broadcast_if_small, with_position
from spotheat.session import get_shared_folder
from spotheat.tables import LOCATIONS
from tests.physical import get_physical_plan
from tests.rows import create_df, location, values


@pytest.fixture
def sites():
    rng = random.Random(0)
    counties = ["large"] * 8 + ["small", None]
    return [
        location(f"{n:04}", county=rng.choice(counties), display_order=rng.randrange(5))
        for n in range(900)
    ]


def test_positions_are_consecutive_across_partitions(spark, cluster_like, sites):
    ranked_df = with_position(
        create_df(LOCATIONS, sites), [desc("display_order"), "location_id"]
    )
    sorted_sites = sorted(sites, key=lambda site: -site["display_order"])
    assert values(ranked_df, "position", "location_id") == list(
        enumerate((s["location_id"] for s in sorted_sites), 1)
    )


def test_positions_restart_per_group_including_null_group(spark, cluster_like, sites):
    ranked_df = with_position(
        create_df(LOCATIONS, sites), ["display_order", "location_id"], within=["county"]
    )
    sorted_sites = sorted(
        sites, key=lambda site: (str(site["county"]), site["display_order"])
    )
    groups = (group for _, group in groupby(sorted_sites, lambda site: site["county"]))
    expected = [
        (site["location_id"], position)
        for group in groups
        for position, site in enumerate(group, 1)
    ]
    assert values(ranked_df, "location_id", "position") == sorted(expected)


def test_large_group_is_ranked_across_multiple_partitions(spark, settings, sites):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    ranked_df = with_position(
        create_df(LOCATIONS, sites), ["location_id"], within=["county"]
    )
    assert (
        max(values(ranked_df.groupBy(spark_partition_id()).count(), "count"))
        < len(sites) / 4
    )


@pytest.mark.parametrize(
    ("max_rows", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, max_rows, join):
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(10), max_rows), "id"
    )
    assert join in get_physical_plan(joined_df)
    assert joined_df.count() == 10


def test_skewed_key_is_split_when_lookup_is_too_large_to_broadcast(
    spark, cluster_like, settings
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS filler"
    )
    key_counts_df = skewed_df.groupBy("key").count()

    def uses_skew_join(lookup_df):
        joined_df = skewed_df.join(lookup_df, "key")
        assert joined_df.toArrow().num_rows == 90_000
        return "skew=true" in get_physical_plan(joined_df)

    assert uses_skew_join(broadcast_if_small(key_counts_df, max_rows=100))
    assert not uses_skew_join(key_counts_df)


def create_session(master, checkpoint_dir):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_shared_folder_uses_configured_checkpoint_dir():
    session = create_session("yarn", "hdfs:///shared/")
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert Path(get_shared_folder(create_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(create_session("yarn", None))


def test_lookup_over_byte_limit_is_not_broadcast(spark):
    lookup_df = spark.range(10).withColumn("name", repeat(lit("x"), 1000))
    assert "SortMergeJoin" in get_physical_plan(
        spark.range(100).join(broadcast_if_small(lookup_df, max_bytes=10_000), "id")
    )
