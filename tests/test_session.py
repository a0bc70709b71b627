"""Tests for the shared checkpoint directory and size-limited broadcast joins."""

from types import SimpleNamespace

import pytest

from rxtrends.session import broadcast_if_small, new_scratch_path, get_checkpoint_dir
from tests.support import get_physical_plan


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    session = spark.newSession()
    assert new_scratch_path(session, "x").startswith(get_checkpoint_dir(session))
    assert new_scratch_path(session, "x") != new_scratch_path(session, "x")


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcasts_only_within_row_limit(spark, max_rows, is_broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = session.range(100).join(
        broadcast_if_small(session.range(10), max_rows), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 10


def test_uses_skew_join_when_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skewed_df = session.range(0, 100_000, numPartitions=8).selectExpr(
        "least(id, 1000) AS key", "id"
    )
    joined_df = skewed_df.join(
        broadcast_if_small(skewed_df.groupBy("key").count(), max_rows=0), "key"
    )
    assert len(joined_df.toArrow()) == 100_000
    assert "skew=true" in get_physical_plan(joined_df)
