"""Test that table writes are atomic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from rxtrends.schemas import LONG, TEXT, build_schema
from rxtrends.session import create_local_dataframe
from rxtrends.sources.table import Table
from tests.support import get_file_stats, collect_sorted_tuples

SCHEMA = build_schema(key=TEXT, value=LONG)


@pytest.fixture(params=["one", "balanced", "as_held"])
def table(spark, tmp_path, request):
    return Table(
        spark, str(tmp_path / "my [own] table"), SCHEMA, "key", layout=request.param
    )


@pytest.fixture
def rows(spark):
    return lambda **values: create_local_dataframe(spark, values.items(), SCHEMA)


def test_new_table_is_empty(table):
    assert table.read().collect() == []
    assert (table.revisions(), table.unused_folders()) == ({}, [])


def test_partition_overwrite_preserves_other_partition_files(table, rows):
    table.replace_all(rows(a=1, b=2, c=3))
    stats_before = get_file_stats(table.root)
    table.replace(rows(a=10, d=40), {"a": 2, "b": 3, "d": 1})
    assert collect_sorted_tuples(table.read()) == [("a", 10), ("c", 3), ("d", 40)]
    assert collect_sorted_tuples(table.read(["b", "c", "z"])) == [("c", 3)]
    assert table.revisions() == {"a": 2, "b": 3, "c": 1, "d": 1}
    assert stats_before.items() <= get_file_stats(table.root).items()


def test_full_overwrite_drops_partitions_without_rows(table, rows):
    table.replace_all(rows(a=1, b=2))
    snapshot_df = table.read()
    table.replace_all(
        snapshot_df.where("key = 'a'").withColumn("value", col("value") + 1)
    )
    assert collect_sorted_tuples(table.read()) == [("a", 2)]
    assert collect_sorted_tuples(snapshot_df) == [("a", 1), ("b", 2)]
    assert len(table.unused_folders()) == 1


def test_failed_write_leaves_table_unchanged(table, rows, spark):
    table.replace_all(rows(a=1))
    failing_expr = when(col("id") == 3, raise_error("boom")).otherwise(col("id"))
    failing_df = spark.range(4).withColumns({"key": lit("a"), "value": failing_expr})
    with pytest.raises(Exception, match="boom"):
        table.replace(failing_df, {"a": 2})
    assert (collect_sorted_tuples(table.read()), table.revisions()) == (
        [("a", 1)],
        {"a": 1},
    )


def test_ignores_partially_written_pointer_file(table, rows):
    table.replace_all(rows(a=1))
    # Simulate a pointer file truncated by an interrupted write.
    Path(table.root, "published", "_draft-stopped").write_text('{"number": 2, "fol')
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="outside"):
        table.replace(rows(a=1, b=2), ["a"])
    assert table.revisions() == {}


def test_partition_values_support_special_characters(table, rows):
    values = {"0501": 1, "a/b=c%20": 2, "x*{y}": 3, "two words": 4}
    table.replace(rows(**values), list(values))
    assert dict(table.read().collect()) == values


def test_expire_removes_only_superseded_dirs_written_by_same_instance(
    spark, table, rows
):
    Table(spark, table.root, SCHEMA, "key").replace_all(rows(a=1))
    Path(table.root, "data", "notes").mkdir()
    table.replace_all(rows(a=2))
    other_writer_dirs = table.unused_folders()
    table.replace_all(rows(a=3, b=4))
    table.replace(rows(a=5), ["a"])
    (removed_dir,) = table.expire()
    assert (
        removed_dir not in other_writer_dirs
        and table.unused_folders() == other_writer_dirs
    )
    assert len(other_writer_dirs) == 2 and table.expire() == []
    assert collect_sorted_tuples(table.read()) == [("a", 5), ("b", 4)]


def test_balanced_layout_splits_large_partition_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    table = Table(session, str(tmp_path), SCHEMA, "key", layout="balanced")
    table.replace_all(
        session.range(0, 50_000, numPartitions=4).selectExpr("'a' key", "id value")
    )
    assert len(table.read().inputFiles()) > 1 and table.read().count() == 50_000
