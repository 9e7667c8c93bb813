"""Tests for date-partitioned, versioned and keyed tables, and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from capstrata import Warehouse, schemas
from capstrata.scratch import (
    checkpoint_partitions,
    materialize,
    scratch_space,
    get_scratch_root,
)
from capstrata.sources.dated import ArrivalLog, DatedTable, RunTable
from capstrata.sources.versioned import KeyedTable, VersionedTable
from tests.builders import make_df, week
from tests.compare import rows_of

SCHEMA = schemas.columns(schemas.RUN, x=schemas.INT)


def make_dated_df(spark, *rows):
    return make_df(spark, ({"ds": week(n), "x": x} for n, x in rows), SCHEMA)


def inject_task_failure(df):
    """Return a DataFrame that raises when a task evaluates a row whose `x` is not negative."""
    return df.repartition(2).withColumn(
        "x", when(col("x") < 0, col("x")).otherwise(raise_error("lost"))
    )


@pytest.mark.parametrize(
    ("kind", "file_format"),
    [(DatedTable, "json"), (DatedTable, "parquet"), (RunTable, "parquet")],
)
def test_replace_overwrites_only_target_partitions(spark, tmp_path, kind, file_format):
    table = kind(spark, str(tmp_path / "table"), SCHEMA, file_format)
    assert rows_of(table.read()) == []
    table.replace(make_dated_df(spark, (0, 1), (1, 2), (1, 3), (2, 4)))
    original_files = sorted(Path(table.path_of(week(0))).iterdir())

    table.replace(make_dated_df(spark, (1, None)), [week(1), week(2), week(3)])

    assert rows_of(table.read()) == [(week(0), 1), (week(1), None)]
    assert rows_of(table.read([week(1), week(9)])) == [(week(1), None)]
    assert sorted(Path(table.path_of(week(0))).iterdir()) == original_files


def test_failed_write_leaves_partitions_unchanged(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_dated_df(spark, (0, 1), (1, 2)))
    with pytest.raises(PySparkException):
        table.replace(
            inject_task_failure(make_dated_df(spark, (0, -5), (0, 5))),
            [week(0), week(1)],
        )
    assert rows_of(table.read()) == [(week(0), 1), (week(1), 2)]


@pytest.mark.parametrize("by_date", [False, True])
def test_version_commits_are_atomic(spark, tmp_path, by_date):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, by_date)
    table.create_if_absent(make_dated_df(spark, (0, 1), (1, 2)))
    table.create_if_absent()
    with pytest.raises(PySparkException):
        table.commit(inject_task_failure(table.read()))
    make_dated_df(spark, (5, 5)).write.partitionBy("ds").parquet(
        str(tmp_path / "version=1"), mode="overwrite"
    )
    assert rows_of(table.read()) == [(week(0), 1), (week(1), 2)]

    table.commit(table.read().withColumn("x", col("x") * 10))

    assert rows_of(table.read()) == [(week(0), 10), (week(1), 20)]
    assert rows_of(table.read(version=0)) == [(week(0), 1), (week(1), 2)]
    with pytest.raises(ValueError, match="no committed version"):
        table.read(version=2)


def test_keyed_table_returns_latest_rows_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["ds"], max_pending=3)
    expected = {}
    for batch_id, changes in enumerate(
        [[(0, 1), (1, 1)], [(1, None)], [(2, 3)], [], [(0, 5)]]
    ):
        table.apply(make_dated_df(spark, *changes), batch_id)
        table.apply(make_dated_df(spark, *changes), batch_id)
        expected |= {week(n): x for n, x in changes}
        assert dict(rows_of(table.read())) == expected
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_replayed_batch_is_logged_once(spark, tmp_path):
    log = ArrivalLog(spark, str(tmp_path), SCHEMA)
    assert log.record(make_dated_df(spark, (0, 1), (1, 2)), 0) == [week(0), week(1)]
    assert (
        log.record(make_dated_df(spark, (1, 3)), 1)
        == log.record(make_dated_df(spark, (1, 3)), 1)
        == [week(1)]
    )
    assert log.record(make_dated_df(spark), 2) == []
    assert rows_of(log.read([week(1)])) == [(week(1), 2, 0), (week(1), 3, 1)]


def test_scratch_space_cleans_up_only_its_own_files(spark):
    def materialize_to_file(df):
        return Path(materialize(df).inputFiles()[0].removeprefix("file:"))

    unscoped_file = materialize_to_file(spark.range(1))
    with scratch_space(spark):
        outer_file = materialize_to_file(spark.range(1))
        with scratch_space(spark):
            inner_file = materialize_to_file(spark.range(1))
        assert outer_file.exists() and not inner_file.exists()
    assert unscoped_file.exists() and not outer_file.exists()
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_space_cleans_up_only_its_own_checkpoints(spark):
    unscoped_df = checkpoint_partitions(spark.range(3))
    scratch_root = Path(get_scratch_root(spark))
    existing_checkpoints = set(scratch_root.glob("*/rdd-*"))
    with scratch_space(spark):
        checkpoint_partitions(spark.range(3))
        assert set(scratch_root.glob("*/rdd-*")) > existing_checkpoints
    assert (
        set(scratch_root.glob("*/rdd-*")) == existing_checkpoints
        and unscoped_df.count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_zone_paths_can_be_overridden(spark):
    warehouse = Warehouse(spark, "s3a://lake/market/", failed="s3a://quarantine/market")
    assert warehouse.processed.path == "s3a://lake/market/processed"
    assert warehouse.failed.path == "s3a://quarantine/market"
    with pytest.raises(ValueError, match="faild"):
        Warehouse(spark, "s3a://lake/market", faild="s3a://quarantine/market")


def test_replace_evaluates_input_once(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, [{"ds": week(n), "x": n} for n in range(3)], SCHEMA))
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(batch.num_rows)
            yield batch

    table.replace(
        make_df(spark, [{"ds": week(0), "x": 9}], SCHEMA).mapInArrow(
            count_rows, SCHEMA
        ),
        [week(0), week(1)],
    )
    assert rows_evaluated.value == 1
    assert sorted(rows_of(table.read())) == [(week(0), 9), (week(2), 2)]
