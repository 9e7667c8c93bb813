"""Test that jobs write the same output after mid-task failures or the loss of completed shuffle files."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc, monotonically_increasing_id, sha2

from capstrata import Rules, Warehouse
from capstrata.operators.ordering import in_slices
from capstrata.plans.extraction import land_responses
from capstrata.plans.routing import merge_tiers, publish_quotes
from capstrata.plans.weekly_load import weekly_load
from capstrata.sources.inputs import read_input
from tests.builders import NOW
from tests.compare import rows_of
from tests.conftest import start_session


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it emits half of its first batch."""

    def inject_failure(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                raise OSError("the executor is gone")
            yield batch

    return df.mapInArrow(inject_failure, df.schema)


def land(table, warehouse):
    land_responses(table("api_pages"), warehouse)
    return warehouse.raw.read()


def publish(table, warehouse):
    publish_quotes(table("market_quotes"), warehouse, NOW, Rules(label_lowcap=True))
    return warehouse.both_zones()


def merge(table, warehouse):
    merge_tiers(table("stage_highcap"), table("stage_lowcap"), warehouse)
    return warehouse.both_zones()


def load(table, warehouse):
    weekly_load(table("raw_records"), warehouse, NOW)
    return warehouse.state.read()


@pytest.mark.parametrize("job", [land, publish, merge, load])
def test_task_retries_do_not_change_output(spark, hostile_dir, tmp_path, job):
    def read_table(name):
        return read_input(spark, hostile_dir, name)

    expected = rows_of(job(read_table, Warehouse(spark, str(tmp_path / "steady"))))
    assert expected
    assert (
        rows_of(
            job(
                lambda name: fail_first_task_attempt(read_table(name)),
                Warehouse(spark, str(tmp_path / "shaky")),
            )
        )
        == expected
    )


def in_own_session(check, scratch, *arguments):
    with start_session(scratch) as spark:
        check(spark, *arguments)


def check_slices_after_lost_shuffle_files(spark, hostile_dir):
    block_manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager()
    local_dirs = [
        Path(folder.getPath())
        for folder in block_manager.diskBlockManager().localDirs()
    ]

    def list_shuffle_files(shuffle_id="*"):
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob(f"shuffle_{shuffle_id}_*.data")
        }

    quotes_df = read_input(spark, hostile_dir, "market_quotes")
    sliced_df = in_slices(quotes_df, ["ds"], [desc("total_volume"), col("src_pos")])
    numbered_df = sliced_df.select(
        "ds", "src_pos", "_slice", monotonically_increasing_id()
    )
    existing_files = list_shuffle_files()
    expected = numbered_df.collect()
    (shuffle_id,) = {
        file.name.split("_")[1] for file in list_shuffle_files() - existing_files
    }
    lost_files = list_shuffle_files(shuffle_id)
    for file in lost_files:
        file.unlink()

    assert numbered_df.collect() == expected
    assert lost_files and len(list_shuffle_files(shuffle_id)) == len(lost_files)


def test_slices_are_recomputed_deterministically_after_shuffle_file_loss(
    hostile_dir, tmp_path
):
    """Run in a separate process because a fetch failure permanently removes a local session's only block manager."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(
            in_own_session, check_slices_after_lost_shuffle_files, tmp_path, hostile_dir
        ).result()


def test_large_results_can_be_collected_after_shuffle_file_loss(spark):
    """Task results over 1 MB are fetched through the block manager, which the previous test must leave intact."""
    digests_df = spark.range(100_000, numPartitions=1).select(
        sha2(col("id").cast("string"), 256)
    )
    assert digests_df.toArrow().num_rows == 100_000
