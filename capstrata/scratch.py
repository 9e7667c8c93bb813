"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from capstrata.filesystem import get_fs_and_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The folder of the enclosing ``scratch_space``, followed by the checkpoint folders created in that scope.
_job_folders: ContextVar[list[str] | None] = ContextVar("job_folders", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="capstrata-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/capstrata/{prefix}-{uuid4().hex}"


def new_scoped_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the enclosing ``scratch_space`` exits, or never if there is none."""
    job_folders = _job_folders.get()
    return (
        f"{job_folders[0]}/{uuid4().hex}"
        if job_folders
        else new_scratch_path(spark, "step")
    )


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Compute ``rows`` once by writing them to ``path`` or a ``new_scoped_scratch_path`` and reading them back.

    Parquet is used rather than ``checkpoint()`` because downstream steps usually read only a few columns.
    """
    spark = rows.sparkSession
    path = path or new_scoped_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike with ``materialize``, each partition remains a separate task and keeps its id.

    A Parquet scan packs small files into one task, largest first, which would break ordering across partitions.
    """
    spark = rows.sparkSession
    folder = get_scratch_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    checkpointed = rows.checkpoint()
    if job_folders := _job_folders.get():
        job_folders.append(
            checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed


def result_only(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate tables and shuffle files."""
    path = new_scoped_scratch_path(spark)
    with scratch_space(spark), early_shuffle_cleanup(spark):
        return materialize(compute(), path)


@contextmanager
def early_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as a query finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store everything materialized within the block in a new folder, and delete it on exit."""
    job_folders = [new_scratch_path(spark, "job")]
    token = _job_folders.set(job_folders)
    try:
        yield
    finally:
        _job_folders.reset(token)
        for folder in job_folders:
            filesystem, path = get_fs_and_path(spark, folder)
            filesystem.delete(path, True)
