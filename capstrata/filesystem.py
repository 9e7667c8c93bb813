"""File and directory utilities for any Hadoop-compatible file system."""

import hashlib
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

_DATA_FILE_GLOB = "[^._]*"
_PATH_CLASS = "org.apache.hadoop.fs.Path"


def get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``, using the session's configuration."""
    path = getattr(spark._jvm, _PATH_CLASS)(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _make_path_reader(spark: SparkSession) -> Callable[..., list[str]]:
    """Return a function that extracts the paths from a glob result of any size in three JVM calls."""
    stat_to_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
    wrap_array = getattr(spark._jvm, "scala.Predef").genericWrapArray

    def read_paths(statuses) -> list[str]:
        joined = (
            ""
            if statuses is None
            else wrap_array(stat_to_paths(statuses)).mkString("\0")
        )
        return joined.split("\0") if joined else []

    return read_paths


def list_partition_values(
    spark: SparkSession, root: str, column: str, required_entry: str = ""
) -> list[str]:
    """List the values of the ``column=value`` partitions under ``root``; empty if ``root`` does not exist.

    If ``required_entry`` is set, only include partitions containing a file or directory with that name.
    """
    filesystem, pattern = get_fs_and_path(spark, f"{root}/{column}=*/{required_entry}")
    matches = _make_path_reader(spark)(filesystem.globStatus(pattern))
    folders = (match.split("/")[-2 if required_entry else -1] for match in matches)
    return [folder.removeprefix(f"{column}=") for folder in folders]


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the non-hidden files under ``folder``, including empty ones, in a ``file`` column.

    Each directory is listed once, with no per-file metadata calls. Hadoop's recursive listings also
    fetch permissions, which spawns a process per file on a mounted disk. The paths are neither
    collected into Python nor embedded in the query plan.
    """
    sc = spark.sparkContext
    java = spark._jvm.java
    hadoop = spark._jvm.org.apache.hadoop.fs
    commons = spark._jvm.org.apache.commons.collections4
    collections = commons.CollectionUtils
    iterators = commons.IteratorUtils
    invoker = commons.TransformerUtils.invokerTransformer
    is_dir = commons.PredicateUtils.asPredicate(invoker("isDirectory"))
    filesystem, pattern = get_fs_and_path(spark, folder)
    files = java.util.ArrayList()
    statuses = filesystem.globStatus(pattern)
    if not statuses:
        raise FileNotFoundError(folder)
    while statuses:
        dirs = collections.select(
            iterators.toList(iterators.getIterator(statuses)),
            is_dir,
            java.util.ArrayList(),
            files,
        )
        paths = sc._gateway.new_array(hadoop.Path, len(dirs))
        java.lang.System.arraycopy(
            collections.collect(dirs, invoker("getPath")).toArray(),
            0,
            paths,
            0,
            len(dirs),
        )
        statuses = filesystem.listStatus(paths, hadoop.GlobFilter(_DATA_FILE_GLOB))
    paths_rdd = sc._jsc.parallelize(
        collections.collect(
            collections.collect(files, invoker("getPath")), invoker("toString")
        )
    ).rdd()
    paths_ds = spark._jsparkSession.createDataset(
        paths_rdd, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).toDF("file")


class SubfolderChangeDetector:
    """Cheaply detects changes to the data files in the subdirectories of ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._filesystem, self._root = get_fs_and_path(spark, root)
        self._path = getattr(spark._jvm, _PATH_CLASS)
        self._paths_of = _make_path_reader(spark)

    def footprint(self, folder: str) -> str:
        """Return a fingerprint: a hash of all file names plus the first file's size and name; empty if no files."""
        statuses = self._filesystem.globStatus(
            self._path(self._root, f"{folder}/{_DATA_FILE_GLOB}")
        )
        names = [path.rpartition("/")[2] for path in self._paths_of(statuses)]
        if not names:
            return ""
        digest = hashlib.sha256("/".join(names).encode()).hexdigest()[:16]
        return f"{digest}/{statuses[0].getLen()}/{names[0]}"

    def still_holds(self, folder: str, fingerprint: str) -> bool:
        """Check whether the file named in an earlier fingerprint still exists, without listing ``folder``."""
        name = fingerprint.rpartition("/")[2]
        return bool(name) and self._filesystem.exists(
            self._path(self._root, f"{folder}/{name}")
        )


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the data files directly under ``folder``, including those with no rows."""
    filesystem, pattern = get_fs_and_path(spark, f"{folder}/{_DATA_FILE_GLOB}")
    return len(filesystem.globStatus(pattern) or [])


def move_files(spark: SparkSession, folder: str, target: str) -> None:
    """Move newly written data files from ``folder`` into the ``target`` directory."""
    filesystem, pattern = get_fs_and_path(spark, f"{folder}/{_DATA_FILE_GLOB}")
    _, destination = get_fs_and_path(spark, target)
    filesystem.mkdirs(destination)
    for file in (status.getPath() for status in filesystem.globStatus(pattern) or []):
        if not filesystem.rename(file, destination.suffix(f"/{file.getName()}")):
            raise OSError(f"could not move {file.toString()} to {target}")


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or directory exists at ``location``."""
    filesystem, path = get_fs_and_path(spark, location)
    return filesystem.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, without a trailing slash."""
    filesystem, path = get_fs_and_path(spark, location)
    return filesystem.makeQualified(path).toString().rstrip("/")


def is_subpath(spark: SparkSession, location: str, folder: str) -> bool:
    """Check whether ``location`` is ``folder`` or a descendant of it, comparing fully qualified paths."""
    return f"{qualify_path(spark, location)}/".startswith(
        f"{qualify_path(spark, folder)}/"
    )


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file."""
    write_text(spark, location, "")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small text file."""
    filesystem, path = get_fs_and_path(spark, location)
    with closing(filesystem.create(path)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    filesystem, path = get_fs_and_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return stream.readAllBytes().decode()
