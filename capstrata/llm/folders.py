"""File system access for executor tasks and training jobs that have no Spark session."""

from pathlib import Path

from pyarrow import fs


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a local directory or a Spark-style HDFS, S3 or GCS URI."""
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(), "/" + str(
            Path(folder.removeprefix("file:")).absolute()
        ).lstrip("/")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
