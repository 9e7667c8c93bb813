"""Reader for an external producer's runs: one ``yyyy-MM-dd`` directory each, with a merged file whose schema varies.

The producer infers column types from the data, so a numeric column can be a 64-bit integer in one
file and a double in the next, and no single schema can read them all.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, regexp_extract, when
from pyspark.sql.types import IntegralType, NumericType, StructType

from capstrata import schemas
from capstrata.filesystem import exists, get_fs_and_path
from capstrata.functions.times import to_utc_time
from capstrata.sources.inputs import create_empty_df

MERGED_FILE = "processed.parquet"
SPARK_ERRORS = (PySparkException, Py4JJavaError)

_NUMERIC_COLUMNS = sorted(
    field.name for field in schemas.SNAPSHOT if isinstance(field.dataType, NumericType)
)
_MAX_CONCURRENT_FILES = 8


@dataclass(frozen=True)
class RunFolders:
    """Read-only access to the run directories under ``root``."""

    spark: SparkSession
    root: str

    def file_of(self, ds: date, name: str = MERGED_FILE) -> str:
        """Return the path of a run's file, by default the merged file. The sibling tier files duplicate its rows."""
        return f"{self.root.rstrip('/')}/{ds.isoformat()}/{name}"

    def dates(self) -> list[date]:
        """List the run dates parsed from the directory names, oldest first."""
        filesystem, root = get_fs_and_path(self.spark, self.root)
        dates = []
        for name in (
            entry.getPath().getName()
            for entry in filesystem.listStatus(root)
            if entry.isDirectory()
        ):
            with suppress(ValueError):
                if (ds := date.fromisoformat(name)).isoformat() == name:
                    dates.append(ds)
        return sorted(dates)

    def inspect(self) -> tuple[dict[date, StructType], dict[date, str]]:
        """Return the footer schema of each valid merged file and an error message for every other run."""

        def read_schema_or_error(ds: date) -> StructType | str:
            if not exists(self.spark, self.file_of(ds)):
                return "merged file absent"
            try:
                schema = self.spark.read.parquet(self.file_of(ds)).schema
            except SPARK_ERRORS:
                return "merged file unreadable"
            missing_columns = [
                name
                for name in schemas.UNLABELLED_SNAPSHOT.names
                if name not in ["ds", *schema.names]
            ]
            return (
                f"merged file lacks {', '.join(missing_columns)}"
                if missing_columns
                else schema
            )

        results = _run_concurrently(read_schema_or_error, self.dates())
        errors = {ds: error for ds, error in results.items() if isinstance(error, str)}
        return {
            ds: schema for ds, schema in results.items() if ds not in errors
        }, errors

    def read(self, schemas_by_date: Mapping[date, StructType]) -> DataFrame:
        """Read the given runs as snapshots, using one scan per distinct file schema."""
        paths_by_schema = defaultdict(list)
        for ds, schema in schemas_by_date.items():
            paths_by_schema[schema].append(self.file_of(ds))
        scans = (
            _conform_to_snapshot_schema(self.spark.read.schema(schema).parquet(*paths))
            for schema, paths in paths_by_schema.items()
        )
        return reduce(
            DataFrame.unionByName, scans, create_empty_df(self.spark, schemas.SNAPSHOT)
        )

    def damaged(self, schemas_by_date: Mapping[date, StructType]) -> list[date]:
        """Return the runs whose file has a valid footer but unreadable rows. This scans each file in full."""

        def is_corrupt(ds: date) -> bool:
            try:
                self.read({ds: schemas_by_date[ds]}).write.save(
                    format="noop", mode="append"
                )
            except SPARK_ERRORS:
                return True
            return False

        return [
            ds
            for ds, failed in _run_concurrently(is_corrupt, schemas_by_date).items()
            if failed
        ]


def integer_columns(schema: StructType) -> list[str]:
    """Return the numeric snapshot columns that ``schema`` stores as integers, in alphabetical order."""
    return [
        name
        for name in _NUMERIC_COLUMNS
        if name in schema.names and isinstance(schema[name].dataType, IntegralType)
    ]


def _conform_to_snapshot_schema(df: DataFrame) -> DataFrame:
    ds = regexp_extract(
        "_metadata.file_path", rf".*/(\d{{4}}-\d\d-\d\d)/{MERGED_FILE}", 1
    )
    converted_columns = {"ds": ds}
    if df.schema["api_last_updated"].dataType == schemas.INSTANT:
        converted_columns["api_last_updated"] = to_utc_time(col("api_last_updated"))
    if dict(df.dtypes).get("volume_rank") == "double":
        converted_columns["volume_rank"] = when(
            ~isnan("volume_rank"), col("volume_rank")
        )
    return schemas.conform_to_schema(
        df.withColumns(converted_columns), schemas.SNAPSHOT
    )


def _run_concurrently[T](
    func: Callable[[date], T], dates: Collection[date]
) -> dict[date, T]:
    """Run ``func`` for each date in a thread pool, since one single-file Spark job would underutilize the cluster."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        return dict(zip(dates, pool.map(func, dates), strict=True))
