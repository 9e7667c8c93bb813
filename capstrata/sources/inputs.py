"""Readers for the input tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from capstrata import schemas

INPUT_TABLES = {
    "market_runs": schemas.RUN_LOG,
    "api_pages": schemas.RESPONSE,
    "raw_records": schemas.RAW_RECORD,
    "market_quotes": schemas.QUOTE,
    "rerun_quotes": schemas.QUOTE,
    "stage_highcap": schemas.SNAPSHOT,
    "stage_lowcap": schemas.UNLABELLED_SNAPSHOT,
    "published_snapshots": schemas.SNAPSHOT,
    "asset_state": schemas.STATE,
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a file stream."""
    # A file stream requires a directory or a glob pattern, and this pattern also matches a single file.
    return stream_files(spark, f"{data_dir}/{{{table}.parquet}}", INPUT_TABLES[table])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that arrive under ``path``, optionally in micro-batches of about ``bytes_per_batch``."""
    # By default, a stream skips files more than a week older than the newest file it has seen.
    reader = (
        spark.readStream.schema(schema)
        .format(file_format)
        .option("maxFileAge", "36500d")
    )
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.load(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return schemas.conform_to_schema(spark.range(0).limit(0).drop("id"), schema)
