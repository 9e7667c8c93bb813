"""Tables with one ``ds=yyyy-MM-dd`` partition per run, where writes overwrite entire partitions."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from capstrata import schemas
from capstrata.filesystem import get_fs_and_path, move_files, list_partition_values
from capstrata.operators.runs import pin_to_driver, collect_distinct_dates
from capstrata.sources.commits import CommitRecord, PartialWriteError
from capstrata.sources.inputs import create_empty_df


def repartition_for_write(df: DataFrame) -> DataFrame:
    """Rebalance by ``ds`` so that a small run is written as one file and a large run as evenly sized files."""
    return df.hint("rebalance", "ds")


@dataclass(frozen=True)
class DatedTable:
    """A date-partitioned table with commit metadata, readable by any Parquet or JSON reader.

    The generations of the upstream tables in ``follows`` are recorded per partition to detect stale data.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    max_file_rows: int | None = None
    follows: tuple["DatedTable", ...] = ()

    @property
    def commits(self) -> CommitRecord:
        """The commit record, which tracks each partition's generation and whether its write completed."""
        return CommitRecord(
            self.spark, self.path, [table.commits for table in self.follows]
        )

    def path_of(self, ds: date) -> str:
        """Return the partition path for a run date."""
        return f"{self.path}/ds={ds.isoformat()}"

    def dates(self, holding: str = "") -> list[date]:
        """List the dates that have a partition directory, including empty partitions."""
        partition_values = list_partition_values(self.spark, self.path, "ds", holding)
        return sorted(map(date.fromisoformat, partition_values))

    def whole_dates(self) -> list[date]:
        """List the partition dates, excluding partially written partitions."""
        return sorted(set(self.dates()).difference(self.commits.half_written()))

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all partitions, or only ``dates`` without listing the files of other partitions.

        Raises ``PartialWriteError`` for a partially written partition, which would otherwise look like a complete run.
        """
        if partial_dates := self.commits.half_written(dates):
            raise PartialWriteError(
                f"a write to {self.path} has not finished {', '.join(map(str, partial_dates))}; repeat it"
            )
        return self.read_unchecked(dates)

    def read_unchecked(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read partitions without checking for partial writes. Intended for repairs."""
        existing_dates = set(self.dates())
        selected_dates = (
            existing_dates if dates is None else existing_dates.intersection(dates)
        )
        if not selected_dates:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        partition_paths = [self.path_of(ds) for ds in sorted(selected_dates)]
        return reader.load(partition_paths, self.file_format, mode="FAILFAST").select(
            self.schema.names
        )

    def replace(self, df: DataFrame, dates: Collection[date] = ()) -> None:
        """Overwrite the partitions present in ``df`` as a new generation, leaving other partitions unchanged.

        Any of ``dates`` with no rows in ``df`` is truncated, so a rerun with empty output leaves no
        stale data. There is no shuffle: row order is preserved, and each task writes one file per
        date it holds. Call ``repartition_for_write`` first if a date's rows are spread across tasks.
        """
        with self.commits.writing(dates) as get_unwritten_dates:
            self._write(df, ["ds"])
            # Use the files to find dates that received no rows, which avoids recomputing ``df``.
            self._empty(get_unwritten_dates())

    def rearrange(self, df: DataFrame, dates: Collection[date]) -> None:
        """Rewrite ``dates`` without changing their generations. ``df`` must hold exactly their committed rows."""
        with self.commits.writing(dates, same_rows=True):
            self._write(df, ["ds"])

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to its partitions in new files, as a new generation."""
        # Spark's own append would also commit files that an interrupted append left in its temporary directory.
        staging_dir = f"{self.path}/_appending-{uuid4().hex}"
        try:
            self._writer(df).partitionBy("ds").save(staging_dir, self.file_format)
            dates = [
                date.fromisoformat(ds)
                for ds in list_partition_values(self.spark, staging_dir, "ds")
            ]
            if self.commits.half_written(dates):
                raise PartialWriteError(
                    f"a half-written date of {self.path} can only be replaced"
                )
            with self.commits.writing(dates):
                for ds in dates:
                    move_files(self.spark, f"{staging_dir}/ds={ds}", self.path_of(ds))
        finally:
            filesystem, path = get_fs_and_path(self.spark, staging_dir)
            filesystem.delete(path, True)

    def clear(self, dates: Collection[date]) -> None:
        """Truncate the given partitions, which a dynamic partition overwrite cannot do."""
        if (
            set(self.dates()).intersection(dates)
            or dates
            and self.commits.half_written(dates)
        ):
            with self.commits.writing(dates):
                self._empty(dates)

    def _empty(self, dates: Collection[date]) -> None:
        if set(self.dates()).intersection(dates):
            empty_df = create_empty_df(self.spark, self.schema).drop("ds")
            for ds in collect_distinct_dates(self.read_unchecked(dates)):
                empty_df.write.save(
                    self.path_of(ds), self.file_format, mode="overwrite"
                )

    def _write(self, df: DataFrame, partition_columns: list[str]) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition_columns).save(
            self.path, self.file_format, mode="overwrite"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = schemas.conform_to_schema(df, self.schema).write
        return (
            writer.option("maxRecordsPerFile", self.max_file_rows)
            if self.max_file_rows
            else writer
        )


class RunTable(DatedTable):
    """A date-partitioned table with only a few rows per run, such as a log or a summary."""

    def replace(self, df: DataFrame, dates: Collection[date] = ()) -> None:
        """Overwrite partitions like ``DatedTable.replace``, computing ``df`` once and writing its files in parallel."""
        pinned_df = pin_to_driver(schemas.conform_to_schema(df, self.schema))
        if populated_dates := collect_distinct_dates(pinned_df):
            super().replace(pinned_df, {*dates, *populated_dates})
        else:
            self.clear(dates)


class ArrivalLog(DatedTable):
    """A log of all rows received from a stream, partitioned by date and micro-batch.

    Steps that need a complete run read its partition instead of buffering rows in streaming
    state, so late rows are never dropped. A replayed batch overwrites its own partitions.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        super().__init__(spark, path, schemas.columns(schema, batch=schemas.BIGINT))

    def record(self, batch_df: DataFrame, batch_id: int) -> list[date]:
        """Write one micro-batch and return the affected dates."""
        self._write(batch_df.withColumn("batch", lit(batch_id)), ["ds", "batch"])
        return self.dates(holding=f"batch={batch_id}")
