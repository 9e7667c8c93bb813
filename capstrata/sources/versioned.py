"""Versioned Parquet tables with atomic commits.

Parquet cannot be updated in place, and overwriting a directory while reading it loses data. Each
commit is therefore written to a new ``version=N`` directory, which becomes visible once it has a
commit marker. A table supports one writer at a time. Earlier versions are retained for rollback
until the storage lifecycle rules expire them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from capstrata import schemas
from capstrata.filesystem import (
    exists,
    list_partition_values,
    read_text,
    touch,
    write_text,
)
from capstrata.operators.ordering import first_row_per_group
from capstrata.sources.inputs import create_empty_df

_COMMIT_MARKER = "_COMMITTED"
_METADATA_FILE = "_NOTE"


@dataclass(frozen=True)
class VersionedTable:
    """A table that serves its latest committed version, optionally partitioned by date."""

    spark: SparkSession
    path: str
    schema: StructType
    by_date: bool = False

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return sorted(
            map(
                int,
                list_partition_values(self.spark, self.path, "version", _COMMIT_MARKER),
            )
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read ``version``, or by default the latest version (empty before the first commit)."""
        committed_versions = self.versions()
        if version is None and not committed_versions:
            return create_empty_df(self.spark, self.schema)
        if version is not None and version not in committed_versions:
            raise ValueError(f"{self.path} has no committed version {version}")
        version_path = self.folder_of(
            committed_versions[-1] if version is None else version
        )
        return (
            self.spark.read.schema(self.schema)
            .parquet(version_path)
            .select(self.schema.names)
        )

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Commit ``df`` as ``version`` (by default the next one), overwriting any failed attempt."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        df = schemas.conform_to_schema(df, self.schema)
        writer = df.write.partitionBy("ds") if self.by_date else df.write
        writer.option("partitionOverwriteMode", "static").parquet(
            self.folder_of(version), "overwrite"
        )
        self.mark(version)
        return version

    def mark(self, version: int, metadata: str | None = None) -> None:
        """Write the optional ``metadata`` and the commit marker for a fully written version."""
        if metadata is not None:
            write_text(
                self.spark, f"{self.folder_of(version)}/{_METADATA_FILE}", metadata
            )
        touch(self.spark, f"{self.folder_of(version)}/{_COMMIT_MARKER}")

    def note(self, version: int) -> str | None:
        """Return a version's commit metadata, if any."""
        metadata_path = f"{self.folder_of(version)}/{_METADATA_FILE}"
        return (
            read_text(self.spark, metadata_path)
            if exists(self.spark, metadata_path)
            else None
        )

    def create_if_absent(self, df: DataFrame | None = None) -> None:
        """Create the table, empty or from ``df``, if it does not exist."""
        if not self.versions():
            self.commit(create_empty_df(self.spark, self.schema) if df is None else df)

    def folder_of(self, version: int) -> str:
        """Return the directory path of a version."""
        return f"{self.path}/version={version}"


class KeyedTable:
    """A merge-on-read table for streaming upserts, where each batch writes only its changed rows.

    Reads return the latest row per key. Once ``max_pending`` batches have accumulated, they are
    compacted into a full snapshot, which bounds the number of deltas a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        max_pending: int = 10,
    ) -> None:
        self.key = key
        self.max_pending = max_pending
        self._full = VersionedTable(spark, f"{path}/full", schema)
        self._changes = VersionedTable(spark, f"{path}/changes", schema)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        compacted_version, pending_batch_ids = self._pending()
        layers = (
            [self._full.read(compacted_version)]
            if compacted_version is not None
            else []
        )
        layers += [self._changes.read(batch_id) for batch_id in pending_batch_ids]
        if len(layers) < 2:
            return layers[0] if layers else self._full.read()
        combined_df, *delta_dfs = (
            df.withColumn("_layer", lit(i)) for i, df in enumerate(layers)
        )
        for df in delta_dfs:
            combined_df = combined_df.unionByName(df)
        return first_row_per_group(combined_df, self.key, [desc("_layer")]).drop(
            "_layer"
        )

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's changed rows, one per key. Replaying a batch is idempotent."""
        if batch_id in self._changes.versions():
            # Force evaluation: Spark commits a batch's streaming state only if the batch is computed.
            changes_df.write.format("noop").mode("append").save()
        else:
            self._changes.commit(changes_df, batch_id)
        _, pending_batch_ids = self._pending()
        if len(pending_batch_ids) >= self.max_pending:
            self._full.commit(self.read(), pending_batch_ids[-1])

    def _pending(self) -> tuple[int | None, list[int]]:
        """Return the last compacted batch id and the ids of the batches committed since."""
        compacted_version = max(self._full.versions(), default=None)
        return compacted_version, [
            v
            for v in self._changes.versions()
            if compacted_version is None or v > compacted_version
        ]
