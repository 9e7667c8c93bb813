"""The current-state table, stored as full snapshots plus delta layers that are merged on read.

All versions are bucketed by id in the same way, so neither merging deltas into a snapshot nor
joining a load to the stored rows shuffles the table. Spark supports bucketing only through its
catalog, so the directory is registered as an external table with one partition per version.
"""

import hashlib
import json
import re
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, max_by, struct, when

from capstrata import schemas
from capstrata.filesystem import (
    count_files,
    exists,
    get_fs_and_path,
    qualify_path,
    read_text,
    write_text,
)
from capstrata.sources.inputs import create_empty_df
from capstrata.sources.versioned import VersionedTable

# Maximum number of rows whose ids are looked up with an IN filter.
MAX_LOOKUP_ROWS = 1_000

_STORED_SCHEMA = schemas.columns(schemas.TRACKED_STATE, is_removed=schemas.BOOLEAN)

# The file that stores the view's name, and the view property that identifies its source table.
_VIEW_FILE = "_VIEW"
_VIEW_PROPERTY = "capstrata.state"

# Use an anti join so that the full snapshot does not need sorting while the deltas are small.
_LAYERED_SQL = """
SELECT {columns} FROM (SELECT * FROM {table} WHERE version = {full})
LEFT ANTI JOIN (SELECT id FROM {table} WHERE version IN ({changes})) USING (id)
UNION ALL
SELECT {columns} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS age
    FROM {table} WHERE version IN ({changes})
) WHERE age = 1 AND is_removed IS NOT TRUE
"""


class _VersionMetadata(NamedTuple):
    """A version's ``layers`` (base snapshot first), loaded ``runs`` and number of ``buckets`` (0 if unbucketed)."""

    layers: Sequence[int] = ()
    runs: Sequence[str] = ()
    buckets: int = 0


def _resolve_row_for_version(metadata: _VersionMetadata) -> Column:
    """Aggregate an id's stored rows to the one visible in a version, or null if the id is absent or deleted."""
    row = struct(*schemas.TRACKED_STATE.names)
    version = col("version")
    return max_by(
        when(expr("is_removed IS NOT TRUE"), row),
        when(version.isin(*metadata.layers), version),
    )


class StateTable:
    """A table with one row per asset, committed atomically with its list of loaded runs.

    Each version is either a full snapshot or a delta. Readers merge the deltas into the latest
    snapshot, and more than ``max_pending`` deltas call for compaction with ``fold``. A new table
    has ``buckets`` buckets, defaulting to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_pending: int = 10,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.max_pending = max_pending
        self._first_buckets = buckets
        self._stored = VersionedTable(spark, path, _STORED_SCHEMA)
        self._own_versions: set[int] = set()

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        return self._stored.versions()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest or the given version. The result is empty before the first commit."""
        return self.tracked(version).drop("loaded_ds")

    def tracked(self, version: int | None = None) -> DataFrame:
        """Read the latest or the given version, including the ``loaded_ds`` column."""
        metadata = self._note(version)
        if not metadata.layers:
            return create_empty_df(self.spark, schemas.TRACKED_STATE)
        return self.spark.sql(self._select(metadata, schemas.TRACKED_STATE.names))

    def covering(self, df: DataFrame) -> DataFrame:
        """Return a superset of the ``tracked`` rows whose id appears in ``df``, for joining with it.

        For small inputs, the ids are pushed down as a filter to enable bucket pruning.
        Above ``MAX_LOOKUP_ROWS`` rows, the full table is read and the join does the filtering.
        """
        hex_ids = df.select(F.hex("id")).dropna().limit(MAX_LOOKUP_ROWS + 1).collect()
        if len(hex_ids) > MAX_LOOKUP_ROWS:
            return self.tracked()
        literals = ", ".join(f"STRING(X'{hex_id}')" for (hex_id,) in hex_ids)
        return self.tracked().filter(f"id IN ({literals})" if hex_ids else "false")

    def changes(
        self, from_version: int | None, to_version: int | None = None
    ) -> DataFrame:
        """Return the row-level diff from one version to another, in either direction; ``None`` means the latest.

        Each ``id`` whose ``tracked`` row differs has ``before`` and ``after`` images (null if absent)
        and an ``action`` of insert, update or delete. Versions that share a base snapshot are compared
        only on the ids written between them. There is no shuffle unless their bucket counts differ.
        """
        old = self._note(from_version)
        new = self._note(to_version)
        if old.buckets == new.buckets:
            layers_df = self._stacked(
                new._replace(layers=sorted({*old.layers, *new.layers}))
            )
        else:
            layers_df = self._stacked(old).union(self._stacked(new))
        if old.layers[0] == new.layers[0]:
            is_between_versions = col("version").isin(set(old.layers) ^ set(new.layers))
            layers_df = layers_df.join(
                layers_df.filter(is_between_versions).select("id"), "id", "left_semi"
            )
        compared_df = layers_df.groupBy("id").agg(
            _resolve_row_for_version(old).alias("before"),
            _resolve_row_for_version(new).alias("after"),
        )
        before, after = col("before"), col("after")
        action = (
            when(before.isNull(), "insert")
            .when(after.isNull(), "delete")
            .otherwise("update")
        )
        return compared_df.filter(~before.eqNullSafe(after)).select(
            "id", action.alias("action"), before, after
        )

    def loaded_runs(self, version: int | None = None) -> list[date]:
        """List the runs loaded as of a version. Each asset's row comes from the last of them that contains it."""
        return [date.fromisoformat(ds) for ds in self._note(version).runs]

    def is_full_copy(self, version: int) -> bool:
        """Return whether a version is a full snapshot, with no dependency on earlier versions."""
        return len(self._note(version).layers) == 1

    def rows_written(self, version: int) -> int:
        """Count the rows stored in a version's own files."""
        return self._stored.read(version).count()

    def is_due_for_folding(self) -> bool:
        """Return whether compaction is due because another delta would exceed ``max_pending``."""
        return len(self._note().layers) > self.max_pending

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's bucketing, so that a join on id does not shuffle the table."""
        return df.repartition(self._buckets(), "id")

    def create_if_absent(self, initial_df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, either empty or from ``initial_df``."""
        if not self.versions():
            self.commit(
                create_empty_df(self.spark, _STORED_SCHEMA)
                if initial_df is None
                else initial_df
            )

    def serve(self, name: str) -> None:
        """Expose the table as the SQL view ``name``, which every later commit from any job updates.

        The table is created if absent. Calling this again repairs a view that is missing from the catalog
        or a version behind after an interrupted commit. Raises ``ValueError`` if another object has the name.
        """
        if not re.fullmatch(r"\w+(\.\w+){0,2}", name, re.ASCII):
            raise ValueError(f"{name!r} is no plain table name")
        self.create_if_absent()
        self._move_view(name)
        write_text(self.spark, f"{self.path}/{_VIEW_FILE}", name)

    def commit(
        self, df: DataFrame, runs: Sequence[date] = (), buckets: int | None = None
    ) -> None:
        """Commit ``df`` as a full snapshot, with ``runs`` as its loaded runs."""
        self._commit(
            df, _VersionMetadata([], list(map(str, runs)), buckets or self._buckets())
        )

    def commit_changes(
        self,
        changes_df: DataFrame,
        runs: Sequence[date],
        allow_compaction: bool = False,
    ) -> None:
        """Upsert ``changes_df`` (one row per id) and delete the rows flagged ``is_removed``.

        Only these rows are written, unless compaction is due and ``allow_compaction`` is set.
        No version is created if ``changes_df`` is empty and the loaded runs are unchanged.
        """
        metadata = self._note()
        if metadata.layers and not (allow_compaction and self.is_due_for_folding()):
            self._commit(changes_df, metadata._replace(runs=list(map(str, runs))))
            return
        changes_df = schemas.conform_to_schema(changes_df, _STORED_SCHEMA)
        unchanged_df = self.tracked().join(
            self.aligned(changes_df.select("id")), "id", "left_anti"
        )
        self.commit(
            unchanged_df.unionByName(
                changes_df.filter("is_removed IS NOT TRUE").drop("is_removed")
            ),
            runs,
        )

    def restore(self, version: int) -> None:
        """Restore the rows and loaded runs of an earlier version, writing only the ids that differ.

        The restore is committed as a new version, so it is atomic for readers, visible to consumers
        of ``changes`` and can itself be rolled back. It is idempotent.
        """
        value_columns = [
            f"after.{name}" for name in schemas.TRACKED_STATE.names if name != "id"
        ]
        rollback_df = self.changes(None, version).select(
            "id", *value_columns, isnull("after").alias("is_removed")
        )
        self.commit_changes(rollback_df, self.loaded_runs(version))

    def fold(self, buckets: int | None = None) -> None:
        """Compact the table into one full snapshot, optionally rebucketing it. No-op if it already has that layout."""
        metadata = self._note()
        buckets = buckets or self._buckets()
        if metadata.layers and (len(metadata.layers), metadata.buckets) != (1, buckets):
            self.commit(self.tracked(), self.loaded_runs(), buckets)

    def expire_own_versions(self) -> None:
        """Delete the versions written by this instance that are older than the last two full snapshots.

        The table's first version is always retained as the baseline for rolling back loads. Versions
        from other writers are also retained; the store's lifecycle rules may expire them.
        """
        committed_versions = self.versions()
        base_version = min(self._note().layers, default=0)
        earlier_versions = [
            version for version in committed_versions if version < base_version
        ]
        min_retained_version = (
            self._note(earlier_versions[-1]).layers[0] if earlier_versions else 0
        )
        for version in sorted(
            self._own_versions.intersection(committed_versions[1:]), reverse=True
        ):
            if version < min_retained_version:
                table = self._declared(self._note(version).buckets)
                self.spark.sql(
                    f"ALTER TABLE {table} DROP IF EXISTS PARTITION (version = {version})"
                )
                filesystem, version_path = get_fs_and_path(
                    self.spark, self._stored.folder_of(version)
                )
                filesystem.delete(version_path, True)

    def _commit(self, df: DataFrame, base: _VersionMetadata) -> None:
        """Commit ``df`` as the next version, on top of the layers in ``base``."""
        version = max(self.versions(), default=-1) + 1
        self._write(
            schemas.conform_to_schema(df, _STORED_SCHEMA), version, base.buckets
        )
        if (
            not base.layers
            or base != self._note()
            or count_files(self.spark, self._stored.folder_of(version))
        ):
            self._stored.mark(
                version,
                json.dumps(base._replace(layers=[*base.layers, version])._asdict()),
            )
            self._own_versions.add(version)
        if exists(self.spark, f"{self.path}/{_VIEW_FILE}"):
            self._move_view(read_text(self.spark, f"{self.path}/{_VIEW_FILE}"))

    def _write(self, df: DataFrame, version: int, buckets: int) -> None:
        """Write one sorted file per bucket, overwriting any failed attempt. Bucketing requires ``saveAsTable``."""
        writer = (
            df.repartition(buckets, "id").write.bucketBy(buckets, "id").sortBy("id")
            if buckets
            else df.write
        )
        temp_table = f"capstrata_state_{self._identity()}_writing"
        version_path = qualify_path(self.spark, self._stored.folder_of(version))
        writer.saveAsTable(temp_table, "parquet", "overwrite", path=version_path)
        # The table is external, so dropping it keeps its files.
        self.spark.sql(f"DROP TABLE {temp_table}")

    def _move_view(self, name: str) -> None:
        """Point the view at the latest version. Alter rather than replace it, so readers never find it missing."""
        query = self._select(self._note(), schemas.STATE.names)
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(
                f"CREATE VIEW {name} TBLPROPERTIES ('{_VIEW_PROPERTY}' = '{self._identity()}') AS {query}"
            )
        elif (_VIEW_PROPERTY, self._identity()) in self.spark.sql(
            f"SHOW TBLPROPERTIES {name}"
        ).collect():
            self.spark.sql(f"ALTER VIEW {name} AS {query}")
        else:
            raise ValueError(
                f"the name {name} is taken by something other than the table at {self.path}"
            )

    def _select(self, metadata: _VersionMetadata, columns: Sequence[str]) -> str:
        """Build the SQL query that reads a version."""
        table, (base_version, *delta_versions) = (
            self._with_layers(metadata),
            metadata.layers,
        )
        template = (
            _LAYERED_SQL
            if delta_versions
            else "SELECT {columns} FROM {table} WHERE version = {full}"
        )
        return template.format(
            columns=", ".join(columns),
            table=table,
            full=base_version,
            changes=", ".join(map(str, delta_versions)),
        )

    def _stacked(self, metadata: _VersionMetadata) -> DataFrame:
        """Read the unmerged rows of all layers, each with its ``version``."""
        return self.spark.table(self._with_layers(metadata)).filter(
            col("version").isin(*metadata.layers)
        )

    def _with_layers(self, metadata: _VersionMetadata) -> str:
        """Register the table and its layer partitions, which another session may have written, and return its name."""
        table = self._declared(metadata.buckets)
        partitions = " ".join(
            f"PARTITION (version = {layer})" for layer in metadata.layers
        )
        self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
        return table

    def _declared(self, buckets: int) -> str:
        """Register the catalog table for versions with this bucket count, if needed, and return its name."""
        table = f"capstrata_state_{self._identity()}_{buckets}"
        bucket_clause = (
            f"CLUSTERED BY (id) SORTED BY (id) INTO {buckets} BUCKETS"
            if buckets
            else ""
        )
        location = (
            qualify_path(self.spark, self.path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({_STORED_SCHEMA.toDDL()}, version INT) USING parquet"
            f" PARTITIONED BY (version) {bucket_clause} LOCATION '{location}'"
        )
        return table

    def _identity(self) -> str:
        return hashlib.sha256(qualify_path(self.spark, self.path).encode()).hexdigest()[
            :16
        ]

    def _buckets(self) -> int:
        return (
            self._note().buckets
            or self._first_buckets
            or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def _note(self, version: int | None = None) -> _VersionMetadata:
        """Load a version's metadata, by default the latest. A version without any is an unbucketed full snapshot."""
        committed_versions = self.versions()
        if version is not None and version not in committed_versions:
            raise ValueError(f"{self.path} has no committed version {version}")
        if not committed_versions:
            return _VersionMetadata()
        version = committed_versions[-1] if version is None else version
        metadata_json = self._stored.note(version)
        return (
            _VersionMetadata(**json.loads(metadata_json))
            if metadata_json
            else _VersionMetadata([version], [])
        )
