"""Compact the small files left in a date-partitioned zone by streaming and repeated writes.

Overwriting a partition is not atomic: the old files are deleted before the new ones are in place.
Rows are therefore first backed up to the zone's ``_compaction`` folder, which readers ignore. Each
attempt deletes its own backup on success and restores the zone from any left by interrupted attempts.
"""

import logging
from dataclasses import replace
from datetime import date
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from capstrata import schemas
from capstrata.filesystem import (
    count_files,
    get_fs_and_path,
    list_partition_values,
    touch,
)
from capstrata.operators.ordering import with_running_totals
from capstrata.operators.runs import (
    broadcast_if_small,
    is_in_dates,
    pin_to_driver,
    collect_distinct_dates,
)
from capstrata.scratch import materialize, scratch_space
from capstrata.sources.dated import DatedTable

log = logging.getLogger(__name__)

MAX_FILE_ROWS = 500_000

_BACKUP_FOLDER = "_compaction"
_COMPLETE, _SETTLED = "_COMPLETE", "_SETTLED"


def compact_runs(zone: DatedTable, max_file_rows: int = MAX_FILE_ROWS) -> DataFrame:
    """Compact each run of a Parquet zone into the fewest files of at most ``max_file_rows`` rows.

    Already compacted runs are skipped, and row order (file name, then row index) is preserved. A task
    handles at most a few output files per run. Returns ``files_before`` and ``files_after`` for
    each non-empty run. The zone must have no concurrent writers.
    """
    if zone.file_format != "parquet" or max_file_rows < 1:
        raise ValueError(
            "compaction needs a Parquet zone and room for at least one row per file"
        )
    _recover_interrupted_compactions(zone, max_file_rows)
    files_before: dict[date, int] = {}
    if zone.dates():
        with scratch_space(zone.spark):
            files = materialize(
                _with_file_metadata(zone.read()).groupBy("ds", "_file").count()
            )
            run_stats = (
                files.groupBy("ds").agg(F.sum("count"), F.max("count")).collect()
            )
            files_before = {
                ds: count_files(zone.spark, zone.path_of(ds)) for ds, _, _ in run_stats
            }
            dates_to_compact = [
                ds
                for ds, total_rows, largest_file_rows in run_stats
                if files_before[ds] != -(-total_rows // max_file_rows)
                or largest_file_rows > max_file_rows
            ]
            if dates_to_compact:
                _compact(
                    zone,
                    _with_row_index(
                        zone.read(dates_to_compact),
                        files.filter(is_in_dates(dates_to_compact)),
                    ),
                    max_file_rows,
                )
    file_counts = {
        "ds": pa.array(files_before, pa.date32()),
        "files_before": pa.array(files_before.values(), pa.int64()),
        "files_after": pa.array(
            [count_files(zone.spark, zone.path_of(ds)) for ds in files_before],
            pa.int64(),
        ),
    }
    return zone.spark.createDataFrame(pa.table(file_counts))


def compute_control_totals(snapshots: DataFrame) -> DataFrame:
    """Return the per-run totals that a rewrite must preserve: row count, distinct ids and total market cap."""
    return snapshots.groupBy("ds").agg(
        count("*").alias("n_rows"),
        count_distinct("id").alias("n_ids"),
        F.sum("market_cap").alias("total_market_cap"),
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias("_place"),
    )


def _with_row_index(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``_place``, the zero-based row index within each run, using per-file row counts to avoid sorting rows."""
    running_totals = with_running_totals(
        files, ["ds"], [col("_file")], {"so_far": "count"}
    )
    file_offsets = pin_to_driver(
        running_totals.select("_file", (col("so_far") - col("count")).alias("_start"))
    )
    joined = _with_file_metadata(df).join(broadcast_if_small(file_offsets), "_file")
    return joined.withColumn("_place", col("_start") + col("_place"))


def _compact(zone: DatedTable, indexed_rows: DataFrame, max_file_rows: int) -> None:
    backup = _get_backup_table(zone, uuid4().hex)
    backup.replace(indexed_rows)
    touch(zone.spark, f"{backup.path}/{_COMPLETE}")
    _rewrite(zone, backup, backup.dates(), max_file_rows)
    filesystem, backup_path = get_fs_and_path(zone.spark, backup.path)
    filesystem.delete(backup_path, True)


def _rewrite(
    zone: DatedTable, backup: DatedTable, dates: list[date], max_file_rows: int
) -> None:
    """Rewrite ``dates`` from the backup, repartitioning by output file so only a run's last file is undersized."""
    repartitioned = backup.read(dates).repartition(
        "ds", expr(f"_place DIV {max_file_rows}")
    )
    replace(zone, max_file_rows=max_file_rows).rearrange(
        repartitioned.sortWithinPartitions("ds", "_place"), dates
    )


def _get_backup_table(zone: DatedTable, start: str) -> DatedTable:
    schema = schemas.columns(zone.schema, _place=schemas.BIGINT)
    return DatedTable(zone.spark, f"{zone.path}/{_BACKUP_FOLDER}/start={start}", schema)


def _recover_interrupted_compactions(zone: DatedTable, max_file_rows: int) -> None:
    """Restore from leftover backups and mark them as settled. Deletion is left to storage lifecycle rules."""
    complete, settled = (
        set(
            list_partition_values(
                zone.spark, f"{zone.path}/{_BACKUP_FOLDER}", "start", marker
            )
        )
        for marker in (_COMPLETE, _SETTLED)
    )
    for attempt_id in sorted(complete - settled):
        backup = _get_backup_table(zone, attempt_id)
        if recoverable_dates := _find_recoverable_dates(zone, backup):
            _rewrite(zone, backup, recoverable_dates, max_file_rows)
        touch(zone.spark, f"{backup.path}/{_SETTLED}")
        log.warning(
            "restored %d runs from %s, which is no longer needed",
            len(recoverable_dates),
            backup.path,
        )


def _find_recoverable_dates(zone: DatedTable, backup: DatedTable) -> list[date]:
    """Return the dates that are partially written or missing backed-up rows, and contain no other rows.

    A partition that another job has since overwritten has rows absent from the backup, and one that
    it has cleared has a zero-row file. Neither must be restored.
    """
    dates = backup.dates()
    zone_rows = zone.read_unchecked(dates)
    backup_rows = backup.read().drop("_place")
    non_empty = collect_distinct_dates(zone_rows)
    overwritten = collect_distinct_dates(zone_rows.exceptAll(backup_rows))
    cleared = [
        ds
        for ds in dates
        if ds not in non_empty and count_files(zone.spark, zone.path_of(ds))
    ]
    return sorted(
        {
            *zone.commits.half_written(dates),
            *collect_distinct_dates(backup_rows.exceptAll(zone_rows)),
        }
        - {*overwritten, *cleared}
    )
