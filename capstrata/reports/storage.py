"""Partitions left incomplete or stale by interrupted writes or republished runs, found from commit records alone."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame

from capstrata.sources.dated import DatedTable
from capstrata.sources.warehouse import Warehouse

HALF_WRITTEN = "half_written"
STALE = "stale"
MISSING = "missing"

_FINDING_SCHEMA = pa.schema(
    {"table_name": pa.string(), "ds": pa.date32(), "condition": pa.string()}
)


def find_unfinished_dates(warehouse: Warehouse) -> DataFrame:
    """Return one row per table and date partition that needs work, with its ``condition``. Reads no data files.

    A partition is 'half_written' if a write to it was interrupted or is still in progress. In a derived
    table, such as the summaries, it is 'stale' if the upstream tables have changed since it was built,
    and 'missing' if it was never built.
    """
    findings = [
        {"table_name": name, "ds": ds, "condition": condition}
        for name, table in vars(warehouse).items()
        if isinstance(table, DatedTable)
        for ds, condition in _get_partition_conditions(table).items()
    ]
    return warehouse.spark.createDataFrame(
        pa.Table.from_pylist(findings, _FINDING_SCHEMA)
    )


def _get_partition_conditions(table: DatedTable) -> dict[date, str]:
    pending = {ds for source in table.follows for ds in source.dates()}.difference(
        table.commits.up_to_date()
    )
    stale = pending.intersection(table.dates())
    incomplete = table.commits.half_written()
    return (
        dict.fromkeys(pending, MISSING)
        | dict.fromkeys(stale, STALE)
        | dict.fromkeys(incomplete, HALF_WRITTEN)
    )
