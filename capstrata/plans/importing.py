"""Import runs published by another producer into the processed zone."""

from collections.abc import Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame

from capstrata.operators.runs import join_per_run
from capstrata.plans.refusals import RunValidationResult, reject_invalid_runs
from capstrata.sources.run_folders import SPARK_ERRORS, RunFolders, integer_columns
from capstrata.sources.warehouse import Warehouse


def import_runs(root: str, warehouse: Warehouse) -> RunValidationResult:
    """Write the merged file of every run folder under ``root`` to the processed zone, cast to its schema.

    An imported run replaces its partition in both zones, and ``imports`` records which source columns
    were integers. A folder whose merged file is missing or unreadable is recorded in ``import_refusals``,
    and its existing partitions are left unchanged. Rows are written without a shuffle.
    """
    folders = RunFolders(warehouse.spark, root)
    file_schemas, errors = folders.inspect()
    try:
        warehouse.processed.replace(folders.read(file_schemas), file_schemas)
    except SPARK_ERRORS:
        # Corrupt file contents are rare, so only scan for them after a write has failed.
        if not (corrupt_dates := folders.damaged(file_schemas)):
            raise
        errors |= dict.fromkeys(corrupt_dates, "merged file unreadable")
        file_schemas = {
            ds: schema for ds, schema in file_schemas.items() if ds not in errors
        }
        warehouse.processed.replace(folders.read(file_schemas), file_schemas)
    warehouse.failed.clear(file_schemas)
    int_columns_by_date = {
        ds: integer_columns(schema) for ds, schema in file_schemas.items()
    }
    warehouse.imports.replace(
        _create_per_run_df(
            warehouse, int_columns_by_date, "integer_columns", pa.list_(pa.string())
        )
    )
    check_results = _create_per_run_df(
        warehouse, dict.fromkeys(file_schemas) | errors, "reason", pa.string()
    )
    return reject_invalid_runs(
        check_results.selectExpr("*", "INT(reason IS NOT NULL) AS n_faults"),
        warehouse.import_refusals,
    )


def read_imported_rows(warehouse: Warehouse) -> DataFrame:
    """Read imported runs from the processed zone, joined with the ``integer_columns`` of their source files."""
    return join_per_run(
        warehouse.processed.read(warehouse.imports.dates()), warehouse.imports.read()
    )


def _create_per_run_df(
    warehouse: Warehouse,
    values: Mapping[date, object],
    column_name: str,
    data_type: pa.DataType,
) -> DataFrame:
    columns = {
        "ds": pa.array(values, pa.date32()),
        column_name: pa.array(values.values(), data_type),
    }
    return warehouse.spark.createDataFrame(pa.table(columns))
