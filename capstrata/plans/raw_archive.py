"""Import another producer's raw archive, which has one JSON array per run in ``yyyy-MM-dd/raw.json``."""

import logging

from pyspark.sql.functions import col, when

from capstrata.filesystem import exists
from capstrata.operators.runs import (
    collect_dates,
    is_in_dates,
    pin_to_driver,
    dates_to_runs,
)
from capstrata.plans.refusals import RunValidationResult, reject_invalid_runs
from capstrata.scratch import scratch_space
from capstrata.sources.array_files import run_date_from_path
from capstrata.sources.json_arrays import read_json_arrays
from capstrata.sources.run_folders import RunFolders
from capstrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_FILE = "raw.json"


def import_archive(root: str, warehouse: Warehouse) -> RunValidationResult:
    """Land every element of every run under ``root`` unmodified, with its array index as ``src_pos``.

    Files of any size are read with one task per byte range. An imported run overwrites its raw zone
    partition even if it is empty, and ``archive_imports`` records its element count. A run whose
    file is missing or is not a single complete array is recorded in ``archive_refusals``, and its
    existing partition is left unchanged. The archive is never modified.
    """
    spark = warehouse.spark
    folders = RunFolders(warehouse.spark, root)
    dates = folders.dates()
    existing_files = {
        ds: path for ds in dates if exists(spark, path := folders.file_of(ds, RAW_FILE))
    }
    reason = when(
        is_in_dates(existing_files), "raw file is not one complete array"
    ).otherwise("raw file absent")
    with scratch_space(spark):
        files, elements = read_json_arrays(
            spark, list(existing_files.values()), ds=run_date_from_path()
        )
        element_counts = pin_to_driver(
            dates_to_runs(spark, dates).join(files, "ds", "left")
        )
        check_results = element_counts.withColumns(
            {"reason": reason, "n_faults": col("n_elements").isNull().cast("int")}
        )
        validation = reject_invalid_runs(check_results, warehouse.archive_refusals)
        warehouse.raw.replace(
            elements.withColumnRenamed("pos", "src_pos"), validation.accepted
        )
    warehouse.archive_imports.replace(
        element_counts.filter(is_in_dates(validation.accepted))
    )
    for ds in collect_dates(element_counts.filter(col("n_elements") == 0)):
        log.warning("run %s was archived as an empty array", ds)
    return validation
