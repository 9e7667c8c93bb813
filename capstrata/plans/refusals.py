"""Record and log the runs rejected by a pipeline stage."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from capstrata.operators.runs import collect_dates, pin_to_driver
from capstrata.sources.dated import RunTable

log = logging.getLogger(__name__)


class RunValidationResult(NamedTuple):
    """The run dates accepted and rejected by a stage, each in ascending order."""

    accepted: list[date]
    refused: list[date]


def reject_invalid_runs(
    check_results: DataFrame, refusals_table: RunTable
) -> RunValidationResult:
    """Accept or reject runs based on their (ds, reason, n_faults), storing and logging the rejections.

    Any previous rejection of a run that is now accepted is cleared.
    """
    runs = pin_to_driver(check_results)
    invalid_runs = runs.filter(col("n_faults") > 0)
    refusals_table.replace(invalid_runs, collect_dates(runs))
    for run in sorted(invalid_runs.select("ds", "reason", "n_faults").collect()):
        log.warning("run %s refused: %s (%d at fault)", *run)
    return RunValidationResult(
        collect_dates(runs.filter(col("n_faults") == 0)), collect_dates(invalid_runs)
    )
