"""Extract data from the market service, its response log or files into the raw zone."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error

from capstrata.operators.ordering import with_running_totals
from capstrata.operators.pages import (
    deduplicate_responses,
    compute_page_totals,
    pages_to_records,
    with_element_counts,
)
from capstrata.operators.runs import (
    collect_dates,
    is_in_dates,
    pin_to_driver,
    materialize_join_side,
)
from capstrata.plans.refusals import RunValidationResult, reject_invalid_runs
from capstrata.scratch import materialize, scratch_space
from capstrata.sources.array_files import read_array_files
from capstrata.sources.market_api import MarketService, fetch_pages, build_page_requests
from capstrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def land_responses(responses: DataFrame, warehouse: Warehouse) -> RunValidationResult:
    """Write each run's full payload to the raw zone without validating records or dropping keys.

    The latest usable response is used for each page. If any page has none, the run is rejected and
    nothing is landed, so an outage never overwrites an existing payload. The response log is read
    twice, so it must be backed by storage.
    """
    with scratch_space(warehouse.spark):
        pages = materialize(
            deduplicate_responses(with_element_counts(responses).drop("body"))
        )
        validation = _accept_complete_runs(pages, warehouse)
        is_accepted = is_in_dates(validation.accepted)
        warehouse.raw.replace(
            pages_to_records(pages.filter(is_accepted), responses.filter(is_accepted)),
            validation.accepted,
        )
    return validation


def fetch_runs(
    runs: DataFrame, service: MarketService, warehouse: Warehouse, pages: int | None = 1
) -> DataFrame:
    """Fetch the first ``pages`` pages of each run (all if None) and return the stored response log.

    Downstream steps read the stored log, so their retries never call the service again. A run whose
    last allowed page is full may be truncated; it is logged and recorded in ``fetch_cutoffs``.
    """
    dates = collect_dates(runs)
    warehouse.responses.replace(
        fetch_pages(build_page_requests(runs, pages, service.connections), service)
    )
    responses = warehouse.responses.read(dates)
    last_pages = with_element_counts(responses.filter(col("page") == lit(pages)))
    cutoffs = pin_to_driver(
        last_pages.filter(col("n_elements") >= service.per_page)
        .select("ds", "page")
        .distinct()
    )
    warehouse.fetch_cutoffs.replace(cutoffs, dates)
    for ds in collect_dates(cutoffs):
        log.warning(
            "run %s stopped at the limit of %d pages on a full page; the listing may go on",
            ds,
            pages,
        )
    return responses


def land_array_files(folder: str, warehouse: Warehouse) -> RunValidationResult:
    """Land an archive of JSON array files of any size, stored in one folder per run date.

    Each file is one page, in file name order. A run is rejected if any of its files is not a complete array.
    """
    missing_date_error = raise_error(
        concat(lit("no run date in the path of "), col("file"))
    )
    with scratch_space(warehouse.spark):
        files, elements = read_array_files(warehouse.spark, folder)
        validation = _accept_complete_runs(
            files.withColumn("ds", coalesce("ds", missing_date_error)), warehouse
        )
        pages = files.filter(is_in_dates(validation.accepted)).withColumn("one", lit(1))
        running_totals = with_running_totals(
            pages, ["ds"], [col("file")], {"page": "one", "so_far": "n_elements"}
        )
        file_offsets = materialize_join_side(
            running_totals.select(
                "file", "page", (col("so_far") - col("n_elements")).alias("start")
            )
        )
        records = elements.join(file_offsets, "file").withColumn(
            "src_pos", col("start") + col("pos")
        )
        warehouse.raw.replace(records, validation.accepted)
    return validation


def _accept_complete_runs(
    pages: DataFrame, warehouse: Warehouse
) -> RunValidationResult:
    check_results = compute_page_totals(pages).withColumn(
        "reason", lit("pages never arrived")
    )
    return reject_invalid_runs(check_results, warehouse.fetch_refusals)
