"""Publish runs by routing each one in full to either the processed zone or the failed zone."""

import logging
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from capstrata.operators.quality import (
    compute_delivery_verdicts,
    compute_quality_verdicts,
    quarantine_issues,
    route_by_quality,
)
from capstrata.operators.runs import collect_dates, is_in_dates, pin_to_driver
from capstrata.operators.tiers import (
    select_quotes_for_load,
    build_merged_snapshot,
    union_tiers,
)
from capstrata.scratch import scratch_space
from capstrata.settings import DEFAULT_RULES, Rules
from capstrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def write_zones(
    snapshot: DataFrame,
    verdicts: DataFrame,
    warehouse: Warehouse,
    dates: Collection[date],
) -> None:
    """Overwrite ``dates`` in both zones, so a run whose verdict has changed is removed from its previous zone."""
    passed, failed = route_by_quality(snapshot, verdicts)
    # Filter on the few dates that did not pass so the scan can prune the files of all other dates.
    failed_dates = set(dates).difference(collect_dates(verdicts.filter("qc_passed")))
    warehouse.failed.replace(failed.filter(is_in_dates(failed_dates)), dates)
    warehouse.processed.replace(passed, dates)


def report_quarantine(
    verdicts: DataFrame, warehouse: Warehouse, dates: Collection[date]
) -> None:
    """Store the issues of the failed runs among ``dates`` and log an error for each."""
    issues = pin_to_driver(quarantine_issues(verdicts))
    warehouse.quarantine_issues.replace(issues, dates)
    for row in sorted(issues.collect()):
        log.error(
            "run %s quarantined with %d rows: %s",
            row.ds,
            row.quarantined_rows,
            row.issue,
        )


def merge_tiers(
    highcap: DataFrame,
    lowcap: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Merge the staged tiers, check each run's quality across both, route it and store its verdict.

    Only the ids are shuffled, to compute the verdict. Full rows are written without a shuffle.
    """
    merged = union_tiers(highcap, lowcap)
    verdicts = pin_to_driver(compute_quality_verdicts(merged, rules))
    dates = collect_dates(verdicts)
    write_zones(merged, verdicts, warehouse, dates)
    warehouse.verdicts.replace(verdicts)
    report_quarantine(verdicts, warehouse, dates)


def publish_quotes(
    quotes: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
    delivery: int = 1,
) -> DataFrame:
    """Clean, tier, validate and route a delivery of parsed quotes, and return its verdicts.

    Every date in the delivery is overwritten in both zones, even if none of its rows remain after cleaning.
    """
    with scratch_space(warehouse.spark):
        selected_quotes = select_quotes_for_load(quotes, rules)
        verdicts = pin_to_driver(compute_delivery_verdicts(selected_quotes, rules))
        dates = collect_dates(verdicts)
        snapshot = build_merged_snapshot(selected_quotes, now, rules).withColumn(
            "delivery", lit(delivery)
        )
        write_zones(snapshot, verdicts, warehouse, dates)
    report_quarantine(verdicts, warehouse, dates)
    return verdicts
