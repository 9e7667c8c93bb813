"""Outage recovery: resume each run from its last completed stage.

    landed --raw validation, transform--> staged --quality rules--> published --constraints--> state table
                                                                +-> quarantined

Recovery relies only on table commit metadata, which shows the dates that were left partially
written and the dates that were republished after their audit row or summary was written.
"""

import logging
from collections.abc import Collection, Mapping
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from capstrata.operators import audit
from capstrata.operators.records import parse_records
from capstrata.operators.runs import (
    is_in_dates,
    pin_to_driver,
    collect_distinct_dates,
    dates_to_runs,
)
from capstrata.operators.state import count_inserts_per_run
from capstrata.plans.routing import merge_tiers, report_quarantine
from capstrata.plans.state_load import commit_newer
from capstrata.plans.summaries import summarise_snapshots
from capstrata.plans.weekly_load import get_loadable_dates, publish_parsed
from capstrata.scratch import materialize, scratch_space
from capstrata.settings import DEFAULT_RULES, FAILED, Rules
from capstrata.sources.dated import DatedTable
from capstrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LANDED = "landed"
STAGED = "staged"
PUBLISHED = "published"
QUARANTINED = "quarantined"
# Placeholder stage for a run that is not complete in any stage. The job that was writing it must be rerun.
HALF_WRITTEN = "half_written"


def catch_up(
    warehouse: Warehouse,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
    records: DataFrame | None = None,
) -> DataFrame:
    """Execute the remaining stages of every stored run, updating the state table, summaries and audit.

    If given, ``records`` is read instead of the raw zone. Each run uses only the data from its last
    completed stage; partially written stages are ignored. Runs in the failed zone stay there, which
    preserves retractions. A loaded and audited run is reloaded only if it has since been republished.
    The final state is the same as if all runs had been loaded in date order.

    Returns one row per run with the stage it was ``resumed_from``, the check it ``stopped_at``, its
    ``zone_rows``, the ``new_ids`` inserted by this call, and its ``current_rows`` in the state table.
    """
    landed_dates = (
        warehouse.raw.whole_dates()
        if records is None
        else collect_distinct_dates(records)
    )
    stage_by_date = _get_furthest_stages(warehouse, landed_dates)
    pending_dates = set(stage_by_date) - _get_finished_dates(warehouse, stage_by_date)
    landed, staged, quarantined, incomplete = (
        {ds for ds in pending_dates if stage_by_date[ds] == stage}
        for stage in (LANDED, STAGED, QUARANTINED, HALF_WRITTEN)
    )
    with scratch_space(warehouse.spark):
        if staged:
            merge_tiers(
                warehouse.highcap.read(staged),
                warehouse.lowcap.read(staged),
                warehouse,
                rules,
            )
        outcomes = _build_stored_outcomes(
            warehouse, pending_dates - landed - incomplete, quarantined, rules
        )
        if incomplete:
            log.error(
                "no stage holds all of %s; repeat the job that stopped",
                ", ".join(map(str, sorted(incomplete))),
            )
            stopped_outcomes = audit.build_stopped_outcomes(
                dates_to_runs(warehouse.spark, sorted(incomplete)), audit.TRANSFORM
            )
            outcomes = pin_to_driver(outcomes.unionByName(stopped_outcomes))
        if quarantined:
            report_quarantine(
                outcomes.filter(is_in_dates(quarantined)), warehouse, quarantined
            )
        if landed:
            raw_records = (
                warehouse.raw.read(landed).drop("page")
                if records is None
                else records.filter(is_in_dates(landed))
            )
            parsed = materialize(parse_records(raw_records, rules.required_keys))
            publish_outcomes = publish_parsed(
                parsed,
                warehouse,
                now,
                rules,
                dates_to_runs(warehouse.spark, sorted(landed)),
            )
            outcomes = pin_to_driver(outcomes.unionByName(publish_outcomes))
        _refresh_summaries(warehouse, pending_dates)
        # The audit row is written last and marks a run as finished, so it must not record a failed load as successful.
        audit_outcomes = audit.mark_load_failed(outcomes)
        try:
            insert_counts = _upsert_runs(get_loadable_dates(outcomes), warehouse, now)
            audit_outcomes = outcomes
        finally:
            warehouse.audit.replace(audit.build_audit_rows(audit_outcomes))
    return _build_report(warehouse, stage_by_date, insert_counts)


def _get_furthest_stages(
    warehouse: Warehouse, landed_dates: Collection[date]
) -> dict[date, str]:
    """Map each date to its last completed stage. A run left in both zones is quarantined, not loaded."""
    stage_tables = (
        warehouse.raw,
        warehouse.highcap,
        warehouse.lowcap,
        warehouse.processed,
        warehouse.failed,
    )
    dates_by_stage = {
        HALF_WRITTEN: [
            ds for table in stage_tables for ds in table.commits.half_written()
        ],
        LANDED: landed_dates,
        STAGED: _get_fully_written_dates(warehouse.highcap, warehouse.lowcap),
        PUBLISHED: _get_fully_written_dates(warehouse.processed).difference(
            warehouse.failed.commits.half_written()
        ),
        QUARANTINED: _get_fully_written_dates(warehouse.failed),
    }
    return {
        ds: stage for stage, dates in dates_by_stage.items() for ds in dates
    }  # Later entries take precedence.


def _get_fully_written_dates(*tables: DatedTable) -> set[date]:
    """Return the dates that have rows in at least one table and are not partially written in any."""
    non_empty_dates = {
        ds
        for table in tables
        for ds in collect_distinct_dates(table.read(table.whole_dates()))
    }
    return non_empty_dates.difference(
        *(table.commits.half_written() for table in tables)
    )


def _get_finished_dates(
    warehouse: Warehouse, stage_by_date: Mapping[date, str]
) -> set[date]:
    """Return the dates whose audit row matches their current generation and shows them as loaded or quarantined."""
    loaded_dates = set(warehouse.state.loaded_runs())
    return {
        run.ds
        for run in warehouse.audit.read(
            stage_by_date.keys() & warehouse.audit.commits.up_to_date()
        ).collect()
        if (
            run.zone == FAILED
            if stage_by_date[run.ds] == QUARANTINED
            else run.stopped_at is None and run.ds in loaded_dates
        )
    }


def _refresh_summaries(warehouse: Warehouse, pending_dates: set[date]) -> None:
    processed = warehouse.processed
    summaries = warehouse.summaries
    stale_dates = {*processed.dates(), *summaries.commits.half_written()}.difference(
        summaries.commits.up_to_date()
    )
    dates = (pending_dates | stale_dates).difference(processed.commits.half_written())
    summarise_snapshots(processed.read(dates), warehouse, dates)


def _build_stored_outcomes(
    warehouse: Warehouse, dates: set[date], quarantined: set[date], rules: Rules
) -> DataFrame:
    passed = warehouse.processed.read(dates - quarantined)
    failed = warehouse.failed.read(dates)
    return pin_to_driver(
        audit.build_zone_outcomes(
            passed, failed, warehouse.audit.read_unchecked(dates), rules
        )
    )


def _upsert_runs(dates: list[date], warehouse: Warehouse, now: datetime) -> DataFrame:
    """Upsert the runs as a single version without overwriting newer rows, and return ``new_ids`` per run."""
    state = warehouse.state
    snapshots = warehouse.processed.read(dates)
    insert_counts = pin_to_driver(count_inserts_per_run(state.read(), snapshots))
    commit_newer(snapshots, dates, state, now)
    return insert_counts


def _build_report(
    warehouse: Warehouse, stage_by_date: Mapping[date, str], insert_counts: DataFrame
) -> DataFrame:
    stage_columns = {
        "ds": pa.array(stage_by_date, pa.date32()),
        "resumed_from": pa.array(stage_by_date.values(), pa.string()),
    }
    current_counts = (
        warehouse.state.tracked()
        .groupBy(col("loaded_ds").alias("ds"))
        .agg(count("*").alias("current_rows"))
    )
    report = (
        warehouse.spark.createDataFrame(pa.table(stage_columns))
        .join(
            warehouse.audit.read(stage_by_date).select("ds", "stopped_at", "zone_rows"),
            "ds",
        )
        .join(insert_counts, "ds", "left")
        .join(current_counts, "ds", "left")
    )
    return pin_to_driver(report.fillna(0, ["new_ids", "current_rows"]))
