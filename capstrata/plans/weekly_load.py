"""The weekly load, from landed JSON to the current-state table.

    records -> raw validation -> clean -> tier and rank -> quality rules -+-> processed zone -> state table
                                                                          +-> failed zone
    plus one audit row per run, regardless of where it stopped

Any number of runs are processed in one batch. A failed run never blocks the others.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from capstrata.operators import audit
from capstrata.operators.records import validate_raw_runs, parse_records
from capstrata.operators.runs import (
    collect_dates,
    distinct_runs,
    is_in_dates,
    pin_to_driver,
    dates_to_runs,
)
from capstrata.operators.tiers import select_quotes_for_load, build_merged_snapshot
from capstrata.plans.extraction import land_responses
from capstrata.plans.routing import report_quarantine, write_zones
from capstrata.plans.state_load import commit_upsert, upsert_database
from capstrata.scratch import materialize, scratch_space
from capstrata.settings import DEFAULT_RULES, Rules
from capstrata.sources.database import DatabaseTable
from capstrata.sources.warehouse import Warehouse


def publish_parsed(
    parsed: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Validate, transform and route materialized parsed records, and return each run's outcome.

    Both zones are overwritten for every run, so a run that now fails raw validation is removed from both.
    """
    raw_checks = pin_to_driver(validate_raw_runs(parsed, runs))
    dates = collect_dates(raw_checks)
    selected_quotes = select_quotes_for_load(
        parsed.filter(is_in_dates(collect_dates(raw_checks.filter("passed")))), rules
    )
    verdicts = pin_to_driver(audit.compute_load_verdicts(selected_quotes, rules))
    write_zones(
        build_merged_snapshot(selected_quotes, now, rules), verdicts, warehouse, dates
    )
    report_quarantine(verdicts, warehouse, dates)
    return pin_to_driver(audit.build_run_outcomes(raw_checks, verdicts))


def publish_records(
    records: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Publish landed records to the processed and failed zones without loading the state table."""
    with scratch_space(warehouse.spark):
        parsed = materialize(parse_records(records, rules.required_keys))
        publish_parsed(parsed, warehouse, now, rules)


def get_loadable_dates(outcomes: DataFrame) -> list[date]:
    """Return the dates of runs with no failed step, given their outcomes or audit rows."""
    return collect_dates(outcomes.filter(col("stopped_at").isNull()))


def weekly_load(
    records: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
    runs: DataFrame | None = None,
    database: DatabaseTable | None = None,
) -> None:
    """Run the end-to-end load for landed ``records`` (ds, src_pos, record), timestamping rows with ``now``.

    ``runs`` lists the expected runs; one without records is an empty delivery and fails raw validation.
    If ``database`` is given, the runs are also upserted there before the warehouse state table is
    committed. Audit rows are written even if a step raises, in which case they record the failed step.
    """
    started_runs = (
        distinct_runs(records)
        if runs is None
        else distinct_runs(records).union(runs.select("ds"))
    )
    audit_outcomes = audit.build_stopped_outcomes(started_runs, audit.TRANSFORM)
    with scratch_space(warehouse.spark):
        try:
            parsed = materialize(parse_records(records, rules.required_keys))
            publish_outcomes = publish_parsed(parsed, warehouse, now, rules, runs)
            audit_outcomes = audit.mark_load_failed(publish_outcomes)
            dates = get_loadable_dates(publish_outcomes)
            snapshots = warehouse.processed.read(dates)
            if database is not None:
                upsert_database(snapshots, database, now)
            commit_upsert(snapshots, dates, warehouse.state, now)
            audit_outcomes = publish_outcomes
        finally:
            warehouse.audit.replace(audit.build_audit_rows(audit_outcomes))


def load_landed_runs(
    dates: Collection[date],
    warehouse: Warehouse,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
    database: DatabaseTable | None = None,
) -> None:
    """Run the load for ``dates`` from the raw zone, without calling the service again."""
    records = warehouse.raw.read(dates).drop("page")
    weekly_load(
        records, warehouse, now, rules, dates_to_runs(warehouse.spark, dates), database
    )


def land_and_load(
    responses: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
    database: DatabaseTable | None = None,
) -> None:
    """Land ``responses`` in the raw zone and run the load. A run that cannot be landed gets only an audit row."""
    unlanded_runs = distinct_runs(responses)
    try:
        landing_result = land_responses(responses, warehouse)
        unlanded_runs = dates_to_runs(warehouse.spark, landing_result.refused)
    finally:
        warehouse.audit.replace(
            audit.build_audit_rows(
                audit.build_stopped_outcomes(unlanded_runs, audit.EXTRACT)
            )
        )
    load_landed_runs(landing_result.accepted, warehouse, now, rules, database)
