"""Repair data that the weekly load has already processed."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from capstrata.operators.audit import (
    build_retracted_outcomes,
    build_audit_rows,
    build_salvaged_outcomes,
)
from capstrata.operators.cleaning import is_snapshot_eligible, parse_quote_timestamp
from capstrata.operators.ordering import first_row_per_group
from capstrata.operators.quality import (
    compute_delivery_verdicts,
    has_invalid_price,
    compute_quality_verdicts,
)
from capstrata.operators.runs import (
    collect_dates,
    is_in_dates,
    filter_runs,
    pin_to_driver,
)
from capstrata.operators.tiers import (
    is_lowcap,
    select_quotes_for_load,
    build_merged_snapshot,
    volume_rank,
)
from capstrata.plans.routing import report_quarantine
from capstrata.plans.state_load import undo_loads
from capstrata.scratch import materialize, scratch_space
from capstrata.settings import DEFAULT_RULES, LOWCAP, Rules
from capstrata.sources.dated import repartition_for_write
from capstrata.sources.versioned import VersionedTable
from capstrata.sources.warehouse import Warehouse


def lacks_lowcap_label(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a predicate matching published low-cap rows with no tier label. Never evaluates to null."""
    in_lowcap_tier = coalesce(is_lowcap(rules.highcap_threshold), lit(False))
    return col("subset").isNull() & in_lowcap_tier


def relabel_lowcap(
    snapshots: DataFrame, zone: VersionedTable, rules: Rules = DEFAULT_RULES
) -> None:
    """Backfill the tier label and volume rank on unlabelled low-cap rows in published snapshots.

    The result is committed as a new version of ``zone``, which may also be the source of ``snapshots``:
    readers see the previous version until the last file is written. Only the repaired rows are sorted.
    """
    is_unlabelled = lacks_lowcap_label(rules)
    with scratch_space(zone.spark):
        ranked = volume_rank(snapshots.filter(is_unlabelled), within=["ds"])
        repaired = ranked.withColumn("subset", lit(LOWCAP))
        zone.commit(snapshots.filter(~is_unlabelled).unionByName(repaired))


def salvage_runs(
    quotes: DataFrame, warehouse: Warehouse, now: datetime, rules: Rules = DEFAULT_RULES
) -> None:
    """Publish the valid rows from the runs in a delivery that fail the quality rules.

    Drops rows with a null id or invalid price, then deduplicates each run by id, keeping the latest
    quote and breaking ties by earliest source position. The remaining rows are re-ranked in both
    tiers and released from quarantine. Removed rows are stored with a reason, and each run's
    existing verdict and audit row are updated.
    """
    invalid_reason = when(col("id").isNull(), "null_id").when(
        has_invalid_price(), "bad_price"
    )
    newest_first = [parse_quote_timestamp().desc_nulls_last(), col("src_pos")]
    with scratch_space(warehouse.spark):
        selected_quotes = select_quotes_for_load(quotes, rules)
        dates = collect_dates(
            compute_delivery_verdicts(selected_quotes, rules).filter(~col("qc_passed"))
        )
        quarantined = selected_quotes.filter(
            is_in_dates(dates) & is_snapshot_eligible()
        )
        deduplicated = materialize(
            first_row_per_group(
                quarantined.filter(invalid_reason.isNull()), ["ds", "id"], newest_first
            )
        )
        removed = quarantined.join(deduplicated, ["ds", "src_pos"], "left_anti")
        removal_reason = coalesce(invalid_reason, lit("superseded"))
        warehouse.salvage_removals.replace(
            repartition_for_write(removed.withColumn("reason", removal_reason)), dates
        )
        snapshot = build_merged_snapshot(
            deduplicated, now, replace(rules, label_lowcap=True)
        )
        warehouse.processed.replace(snapshot, dates)
    warehouse.failed.clear(dates)
    warehouse.quarantine_issues.clear(dates)
    if set(dates).intersection([*warehouse.verdicts.dates(), *warehouse.audit.dates()]):
        verdicts = pin_to_driver(
            compute_quality_verdicts(warehouse.processed.read(dates), rules)
        )
        warehouse.verdicts.replace(
            filter_runs(verdicts, warehouse.verdicts.read(dates)), dates
        )
        warehouse.audit.replace(
            build_audit_rows(
                build_salvaged_outcomes(warehouse.audit.read(dates), verdicts)
            )
        )


def retract_runs(
    dates: Collection[date], warehouse: Warehouse, issue: str, baseline_version: int = 0
) -> list[date]:
    """Quarantine published runs found to be incorrect, roll back their loads, and return their dates.

    As in ``undo_loads``, assets revert only to runs that were actually loaded, in their original
    load order. The runs are removed from the processed zone last, so an interrupted call can be
    retried.
    """
    processed = warehouse.processed
    outcomes = pin_to_driver(
        build_retracted_outcomes(
            processed.read(dates), warehouse.audit.read(dates), issue
        )
    )
    retracted_dates = collect_dates(outcomes)
    if not retracted_dates:
        return []
    undo_loads(retracted_dates, warehouse, baseline_version)
    warehouse.failed.replace(processed.read(retracted_dates))
    report_quarantine(outcomes, warehouse, retracted_dates)
    warehouse.audit.replace(build_audit_rows(outcomes))
    warehouse.summaries.clear(retracted_dates)
    processed.clear(retracted_dates)
    return retracted_dates
