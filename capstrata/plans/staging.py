"""Stage the two tiers independently, for teams that schedule them as separate steps before the merge.

Each job overwrites all delivered dates for its tier. A run with an invalid timestamp in that tier
is reported and its partition is left empty.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, lit

from capstrata.operators.cleaning import has_invalid_timestamp
from capstrata.operators.runs import is_in_dates
from capstrata.operators.tiers import (
    build_highcap_snapshot,
    is_highcap,
    is_lowcap,
    build_lowcap_snapshot,
)
from capstrata.plans.refusals import reject_invalid_runs
from capstrata.scratch import scratch_space
from capstrata.settings import DEFAULT_RULES, Rules
from capstrata.sources.dated import RunTable
from capstrata.sources.warehouse import Warehouse


def stage_highcap(
    quotes: DataFrame, warehouse: Warehouse, now: datetime, rules: Rules = DEFAULT_RULES
) -> None:
    """Stage the high-cap tier of every run, labelled, ranked and sorted by descending volume."""
    valid_quotes, dates = _validate_timestamps(
        quotes, is_highcap(rules.highcap_threshold), warehouse.highcap_refusals
    )
    with scratch_space(warehouse.spark):
        warehouse.highcap.replace(
            build_highcap_snapshot(valid_quotes, now, rules), dates
        )


def stage_lowcap(
    quotes: DataFrame, warehouse: Warehouse, now: datetime, rules: Rules = DEFAULT_RULES
) -> None:
    """Stage the low-cap tier of every run, sorted by descending volume."""
    valid_quotes, dates = _validate_timestamps(
        quotes, is_lowcap(rules.highcap_threshold), warehouse.lowcap_refusals
    )
    warehouse.lowcap.replace(build_lowcap_snapshot(valid_quotes, now, rules), dates)


def _validate_timestamps(
    quotes: DataFrame, in_tier: Column, refusals_table: RunTable
) -> tuple[DataFrame, list[date]]:
    """Reject runs with invalid timestamps in the tier, and return the remaining quotes and all delivered dates."""
    invalid_counts = quotes.groupBy("ds").agg(
        count_if(in_tier & has_invalid_timestamp()).alias("n_faults")
    )
    validation = reject_invalid_runs(
        invalid_counts.withColumn("reason", lit("invalid time")), refusals_table
    )
    return (
        quotes.filter(~is_in_dates(validation.refused)),
        validation.accepted + validation.refused,
    )
