"""Resumable multi-run backfill that can be safely interrupted at any point."""

from datetime import date, datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from capstrata.operators.quality import target_zone
from capstrata.operators.runs import is_in_dates, collect_distinct_dates
from capstrata.plans.routing import publish_quotes
from capstrata.settings import DEFAULT_RULES, Rules
from capstrata.sources.warehouse import Warehouse


def backfill(
    quotes: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
    attempt_no: int | None = None,
    runs_per_step: int = 26,
) -> list[date]:
    """Publish the runs that are not yet recorded as finished, oldest first, and return their dates.

    A run is recorded only after both zones are written, so a retry overwrites any partial output from
    an interrupted attempt. At most ``runs_per_step`` runs are reprocessed. Each run is recorded with
    ``attempt_no``, which defaults to one more than the last attempt that finished a run.
    """
    finished_runs = {
        run.ds: run.finished_in for run in warehouse.finished_runs.read().collect()
    }
    if attempt_no is None:
        attempt_no = max(finished_runs.values(), default=0) + 1
    pending_dates = [
        ds for ds in collect_distinct_dates(quotes) if ds not in finished_runs
    ]
    for batch_dates in batched(pending_dates, runs_per_step):
        verdicts = publish_quotes(
            quotes.filter(is_in_dates(batch_dates)), warehouse, now, rules
        )
        finished_df = verdicts.withColumns(
            {"zone": target_zone(), "finished_in": lit(attempt_no)}
        )
        warehouse.finished_runs.replace(finished_df)
    return pending_dates


def get_backfill_progress(warehouse: Warehouse) -> DataFrame:
    """Return each finished run with the row count and total market cap actually stored in its zone."""
    zone_totals = (
        warehouse.both_zones()
        .groupBy("ds", "zone")
        .agg(count("*").alias("stored_rows"), F.sum("market_cap").alias("stored_cap"))
    )
    progress = warehouse.finished_runs.read().join(zone_totals, ["ds", "zone"], "left")
    return progress.fillna(0, "stored_rows").select(
        "ds", "zone", "stored_rows", "stored_cap", "finished_in"
    )
