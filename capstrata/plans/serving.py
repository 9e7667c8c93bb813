"""Load historical runs in batches into a state table that stays queryable by name from SQL."""

from collections.abc import Callable, Hashable
from datetime import date, datetime
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from capstrata import schemas
from capstrata.operators.runs import is_in_dates, pin_to_driver
from capstrata.operators.state import summarise_constraint_violations
from capstrata.plans.refusals import reject_invalid_runs
from capstrata.plans.state_load import commit_upsert
from capstrata.settings import HIGHCAP
from capstrata.sources.inputs import create_empty_df
from capstrata.sources.warehouse import Warehouse

# Table totals as seen by a reader that queries the table by name only.
TABLE_TOTALS_SQL = f"""
SELECT count(*) AS table_rows, count_if(subset = '{HIGHCAP}') AS highcap_rows,
       sum(current_price) AS total_price, sum(market_cap) AS total_market_cap
FROM IDENTIFIER(:name)
"""


def calendar_quarter(ds: date) -> tuple[int, int]:
    """Return the year and quarter (1-4) of a date."""
    return ds.year, (ds.month + 2) // 3


def load_served(
    snapshots: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    now: datetime,
    batch_key: Callable[[date], Hashable] = calendar_quarter,
) -> DataFrame:
    """Serve the state table as ``table_name`` and load published runs into it, with one commit per batch.

    Each batch is atomic: if it fails, readers still see the previous version. Runs that violate the
    table's constraints are reported and skipped. Returns one row per batch with its ``last_ds``,
    the ``written_rows`` in its files, and the table totals queried through SQL right after it.
    """
    spark, state = warehouse.spark, warehouse.state
    state.serve(table_name)
    validation = reject_invalid_runs(
        summarise_constraint_violations(snapshots), warehouse.load_refusals
    )
    batch_reports = []
    for dates in (
        list(group)
        for _, group in groupby(
            sorted(validation.accepted + validation.refused), batch_key
        )
    ):
        previous_versions = set(state.versions())
        if accepted_dates := [ds for ds in dates if ds in validation.accepted]:
            commit_upsert(
                snapshots.filter(is_in_dates(accepted_dates)),
                accepted_dates,
                state,
                now,
            )
        written_rows = sum(
            map(state.rows_written, set(state.versions()) - previous_versions)
        )
        totals = pin_to_driver(spark.sql(TABLE_TOTALS_SQL, {"name": table_name}))
        batch_report = totals.withColumns(
            {"last_ds": lit(dates[-1]), "written_rows": lit(written_rows)}
        )
        batch_reports.append(
            schemas.conform_to_schema(batch_report, schemas.SERVED_LOAD)
        )
    return reduce(
        DataFrame.union, batch_reports, create_empty_df(spark, schemas.SERVED_LOAD)
    )
