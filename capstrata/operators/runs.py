"""Helpers for DataFrames with one row per run.

Runs are identified by date, so these DataFrames grow with the number of days, not the data volume:
ten years of daily runs are 3,653 rows. This is why only these DataFrames are broadcast, collected
or used in an unpartitioned window. Broadcasting also avoids shuffling the large side of a join on
``ds``, which would send a whole run to one task.
"""

from collections.abc import Iterable
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lead, lit, row_number

from capstrata.scratch import materialize

# Maximum number of rows to embed in a query plan.
MAX_PINNED_ROWS = 250_000


def distinct_runs(df: DataFrame) -> DataFrame:
    """Return one row per distinct ``ds``."""
    return df.select("ds").distinct()


def pin_to_driver(per_run_df: DataFrame) -> DataFrame:
    """Compute a per-run DataFrame once and embed its rows in the plan so they survive executor loss.

    The size is checked because a DataFrame that is also keyed by labels can grow with the data.
    If it is too large, it is materialized instead and the result is not ``isLocal``.
    """
    arrow_table = per_run_df.limit(MAX_PINNED_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_PINNED_ROWS:
        return materialize(per_run_df)
    return per_run_df.sparkSession.createDataFrame(arrow_table, per_run_df.schema)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a ``pin_to_driver`` result if it was small enough to be local."""
    return broadcast(df) if df.isLocal() else df


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame that grows with the data, adding a broadcast hint only if it is small."""
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= MAX_PINNED_ROWS
        else materialized_df
    )


def collect_dates(per_run_df: DataFrame) -> list[date]:
    """Collect the dates of a per-run DataFrame, oldest first."""
    return sorted({row.ds for row in per_run_df.select("ds").collect()})


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the distinct dates of a DataFrame of any size, oldest first."""
    return collect_dates(df if df.isLocal() else distinct_runs(df))


def dates_to_runs(spark: SparkSession, dates: Iterable[date]) -> DataFrame:
    """Create a per-run DataFrame from the given dates."""
    return spark.createDataFrame(pa.table({"ds": pa.array(dates, pa.date32())}))


def is_in_dates(dates: Iterable[date], column: str = "ds") -> Column:
    """Return whether a row's date is in ``dates``. Unlike a join, this prunes files and row groups."""
    literals = ", ".join(f"DATE '{ds.isoformat()}'" for ds in dates)
    return expr(f"{column} IN ({literals})") if literals else lit(False)


def join_per_run(df: DataFrame, per_run_df: DataFrame, how: str = "inner") -> DataFrame:
    """Broadcast join a DataFrame that has one row, or a small fixed number of rows, per run."""
    return df.join(broadcast(per_run_df), "ds", how)


def filter_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rows whose run is in the per-run DataFrame ``runs``."""
    return join_per_run(df, runs.select("ds"), "left_semi")


def exclude_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rows whose run is not in the per-run DataFrame ``runs``."""
    return join_per_run(df, runs.select("ds"), "left_anti")


def filter_latest_run(df: DataFrame) -> DataFrame:
    """Return the rows with the latest ``ds``."""
    return filter_runs(df, df.agg(F.max("ds").alias("ds")))


def build_run_calendar(df: DataFrame) -> DataFrame:
    """Return the runs in date order with a 1-based ``run_no`` and ``next_ds`` (null for the latest run)."""
    date_window = Window.orderBy("ds")
    return distinct_runs(df).withColumns(
        {
            "run_no": row_number().over(date_window),
            "next_ds": lead("ds").over(date_window),
        }
    )
