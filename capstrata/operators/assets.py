"""Helpers for tracking assets across published runs.

Ids are unique within a published run, so each has at most one row per date. Per-id windows and lists
are bounded by the number of run dates regardless of the asset count, so no id can become a hot key.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, lead

from capstrata.functions.labels import assign_tier
from capstrata.operators.runs import build_run_calendar, join_per_run


def drop_null_ids(snapshots: DataFrame) -> DataFrame:
    """Drop rows with a null id, which cannot be tracked across runs."""
    return snapshots.filter(col("id").isNotNull())


def join_run_calendar(snapshots: DataFrame) -> DataFrame:
    """Return rows with a non-null id, joined to their run's ``run_no`` and ``next_ds``."""
    return join_per_run(drop_null_ids(snapshots), build_run_calendar(snapshots))


def asset_window() -> WindowSpec:
    """Return a window partitioned by asset and ordered by date."""
    return Window.partitionBy("id").orderBy("ds")


def cumulative_asset_window() -> WindowSpec:
    """Return a window over an asset's rows up to and including the current row."""
    return asset_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def lag_by_asset(column: Column | str) -> Column:
    """Return the value from the asset's previous row, regardless of gaps between runs."""
    return lag(column).over(asset_window())


def lead_by_asset(column: Column | str, offset: int = 1) -> Column:
    """Return the value ``offset`` rows ahead for the same asset, regardless of gaps between runs."""
    return lead(column, offset).over(asset_window())


def cap_tier() -> Column:
    """Derive a published row's tier from its market cap, since low-cap rows have no ``subset``."""
    return assign_tier(col("market_cap"))
