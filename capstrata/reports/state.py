"""Reports on how loads affect the current-state table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, size, struct, when

from capstrata.functions.labels import find_changed_fields
from capstrata.functions.numbers import to_decimal
from capstrata.operators.assets import lag_by_asset
from capstrata.operators.runs import build_run_calendar, join_per_run
from capstrata.operators.state import (
    cast_to_state_types,
    get_latest_per_asset,
    filter_loadable_rows,
)
from capstrata.schemas import STATE_DECIMALS

QUOTED_FIELDS = ("symbol", "name", *STATE_DECIMALS, "subset")

# Losslessly holds any double that has more than eight decimal places and does not round to zero.
_EXACT_PRICE_TYPE = "decimal(34,25)"


def find_rounding_losses(snapshots: DataFrame) -> DataFrame:
    """Find prices that lose precision at the table's eight decimal places, with their relative error."""
    price = col("current_price")
    stored_price = col("stored_price")
    rounded = snapshots.withColumn(
        "stored_price", to_decimal(price, STATE_DECIMALS["current_price"])
    )
    relative_error = (stored_price - price.try_cast(_EXACT_PRICE_TYPE)).cast(
        "double"
    ) / price
    return rounded.filter(stored_price.cast("double") != price).select(
        "ds",
        "id",
        "current_price",
        "stored_price",
        when(stored_price == 0, -1.0).otherwise(relative_error).alias("relative_error"),
        (stored_price == 0).alias("stored_as_zero"),
    )


def build_change_feed(state: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Classify each row that loading ``snapshots`` would write as 'insert', 'update' or 'unchanged'.

    Each id's stored row sorts before its incoming rows, so a single window simulates all the upserts.
    """
    row = struct(*QUOTED_FIELDS, "etl_run_id").alias("row")
    incoming = cast_to_state_types(filter_loadable_rows(snapshots)).select(
        "ds", "id", row
    )
    timeline = incoming.unionByName(state.select("id", row), allowMissingColumns=True)
    upserts = timeline.withColumn("before", lag_by_asset("row")).filter(
        col("ds").isNotNull()
    )
    before = col("before")
    changed = when(before.isNull(), array()).otherwise(
        find_changed_fields(before, col("row"), QUOTED_FIELDS)
    )
    action = (
        when(before.isNull(), "insert")
        .when(size("changed") > 0, "update")
        .otherwise("unchanged")
    )
    return upserts.withColumn("changed", changed).select(
        "ds",
        "id",
        action.alias("action"),
        "changed",
        before["etl_run_id"].alias("prev_run_id"),
    )


def find_state_mismatches(state: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find assets whose stored row differs from their latest row in the runs that meet the table's constraints.

    ``finding`` is 'not_loaded' or 'unpublished' if the asset is missing from one side, and 'altered'
    if the run ids match but the values differ. Otherwise the table is 'behind' or 'ahead'; a load would
    overwrite a row that is ahead with older values.
    """
    row = struct(*QUOTED_FIELDS, "etl_run_id")
    last_published = cast_to_state_types(
        get_latest_per_asset(filter_loadable_rows(snapshots))
    )
    joined = state.select("id", row.alias("stored")).join(
        last_published.select("id", row.alias("due")), "id", "full"
    )
    stored, expected = col("stored"), col("due")
    in_both = stored.isNotNull() & expected.isNotNull()
    finding = (
        when(stored.isNull(), "not_loaded")
        .when(expected.isNull(), "unpublished")
        .when(stored["etl_run_id"] == expected["etl_run_id"], "altered")
        .when(stored["etl_run_id"] > expected["etl_run_id"], "ahead")
        .otherwise("behind")
    )
    return joined.filter(~stored.eqNullSafe(expected)).select(
        "id",
        finding.alias("finding"),
        stored["etl_run_id"].alias("stored_run_id"),
        expected["etl_run_id"].alias("published_run_id"),
        when(in_both, find_changed_fields(stored, expected, QUOTED_FIELDS))
        .otherwise(array())
        .alias("differing"),
    )


def find_stale_rows(state: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find state rows whose asset is absent from the latest run. Upserts never delete these rows."""
    last_seen = snapshots.groupBy("id").agg(F.max("ds").alias("ds"))
    calendar = build_run_calendar(snapshots)
    joined = join_per_run(state.join(last_seen, "id", "left"), calendar, "left")
    n_runs = calendar.agg(count("*")).scalar()
    return joined.filter(col("ds").isNull() | col("next_ds").isNotNull()).select(
        "id",
        "etl_run_id",
        "market_cap",
        col("ds").alias("last_seen"),
        (n_runs - coalesce("run_no", lit(0))).cast("int").alias("runs_missed"),
    )
