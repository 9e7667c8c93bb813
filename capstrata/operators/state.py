"""Constraint checks and snapshot upserts for the current-state table."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    length,
    lit,
    struct,
    when,
)

from capstrata.functions.labels import collect_matching_names
from capstrata.functions.numbers import overflows_decimal, to_decimal
from capstrata.functions.times import to_timestamp_literal, from_utc_time, parse_instant
from capstrata.operators.ordering import first_row_per_group
from capstrata.operators.runs import distinct_runs, exclude_runs
from capstrata.schemas import (
    STATE_DECIMALS,
    STATE_NOT_NULL,
    STATE_TEXT_LIMITS,
    TRACKED_STATE,
    conform_to_schema,
)


def _build_constraint_checks(df: DataFrame) -> list[tuple[str, str, Column]]:
    """Return (column, rule, is_violated) for each constraint on a column present in ``df``."""
    constraints = [
        *((name, "not_null", col(name).isNull()) for name in STATE_NOT_NULL),
        *(
            (name, "too_long", length(name) > max_length)
            for name, max_length in STATE_TEXT_LIMITS.items()
        ),
        *(
            (name, "overflow", overflows_decimal(col(name), dtype))
            for name, dtype in STATE_DECIMALS.items()
        ),
    ]
    return [constraint for constraint in constraints if constraint[0] in df.columns]


def violates_constraints(df: DataFrame) -> Column:
    """Return whether a row of ``df`` violates a state table constraint; a null result means no violation."""
    return reduce(
        or_, (is_violated for _, _, is_violated in _build_constraint_checks(df))
    )


def find_constraint_violations(snapshots: DataFrame) -> DataFrame:
    """Return one row per state table constraint violation, with its column and rule."""
    violations = [
        when(
            is_violated, struct(lit(name).alias("column_name"), lit(rule).alias("rule"))
        )
        for name, rule, is_violated in _build_constraint_checks(snapshots)
    ]
    invalid_df = snapshots.filter(violates_constraints(snapshots))
    return invalid_df.select("ds", "id", inline(array_compact(array(*violations))))


def summarise_constraint_violations(snapshots: DataFrame) -> DataFrame:
    """Return each run's violation count as ``n_faults`` and its violated constraints as ``reason``."""
    counts = {
        f"{name} {rule}": count_if(is_violated)
        for name, rule, is_violated in _build_constraint_checks(snapshots)
    }
    violated_constraints = collect_matching_names(
        {constraint: count > 0 for constraint, count in counts.items()}
    )
    return snapshots.groupBy("ds").agg(
        array_join(violated_constraints, ", ").alias("reason"),
        sum(counts.values()).alias("n_faults"),
    )


def filter_loadable_rows(snapshots: DataFrame) -> DataFrame:
    """Return the rows of runs that have no constraint violations."""
    return exclude_runs(
        snapshots, distinct_runs(snapshots.filter(violates_constraints(snapshots)))
    )


def cast_to_state_types(snapshots: DataFrame) -> DataFrame:
    """Round numeric columns to the table's decimal types and convert both time columns to timestamps."""
    return snapshots.withColumns(
        {
            **{
                name: to_decimal(col(name), dtype)
                for name, dtype in STATE_DECIMALS.items()
            },
            "api_last_updated": from_utc_time(col("api_last_updated")),
            "etl_extracted_at": parse_instant(col("etl_extracted_at")),
        }
    )


def get_latest_per_asset(snapshots: DataFrame) -> DataFrame:
    """Return the latest row per id by ``ds``, equivalent to loading the runs in date order."""
    return first_row_per_group(snapshots, ["id"], [desc("ds")])


def build_upsert_rows(
    state: DataFrame, latest_df: DataFrame, now: datetime
) -> DataFrame:
    """Build the state rows to upsert from ``latest_df``, which holds the latest snapshot row per id.

    An incoming row fully overwrites the stored row, including with nulls, even if the stored row is
    newer. Only ``inserted_at`` is preserved from ``state``; it is set to ``now`` for new ids.
    """
    return _join_stored_state(state, latest_df).select(
        *(_upsert_column(name, now) for name in state.columns)
    )


def upsert_state(state: DataFrame, snapshots: DataFrame, now: datetime) -> DataFrame:
    """Return the full state after upserting ``snapshots`` in date order. Rows are never deleted."""
    return state.join(snapshots, "id", "left_anti").unionByName(
        build_upsert_rows(state, get_latest_per_asset(snapshots), now)
    )


def build_newer_upsert_rows(
    state: DataFrame, latest_df: DataFrame, now: datetime
) -> DataFrame:
    """Like ``build_upsert_rows`` for a tracked state, but skip rows that are unchanged or older than the stored row.

    A row that differs only in its transform timestamp counts as unchanged.
    """
    compare_cols = [
        name
        for name in state.columns
        if name not in ("etl_extracted_at", "inserted_at")
    ]
    stored_row, incoming_row = (
        struct(*(f"{alias}.{name}" for name in compare_cols))
        for alias in ("stored", "loaded")
    )
    is_stale = coalesce(col("stored.loaded_ds") > col("loaded.loaded_ds"), lit(False))
    changed_df = _join_stored_state(state, latest_df).filter(
        ~is_stale & ~stored_row.eqNullSafe(incoming_row)
    )
    return changed_df.select(*(_upsert_column(name, now) for name in state.columns))


def count_inserts_per_run(state: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count the ``new_ids`` each run inserts into ``state`` when runs are loaded in date order."""
    first_seen_df = snapshots.groupBy("id").agg(F.min("ds").alias("ds"))
    return (
        first_seen_df.join(state, "id", "left_anti")
        .groupBy("ds")
        .agg(F.count("*").alias("new_ids"))
    )


def build_rollback_rows(
    rollback_df: DataFrame,
    other_snapshots: DataFrame,
    load_order: Sequence[date],
    baseline: DataFrame,
) -> DataFrame:
    """Rebuild each state row in ``rollback_df`` as if its run had never been loaded.

    Uses the asset's last row in ``other_snapshots`` by ``load_order``, falling back to ``baseline``,
    the tracked state before any loads. An asset found in neither is marked ``is_removed``.
    """
    assets = rollback_df.select("id", "inserted_at")
    load_dates = array(*map(lit, load_order)).cast("array<date>")
    source_df = conform_to_schema(
        _prepare_upsert_source(other_snapshots.join(assets, "id", "left_semi")),
        TRACKED_STATE,
    )
    candidates = source_df.withColumn(
        "load_no", array_position(load_dates, col("loaded_ds"))
    ).unionByName(
        baseline.join(assets, "id", "left_semi").withColumn("load_no", lit(0))
    )
    last_loaded_df = first_row_per_group(
        candidates.drop("inserted_at"), ["id"], [desc("load_no")]
    )
    return (
        assets.join(last_loaded_df, "id", "left")
        .withColumn("is_removed", col("load_no").isNull())
        .drop("load_no")
    )


def _prepare_upsert_source(snapshots: DataFrame) -> DataFrame:
    return (
        cast_to_state_types(snapshots)
        .withColumn("loaded_ds", col("ds"))
        .alias("loaded")
    )


def _join_stored_state(state: DataFrame, latest_df: DataFrame) -> DataFrame:
    # A sort-merge join can spill to disk and avoids shuffling a table that is bucketed by id.
    stored_df = state.alias("stored").hint("merge")
    return _prepare_upsert_source(latest_df).join(
        stored_df, col("loaded.id") == col("stored.id"), "left"
    )


def _upsert_column(name: str, now: datetime) -> Column:
    if name == "inserted_at":
        return (
            when(col("stored.id").isNull(), to_timestamp_literal(now))
            .otherwise(col(f"stored.{name}"))
            .alias(name)
        )
    return col(f"loaded.{name}")
