"""Row-level lineage for the current-state table, including why newer quotes were not loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    lit,
    size,
    struct,
    when,
)

from capstrata.operators import audit
from capstrata.operators.cleaning import is_snapshot_eligible, normalise_quotes
from capstrata.operators.records import validate_raw_runs, parse_records
from capstrata.operators.runs import (
    collect_dates,
    is_in_dates,
    pin_to_driver,
    join_per_run,
)
from capstrata.scratch import materialize

# The stage reported when a quote was dropped even though its run was loaded.
CLEANING = "cleaning"


def trace_state_lineage(records: DataFrame, state: DataFrame) -> DataFrame:
    """Return one lineage row per id in ``state`` or ``records``, as if all runs were loaded into ``state``.

    ``source_ds`` and ``source_pos`` identify the source record of the id's state row, and are null if
    no record is loaded for it. ``missed_runs`` counts the later runs that contained the id but did not
    update it. ``held_by`` names the stage that rejected the quote in the latest of those runs: the
    check that the run failed, or otherwise cleaning.

    The records are parsed once and shuffled once. Partial aggregation first reduces each id to its
    distinct dates, bounded by the number of run dates, so even a hot key that accounts for a third
    of the records does not skew the shuffle.
    """
    parsed = materialize(parse_records(records))
    quotes = normalise_quotes(parsed)
    outcomes = pin_to_driver(
        audit.build_run_outcomes(
            validate_raw_runs(parsed), audit.compute_load_verdicts(quotes)
        ).select("ds", "stopped_at")
    )
    is_loaded = (
        is_in_dates(collect_dates(outcomes.filter(col("stopped_at").isNull())))
        & is_snapshot_eligible()
    )
    received = quotes.select(
        "id", "ds", when(is_loaded, struct("ds", "src_pos")).alias("source")
    )
    # After the union, existing state rows are identified by a null ds.
    combined = received.filter(col("id").isNotNull()).unionByName(
        state.select("id"), allowMissingColumns=True
    )
    assets = combined.groupBy("id").agg(
        bool_or(col("ds").isNull()).alias("was_stored"),
        F.max("source").alias("source"),
        F.max("ds").alias("ds"),
        collect_set("ds").alias("sent_in"),
    )
    source = col("source")
    missed_runs = size(
        F.filter("sent_in", lambda ds: source.isNull() | (ds > source["ds"]))
    )
    return join_per_run(
        assets.withColumn("missed_runs", missed_runs), outcomes, "left"
    ).select(
        "id",
        (col("was_stored") | source.isNotNull()).alias("in_state"),
        source["ds"].alias("source_ds"),
        source["src_pos"].alias("source_pos"),
        col("ds").alias("newest_ds"),
        "missed_runs",
        when(col("missed_runs") > 0, coalesce("stopped_at", lit(CLEANING))).alias(
            "held_by"
        ),
    )
