"""Determine which stage each run of the weekly load reached and build its audit row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit, when

from capstrata.operators.cleaning import is_snapshot_eligible
from capstrata.operators.quality import (
    compute_delivery_verdicts,
    compute_quality_verdicts,
    target_zone,
)
from capstrata.operators.state import violates_constraints
from capstrata.settings import DEFAULT_RULES, Rules

# Pipeline stages at which a run can stop, in execution order.
EXTRACT = "extract"
RAW_CHECK = "raw_check"
TRANSFORM = "transform"
QUALITY = "quality"
LOAD = "load"


def compute_load_verdicts(
    quotes: DataFrame,
    rules: Rules = DEFAULT_RULES,
    extra_aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute quality verdicts with ``stopped_at``, which is null only for runs eligible to load."""
    violation_count = count_if(
        is_snapshot_eligible() & violates_constraints(quotes)
    ).alias("over_limits")
    return with_stopped_at(
        compute_delivery_verdicts(quotes, rules, [violation_count, *extra_aggregates])
    )


def with_stopped_at(verdicts: DataFrame) -> DataFrame:
    """Add ``stopped_at`` to quality verdicts that include the constraint violation count ``over_limits``."""
    return verdicts.withColumn(
        "stopped_at",
        when(~col("qc_passed"), QUALITY).when(col("over_limits") > 0, LOAD),
    )


def build_run_outcomes(raw_checks: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one row per run in ``raw_checks``, joined to ``compute_load_verdicts`` output for runs that passed."""
    return raw_checks.join(verdicts, "ds", "left").select(
        "ds",
        col("n_records").alias("landed_rows"),
        when(col("passed"), col("stopped_at")).otherwise(RAW_CHECK).alias("stopped_at"),
        "qc_passed",
        "qc_issues",
        "n_rows",
    )


def build_stopped_outcomes(runs: DataFrame, stage: str) -> DataFrame:
    """Build outcomes for runs that stopped at ``stage``, before there was any data to validate."""
    return (
        runs.select("ds")
        .distinct()
        .withColumns(
            {
                "landed_rows": lit(0 if stage == EXTRACT else None).cast("bigint"),
                "stopped_at": lit(stage),
                "qc_passed": lit(None).cast("boolean"),
                "qc_issues": lit(None).cast("array<string>"),
                "n_rows": lit(None).cast("bigint"),
            }
        )
    )


def build_retracted_outcomes(
    snapshots: DataFrame, audit: DataFrame, issue: str
) -> DataFrame:
    """Build outcomes for published runs that passed quality checks but were manually retracted for ``issue``."""
    row_counts = snapshots.groupBy("ds").agg(count("*").alias("n_rows"))
    return row_counts.join(audit.select("ds", "landed_rows"), "ds", "left").withColumns(
        {
            "stopped_at": lit(QUALITY),
            "qc_passed": lit(False),
            "qc_issues": array(lit(issue)),
        }
    )


def build_salvaged_outcomes(audit: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Build outcomes for audited runs that were salvaged and published but are not yet loaded."""
    return (
        audit.select("ds", "landed_rows")
        .join(verdicts.select("ds", "n_rows"), "ds", "left")
        .withColumns(
            {
                "stopped_at": lit(LOAD),
                "qc_passed": lit(True),
                "qc_issues": lit(None).cast("array<string>"),
            }
        )
    )


def build_zone_outcomes(
    passed: DataFrame, failed: DataFrame, audit: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build outcomes for runs already in a zone. The zone sets the verdict; load constraints are still checked."""
    published = passed.groupBy("ds").agg(
        when(count_if(violates_constraints(passed)) > 0, LOAD).alias("stopped_at"),
        lit(True).alias("qc_passed"),
        count("*").alias("n_rows"),
    )
    quarantined = compute_quality_verdicts(failed, rules).select(
        "ds",
        lit(QUALITY).alias("stopped_at"),
        lit(False).alias("qc_passed"),
        "qc_issues",
        "n_rows",
    )
    outcomes = quarantined.unionByName(published, allowMissingColumns=True)
    return outcomes.join(audit.select("ds", "landed_rows"), "ds", "left")


def mark_load_failed(outcomes: DataFrame) -> DataFrame:
    """Mark otherwise successful runs as stopped at the load stage after a failed state table write."""
    return outcomes.withColumn("stopped_at", coalesce("stopped_at", lit(LOAD)))


def build_audit_rows(outcomes: DataFrame) -> DataFrame:
    """Build one audit row per run.

    ``outcome`` depends only on the quality verdict: LOADED if the run passed, QUARANTINED if it
    failed or was never checked. ``error_stage`` records any other stage at which the run stopped, so
    a run is in the state table only if it is LOADED and ``error_stage`` is null.
    """
    stopped_at = col("stopped_at")
    zone_rows = coalesce("n_rows", lit(0))
    return outcomes.select(
        "ds",
        when(col("qc_passed"), "LOADED").otherwise("QUARANTINED").alias("outcome"),
        coalesce("qc_issues", array()).alias("issues"),
        when(stopped_at != QUALITY, stopped_at).alias("error_stage"),
        "landed_rows",
        "stopped_at",
        when(col("qc_passed").isNotNull(), target_zone()).alias("zone"),
        zone_rows.alias("zone_rows"),
        when(stopped_at.isNull(), zone_rows).otherwise(0).alias("loaded_rows"),
    )
