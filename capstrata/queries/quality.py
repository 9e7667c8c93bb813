"""Per-run data quality verdicts and diagnostic reports."""

from pyspark.sql import DataFrame, SparkSession

from capstrata import schemas
from capstrata.operators.cleaning import normalise_quotes
from capstrata.operators.quality import (
    compute_delivery_verdicts,
    compute_quality_verdicts,
)
from capstrata.operators.runs import collect_dates, pin_to_driver
from capstrata.operators.state import find_constraint_violations
from capstrata.operators.tiers import union_tiers
from capstrata.plans.routing import report_quarantine
from capstrata.queries.trial import create_trial_warehouse
from capstrata.reports import deliveries, published
from capstrata.sources.inputs import read_input


def merge_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality verdict for each staged run, with its metrics and issues."""
    highcap, lowcap = (
        read_input(spark, data_dir, table)
        for table in ("stage_highcap", "stage_lowcap")
    )
    return compute_quality_verdicts(union_tiers(highcap, lowcap)).select(
        schemas.VERDICT.names
    )


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the issues for each run that fails the quality rules."""
    warehouse = create_trial_warehouse(spark)
    verdicts = pin_to_driver(
        compute_delivery_verdicts(
            normalise_quotes(read_input(spark, data_dir, "market_quotes"))
        )
    )
    report_quarantine(verdicts, warehouse, collect_dates(verdicts))
    return warehouse.quarantine_issues.read()


def unsplit_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics on runs as delivered, before rows with null market caps are dropped."""
    return deliveries.compute_unsplit_metrics(
        read_input(spark, data_dir, "market_quotes")
    )


def dropped_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes dropped by cleaning or the tier split, with the reasons."""
    return deliveries.find_dropped_rows(read_input(spark, data_dir, "market_quotes"))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids within each run, and whether their values match."""
    return deliveries.find_duplicate_ids(read_input(spark, data_dir, "market_quotes"))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows delivered, dropped, assigned to each tier and loaded per run."""
    return deliveries.count_rows_by_stage(read_input(spark, data_dir, "market_quotes"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each run's numeric columns as delivered: missing values, sign counts, range, mean and median."""
    return deliveries.profile_numeric_columns(
        read_input(spark, data_dir, "market_quotes")
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric column's distribution drift between consecutive runs."""
    return deliveries.compute_distribution_drift(
        read_input(spark, data_dir, "market_quotes")
    )


def rerun_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids added, removed or changed by the second delivery for each date."""
    original, rerun = (
        read_input(spark, data_dir, table)
        for table in ("market_quotes", "rerun_quotes")
    )
    return deliveries.diff_deliveries(original, rerun)


def state_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published values that violate the current-state table's constraints."""
    return find_constraint_violations(
        read_input(spark, data_dir, "published_snapshots")
    )


def run_calendar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check published runs against the Friday schedule, flagging missing, extra, late and abnormally sized runs."""
    return published.check_run_schedule(
        read_input(spark, data_dir, "published_snapshots")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published prices more than five times higher or lower than both the previous and next price."""
    return published.find_price_outliers(
        read_input(spark, data_dir, "published_snapshots")
    )


def price_slip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published prices that have decimal shift errors, with their corrected values."""
    return published.find_decimal_shift_errors(
        read_input(spark, data_dir, "published_snapshots")
    )


def lookalike_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published ids that differ from another id only in case or padding."""
    return published.find_id_variants(
        read_input(spark, data_dir, "published_snapshots")
    )


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker symbols shared by multiple assets in a run, and the largest asset for each symbol."""
    return published.find_symbol_collisions(
        read_input(spark, data_dir, "published_snapshots")
    )
