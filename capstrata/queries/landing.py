"""Queries over API responses and landed raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from capstrata.functions.times import parse_instant
from capstrata.operators.records import (
    find_missing_required_keys,
    validate_raw_runs,
    parse_records,
    with_id_and_key_count,
)
from capstrata.plans.extraction import land_responses
from capstrata.queries.trial import create_trial_warehouse
from capstrata.reports.service import (
    summarise_quote_ages,
    summarise_response_health,
    detect_schema_drift,
)
from capstrata.sources.inputs import read_input


def extract_land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land runs with no missing pages, and return the raw zone with each record's id and key count."""
    warehouse = create_trial_warehouse(spark)
    land_responses(read_input(spark, data_dir, "api_pages"), warehouse)
    return with_id_and_key_count(warehouse.raw.read()).select(
        "ds", "src_pos", "page", "id", "key_count", "record"
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timeouts, errors, malformed response bodies, retries and missing pages per run."""
    return summarise_response_health(read_input(spark, data_dir, "api_pages"))


def raw_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run has records, all with the required keys, and report its first invalid record."""
    parsed = parse_records(read_input(spark, data_dir, "raw_records"))
    return validate_raw_runs(
        parsed, read_input(spark, data_dir, "market_runs"), strict=False
    )


def missing_required_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw records that are missing a required key. A key with a null value counts as present."""
    return find_missing_required_keys(read_input(spark, data_dir, "raw_records"))


def parse_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw records into typed columns, listing the keys whose values were rejected."""
    parsed = parse_records(read_input(spark, data_dir, "raw_records")).drop("missing")
    return parsed.withColumn("last_updated", parse_instant(col("last_updated")))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types that the API returned in each run, with their date ranges."""
    return detect_schema_drift(read_input(spark, data_dir, "raw_records"))


def quote_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the age of each run's quotes at the run's start time."""
    return summarise_quote_ages(
        read_input(spark, data_dir, "raw_records"),
        read_input(spark, data_dir, "market_runs"),
    )
