"""Scratch warehouses and a fixed timestamp for queries that run jobs."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from capstrata.scratch import new_scratch_path
from capstrata.sources.inputs import read_input
from capstrata.sources.warehouse import Warehouse

# Trial runs use a fixed timestamp so that their results are comparable across executions.
TRIAL_TIME = datetime(2026, 1, 2, 18, tzinfo=UTC)


def create_trial_warehouse(spark: SparkSession, **locations: str) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory. ``locations`` overrides individual table paths."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), **locations)


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, **locations: str
) -> Warehouse:
    """Create a trial warehouse, seeding its state table from ``asset_state`` unless it already exists."""
    warehouse = create_trial_warehouse(spark, **locations)
    warehouse.state.create_if_absent(read_input(spark, data_dir, "asset_state"))
    return warehouse
