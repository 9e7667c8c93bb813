"""Load jobs and reports for the current-state table."""

from datetime import timedelta
from operator import attrgetter
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from capstrata.plans.catch_up import catch_up
from capstrata.plans.repairs import retract_runs
from capstrata.plans.serving import load_served
from capstrata.plans.state_load import (
    load_database,
    load_in_steps,
    load_quotes,
    load_snapshots,
)
from capstrata.plans.weekly_load import land_and_load, weekly_load
from capstrata.queries.trial import (
    TRIAL_TIME,
    create_seeded_warehouse,
    create_trial_warehouse,
)
from capstrata.reports import lineage, state, versions
from capstrata.scratch import is_local
from capstrata.sources.database import DatabaseTable
from capstrata.sources.inputs import read_input


def market_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full weekly load on the raw records, and return the resulting state table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    runs = read_input(spark, data_dir, "market_runs")
    weekly_load(
        read_input(spark, data_dir, "raw_records"), warehouse, TRIAL_TIME, runs=runs
    )
    return warehouse.state.read()


def market_etl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly load into an empty warehouse, and return the outcome of every run."""
    warehouse = create_trial_warehouse(spark)
    runs = read_input(spark, data_dir, "market_runs")
    weekly_load(
        read_input(spark, data_dir, "raw_records"), warehouse, TRIAL_TIME, runs=runs
    )
    return warehouse.audit.read().select("ds", "outcome", "issues", "error_stage")


def fetch_to_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from API responses to the state table, and report the stage each run reached."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    land_and_load(read_input(spark, data_dir, "api_pages"), warehouse, TRIAL_TIME)
    return warehouse.audit.read().select(
        "ds", "landed_rows", "stopped_at", "zone", "zone_rows", "loaded_rows"
    )


def catch_up_stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume landed, staged and published runs through the state load, and report the stage each reached."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    warehouse.processed.replace(read_input(spark, data_dir, "published_snapshots"))
    warehouse.highcap.replace(read_input(spark, data_dir, "stage_highcap"))
    warehouse.lowcap.replace(read_input(spark, data_dir, "stage_lowcap"))
    return catch_up(
        warehouse, TRIAL_TIME, records=read_input(spark, data_dir, "raw_records")
    )


def load_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the published runs that satisfy the table constraints, and return the state table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    load_snapshots(
        read_input(spark, data_dir, "published_snapshots"), warehouse, TRIAL_TIME
    )
    return warehouse.state.read()


def serve_state_table(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Load the published runs in quarterly batches into a named SQL table, and report each load.

    If no table exists at ``location``, it is created and seeded from ``asset_state``. By default
    the table is stored in a trial warehouse under a generated name.
    """
    warehouse = create_seeded_warehouse(
        spark, data_dir, **({"state": location} if location else {})
    )
    snapshots = read_input(spark, data_dir, "published_snapshots")
    return load_served(
        snapshots, warehouse, name or f"asset_state_{uuid4().hex}", TRIAL_TIME
    )


def rerun_reload_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial deliveries, then the reruns a week later, with last-write-wins semantics."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    load_quotes(read_input(spark, data_dir, "market_quotes"), warehouse, TRIAL_TIME)
    load_quotes(
        read_input(spark, data_dir, "rerun_quotes"),
        warehouse,
        TRIAL_TIME + timedelta(weeks=1),
    )
    return warehouse.state.read().drop("api_last_updated", "volume_rank", "subset")


def retract_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published runs, retract the latest loaded run, and return the state table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    warehouse.processed.replace(read_input(spark, data_dir, "published_snapshots"))
    loaded_dates = load_snapshots(
        warehouse.processed.read(), warehouse, TRIAL_TIME
    ).accepted
    retract_runs(loaded_dates[-1:], warehouse, "retracted in a trial")
    return warehouse.state.read()


def state_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published runs in yearly batches, and return the changes between table versions."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    load_in_steps(
        read_input(spark, data_dir, "published_snapshots"),
        warehouse,
        TRIAL_TIME,
        attrgetter("year"),
    )
    return versions.get_version_changes(warehouse.state).selectExpr(
        "version",
        "id",
        "action",
        "changed",
        "before.current_price AS old_price",
        "after.current_price AS new_price",
        "before.etl_run_id AS old_run_id",
        "after.etl_run_id AS new_run_id",
    )


def restore_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published runs in yearly batches, restore the version before the last load, and return the table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    load_in_steps(
        read_input(spark, data_dir, "published_snapshots"),
        warehouse,
        TRIAL_TIME,
        attrgetter("year"),
    )
    warehouse.state.restore(min(warehouse.state.versions()[-2:]))
    return warehouse.state.read()


def database_upsert(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "asset_state",
) -> DataFrame:
    """Upsert the latest loadable run into a database table, and return the table's contents.

    If the table does not exist, it is created and seeded from ``asset_state``. Without a JDBC ``url``,
    a new in-memory Derby database is used, which is visible only to this process. That works in
    local mode, but a cluster needs a database that its executors can reach.
    """
    if url is None and not is_local(spark):
        raise ValueError(
            "on a cluster, pass the url of a database that the executors can reach"
        )
    target = DatabaseTable(
        spark, url or f"jdbc:derby:memory:trial_{uuid4().hex};create=true", table
    )
    target.create_if_absent(read_input(spark, data_dir, "asset_state"))
    load_database(
        read_input(spark, data_dir, "published_snapshots"), target, TRIAL_TIME
    )
    return target.read()


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row loaded from the published runs as an insert, an update or only a refresh."""
    snapshots = read_input(spark, data_dir, "published_snapshots")
    return state.build_change_feed(
        read_input(spark, data_dir, "asset_state"), snapshots
    )


def state_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets that differ between the state table and the published runs, with the mismatch type."""
    snapshots = read_input(spark, data_dir, "published_snapshots")
    return state.find_state_mismatches(
        read_input(spark, data_dir, "asset_state"), snapshots
    )


def state_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each asset's state row to its raw record, and report the stage that rejected its newer quotes."""
    return lineage.trace_state_lineage(
        read_input(spark, data_dir, "raw_records"),
        read_input(spark, data_dir, "asset_state"),
    )


def stale_state_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state rows for assets that are absent from the latest run."""
    snapshots = read_input(spark, data_dir, "published_snapshots")
    return state.find_stale_rows(read_input(spark, data_dir, "asset_state"), snapshots)


def state_rounding_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published prices that lose precision or round to zero when stored with eight decimal places."""
    return state.find_rounding_losses(
        read_input(spark, data_dir, "published_snapshots")
    )
