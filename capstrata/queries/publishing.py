"""Jobs that populate, refresh and repair the zones and their summaries."""

from pyspark.sql import DataFrame, SparkSession

from capstrata import schemas
from capstrata.plans.repairs import lacks_lowcap_label, relabel_lowcap, salvage_runs
from capstrata.plans.routing import merge_tiers, publish_quotes
from capstrata.plans.summaries import summarise_delivery, summarise_snapshots
from capstrata.plans.weekly_load import publish_records
from capstrata.queries.trial import TRIAL_TIME, create_trial_warehouse
from capstrata.scratch import new_scratch_path
from capstrata.sources.inputs import read_input
from capstrata.sources.versioned import VersionedTable

_DELIVERIES = {1: "market_quotes", 2: "rerun_quotes"}


def market_etl_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform raw JSON into snapshots, publish or quarantine each run, and return both zones."""
    warehouse = create_trial_warehouse(spark)
    publish_records(read_input(spark, data_dir, "raw_records"), warehouse, TRIAL_TIME)
    return warehouse.both_zones().select("zone", *schemas.SNAPSHOT.names)


def merge_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged tiers, publish or quarantine each run, and return both zones."""
    warehouse = create_trial_warehouse(spark)
    highcap, lowcap = (
        read_input(spark, data_dir, table)
        for table in ("stage_highcap", "stage_lowcap")
    )
    merge_tiers(highcap, lowcap, warehouse)
    return warehouse.both_zones().select("zone", *schemas.SNAPSHOT.names)


def rerun_replace_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the initial deliveries and then the reruns, and return the final contents of both zones."""
    warehouse = create_trial_warehouse(spark)
    for delivery, table in _DELIVERIES.items():
        publish_quotes(
            read_input(spark, data_dir, table), warehouse, TRIAL_TIME, delivery=delivery
        )
    return warehouse.both_zones().select(
        "zone",
        "ds",
        "delivery",
        "src_pos",
        "id",
        "current_price",
        "total_volume",
        "market_cap",
    )


def quarantine_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the failing runs after dropping invalid prices and deduplicating quotes by asset."""
    warehouse = create_trial_warehouse(spark)
    salvage_runs(read_input(spark, data_dir, "market_quotes"), warehouse, TRIAL_TIME)
    return warehouse.processed.read().select(
        "ds",
        "id",
        "src_pos",
        "current_price",
        "total_volume",
        "market_cap",
        "subset",
        "volume_rank",
    )


def lowcap_label_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history with low-cap labels and ranks backfilled, and return the repaired rows."""
    snapshots = read_input(spark, data_dir, "published_snapshots")
    zone = VersionedTable(
        spark, new_scratch_path(spark, "history"), schemas.SNAPSHOT, by_date=True
    )
    relabel_lowcap(snapshots, zone)
    stored = zone.read()
    unlabelled = snapshots.filter(lacks_lowcap_label())
    join_condition = (stored["ds"] == unlabelled["ds"]) & stored["id"].eqNullSafe(
        unlabelled["id"]
    )
    return stored.join(unlabelled, join_condition, "left_semi").select(
        "ds", "id", "total_volume", "market_cap", "subset", "volume_rank"
    )


def tier_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summary of every published run per tier label, with the run's row count."""
    warehouse = create_trial_warehouse(spark)
    summarise_snapshots(read_input(spark, data_dir, "published_snapshots"), warehouse)
    return warehouse.summaries.read().drop("delivery")


def summary_refresh_after_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the initial deliveries, then refresh only the redelivered dates."""
    warehouse = create_trial_warehouse(spark)
    for delivery, table in _DELIVERIES.items():
        summarise_delivery(read_input(spark, data_dir, table), warehouse, delivery)
    return warehouse.summaries.read().select(
        "ds", "subset", "delivery", *schemas.SUMMARY_MEASURES.names
    )
