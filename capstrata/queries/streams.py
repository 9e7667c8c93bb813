"""Streaming queries over the input tables. Each processes all available files, stops, and returns its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from capstrata.operators.summary import subset_summary
from capstrata.queries.trial import TRIAL_TIME, create_seeded_warehouse
from capstrata.scratch import new_scratch_path
from capstrata.sources.inputs import stream_input
from capstrata.streaming import aggregates
from capstrata.streaming.crossings import AlertTable, start_crossing_alerts
from capstrata.streaming.monitor import start_quality_monitor, get_qc_result_table
from capstrata.streaming.pages import PageTable, start_page_landing
from capstrata.streaming.snapshot_load import start_snapshot_load


def stream_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw records into the state table as they arrive."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    records = stream_input(spark, data_dir, "raw_records")
    start_snapshot_load(
        records, warehouse, new_scratch_path(spark, "checkpoint"), TRIAL_TIME
    ).awaitTermination()
    return warehouse.state.read().drop(
        "api_last_updated", "volume_rank", "etl_extracted_at"
    )


def stream_land_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the best response for each page in the response log."""
    pages = PageTable(spark, new_scratch_path(spark, "pages"))
    responses = stream_input(spark, data_dir, "api_pages")
    start_page_landing(
        responses, pages, new_scratch_path(spark, "checkpoint")
    ).awaitTermination()
    return pages.choices()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's quality verdict as its quotes arrive."""
    verdicts = get_qc_result_table(spark, new_scratch_path(spark, "verdicts"))
    quotes = stream_input(spark, data_dir, "market_quotes")
    start_quality_monitor(
        quotes, verdicts, new_scratch_path(spark, "checkpoint")
    ).awaitTermination()
    return verdicts.read()


def stream_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the tier summaries as rows are published."""
    return _stored(
        subset_summary(stream_input(spark, data_dir, "published_snapshots")),
        ["ds", "subset"],
    )


def stream_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate quotes across runs, storing one row per id and quote timestamp."""
    quotes = stream_input(spark, data_dir, "market_quotes")
    return _stored(aggregates.distinct_quotes(quotes), ["id", "quoted_at"])


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each asset's latest quote by event time, so that late data never overwrites it."""
    return _stored(
        aggregates.latest_quotes(stream_input(spark, data_dir, "market_quotes")), ["id"]
    )


def stream_tier_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record an alert whenever a published asset crosses the $1 billion market cap threshold."""
    snapshots = stream_input(spark, data_dir, "published_snapshots")
    alerts = AlertTable(spark, new_scratch_path(spark, "alerts"))
    start_crossing_alerts(
        snapshots, alerts, new_scratch_path(spark, "checkpoint")
    ).awaitTermination()
    return alerts.read()


def _stored(aggregate: DataFrame, key: Sequence[str]) -> DataFrame:
    spark = aggregate.sparkSession
    table = aggregates.get_aggregate_table(
        aggregate, key, new_scratch_path(spark, "table")
    )
    aggregates.start_aggregate_upsert(
        aggregate, table, new_scratch_path(spark, "checkpoint")
    ).awaitTermination()
    return table.read()
