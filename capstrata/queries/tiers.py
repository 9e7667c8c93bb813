"""Queries that clean, tier, rank and summarise parsed quotes."""

from pyspark.sql import DataFrame, SparkSession

from capstrata.operators.cleaning import (
    clean_quotes,
    is_snapshot_eligible,
    filter_eligible_quotes,
    normalise_quotes,
)
from capstrata.operators.quality import compute_delivery_verdicts, route_by_quality
from capstrata.operators.summary import subset_summary
from capstrata.operators.tiers import (
    with_tier_label,
    select_quotes_for_load,
    top_n_by_volume,
    volume_rank,
    volume_rank_before_clean,
    with_run_position,
)
from capstrata.plans.staging import stage_highcap, stage_lowcap
from capstrata.queries.trial import TRIAL_TIME, create_trial_warehouse
from capstrata.settings import TOP_VOLUME_COUNT, Rules
from capstrata.sources.inputs import read_input


def clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete quotes with UTC timestamps and lineage columns, before the tier split."""
    cleaned = clean_quotes(read_input(spark, data_dir, "market_quotes"), TRIAL_TIME)
    return cleaned.select(*cleaned.drop("bad_time").columns, "bad_time")


def highcap_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the assets with a market cap of at least $1 billion, ranked by volume."""
    warehouse = create_trial_warehouse(spark)
    stage_highcap(read_input(spark, data_dir, "market_quotes"), warehouse, TRIAL_TIME)
    return warehouse.highcap.read()


def lowcap_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the assets with a market cap below $1 billion."""
    warehouse = create_trial_warehouse(spark)
    stage_lowcap(read_input(spark, data_dir, "market_quotes"), warehouse, TRIAL_TIME)
    return warehouse.lowcap.read()


def tier_volume_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible quote's tier, volume rank within the tier, and position in the merged snapshot."""
    labelled = with_tier_label(
        filter_eligible_quotes(read_input(spark, data_dir, "market_quotes"))
    )
    return with_run_position(
        volume_rank(labelled.select("ds", "src_pos", "id", "total_volume", "subset"))
    )


def rank_before_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank by volume before dropping incomplete quotes, so that dropped rows leave gaps in the ranks."""
    labelled = with_tier_label(
        normalise_quotes(read_input(spark, data_dir, "market_quotes"))
    )
    ranked = volume_rank_before_clean(
        labelled.drop("symbol", "name", "market_cap", "last_updated")
    )
    return ranked.select(
        "ds", "src_pos", "id", "subset", "volume_rank", "dropped_ahead"
    )


def top_volume_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top 50 quotes by volume, before cleaning."""
    top_quotes = top_n_by_volume(
        normalise_quotes(read_input(spark, data_dir, "market_quotes"))
    )
    return top_quotes.select(
        "ds",
        "place",
        "src_pos",
        "id",
        "symbol",
        "current_price",
        "total_volume",
        "market_cap",
    )


def quotes_to_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quotes directly by run and tier: count, mean price, total market cap and mean change."""
    return subset_summary(
        with_tier_label(
            filter_eligible_quotes(read_input(spark, data_dir, "market_quotes"))
        )
    )


def top_volume_gated_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier summary of each run's top 50 quotes by volume, if they pass the quality rules."""
    top_quotes = select_quotes_for_load(
        read_input(spark, data_dir, "market_quotes"), Rules(top_n=TOP_VOLUME_COUNT)
    )
    summaries = subset_summary(
        with_tier_label(top_quotes.filter(is_snapshot_eligible()))
    )
    passing, _ = route_by_quality(summaries, compute_delivery_verdicts(top_quotes))
    return passing
