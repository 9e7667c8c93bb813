"""Analytical queries over the published snapshot history."""

from pyspark.sql import DataFrame, SparkSession

from capstrata.analytics import indices, listings, market, prices
from capstrata.sources.inputs import read_input


def _read_published_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "published_snapshots")


def asset_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each asset's symbol, name and tier, with validity dates."""
    return listings.versions(_read_published_snapshots(spark, data_dir))


def state_at_quarter_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest published values as of each quarter end."""
    return listings.get_quarter_end_values(_read_published_snapshots(spark, data_dir))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assets that changed tier, were listed or were delisted in each run."""
    return listings.count_tier_transitions(_read_published_snapshots(spark, data_dir))


def top_volume_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets that enter, stay in or leave the top 50 by volume."""
    return listings.compute_most_traded_churn(
        _read_published_snapshots(spark, data_dir)
    )


def listing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the streaks of consecutive runs in which each asset was published."""
    return listings.find_listing_streaks(_read_published_snapshots(spark, data_dir))


def asset_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that are linked, directly or transitively, by a shared symbol and name."""
    return listings.group_linked_assets(_read_published_snapshots(spark, data_dir))


def run_over_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each row's price, volume and rank with the asset's previous row."""
    return prices.changes_since_last_row(_read_published_snapshots(spark, data_dir))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's mean price, price range and volatility over the trailing 13 weeks."""
    return prices.trailing_stats(_read_published_snapshots(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's largest peak-to-trough price decline."""
    return prices.worst_drawdowns(_read_published_snapshots(spark, data_dir))


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's monthly open, high, low and close (OHLC) prices."""
    return prices.monthly_bars(_read_published_snapshots(spark, data_dir))


def smoothed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each asset's full price history."""
    return prices.exponential_smoothing(_read_published_snapshots(spark, data_dir))


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the tier summary to monthly, yearly and all-time levels."""
    return market.roll_up_by_period(_read_published_snapshots(spark, data_dir))


def weighted_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute medians, cap-weighted change, turnover and breadth per run and tier."""
    return market.compute_robust_tier_summary(
        _read_published_snapshots(spark, data_dir)
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten 24-hour gainers and losers per run and tier."""
    return market.get_top_movers(_read_published_snapshots(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market cap concentration per run."""
    return market.compute_market_concentration(
        _read_published_snapshots(spark, data_dir)
    )


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cap-weighted price index, chain-linked across all runs from a base of 1000."""
    return indices.compute_chained_index(_read_published_snapshots(spark, data_dir))


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's market cap weights, capped at five times the equal weight."""
    return indices.compute_capped_weights(_read_published_snapshots(spark, data_dir))


def asset_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's market beta from 24-hour price changes."""
    return indices.compute_market_betas(_read_published_snapshots(spark, data_dir))


def leader_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each asset, find the three most correlated assets among the top 50 by volume."""
    return indices.find_most_correlated_leaders(
        _read_published_snapshots(spark, data_dir)
    )
