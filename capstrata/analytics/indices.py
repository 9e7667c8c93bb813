"""Market indices, asset betas and correlations with the volume leaders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    least,
    product,
    row_number,
    try_divide,
    var_pop,
    when,
)

from capstrata.functions.numbers import safe_corr, has_multiple_values, weighted_mean
from capstrata.operators.assets import drop_null_ids, join_run_calendar, lag_by_asset
from capstrata.operators.ordering import with_running_totals
from capstrata.operators.runs import (
    broadcast_if_small,
    distinct_runs,
    filter_latest_run,
    pin_to_driver,
    join_per_run,
)
from capstrata.operators.tiers import volume_order
from capstrata.settings import TOP_VOLUME_COUNT

# Price ratios and 24-hour changes outside these limits are treated as data errors.
PLAUSIBLE_RATIO_RANGE = (0.2, 5.0)
OUTLIER_CHANGE_THRESHOLD = 1000.0

# Minimum number of overlapping runs for a meaningful beta or correlation.
MIN_SHARED_RUNS = 8

# Relative tolerance for floating-point error in weighted means of identical values.
_ROUNDING_TOLERANCE = 1e-13


def compute_chained_index(
    snapshots: DataFrame, base_level: float = 1000.0
) -> DataFrame:
    """Compute a chain-linked price index weighted by the previous run's market caps.

    Each link uses only the assets present in both runs, so entries and exits do not affect the index level.
    """
    price_ratios = join_run_calendar(snapshots).select(
        "ds",
        (col("current_price") / lag_by_asset("current_price")).alias("ratio"),
        when(
            lag_by_asset("run_no") == col("run_no") - 1, lag_by_asset("market_cap")
        ).alias("prev_cap"),
    )
    constituents = price_ratios.filter(
        (col("prev_cap") > 0) & col("ratio").between(*PLAUSIBLE_RATIO_RANGE)
    )
    growth = constituents.groupBy("ds").agg(
        count("*").alias("n_members"),
        weighted_mean(col("ratio"), col("prev_cap")).alias("growth"),
    )
    runs = (
        distinct_runs(snapshots)
        .join(growth, "ds", "left")
        .fillna({"n_members": 0, "growth": 1.0})
    )
    return runs.withColumn(
        "index_level", base_level * product("growth").over(Window.orderBy("ds"))
    )


def compute_capped_weights(
    snapshots: DataFrame, max_multiple: float = 5.0
) -> DataFrame:
    """Compute market-cap weights that sum to 1 per run, capped at ``max_multiple`` times the equal weight.

    Iteratively capping weights and redistributing the excess converges to min(limit, factor * market_cap).
    If the j smallest assets stay uncapped, the factor is the remaining weight divided by their total market
    cap, and the true factor is the maximum over all j. A single running total therefore replaces the iteration.
    """
    cap = col("market_cap")
    constituents = (
        drop_null_ids(snapshots).filter(cap > 0).select("ds", "id", "market_cap")
    )
    run_totals = constituents.groupBy("ds").agg(
        count("*").alias("n"), F.sum(cap).alias("total")
    )
    cap_groups = constituents.groupBy("ds", "market_cap").agg(
        count("*").alias("equals"), F.sum(cap).alias("caps")
    )
    running_totals = with_running_totals(
        cap_groups, ["ds"], [cap], {"n_uncut": "equals", "uncut_caps": "caps"}
    )
    n = col("n")
    remaining_weight = (n - max_multiple * (n - col("n_uncut"))) / n
    scale_factors = (
        join_per_run(running_totals, run_totals)
        .groupBy("ds", "n", "total")
        .agg(F.max(remaining_weight / col("uncut_caps")).alias("factor"))
    )
    return join_per_run(constituents, scale_factors).select(
        "ds",
        "id",
        (cap / col("total")).alias("raw_weight"),
        least(max_multiple / n, col("factor") * cap).alias("weight"),
    )


def compute_market_betas(snapshots: DataFrame) -> DataFrame:
    """Regress each asset's 24-hour change on the cap-weighted market change, using ordinary least squares."""
    change = col("price_change_pct_24h")
    market = col("market_change")
    valid_rows = snapshots.filter(F.abs(change) < OUTLIER_CHANGE_THRESHOLD)
    market_changes = valid_rows.groupBy("ds").agg(
        weighted_mean(change, col("market_cap")).alias("market_change")
    )
    joined = join_per_run(
        drop_null_ids(valid_rows), market_changes.filter(market.isNotNull())
    )
    market_has_variance = F.max(market) - F.min(market) > _ROUNDING_TOLERANCE * F.max(
        F.abs(market)
    )
    slope = when(
        has_multiple_values(change),
        try_divide(covar_pop(change, market), var_pop(market)),
    ).otherwise(0.0)
    beta = when(market_has_variance, slope)
    return (
        joined.groupBy("id")
        .agg(
            count("*").alias("n_runs"),
            beta.alias("beta"),
            (avg(change) - beta * avg(market)).alias("alpha"),
            when(market_has_variance, safe_corr(change, market)).alias("correlation"),
        )
        .filter(col("n_runs") >= MIN_SHARED_RUNS)
    )


def find_most_correlated_leaders(
    snapshots: DataFrame, n_leaders: int = TOP_VOLUME_COUNT, n: int = 3
) -> DataFrame:
    """Return each asset's ``n`` most correlated leaders, chosen from the latest run's top assets by volume.

    The leaders have at most ``n_leaders`` rows per run and are broadcast after a size check.
    Assets are partitioned by id before the join, so the asset-leader pairs are aggregated
    within each partition and never shuffled.
    """
    traded = drop_null_ids(filter_latest_run(snapshots)).filter(
        col("total_volume").isNotNull()
    )
    leaders = (
        traded.orderBy(*volume_order(traded))
        .limit(n_leaders)
        .select(col("id").alias("leader_id"))
    )
    changes = drop_null_ids(snapshots).select(
        "ds", "id", col("price_change_pct_24h").alias("change")
    )
    leader_changes = pin_to_driver(
        changes.toDF("ds", "leader_id", "leader_change").join(
            broadcast(leaders), "leader_id"
        )
    )
    id_window = Window.partitionBy("id")
    eligible = changes.withColumn("n_obs", count("*").over(id_window)).filter(
        col("n_obs") >= MIN_SHARED_RUNS
    )
    correlations = (
        eligible.join(broadcast_if_small(leader_changes), "ds")
        .filter(col("id") != col("leader_id"))
        .groupBy("id", "leader_id")
        .agg(
            count("*").alias("n_runs"),
            safe_corr(col("change"), col("leader_change")).alias("correlation"),
        )
        .filter((col("n_runs") >= MIN_SHARED_RUNS) & col("correlation").isNotNull())
    )
    # Round to nine decimals so that floating-point summation order does not affect tie-breaking.
    rank = row_number().over(
        id_window.orderBy(F.round("correlation", 9).desc(), "leader_id")
    )
    ranked = correlations.select(
        "id", rank.alias("place"), "leader_id", "n_runs", "correlation"
    )
    return ranked.filter(col("place") <= n)
