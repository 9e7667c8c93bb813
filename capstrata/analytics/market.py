"""Market-wide analytics: tier summaries, top movers and concentration metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    month,
    struct,
    when,
    year,
)

from capstrata.functions.numbers import weighted_mean
from capstrata.operators.assets import cap_tier, drop_null_ids
from capstrata.operators.ordering import exact_median, top_n_per_group, with_row_number
from capstrata.settings import HIGHCAP

_PERIODS = ("year", "month", "tier")
_ROLLUP_LEVELS = ("month_tier", "month", "year", "all")


def roll_up_by_period(snapshots: DataFrame) -> DataFrame:
    """Compute counts and means per month and tier, per month, per year and overall.

    A rollup of the input would replicate each row per level and per distinct count. Instead, sums are
    rolled up from per-run totals, and asset counts from rows deduplicated by asset, month and tier.
    """
    rows = snapshots.withColumns(
        {"year": year("ds"), "month": month("ds"), "tier": cap_tier()}
    )
    # The grouping id has one bit set for each rolled-up column.
    level = lit(list(_ROLLUP_LEVELS))[bit_count(grouping_id())].alias("level")
    run_totals = rows.groupBy("ds", *_PERIODS).agg(
        count("*").alias("rows"),
        F.sum("current_price").alias("prices"),
        F.sum("price_change_pct_24h").alias("changes"),
        F.sum("total_volume").alias("volumes"),
    )
    totals = run_totals.rollup(*_PERIODS).agg(
        level,
        F.sum("rows").alias("n_rows"),
        count_distinct("ds").alias("n_runs"),
        (F.sum("prices") / F.sum("rows")).alias("avg_price_usd"),
        (F.sum("changes") / F.sum("rows")).alias("avg_24h_change"),
        F.sum("volumes").alias("volume_sum"),
    )
    asset_counts = (
        rows.select("id", *_PERIODS)
        .distinct()
        .rollup(*_PERIODS)
        .agg(level, count_distinct("id").alias("n_assets"))
    )
    join_key = struct("level", *_PERIODS)
    joined = totals.withColumn("cell", join_key).join(
        asset_counts.select(join_key.alias("cell"), "n_assets"), "cell"
    )
    return joined.select(
        "level",
        *_PERIODS,
        "n_rows",
        "n_runs",
        "n_assets",
        "avg_price_usd",
        "avg_24h_change",
        "volume_sum"
    )


def compute_robust_tier_summary(snapshots: DataFrame) -> DataFrame:
    """Compute outlier-resistant metrics per run and tier: medians, cap-weighted change, turnover and breadth."""
    rows = snapshots.withColumn("tier", cap_tier())
    cap = col("market_cap")
    change = col("price_change_pct_24h")
    volume = col("total_volume")
    is_traded = (cap > 0) & volume.isNotNull()
    totals = rows.groupBy("ds", "tier").agg(
        weighted_mean(change, cap).alias("cap_weighted_change"),
        (F.sum(when(is_traded, volume)) / F.sum(when(is_traded, cap))).alias(
            "turnover"
        ),
        count_if(change > 0).alias("advancers"),
        count_if(change < 0).alias("decliners"),
    )
    measures = {
        "current_price": "median_price",
        "price_change_pct_24h": "median_change",
    }
    unpivoted = rows.unpivot(["ds", "tier"], list(measures), "measure", "value")
    medians = (
        exact_median(unpivoted, ["ds", "tier", "measure"], "value", "median")
        .groupBy("ds", "tier")
        .agg(
            *(
                F.max(when(col("measure") == column, col("median"))).alias(name)
                for column, name in measures.items()
            )
        )
    )
    return medians.join(totals, ["ds", "tier"])


def get_top_movers(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` gainers and losers by 24-hour change for each run and tier."""
    change = col("price_change_pct_24h")
    movers = (
        drop_null_ids(snapshots)
        .filter(change != 0)
        .withColumns(
            {
                "tier": cap_tier(),
                "direction": when(change > 0, "gainer").otherwise("loser"),
            }
        )
    )
    keys = ["ds", "tier", "direction"]
    value_cols = ["id", "symbol", "price_change_pct_24h", "market_cap"]
    ranked = top_n_per_group(
        movers.select(*keys, *value_cols), keys, [F.abs(change).desc(), col("id")], n
    )
    return ranked.select(*keys, "place", *value_cols)


def compute_market_concentration(snapshots: DataFrame) -> DataFrame:
    """Compute each run's HHI, Gini coefficient and market-cap shares of the high-cap tier and top ten assets.

    The pairwise Gini sum is equivalent to a rank-weighted sum of market caps, so it needs only one
    distributed sort.
    """
    cap, rank = col("market_cap"), col("place")
    positive_caps = snapshots.filter(cap > 0).select("ds", "id", "market_cap")
    ranked = with_row_number(positive_caps, ["ds"], [cap.desc(), col("id")], "place")
    n, total_cap = count("*"), F.sum(cap)

    def compute_cap_share(condition: Column) -> Column:
        return F.sum(when(condition, cap).otherwise(0.0)) / total_cap

    gini = (n + 1 - 2 * (F.sum(rank * cap) / total_cap)) / n
    return ranked.groupBy("ds").agg(
        n.alias("n_assets"),
        compute_cap_share(cap_tier() == HIGHCAP).alias("highcap_share"),
        compute_cap_share(rank <= 10).alias("top_ten_share"),
        (F.sum(cap * cap) / total_cap / total_cap).alias("hhi"),
        when(F.min(cap) == F.max(cap), 0.0).otherwise(gini).alias("gini"),
    )
