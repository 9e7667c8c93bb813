"""Single-pass approximate aggregations using fixed-size sketches. Shuffle size is independent of row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from capstrata.operators.assets import cap_tier

PERCENTILES = (5, 25, 50, 75, 95, 99)

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# Limits a quantile's rank error to 0.1% of the row count.
_QUANTILE_ACCURACY = 1000

# Per-partition sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 128


def estimate_distinct_assets_by_month(snapshots: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct asset counts with HyperLogLog."""
    # Hash the id because the sketch ignores empty strings, which are valid ids.
    id_hash = when(col("id").isNotNull(), xxhash64("id"))
    monthly_sketches = snapshots.groupBy(trunc("ds", "month").alias("month")).agg(
        count("*").alias("n_rows"), hll_sketch_agg(id_hash, _HLL_BITS).alias("sketch")
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month"))
    return monthly_sketches.select(
        "month",
        "n_rows",
        hll_sketch_estimate("sketch").alias("assets_in_month"),
        hll_sketch_estimate(cumulative_sketch).alias("assets_to_date"),
    )


def estimate_tier_quantiles(
    snapshots: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate price, volume and market-cap percentiles per run and tier. Each estimate is an observed value."""
    measures = ["current_price", "total_volume", "market_cap"]
    unpivoted = snapshots.withColumn("tier", cap_tier()).unpivot(
        ["ds", "tier"], measures, "measure", "value"
    )
    estimates = percentile_approx(
        "value", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    quantiles = (
        unpivoted.filter(col("value").isNotNull())
        .groupBy("ds", "tier", "measure")
        .agg(count("*").alias("n_values"), estimates.alias("estimate"))
    )
    zipped = arrays_zip(lit(list(percentiles)).alias("pct"), "estimate")
    return quantiles.select("ds", "tier", "measure", "n_values", inline(zipped)).select(
        "ds", "tier", "measure", "pct", "n_values", "estimate"
    )


def find_frequent_symbols(quotes: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters: every symbol in at least ``min_share`` of the rows, and none below half that share.

    The sketch tracks enough symbols to keep its error below a fifth of ``min_share``, so a threshold
    at three quarters of ``min_share`` separates the two groups.
    """
    threshold = 0.75 * min_share
    max_tracked = round(20 / min_share)
    n_candidates = round(2 / min_share)
    symbols = quotes.filter(col("symbol").isNotNull()).select(
        "symbol", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    )
    partial_sketches = symbols.groupBy("merge_group").agg(
        count("*").alias("n_rows"),
        expr(f"approx_top_k_accumulate(symbol, {max_tracked})").alias("sketch"),
    )
    # Group by a constant: a global aggregate emits an unmergeable empty sketch for every empty partition.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n_rows").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    top_symbols = merged.select(
        "total_rows", inline(expr(f"approx_top_k_estimate(sketch, {n_candidates})"))
    )
    return top_symbols.filter(col("count") >= threshold * col("total_rows")).select(
        col("item").alias("symbol"), col("count").alias("estimated_rows"), "total_rows"
    )
