"""Per-asset price time series analytics. Each analysis shuffles once, on id."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    try_element_at,
    unix_date,
    when,
)

from capstrata.operators.assets import (
    cumulative_asset_window,
    drop_null_ids,
    lag_by_asset,
)


def changes_since_last_row(snapshots: DataFrame) -> DataFrame:
    """Compute price, volume and rank changes relative to each asset's previous published row."""
    prev_volume = lag_by_asset("total_volume")
    return drop_null_ids(snapshots).select(
        "ds",
        "id",
        lag_by_asset("ds").alias("prev_ds"),
        datediff("ds", lag_by_asset("ds")).alias("days_between"),
        (col("current_price") / lag_by_asset("current_price") - 1).alias(
            "price_return"
        ),
        when(prev_volume > 0, col("total_volume") / prev_volume - 1).alias(
            "volume_return"
        ),
        (lag_by_asset("volume_rank").cast("bigint") - col("volume_rank")).alias(
            "rank_gain"
        ),
    )


def trailing_stats(snapshots: DataFrame, days: int = 90) -> DataFrame:
    """Compute the rolling price mean and range and the 24-hour change's standard deviation over ``days`` days."""
    trailing_window = (
        Window.partitionBy("id").orderBy(unix_date("ds")).rangeBetween(-days, 0)
    )
    return drop_null_ids(snapshots).select(
        "ds",
        "id",
        count("*").over(trailing_window).alias("n_obs"),
        avg("current_price").over(trailing_window).alias("avg_price"),
        F.min("current_price").over(trailing_window).alias("min_price"),
        F.max("current_price").over(trailing_window).alias("max_price"),
        stddev_samp("price_change_pct_24h")
        .over(trailing_window)
        .alias("change_stddev"),
    )


def worst_drawdowns(snapshots: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown, with its peak, trough and recovery dates."""
    price = col("current_price")
    # Break ties between equal prices or equal drawdowns by the earliest date.
    tiebreaker = (-unix_date("ds")).alias("earliest")
    running_peak = F.max(struct(price.alias("price"), tiebreaker, "ds")).over(
        cumulative_asset_window()
    )
    with_peak = drop_null_ids(snapshots).withColumn("peak", running_peak)
    drawdown = struct(
        (1 - price / col("peak.price")).alias("depth"), tiebreaker, "ds", "peak"
    )
    with_max_drawdown = with_peak.withColumn(
        "worst", F.max(drawdown).over(Window.partitionBy("id"))
    )
    is_recovered = (col("ds") > col("worst.ds")) & (price >= col("worst.peak.price"))

    def min_date_if_drawdown(date_col: Column) -> Column:
        return F.min(when(col("worst.depth") > 0, date_col))

    return with_max_drawdown.groupBy("id").agg(
        count("*").alias("n_obs"),
        F.max("worst.depth").alias("max_drawdown"),
        min_date_if_drawdown(col("worst.peak.ds")).alias("peak_ds"),
        min_date_if_drawdown(col("worst.ds")).alias("trough_ds"),
        min_date_if_drawdown(when(is_recovered, col("ds"))).alias("recovered_ds"),
    )


def monthly_bars(snapshots: DataFrame) -> DataFrame:
    """Build OHLC bars per asset and calendar month, with closing market cap and mean volume."""
    return (
        drop_null_ids(snapshots)
        .groupBy("id", trunc("ds", "month").alias("month"))
        .agg(
            count("*").alias("n_obs"),
            min_by("current_price", "ds").alias("open_price"),
            F.max("current_price").alias("high_price"),
            F.min("current_price").alias("low_price"),
            max_by("current_price", "ds").alias("close_price"),
            max_by("market_cap", "ds").alias("close_cap"),
            avg("total_volume").alias("avg_volume"),
        )
    )


def exponential_smoothing(snapshots: DataFrame, weight: float = 0.2) -> DataFrame:
    """Compute the exponential moving average of each asset's full price history, with smoothing factor ``weight``.

    Window aggregates cannot reference their previous result, so each asset's prices are reduced as an array.
    """

    def append_ema(acc: Column, price: Column) -> Column:
        prev_ema = coalesce(try_element_at(acc, lit(-1)), price)
        ema = weight * price + (1 - weight) * prev_ema
        # Clamp the average so that rounding error cannot push it outside the range of its two inputs.
        return array_append(
            acc, least(greatest(ema, least(price, prev_ema)), greatest(price, prev_ema))
        )

    sorted_prices = sort_array(collect_list(struct("ds", "current_price")))
    series = drop_null_ids(snapshots).groupBy("id").agg(sorted_prices.alias("series"))
    smoothed = aggregate(
        "series.current_price", array().cast("array<double>"), append_ema
    )
    zipped = arrays_zip("series", smoothed.alias("smoothed_price"))
    return series.select("id", posexplode(zipped).alias("index", "point")).select(
        "id",
        "point.series.ds",
        (col("index") + 1).alias("obs_no"),
        "point.series.current_price",
        "point.smoothed_price",
    )
