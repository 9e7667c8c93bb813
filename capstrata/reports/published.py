"""Data quality checks on the processed zone that the load's quality rules do not cover."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    lag,
    lead,
    lit,
    log10,
    lower,
    sequence,
    size,
    sqrt,
    struct,
    trim,
    weekday,
    when,
)

from capstrata.functions.numbers import array_median
from capstrata.functions.times import parse_instant, utc_date
from capstrata.operators.assets import lead_by_asset, drop_null_ids, lag_by_asset
from capstrata.operators.groups import with_group_aggregates
from capstrata.scratch import materialize

_FRIDAY = 4

# With fewer rows, a single outlier can distort an asset's median supply.
_MIN_ROWS_FOR_SUPPLY = 3


def check_run_schedule(snapshots: DataFrame) -> DataFrame:
    """List every run and every missed Friday between runs, with its row count relative to the previous run.

    ``late_rows`` counts rows that were transformed after their run date and therefore hold later market data.
    """
    is_late = utc_date(parse_instant(col("etl_extracted_at"))) > col("ds")
    runs = snapshots.groupBy("ds").agg(
        count("*").alias("n_rows"), count_if(is_late).alias("late_rows")
    )
    run_window = Window.orderBy("ds")
    run_intervals = runs.withColumns(
        {
            "ds_before": lag("ds").over(run_window),
            "rows_before": lag("n_rows").over(run_window),
            "days": coalesce(datediff(lead("ds").over(run_window), "ds"), lit(1)),
        }
    )
    # Explode each run into one row per day until the next run, so that missed Fridays get a row.
    days = run_intervals.withColumn(
        "offset", explode(sequence(lit(0), col("days") - 1))
    )
    day = date_add("ds", "offset")
    has_run = col("offset") == 0
    is_friday = weekday(day) == _FRIDAY
    return days.filter(has_run | is_friday).select(
        day.alias("ds"),
        when(~has_run, "missing")
        .when(is_friday, "published")
        .otherwise("off_schedule")
        .alias("status"),
        when(has_run, col("n_rows")).otherwise(0).alias("n_rows"),
        when(has_run, col("ds_before")).otherwise(col("ds")).alias("prev_ds"),
        when(has_run, col("n_rows") / col("rows_before"))
        .otherwise(0.0)
        .alias("size_ratio"),
        when(has_run, col("late_rows")).otherwise(0).alias("late_rows"),
    )


def find_price_outliers(snapshots: DataFrame, factor: float = 5.0) -> DataFrame:
    """Find prices more than ``factor`` times above or below both adjacent prices, e.g. after a decimal shift."""
    prices = drop_null_ids(snapshots).withColumns(
        {
            "prev_price": lag_by_asset("current_price"),
            "next_price": lead_by_asset("current_price"),
        }
    )
    price = col("current_price")
    prev_price = col("prev_price")
    next_price = col("next_price")
    is_spike = (price > factor * prev_price) & (price > factor * next_price)
    is_dip = (prev_price > factor * price) & (next_price > factor * price)
    return prices.filter(is_spike | is_dip).select(
        "ds",
        "id",
        when(is_spike, "spike").otherwise("dip").alias("kind"),
        "current_price",
        "prev_price",
        "next_price",
        (price / (sqrt(prev_price) * sqrt(next_price))).alias("factor"),
    )


def find_decimal_shift_errors(
    snapshots: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Find prices with a misplaced decimal point, and return the shift in ``digits`` and the corrected price.

    An asset's supply (market cap / price) is nearly constant regardless of market moves. A row is
    flagged if its supply differs from the asset's median by a power of ten, within ``tolerance``
    digits. To attribute the error to the price, the market cap must also differ from the previous
    row's (the next row's, for the first) by less than half as many digits. Unlike spike detection,
    this also finds errors in the latest run and in consecutive runs, and does not flag real crashes.
    """
    price = col("current_price")
    positive_cap_rows = drop_null_ids(snapshots).filter(col("market_cap") > 0)
    with_supply = positive_cap_rows.withColumns(
        {
            "supply": log10("market_cap") - log10(price),
            "near_cap": coalesce(
                lag_by_asset("market_cap"), lead_by_asset("market_cap")
            ),
        }
    )
    series = with_supply.groupBy("id").agg(
        collect_list(
            struct("ds", "current_price", "market_cap", "supply", "near_cap")
        ).alias("rows")
    )
    medians = series.filter(size("rows") >= _MIN_ROWS_FOR_SUPPLY).withColumn(
        "usual_supply", array_median(col("rows.supply"))
    )
    shift = col("usual_supply") - col("supply")
    shifts = medians.select("id", "usual_supply", inline("rows")).withColumn(
        "digits", F.round(shift).cast("int")
    )
    digits = col("digits")
    is_cap_stable = F.abs(log10("market_cap") - log10("near_cap")) < F.abs(digits) / 2
    return shifts.filter((F.abs(shift - digits) <= tolerance) & is_cap_stable).select(
        "ds",
        "id",
        "current_price",
        "digits",
        (price / F.pow(lit(10), digits)).alias("corrected_price"),
    )


def find_id_variants(snapshots: DataFrame) -> DataFrame:
    """Find ids that differ only in case or padding, along with their most frequently published spelling.

    The duplicate check and the upsert match ids exactly, so each variant is treated as a separate asset.
    """
    id_stats = (
        drop_null_ids(snapshots)
        .groupBy("id")
        .agg(
            count("*").alias("n_runs"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
        )
    )
    most_common_id = F.min(struct((-col("n_runs")).alias("rank"), "id"))["id"]
    normalised = materialize(id_stats.withColumn("folded_id", lower(trim("id"))))
    aggregates = (count("*").alias("n_spellings"), most_common_id.alias("usual_id"))
    variants = with_group_aggregates(normalised, "folded_id", "id", *aggregates)
    return variants.filter(col("n_spellings") > 1).select(
        "id", "usual_id", "n_spellings", "n_runs", "first_ds", "last_ds"
    )


def find_symbol_collisions(snapshots: DataFrame) -> DataFrame:
    """Find tickers shared by several assets in a run, ignoring case and padding, with the largest by market cap."""
    with_ticker = drop_null_ids(snapshots).withColumn("ticker", lower(trim("symbol")))
    largest_asset = F.min(
        struct((-col("market_cap")).alias("rank"), "id", "market_cap")
    )
    return (
        with_ticker.filter(col("ticker") != "")
        .groupBy("ds", "ticker")
        .agg(
            count("*").alias("n_assets"),
            count_distinct("symbol").alias("n_spellings"),
            largest_asset["id"].alias("leader_id"),
            largest_asset["market_cap"].alias("leader_cap"),
            F.sum("market_cap").alias("total_cap"),
        )
        .filter(col("n_assets") > 1)
    )
