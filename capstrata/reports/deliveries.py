"""Data quality and row count reports for deliveries of parsed quotes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    dense_rank,
    exp,
    floor,
    greatest,
    isnan,
    lag,
    lit,
    log10,
    signum,
    size,
    struct,
    try_divide,
    when,
)

from capstrata.functions.labels import (
    find_changed_fields,
    collect_matching_names,
    assign_tier,
)
from capstrata.functions.numbers import log_if_positive, nan_to_null
from capstrata.operators.audit import compute_load_verdicts
from capstrata.operators.cleaning import (
    is_snapshot_eligible,
    filter_eligible_quotes,
    normalise_quotes,
)
from capstrata.operators.ordering import exact_median
from capstrata.operators.quality import exceeds_rate, compute_quality_verdicts
from capstrata.operators.runs import distinct_runs, filter_runs
from capstrata.settings import DEFAULT_RULES, HIGHCAP, LOWCAP, Rules

_NUMERIC_COLUMNS = (
    "current_price",
    "total_volume",
    "market_cap",
    "price_change_percentage_24h",
)


def find_dropped_rows(quotes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the rows silently dropped by cleaning and the tier split, with all applicable reasons."""
    reasons = {
        "no_market_cap": col("market_cap").isNull(),
        "no_price": col("current_price").isNull(),
        "no_change": col("price_change_pct_24h").isNull(),
    }
    return (
        normalise_quotes(quotes)
        .filter(~is_snapshot_eligible())
        .select(
            "ds",
            "src_pos",
            "id",
            "total_volume",
            assign_tier(col("market_cap"), rules.highcap_threshold).alias("lost_from"),
            collect_matching_names(reasons).alias("reasons"),
        )
    )


def find_duplicate_ids(quotes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find duplicate ids among each run's eligible rows, and report whether their values match."""
    values = struct(
        "symbol",
        "name",
        "current_price",
        "total_volume",
        "market_cap",
        "price_change_pct_24h",
    )
    threshold = rules.highcap_threshold
    return (
        filter_eligible_quotes(quotes)
        .groupBy("ds", "id")
        .agg(
            F.count("*").alias("copies"),
            count_distinct(values).alias("variants"),
            (
                (F.min("market_cap") < threshold) & (F.max("market_cap") >= threshold)
            ).alias("across_tiers"),
            F.min("src_pos").alias("first_pos"),
            F.max("src_pos").alias("last_pos"),
        )
        .filter(col("copies") > 1)
    )


def compute_unsplit_metrics(
    quotes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute quality metrics on runs as delivered, before the tier split.

    The tier split drops rows with a null market cap, so the null-rate check can only fail here.
    """
    null_prices = count_if(col("current_price").isNull()).alias("null_prices")
    too_many_null_caps = exceeds_rate(
        col("null_caps"), col("n_rows"), rules.max_null_cap_rate
    )
    return compute_quality_verdicts(
        normalise_quotes(quotes), rules, also=[null_prices]
    ).select(
        "ds",
        "n_rows",
        "duplicates",
        "null_prices",
        (col("bad_prices") - col("null_prices")).alias("nonpositive_prices"),
        "null_cap_rate",
        (~too_many_null_caps).alias("null_rate_ok"),
    )


def count_rows_by_stage(quotes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the rows delivered, dropped, tiered and loaded per run in a single pass."""
    market_cap = col("market_cap")
    tier = when(
        is_snapshot_eligible(), assign_tier(market_cap, rules.highcap_threshold)
    )
    stage_counts = {
        "raw_rows": F.count("*"),
        "no_cap_rows": count_if(market_cap.isNull()),
        "incomplete_rows": count_if(market_cap.isNotNull() & ~is_snapshot_eligible()),
        "highcap_rows": count_if(tier == HIGHCAP),
        "lowcap_rows": count_if(tier == LOWCAP),
    }
    extra_aggs = [count.alias(name) for name, count in stage_counts.items()]
    return compute_load_verdicts(normalise_quotes(quotes), rules, extra_aggs).select(
        "ds",
        *stage_counts,
        col("n_rows").alias("merged_rows"),
        when(col("stopped_at").isNull(), col("n_rows"))
        .otherwise(0)
        .alias("loaded_rows"),
    )


def profile_numeric_columns(quotes: DataFrame) -> DataFrame:
    """Profile each run's numeric columns as delivered: missing values, sign counts, range, mean and exact median."""
    keys = ["ds", "column_name"]
    unpivoted = quotes.unpivot("ds", list(_NUMERIC_COLUMNS), "column_name", "sent")
    unpivoted = unpivoted.withColumn("value", nan_to_null(col("sent")))
    value = col("value")
    profile = unpivoted.groupBy(*keys).agg(
        count_if(col("sent").isNull()).alias("n_null"),
        count_if(isnan("sent")).alias("n_nan"),
        F.count(value).alias("n_values"),
        count_if(value == 0).alias("n_zero"),
        count_if(value < 0).alias("n_negative"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        avg(value).alias("mean_value"),
    )
    return profile.join(
        exact_median(unpivoted, keys, "value", "median_value"), keys, "left"
    )


def compute_distribution_drift(quotes: DataFrame) -> DataFrame:
    """Measure each numeric column's distribution drift between consecutive runs.

    Values are binned by sign and order of magnitude, with a separate bin for missing values.
    ``distance`` is the total variation distance: the fraction of rows that would have to change bins
    for the two distributions to match. ``size_ratio`` is the ratio of the geometric means of the
    absolute values. It reveals unit or currency changes, which no quality rule detects. The number
    of bins per run is bounded regardless of row count.
    """
    value = nan_to_null(col("sent"))
    unpivoted = quotes.unpivot(
        "ds", list(_NUMERIC_COLUMNS), "column_name", "sent"
    ).select(
        "ds",
        "column_name",
        signum(value).cast("int").alias("sign"),
        floor(log10(when(value != 0, F.abs(value)))).alias("decade"),
        log_if_positive(F.abs(value)).alias("log_size"),
    )
    bins = unpivoted.groupBy("ds", "column_name", "sign", "decade").agg(
        F.count("*").alias("n_rows"),
        F.count("log_size").alias("n_sized"),
        F.sum("log_size").alias("log_sizes"),
    )
    column_window = Window.partitionBy("column_name").orderBy("ds")
    bin_window = Window.partitionBy("column_name", "sign", "decade").orderBy("ds")
    bin_shares = bins.withColumns(
        {
            "run_no": dense_rank().over(column_window),
            "share": col("n_rows")
            / F.sum("n_rows").over(Window.partitionBy("column_name", "ds")),
        }
    )
    in_prev_run = lag("run_no").over(bin_window) == col("run_no") - 1
    prev_share = when(in_prev_run, lag("share").over(bin_window)).otherwise(0.0)
    run_stats = (
        bin_shares.withColumn("gain", col("share") - prev_share)
        .groupBy("ds", "column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(greatest("gain", lit(0.0))).alias("distance"),
            try_divide(F.sum("log_sizes"), F.sum("n_sized")).alias("level"),
        )
    )
    return run_stats.select(
        "ds",
        "column_name",
        lag("ds").over(column_window).alias("prev_ds"),
        "n_rows",
        "distance",
        exp(col("level") - lag("level").over(column_window)).alias("size_ratio"),
    ).filter(col("prev_ds").isNotNull())


def diff_deliveries(original: DataFrame, rerun: DataFrame) -> DataFrame:
    """Return the ids that a rerun adds, removes or changes relative to the original delivery for that date.

    Duplicate ids resolve to their earliest row. The deliveries are unioned and aggregated once,
    which deduplicates map-side before the shuffle and avoids a join.
    """
    compared_columns = ("symbol", "name", *_NUMERIC_COLUMNS)
    values = [
        nan_to_null(col(name)).alias(name) if name in _NUMERIC_COLUMNS else name
        for name in compared_columns
    ]
    row = struct("src_pos", *values)
    old_rows = filter_runs(original, distinct_runs(rerun)).select(
        "ds", "id", row.alias("old")
    )
    combined = old_rows.unionByName(
        rerun.select("ds", "id", row.alias("new")), allowMissingColumns=True
    )
    paired = (
        combined.filter(col("id").isNotNull())
        .groupBy("ds", "id")
        .agg(F.min("old").alias("old"), F.min("new").alias("new"))
    )
    old, new = col("old"), col("new")
    in_both = old.isNotNull() & new.isNotNull()
    return paired.select(
        "ds",
        "id",
        when(in_both, "changed")
        .when(old.isNull(), "added")
        .otherwise("removed")
        .alias("difference"),
        when(in_both, find_changed_fields(old, new, compared_columns))
        .otherwise(array())
        .alias("changed"),
        old["current_price"].alias("old_price"),
        new["current_price"].alias("new_price"),
    ).filter((col("difference") != "changed") | (size("changed") > 0))
