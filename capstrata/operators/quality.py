"""Run-level data quality checks. A single bad row quarantines the entire run."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    format_string,
    isnan,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from capstrata.functions.labels import collect_matching_labels
from capstrata.functions.numbers import format_percent
from capstrata.operators.cleaning import is_snapshot_eligible
from capstrata.operators.runs import collect_dates, is_in_dates
from capstrata.settings import (
    DEFAULT_RULES,
    FAILED,
    MAX_NULL_CAP_RATE,
    PROCESSED,
    Rules,
)

# Issue messages shown in alerts and the audit.
DUPLICATE_IDS_MESSAGE = "%d duplicate coin IDs"
INVALID_PRICES_MESSAGE = "one or more coins have price <= 0"
NULL_CAPS_MESSAGE = "market_cap null rate %s%% exceeds %s%% threshold"


def count_duplicate_ids(row_filter: Column) -> Column:
    """Return an aggregate counting duplicate ids; three copies count as 2. Null is treated as a regular id."""
    return count_if(row_filter) - count_distinct(when(row_filter, struct("id")))


def has_invalid_price() -> Column:
    """Return whether a row's price is null, NaN or non-positive."""
    price = col("current_price")
    return price.isNull() | isnan(price) | (price <= 0)


def exceeds_rate(
    count: Column, total: Column, threshold: float = MAX_NULL_CAP_RATE
) -> Column:
    """Return whether ``count / total`` is strictly above ``threshold``, using exact decimal arithmetic."""
    return count > total * lit(Decimal(str(threshold)))


def format_quality_issues(max_null_cap_rate: float = MAX_NULL_CAP_RATE) -> Column:
    """Build a run's issue messages from its counts, in rule order."""
    duplicates = col("duplicates")
    null_caps = col("null_caps")
    n_rows = col("n_rows")
    threshold_pct = lit(f"{max_null_cap_rate * 100:g}")
    return collect_matching_labels(
        [
            (duplicates > 0, format_string(DUPLICATE_IDS_MESSAGE, duplicates)),
            (col("bad_prices") > 0, INVALID_PRICES_MESSAGE),
            (
                exceeds_rate(null_caps, n_rows, max_null_cap_rate),
                format_string(
                    NULL_CAPS_MESSAGE, format_percent(null_caps, n_rows), threshold_pct
                ),
            ),
        ]
    )


def compute_quality_verdicts(
    df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    row_filter: Column | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per run with its quality metrics, ``qc_issues`` and ``qc_passed``.

    A run fails on duplicate ids, invalid prices or too many missing market caps. If ``row_filter``
    is given, only matching rows are checked, and a run with no matches passes. Extra aggregates
    in ``also`` are computed in the same pass. Ids are pre-aggregated per (run, id) before the
    shuffle, so neither a large run nor a heavily duplicated id causes skew.
    """
    row_filter = lit(True) if row_filter is None else row_filter
    market_cap = col("market_cap")
    metrics = df.groupBy("ds").agg(
        count_if(row_filter).alias("n_rows"),
        count_duplicate_ids(row_filter).alias("duplicates"),
        count_if(row_filter & has_invalid_price()).alias("bad_prices"),
        count_if(row_filter & (market_cap.isNull() | isnan(market_cap))).alias(
            "null_caps"
        ),
        *also,
    )
    return with_verdict(metrics, rules)


def with_verdict(metrics: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each run's quality verdict based on ``n_rows``, ``duplicates``, ``bad_prices`` and ``null_caps``."""
    return metrics.withColumns(
        {
            "null_cap_rate": try_divide("null_caps", "n_rows"),
            "qc_issues": format_quality_issues(rules.max_null_cap_rate),
        }
    ).withColumn("qc_passed", size("qc_issues") == 0)


def compute_delivery_verdicts(
    quotes: DataFrame, rules: Rules = DEFAULT_RULES, also: Sequence[Column] = ()
) -> DataFrame:
    """Return the quality verdict for each run of normalised quotes, checking only snapshot-eligible rows."""
    return compute_quality_verdicts(quotes, rules, is_snapshot_eligible(), also)


def target_zone() -> Column:
    """Return a run's destination zone based on its quality verdict."""
    return when(col("qc_passed"), PROCESSED).otherwise(FAILED)


def route_by_quality(df: DataFrame, verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those from passing runs and the rest. A run without a verdict is never published."""
    in_passing_run = is_in_dates(collect_dates(verdicts.filter("qc_passed")))
    return df.filter(in_passing_run), df.filter(~in_passing_run)


def quarantine_issues(verdicts: DataFrame) -> DataFrame:
    """Return one row per issue for each failed run, with the quarantined row count."""
    return verdicts.select(
        "ds", "n_rows", posexplode("qc_issues").alias("index", "issue")
    ).select(
        "ds",
        (col("index") + 1).alias("issue_no"),
        "issue",
        lit(FAILED).alias("zone"),
        col("n_rows").alias("quarantined_rows"),
    )
