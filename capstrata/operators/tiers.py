"""Split quotes into market-cap tiers and rank each tier by trading volume."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_if,
    desc_nulls_last,
    isnan,
    lit,
    when,
)

from capstrata.functions.labels import assign_tier
from capstrata.operators.cleaning import (
    clean_rows,
    drop_incomplete_rows,
    is_complete,
    filter_eligible_quotes,
    normalise_quotes,
)
from capstrata.operators.ordering import (
    top_n_per_group,
    with_row_number,
    with_running_totals,
)
from capstrata.operators.runs import join_per_run
from capstrata.scratch import materialize
from capstrata.settings import (
    DEFAULT_RULES,
    HIGHCAP,
    HIGHCAP_THRESHOLD,
    TOP_VOLUME_COUNT,
    Rules,
)


def is_highcap(threshold: float = HIGHCAP_THRESHOLD) -> Column:
    """Return whether market cap is at or above the threshold. The comparison is pushed down to the Parquet scan."""
    return (col("market_cap") >= threshold) & ~isnan("market_cap")


def is_lowcap(threshold: float = HIGHCAP_THRESHOLD) -> Column:
    """Return whether market cap is below the threshold, including zero and negative values."""
    return col("market_cap") < threshold


def with_tier_label(df: DataFrame, threshold: float = HIGHCAP_THRESHOLD) -> DataFrame:
    """Add the tier label as ``subset``. Rows with a null market cap have no tier and are dropped."""
    non_null_df = df.filter(col("market_cap").isNotNull())
    return non_null_df.withColumn("subset", assign_tier(col("market_cap"), threshold))


def volume_order(df: DataFrame) -> list[Column]:
    """Return sort keys for descending volume, nulls last, breaking ties by id then source position if present."""
    tie_breakers = [name for name in ("id", "src_pos") if name in df.columns]
    return [desc_nulls_last("total_volume"), *map(asc_nulls_first, tie_breakers)]


def sort_by_volume(df: DataFrame) -> DataFrame:
    """Sort by run, then by descending volume."""
    return df.orderBy("ds", *volume_order(df))


def top_n_by_volume(df: DataFrame, n: int = TOP_VOLUME_COUNT) -> DataFrame:
    """Return each run's top ``n`` rows by volume, with their rank in ``place``."""
    return top_n_per_group(df, ["ds"], volume_order(df), n)


def volume_rank(df: DataFrame, within: Sequence[str] = ("ds", "subset")) -> DataFrame:
    """Add a 1-based volume rank within each run and tier, without gaps or ties."""
    ranked_df = with_row_number(
        df.drop("volume_rank"), within, volume_order(df), "volume_rank"
    )
    return ranked_df.withColumn("volume_rank", col("volume_rank").cast("int"))


def with_run_position(ranked_df: DataFrame) -> DataFrame:
    """Add each row's position in the merged snapshot: the high-cap tier by rank, then the low-cap tier."""
    is_high_tier = col("subset") == HIGHCAP
    highcap_counts = ranked_df.groupBy("ds").agg(
        count_if(is_high_tier).alias("high_rows")
    )
    position = col("volume_rank") + when(is_high_tier, 0).otherwise(col("high_rows"))
    return (
        join_per_run(ranked_df, highcap_counts)
        .withColumn("run_position", position)
        .drop("high_rows")
    )


def volume_rank_before_clean(labelled_df: DataFrame) -> DataFrame:
    """Rank by volume before dropping incomplete rows, so each dropped row leaves a gap in the ranks.

    ``dropped_ahead`` counts the gaps before a row: its rank minus its rank among complete rows.
    """
    flagged_df = labelled_df.withColumns(
        {"_one": lit(1), "_dropped": when(is_complete(), 0).otherwise(1)}
    )
    totals = {"volume_rank": "_one", "dropped_ahead": "_dropped"}
    ranked_df = with_running_totals(
        flagged_df, ["ds", "subset"], volume_order(labelled_df), totals
    )
    int_casts = {name: col(name).cast("int") for name in totals}
    return ranked_df.filter(is_complete()).withColumns(int_casts).drop(*totals.values())


def build_highcap_snapshot(
    quotes: DataFrame, now: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the cleaned, labelled and ranked high-cap snapshot, sorted by rank."""
    ranked_df = volume_rank(
        filter_eligible_quotes(quotes.filter(is_highcap(rules.highcap_threshold))),
        within=["ds"],
    )
    return clean_rows(
        ranked_df.sortWithinPartitions("ds", "volume_rank"), now
    ).withColumn("subset", lit(HIGHCAP))


def build_lowcap_snapshot(
    quotes: DataFrame, now: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the cleaned low-cap snapshot, sorted by volume. It is staged without a label or rank."""
    return clean_rows(
        sort_by_volume(
            filter_eligible_quotes(quotes.filter(is_lowcap(rules.highcap_threshold)))
        ),
        now,
    )


def union_tiers(highcap_df: DataFrame, lowcap_df: DataFrame) -> DataFrame:
    """Union both tiers by column name, filling missing columns with null."""
    return highcap_df.unionByName(lowcap_df, allowMissingColumns=True)


def select_quotes_for_load(
    quotes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the normalised quotes to load, limited to each run's ``rules.top_n`` by volume if set."""
    normalised_df = normalise_quotes(quotes)
    # Materialize the top N so that validation and publishing do not each scan the full input.
    return (
        normalised_df
        if rules.top_n is None
        else materialize(top_n_by_volume(normalised_df, rules.top_n).drop("place"))
    )


def build_merged_snapshot(
    quotes: DataFrame, now: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build both tiers from the selected quotes in one pass: high-cap rows by rank, then low-cap rows by volume.

    Ranking reads its input twice, so timestamp parsing and lineage columns are deferred until after it.
    """
    labelled_df = with_tier_label(drop_incomplete_rows(quotes), rules.highcap_threshold)
    ranked_df = with_row_number(
        labelled_df, ["ds", "subset"], volume_order(labelled_df), "place"
    )
    cleaned_df = clean_rows(
        ranked_df.sortWithinPartitions("ds", "subset", "place"), now
    )
    should_label = lit(rules.label_lowcap) | (col("subset") == HIGHCAP)
    label_cols = {"volume_rank": col("place").cast("int"), "subset": col("subset")}
    return cleaned_df.withColumns(
        {name: when(should_label, value) for name, value in label_cols.items()}
    ).drop("place")
