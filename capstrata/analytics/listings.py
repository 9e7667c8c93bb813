"""Asset listing history: the entries, attribute changes and exits that the state table overwrites."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    inline,
    lag,
    lit,
    quarter,
    row_number,
    sequence,
    struct,
    when,
    year,
)

from capstrata.functions.times import quarter_start
from capstrata.operators.assets import (
    asset_window,
    cap_tier,
    lead_by_asset,
    drop_null_ids,
    join_run_calendar,
    lag_by_asset,
)
from capstrata.operators.components import find_connected_components
from capstrata.operators.groups import with_group_aggregates
from capstrata.operators.runs import build_run_calendar, join_per_run
from capstrata.operators.tiers import top_n_by_volume
from capstrata.scratch import materialize
from capstrata.settings import TOP_VOLUME_COUNT

_ABSENT = "absent"


def versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each asset's symbol, name and tier, with validity dates."""
    attributes = struct("symbol", "name", cap_tier().alias("tier"))
    rows = (
        drop_null_ids(snapshots)
        .select("id", "ds", attributes.alias("traits"))
        .withColumns(
            {
                "before": lag_by_asset("traits"),
                "obs_no": row_number().over(asset_window()),
                "n_obs": count("*").over(Window.partitionBy("id")),
            }
        )
    )
    version_starts = rows.filter(~col("traits").eqNullSafe(col("before")))
    return version_starts.select(
        "id",
        row_number().over(asset_window()).alias("version"),
        "traits.*",
        col("ds").alias("valid_from"),
        lead_by_asset("ds").alias("valid_to"),
        (coalesce(lead_by_asset("obs_no"), col("n_obs") + 1) - col("obs_no")).alias(
            "n_runs"
        ),
    )


def get_quarter_end_values(snapshots: DataFrame) -> DataFrame:
    """Return each asset's latest published row as of every quarter end, through the latest run's quarter.

    Each row is forward-filled across quarters until the asset's next row, which avoids an as-of join.
    """

    def count_quarters_until(end_date: Column) -> Column:
        months = (year(end_date) - year("ds")) * 12 + (
            quarter(end_date) - quarter("ds")
        ) * 3
        return (months / 3).cast("int")

    next_quarter_start = snapshots.agg(
        add_months(quarter_start(F.max("ds")), 3)
    ).scalar()
    rows = drop_null_ids(snapshots).select(
        "id", "ds", "symbol", "current_price", "total_volume", "market_cap"
    )
    intervals = rows.withColumn("until", lead_by_asset("ds")).withColumn(
        "quarters", count_quarters_until(coalesce("until", next_quarter_start))
    )
    filled = intervals.filter(col("quarters") > 0).withColumn(
        "nth", explode(sequence(lit(1), "quarters"))
    )
    quarter_end = date_sub(add_months(quarter_start(col("ds")), col("nth") * 3), 1)
    return filled.select(
        quarter_end.alias("quarter_end"),
        *rows.columns,
        datediff(quarter_end, "ds").alias("age_days")
    )


def count_tier_transitions(snapshots: DataFrame) -> DataFrame:
    """Count assets per run by previous and current tier, including listing entries and exits."""
    rows = join_run_calendar(snapshots).withColumn("tier", cap_tier())
    run_no, tier = col("run_no"), col("tier")
    annotated = rows.withColumns(
        {
            "came_from": when(
                lag_by_asset("run_no") == run_no - 1, lag_by_asset("tier")
            ).otherwise(_ABSENT),
            "leaves": ~lead_by_asset("ds").eqNullSafe(col("next_ds")),
        }
    )

    def build_transition(date_col: str, from_tier: Column, to_tier: Column) -> Column:
        return struct(
            col(date_col).alias("ds"),
            from_tier.alias("from_tier"),
            to_tier.alias("to_tier"),
        )

    incoming_transition = when(
        run_no > 1, build_transition("ds", col("came_from"), tier)
    )
    exit_transition = when(
        col("leaves"), build_transition("next_ds", tier, lit(_ABSENT))
    )
    transitions = annotated.select(
        inline(array(incoming_transition, exit_transition))
    ).filter(col("ds").isNotNull())
    return transitions.groupBy("ds", "from_tier", "to_tier").agg(
        count("*").alias("n_assets")
    )


def compute_most_traded_churn(
    snapshots: DataFrame, n: int = TOP_VOLUME_COUNT
) -> DataFrame:
    """Return the assets that enter, stay in or leave the top ``n`` by volume between consecutive runs."""
    traded = drop_null_ids(snapshots).filter(col("total_volume").isNotNull())
    top_assets = join_per_run(
        top_n_by_volume(traded.select("ds", "id", "total_volume"), n),
        build_run_calendar(snapshots),
    )
    null_rank = lit(None).cast("int")
    this_run = struct(
        when(col("run_no") > 1, col("ds")).alias("ds"),
        "place",
        null_rank.alias("prev_place"),
    )
    next_run = struct(
        col("next_ds").alias("ds"),
        null_rank.alias("place"),
        col("place").alias("prev_place"),
    )
    ranks = (
        top_assets.select("id", inline(array(this_run, next_run)))
        .filter(col("ds").isNotNull())
        .groupBy("ds", "id")
        .agg(F.max("place").alias("place"), F.max("prev_place").alias("prev_place"))
    )
    status = (
        when(col("prev_place").isNull(), "entered")
        .when(col("place").isNull(), "left")
        .otherwise("stayed")
    )
    return ranks.select("ds", "id", status.alias("status"), "place", "prev_place")


def find_listing_streaks(snapshots: DataFrame) -> DataFrame:
    """Find the streaks of consecutive runs in which each asset was listed, and the gaps between them."""
    # Gaps and islands: an asset's cumulative count of missed runs is constant within a streak.
    missed_runs = col("run_no") - row_number().over(asset_window())
    streaks = (
        join_run_calendar(snapshots)
        .withColumn("missed", missed_runs)
        .groupBy("id", "missed")
        .agg(
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            count("*").cast("int").alias("n_runs"),
            bool_or(col("next_ds").isNull()).alias("ongoing"),
        )
    )
    gap_length = col("missed") - lag("missed").over(
        Window.partitionBy("id").orderBy("missed")
    )
    return streaks.select(
        "id", "first_ds", "last_ds", "n_runs", gap_length.alias("runs_away"), "ongoing"
    )


def group_linked_assets(snapshots: DataFrame) -> DataFrame:
    """Group the ids that ever shared a symbol and a name, directly or transitively through renames.

    Each id gets an edge only to the minimum id with the same symbol and name, so the edge count
    is linear rather than quadratic in the number of ids that share them.
    """
    labels = materialize(
        drop_null_ids(snapshots)
        .groupBy("id", "symbol", "name")
        .agg(F.min("ds").alias("first_ds"))
    )
    valid_labels = labels.dropna(subset=["symbol", "name"]).select(
        "id", struct("symbol", "name").alias("label")
    )
    edges = with_group_aggregates(
        valid_labels, "label", "id", F.min("id").alias("b")
    ).withColumnRenamed("id", "a")
    components = find_connected_components(edges).withColumnRenamed("node", "id")
    assets = (
        labels.groupBy("id")
        .agg(F.min("first_ds").alias("first_ds"))
        .join(components, "id", "left")
    )
    members = assets.withColumn("family_id", coalesce("root", "id"))
    return with_group_aggregates(
        members,
        "family_id",
        "id",
        count("*").alias("family_size"),
        F.min("first_ds").alias("family_first_ds"),
    ).select("id", "family_id", "family_size", "family_first_ds")
