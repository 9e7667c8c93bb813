"""Per-tier summary metrics for each run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count


def summary_measures() -> list[Column]:
    """Return unweighted aggregates: row count, mean price, total market cap and mean 24-hour change."""
    return [
        count("*").alias("coin_count"),
        avg("current_price").alias("avg_price_usd"),
        F.sum("market_cap").alias("total_market_cap"),
        avg("price_change_pct_24h").alias("avg_24h_change"),
    ]


def subset_summary(rows: DataFrame) -> DataFrame:
    """Aggregate a batch or streaming DataFrame by run and ``subset``. Unlabelled rows form their own group."""
    return rows.groupBy("ds", "subset").agg(*summary_measures())


def with_record_count(summaries: DataFrame) -> DataFrame:
    """Add each run's row count, derived from its summaries to avoid another scan."""
    return summaries.withColumn(
        "total_records", F.sum("coin_count").over(Window.partitionBy("ds"))
    )
