"""Compute and store tier summaries."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from capstrata import schemas
from capstrata.filesystem import is_subpath
from capstrata.operators.cleaning import is_snapshot_eligible
from capstrata.operators.quality import compute_delivery_verdicts, route_by_quality
from capstrata.operators.runs import collect_dates, pin_to_driver
from capstrata.operators.summary import (
    subset_summary,
    summary_measures,
    with_record_count,
)
from capstrata.operators.tiers import with_tier_label, select_quotes_for_load
from capstrata.scratch import scratch_space
from capstrata.settings import DEFAULT_RULES, Rules
from capstrata.sources.warehouse import Warehouse


def summarise_snapshots(
    snapshots: DataFrame, warehouse: Warehouse, dates: Collection[date] = ()
) -> None:
    """Overwrite the summaries of all runs in ``snapshots``, and clear those of any other ``dates``."""
    warehouse.summaries.replace(with_record_count(subset_summary(snapshots)), dates)


def summarise_delivery(
    quotes: DataFrame,
    warehouse: Warehouse,
    delivery: int = 1,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Overwrite the summaries for exactly the dates in a delivery of parsed quotes.

    A date's existing summary is cleared if its new delivery fails the quality rules or has no eligible rows.
    """
    with scratch_space(warehouse.spark):
        selected_quotes = select_quotes_for_load(quotes, rules)
        verdicts = pin_to_driver(compute_delivery_verdicts(selected_quotes, rules))
        passed, _ = route_by_quality(
            with_tier_label(
                selected_quotes.filter(is_snapshot_eligible()), rules.highcap_threshold
            ),
            verdicts,
        )
        summaries = with_record_count(subset_summary(passed)).withColumn(
            "delivery", lit(delivery)
        )
        warehouse.summaries.replace(summaries, collect_dates(verdicts))


def summarise_run(spark: SparkSession, input_path: str, output_path: str) -> int:
    """Overwrite ``output_path`` with the summary of the run at ``input_path``, and return the run's row count.

    Only the input folder is read, in a single scan. An overwrite deletes its target first, so the summary
    is computed up front: an unreadable run leaves the existing output intact. Files are read with
    their own schema and then cast, because other producers store whole numbers as integers.
    """
    if is_subpath(spark, input_path, output_path):
        raise ValueError(
            f"overwriting {output_path} would destroy the run at {input_path}"
        )
    snapshot = schemas.conform_to_schema(
        spark.read.parquet(input_path).select(schemas.SUMMARY_INPUT.names),
        schemas.SUMMARY_INPUT,
    )
    summary = pin_to_driver(snapshot.groupBy("subset").agg(*summary_measures()))
    summary.coalesce(1).write.parquet(output_path, mode="overwrite")
    return summary.agg(F.sum("coin_count")).first()[0] or 0
