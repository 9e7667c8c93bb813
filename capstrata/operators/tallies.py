"""Additive per-run counts for validating a run incrementally as its batches arrive, without rescanning it."""

from collections import Counter
from collections.abc import Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, struct

from capstrata.operators import audit
from capstrata.operators.cleaning import is_snapshot_eligible, filter_eligible_quotes
from capstrata.operators.quality import with_verdict
from capstrata.operators.records import validate_raw_runs, passes_raw_check
from capstrata.operators.tiers import is_highcap, select_quotes_for_load
from capstrata.settings import DEFAULT_RULES, Rules

_COUNT_COLUMNS = (
    "n_records",
    "bad_records",
    "n_rows",
    "high_rows",
    "duplicates",
    "bad_prices",
    "null_caps",
    "over_limits",
)

RunCounts = Counter[str]


def compute_incremental_counts(
    parsed_df: DataFrame, previous_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> dict[date, RunCounts]:
    """Return the per-run count increments for ``parsed_df``, given the already counted ``previous_df``.

    ``previous_df`` is only used to find ids repeated across batches, each of which adds one duplicate.
    """
    highcap_count = count_if(
        is_snapshot_eligible() & is_highcap(rules.highcap_threshold)
    ).alias("high_rows")
    metrics = audit.compute_load_verdicts(
        select_quotes_for_load(parsed_df, rules), rules, [highcap_count]
    )
    previous_ids, new_ids = (
        filter_eligible_quotes(df).select("ds", struct("id").alias("id"))
        for df in (previous_df, parsed_df)
    )
    duplicate_counts = (
        previous_ids.join(new_ids.distinct(), ["ds", "id"], "left_semi")
        .distinct()
        .groupBy("ds")
        .count()
    )
    counts_df = (
        validate_raw_runs(parsed_df)
        .join(metrics, "ds")
        .join(duplicate_counts, "ds", "left")
        .fillna(0, "count")
    )
    rows = (
        counts_df.withColumn("duplicates", col("duplicates") + col("count"))
        .select("ds", *_COUNT_COLUMNS)
        .collect()
    )
    return {
        ds: Counter(dict(zip(_COUNT_COLUMNS, counts, strict=True)))
        for ds, *counts in rows
    }


def build_outcomes_from_counts(
    spark: SparkSession,
    counts_by_run: Mapping[date, RunCounts],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ``build_run_outcomes`` result for the given per-run counts."""
    count_arrays = {
        name: pa.array([counts[name] for counts in counts_by_run.values()], pa.int64())
        for name in _COUNT_COLUMNS
    }
    runs = spark.createDataFrame(
        pa.table({"ds": pa.array(counts_by_run, pa.date32()), **count_arrays})
    )
    verdicts = audit.with_stopped_at(
        with_verdict(runs.filter(passes_raw_check()).drop("n_records"), rules)
    )
    return audit.build_run_outcomes(
        runs.select("ds", "n_records", passes_raw_check().alias("passed")), verdicts
    )
