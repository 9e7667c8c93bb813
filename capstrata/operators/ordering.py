"""Exact ranks, running totals and medians within groups that are too large for one task.

A window partitioned by run sorts each run on a single core. These operators instead range-partition
on the group keys *and* the sort order, which splits a large group into consecutive, evenly sized
slices. Each slice's offset is then computed from a table of per-slice totals.

That table has one row per group and slice, at most groups + partitions in total. It is broadcast if
it passes a size check, with a fallback to a regular join when there are too many groups.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    raise_error,
    spark_partition_id,
    when,
)

from capstrata.operators.runs import broadcast_if_small, pin_to_driver
from capstrata.scratch import checkpoint_partitions, materialize

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"

# The sketch's relative rank error is at most 1 / accuracy; the median bounds allow five times that margin.
_SKETCH_ACCURACY = 10_000
_QUANTILE_MARGIN = 5 / _SKETCH_ACCURACY

# Maximum rows per group to process with a regular window.
MAX_SINGLE_TASK_ROWS = 100_000


def in_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id as ``_slice``.

    ``order`` should end in a unique column, since tied rows cannot be split across slices. Partition
    boundaries are sampled, so the result must be materialized before it is reused.
    """
    sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    return sorted_df.withColumn("_slice", spark_partition_id())


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, like ``row_number`` but without a window.

    The output partitions are consecutive sorted slices. Writing them by date needs no further shuffle,
    so each date's file names follow the sort order regardless of the number of cores.
    """
    indexed_df = checkpoint_partitions(
        in_slices(rows, keys, order).withColumn(
            "_serial", monotonically_increasing_id()
        )
    )
    slice_stats = indexed_df.groupBy(*keys, "_slice").agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    offset = _sum_preceding("_rows", keys) - col("_first") + 1
    offsets = pin_to_driver(slice_stats.select(*keys, "_slice", offset.alias("_shift")))
    return (
        _join_groups(indexed_df, offsets, [*keys, "_slice"])
        .withColumn(name, col("_serial") + col("_shift"))
        .drop("_slice", "_serial", "_shift")
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add running sums that include the current row; ``totals`` maps output names to input columns."""
    sliced_df = materialize(in_slices(rows, keys, order))
    slice_totals = sliced_df.groupBy(*keys, "_slice").agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    offsets = pin_to_driver(
        slice_totals.select(
            *keys,
            "_slice",
            *(_sum_preceding(name, keys).alias(name) for name in totals),
        )
    )
    window = _cumulative_window([*keys, "_slice"], order)
    running_sums = {
        name: col(name) + F.sum(column).over(window) for name, column in totals.items()
    }
    return (
        _join_groups(sliced_df, offsets, [*keys, "_slice"])
        .withColumns(running_sums)
        .drop("_slice")
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    name: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based rank. Ties never add extra rows.

    For small ``n``, Spark limits each input partition to ``n`` rows per group before the shuffle.
    Above the threshold for that optimization, the rows are ranked in slices instead.
    """
    if n <= int(rows.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        ranked_df = rows.withColumn(
            name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked_df = with_row_number(rows, keys, order, name)
    return ranked_df.filter(col(name) <= n).withColumn(name, col(name).cast("int"))


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group, for any number of groups of any size.

    Spark keeps one row per group and input partition before the shuffle, so duplicates do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


def exact_median(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    name: str,
    max_single_task_rows: int = MAX_SINGLE_TASK_ROWS,
) -> DataFrame:
    """Return the exact median of each group's non-null values, averaging the middle two for even counts.

    Spark's ``median`` collects a whole group in one task. Instead, a quantile sketch with a
    guaranteed rank error provides bounds on the median. Clamping all values to those bounds
    preserves the median and leaves about a thousandth of the values for the cumulative count. If
    that still exceeds ``max_single_task_rows``, they are counted in slices. If the median falls
    outside the bounds, the query fails rather than returning a bound.
    """
    value, group_size = col("_value"), col("_n")
    values = rows.select(*keys, col(column).alias("_value")).filter(value.isNotNull())
    quantiles = percentile_approx(
        value, [0.5 - _QUANTILE_MARGIN, 0.5 + _QUANTILE_MARGIN], _SKETCH_ACCURACY
    )
    # Leave small groups unbounded, since their bounds would be less than one row apart.
    bounds = pin_to_driver(
        values.groupBy(*keys).agg(
            count("*").alias("_n"),
            when(count("*") >= _SKETCH_ACCURACY, quantiles).alias("_ends"),
        )
    )
    low, high = col("_ends")[0], col("_ends")[1]
    value_counts = (
        _join_groups(values, bounds, keys)
        .withColumns(
            {
                "_low": value < low,
                "_high": value > high,
                "_value": least(greatest(value, low), high),
            }
        )
        .groupBy(*keys, "_n", "_value")
        .agg(
            count("*").alias("_copies"),
            count_if("_low").alias("_below"),
            count_if("_high").alias("_above"),
        )
    )
    max_group_size = bounds.agg(F.max(group_size)).first()[0] or 0
    if (
        max(_SKETCH_ACCURACY, 3 * _QUANTILE_MARGIN * max_group_size)
        <= max_single_task_rows
    ):
        cumulative_counts = value_counts.withColumn(
            "_upto", F.sum("_copies").over(_cumulative_window(keys, [value]))
        )
    else:
        cumulative_counts = with_running_totals(
            value_counts, keys, [value], {"_upto": "_copies"}
        )
    lower_median = F.min(when(col("_upto") * 2 >= group_size, value))
    upper_median = F.min(when(col("_upto") * 2 > group_size, value))
    out_of_bounds = 2 * greatest(F.sum("_below"), F.sum("_above")) >= F.max(group_size)
    median = when(
        out_of_bounds, raise_error("the median lies outside its bracket")
    ).otherwise(lower_median / 2 + upper_median / 2)
    return cumulative_counts.groupBy(*keys).agg(median.alias(name))


def _cumulative_window(keys: Sequence[str], order: Sequence[Column]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _sum_preceding(column: str, keys: Sequence[str]) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(preceding_window), lit(0))


def _join_groups(
    rows: DataFrame, per_group_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join a ``pin_to_driver`` result, broadcasting it if small. Null keys match, as in ``groupBy``."""
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        broadcast_if_small(per_group_df).withColumnsRenamed(key_aliases), join_condition
    ).drop(*key_aliases.values())
