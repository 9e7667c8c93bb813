"""Seeded per-row random numbers that depend only on row contents, not on partitioning.

Results are therefore deterministic across task retries and clusters.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    xxhash64,
)

from capstrata.llm.tasks import get_shuffle_partitions
from capstrata.operators.runs import materialize_join_side
from capstrata.scratch import materialize

# Duplicate rows are exploded in chunks of roughly this size.
_CHUNK_BYTES = 16 << 20


class RandomDraws(NamedTuple):
    """The input ``rows`` with ``draw`` and ``size`` added, and ``sizes``, a cheap-to-read table of just those columns."""

    rows: DataFrame
    sizes: DataFrame


def assign_random_draws(df: DataFrame, row_size: Column, seed: int) -> RandomDraws:
    """Assign each row a uniform 64-bit ``draw`` by hashing the seed and all of its columns.

    Duplicate rows are numbered first, so every copy gets an independent draw. Only duplicates are
    shuffled, once per distinct row. ``row_size`` is the row's size in bytes and must be at least 1.
    """
    hashed = df.withColumns(
        {"draw": xxhash64(lit(seed), *df.columns), "size": row_size.cast("long")}
    )
    sizes = materialize(hashed.select("draw", "size"))
    duplicate_draws = materialize_join_side(
        sizes.groupBy("draw").count().filter("count > 1").select("draw")
    )
    if duplicate_draws.isEmpty():
        return RandomDraws(hashed, sizes)
    copies = _explode_duplicates(
        materialize(
            hashed.join(duplicate_draws, "draw", "left_semi")
            .groupBy(hashed.columns)
            .count()
        )
    )

    def replace_duplicate_draws(table: DataFrame) -> DataFrame:
        return table.join(duplicate_draws, "draw", "left_anti").unionByName(
            copies.select(table.columns)
        )

    return RandomDraws(replace_duplicate_draws(hashed), replace_duplicate_draws(sizes))


def draw_to_bucket(n_buckets: int) -> Column:
    """Map ``draw`` to one of ``n_buckets`` equal-width buckets, with the smallest draws in bucket 0."""
    return shiftright((shiftright("draw", 33) + 2**30) * n_buckets, 31).cast("int")


def _explode_duplicates(duplicate_counts: DataFrame) -> DataFrame:
    rows_per_chunk = ceil(_CHUNK_BYTES / col("size"))
    last_index = col("count") - 1
    chunks = duplicate_counts.withColumn(
        "first", explode(sequence(lit(0), last_index, rows_per_chunk))
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(duplicate_counts.sparkSession), "draw", "first"
    )
    copies = repartitioned.withColumn(
        "copy",
        explode(
            sequence("first", least(col("first") + rows_per_chunk - 1, last_index))
        ),
    )
    return copies.withColumn("draw", xxhash64("draw", "copy"))
