"""Exact global ranking at any scale, using parallel sorting by regular sampling (Shi and Schaeffer, 1992).

1. Sort each partition locally to produce a sorted *run*.
2. Sample keys from each run at a fixed stride, then choose evenly spaced samples as splitters.
3. Range-partition the runs into segments at the splitters, and merge matching segments in one task.
4. Compute each row's rank as its position in that task plus the row count of all preceding tasks.

Sampling sorted runs limits each task's input to about twice the mean, regardless of key skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lpad,
    monotonically_increasing_id,
    struct,
    unhex,
)

from capstrata.llm.arrays import flatten_bytes
from capstrata.llm.tasks import get_shuffle_partitions
from capstrata.operators.runs import broadcast_if_small, pin_to_driver
from capstrata.scratch import materialize

# monotonically_increasing_id() stores the partition ID in the high bits and the row position in these low bits.
_POSITION_BITS = 33


@dataclass(frozen=True)
class SortSizes:
    """Limits on the mean number of rows per merge task and the number of samples sorted on the driver."""

    task_rows: int = 4_000_000
    driver_samples: int = 250_000


def with_exact_rank(
    df: DataFrame, keys: Sequence[Column], sizes: SortSizes = SortSizes()
) -> DataFrame:
    """Return each input row as a ``row`` struct with its 1-based ``rank`` in ascending order of ``keys``.

    Keys must be integers, and nulls sort last. Tied rows get consecutive ranks and are distributed
    across tasks like any other rows. ``segment`` identifies the task that merged the row.
    """
    return _rank_rows(
        df.select(struct("*").alias("row"), _encode_sort_key(*keys).alias("key")), sizes
    )


def _encode_sort_key(*keys: Column) -> Column:
    """Encode the keys as an order-preserving binary value, using eight bytes per key."""
    unsigned_keys = (
        coalesce(key.cast("long").bitwiseXOR(-(2**63)), lit(-1)) for key in keys
    )
    return unhex(concat(*(lpad(F.hex(key), 16, "0") for key in unsigned_keys)))


def _rank_rows(keyed_df: DataFrame, sizes: SortSizes) -> DataFrame:
    row_id = monotonically_increasing_id()
    local_position = col("serial") % (1 << _POSITION_BITS)
    # Materialize the runs so their row IDs stay stable if a downstream task is retried.
    runs = materialize(
        keyed_df.sortWithinPartitions("key").withColumn("serial", row_id)
    )
    runs = runs.withColumn("key", concat("key", _encode_sort_key(col("serial"))))
    n_rows, n_runs = runs.agg(count("*"), count_if(local_position == 0)).first()
    n_segments = max(
        -(-n_rows // sizes.task_rows), get_shuffle_partitions(keyed_df.sparkSession)
    )
    stride = max(n_rows // (n_segments * max(n_runs, 1)), 2)
    splitters = _select_splitters(
        runs.filter((local_position + 1) % stride == 0).select("key"), n_segments, sizes
    )

    def assign_segments(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, _to_fixed_width(keys)), pa.int32())

    segmented_df = runs.select(
        "row", "key", arrow_udf(assign_segments, "int")("key").alias("segment")
    )
    sorted_df = segmented_df.repartitionById(
        len(splitters) + 1, "segment"
    ).sortWithinPartitions("key")
    merged_df = materialize(sorted_df.select("row", "segment", row_id.alias("serial")))
    preceding_rows = F.sum("count").over(Window.orderBy("segment")) - col("count")
    segment_offsets = pin_to_driver(
        merged_df.groupBy("segment")
        .count()
        .select("segment", preceding_rows.alias("before"))
    )
    rank = col("before") + local_position + 1
    return merged_df.join(broadcast_if_small(segment_offsets), "segment").select(
        "row", rank.alias("rank"), "segment"
    )


def _select_splitters(
    samples: DataFrame, n_segments: int, sizes: SortSizes
) -> np.ndarray:
    """Select fewer than ``n_segments`` sorted splitters, ranking samples recursively if they exceed the driver limit."""
    n_samples = samples.count()
    step = n_samples // n_segments + 1
    if n_samples > sizes.driver_samples:
        ranked_df = _rank_rows(samples.select(col("key").alias("row"), "key"), sizes)
        samples = ranked_df.filter(col("rank") % step == 0).select("row")
        step = 1
    return np.sort(_to_fixed_width(samples.toArrow()[0].combine_chunks()))[
        step - 1 :: step
    ]


def _to_fixed_width(keys: pa.Array) -> np.ndarray:
    data, _ = flatten_bytes(keys)
    return np.frombuffer(data, f"S{len(data) // len(keys) if data else 1}")
