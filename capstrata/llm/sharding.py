"""Write documents to equal-length shards in seeded random order, using a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in task memory.
The second applies a Fisher-Yates shuffle to each bucket and writes it. Concatenating the buckets gives
a uniformly random permutation, and the bucket counts determine each record's global position.

The output layout is ``shard=<n>/*.parquet``. Each file holds a contiguous range of one shard's slots.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    row_number,
    struct,
    to_json,
)

from capstrata.llm.arrays import splitmix64, find_run_starts
from capstrata.llm.draws import draw_to_bucket, assign_random_draws
from capstrata.llm.folders import resolve_filesystem
from capstrata.operators.runs import broadcast_if_small, pin_to_driver
from capstrata.scratch import early_shuffle_cleanup, scratch_space

_RECORD_SCHEMA = "shard int, slot long, doc_id long, text string, meta string"
# Per-record memory overhead in a task, excluding string contents.
_RECORD_BYTES = 96


def write_shuffled_shards(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = 128 << 20,
) -> DataFrame:
    """Write each row exactly once to shuffled shards in a new ``folder`` and return the stored records.

    Each record has ``shard``, ``slot`` (contiguous from 0 within the shard), ``doc_id``, ``text`` and
    ``meta``, which holds all other columns as JSON regardless of name. Nulls are preserved, and a long text
    only enlarges its bucket. Duplicate texts and rows are shuffled like any others. Shard row counts
    differ by at most one; with fewer rows than shards, the empty shards have no directory. The order
    depends on the rows, ``seed``, ``n_shards`` and ``bucket_bytes``, but not on input partitioning.
    """
    if min(n_shards, bucket_bytes) < 1:
        raise ValueError("there must be a shard, and a bucket needs room")
    spark = docs.sparkSession
    records = docs.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        _serialize_metadata(docs).alias("meta"),
    )
    record_size = (
        coalesce(octet_length("text"), lit(0)).cast("long")
        + octet_length("meta")
        + _RECORD_BYTES
    )
    with scratch_space(spark), early_shuffle_cleanup(spark):
        draws = assign_random_draws(records, record_size, seed)
        n_rows, n_bytes = draws.sizes.agg(count("*"), F.sum("size")).first()
        n_buckets = max(-(-(n_bytes or 0) // bucket_bytes), n_shards)
        bucket = draw_to_bucket(n_buckets).alias("bucket")
        bucket_start = F.sum("count").over(Window.orderBy("bucket")) - col("count")
        bucket_offsets = pin_to_driver(
            draws.sizes.groupBy(bucket).count().withColumn("start", bucket_start)
        )

        bucketed_df = draws.rows.select("*", bucket).repartitionById(
            n_buckets, "bucket"
        )
        # Row order after repartitioning is nondeterministic, so sort by draw before applying Fisher-Yates.
        row_index = (
            row_number().over(
                Window.partitionBy("bucket").orderBy("draw", *records.columns)
            )
            - 1
        )
        numbered_df = bucketed_df.withColumn("arrival", row_index).join(
            broadcast_if_small(bucket_offsets), "bucket"
        )
        shuffled_df = numbered_df.withColumn(
            "position", col("start") + _shuffled_position(seed)
        )
        sharded_df = shuffled_df.withColumn(
            "shard", expr(f"INT(position * {n_shards} DIV {max(n_rows, 1)})")
        )
        shard_start = expr(
            f"(BIGINT(shard) * {n_rows} + {n_shards - 1}) DIV {n_shards}"
        )
        output_df = sharded_df.select(
            "shard", (col("position") - shard_start).alias("slot"), *records.columns
        )
        output_df.sortWithinPartitions("shard", "slot").write.parquet(
            folder, partitionBy="shard", compression="zstd"
        )
    return read_shuffled_shards(spark, folder)


def read_shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the shards in ``folder``."""
    return (
        spark.read.schema(_RECORD_SCHEMA)
        .parquet(folder)
        .select("shard", "slot", "doc_id", "text", "meta")
    )


def stream_shard(folder: str, shard: int, first_slot: int = 0) -> Iterator[dict]:
    """Yield one shard's records in order, starting at ``first_slot``. Does not require a Spark session."""
    filesystem, path = resolve_filesystem(folder)
    success_marker, shard_dir = filesystem.get_file_info(
        [f"{path}/_SUCCESS", f"{path}/shard={shard}"]
    )
    if not success_marker.is_file:
        raise FileNotFoundError(f"{folder} holds no finished shards")
    files = (
        ds.dataset(shard_dir.path, filesystem=filesystem).get_fragments()
        if shard_dir.type
        else []
    )
    for file in sorted(
        files, key=lambda file: file.row_groups[0].statistics["slot"]["min"]
    ):
        for batch in file.to_batches(
            filter=pc.field("slot") >= first_slot, batch_size=1024, use_threads=False
        ):
            yield from batch.to_pylist()


def fisher_yates(size: int, seed: int, bucket: int) -> np.ndarray:
    """Return a uniformly random permutation of ``range(size)``. Hash-based, so stable across library versions."""
    bucket_seed = splitmix64(
        splitmix64(np.array([seed % 2**64], np.uint64)) + np.uint64(bucket)
    )
    indices = np.arange(size, dtype=np.uint64)
    swap_indices = (
        splitmix64(splitmix64(indices) ^ bucket_seed) % (indices + np.uint64(1))
    ).tolist()
    permutation = list(range(size))
    for i in range(size - 1, 0, -1):
        j = swap_indices[i]
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return np.array(permutation, np.int64)


def _serialize_metadata(docs: DataFrame) -> Column:
    metadata_cols = [
        col(f"`{name.replace('`', '``')}`")
        for name in docs.drop("doc_id", "text").columns
    ]
    return to_json(
        struct(*metadata_cols), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )


def _shuffled_position(seed: int) -> Column:
    """Return each record's position in its shuffled bucket. Sends only three integers to Python, not the text."""

    def compute_positions(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_permutation = lru_cache(1)(fisher_yates)
        for batch in batches:
            buckets, counts, row_indices = (column.to_numpy() for column in batch)
            for start, stop in pairwise([*find_run_starts(buckets), len(buckets)]):
                yield pa.array(
                    get_permutation(int(counts[start]), seed, int(buckets[start]))[
                        row_indices[start:stop]
                    ]
                )

    return arrow_udf(compute_positions, "long")("bucket", "count", "arrival")
