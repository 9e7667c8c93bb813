"""Helpers for running vectorized functions over a document table in size-limited slices."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target bytes of text per slice. A text that exceeds this gets its own slice.
SLICE_BYTES = 2 << 20
SLICE_ROWS = 10_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4000000b"

Columns = Mapping[str, object]


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert null text to an empty string and replace invalid UTF-8 bytes."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_text_columns(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, sanitized ``text`` and ``extra_cols`` to avoid collisions with intermediate columns."""
    return docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def row_key() -> Column:
    """Return a non-null hash of ``doc_id`` and ``text`` that distinguishes rows sharing an ID."""
    return xxhash64("doc_id", "text")


def slice_batches(
    batches: Iterable, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator:
    """Split Arrow text arrays, or record batches with a ``text`` column, into size-limited slices."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        start = 0
        while start < len(end_offsets):
            byte_limit_stop = np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + max_bytes,
                "right",
            )
            stop = min(max(byte_limit_stop, start + 1), start + max_rows)
            yield batch.slice(start, stop - start)
            start = stop


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""

    def to_arrow_array(column, data_type: pa.DataType) -> pa.Array:
        return (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame with its rows embedded in the query plan, so reading it starts no Python workers."""
    arrow_schema = ddl_to_arrow_schema(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(arrow_schema.names)
    }
    return spark.createDataFrame(
        pa.Table.from_batches([to_record_batch(columns, arrow_schema)]),
        StructType.fromDDL(schema),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the user has configured a size.

    A task holds several off-heap copies of each batch, and Spark's default is 64 MB.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches and build a DataFrame from the named columns it yields."""
    _use_small_batches(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (to_record_batch(columns, arrow_schema) for columns in func(batches))
        # The worker is reused for later tasks and would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    **limits: int,
) -> DataFrame:
    """Apply ``func`` to each slice of a DataFrame with a ``text`` column."""
    return map_partitions(
        docs, lambda batches: map(func, slice_batches(batches, **limits)), schema
    )


def apply_text_udf(
    func: Callable[[pa.Array], Columns],
    schema: str,
    text: Column | str = "text",
    **limits: int,
) -> Column:
    """Apply ``func`` as an Arrow UDF returning one struct per text. Only the text column is sent to Python."""
    _use_small_batches(SparkSession.active())
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches, **limits):
            yield to_record_batch(func(texts), arrow_schema).to_struct_array()
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, StructType.fromDDL(schema))(sanitize_text(text))


def select_document_metrics(docs: DataFrame, metrics: Column) -> DataFrame:
    """Select ``doc_id`` and flatten the ``metrics`` struct into top-level columns."""
    return docs.select("doc_id", metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"\S++")).cast("long")
