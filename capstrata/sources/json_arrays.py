"""Parallel reader for files of any size that each contain a single JSON array.

Spark's text reader splits the files into byte ranges, using the comma as the line separator, and
``byte_ranges`` scans each range independently. Running sums over one row per range then give each
range's start state: whether it is inside a string, its nesting depth and its element offset. Files
are read once, and only elements that span range or batch boundaries are shuffled for reassembly.

This has a fixed overhead per file, so small files can instead be validated and split in a single task.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    is_valid_utf8,
    left,
    length,
    lit,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    substr,
    trim,
    when,
    xxhash64,
)

from capstrata.functions.brackets import WHITE_SPACE
from capstrata.functions.json_text import (
    extract_array_elements,
    array_length,
    is_single_json_value,
)
from capstrata.operators.runs import materialize_join_side
from capstrata.scratch import materialize
from capstrata.sources.byte_ranges import CHUNK_SCHEMA, cut_ranges

# An element must fit in one task. A file with a larger one, usually due to a missing quote, is treated as unreadable.
MAX_ELEMENT_BYTES = 256 << 20

_BYTE_ORDER_MARK = "\ufeff"
_BYTE_ORDER_MARK_BYTES = 3

# Opening a file costs about as much as scanning this many bytes. Spark's 4 MB default fits only a few pages per task.
_OPEN_COST_BYTES = 32 << 10
_OPEN_COST_CONF_KEY = "spark.sql.files.openCostInBytes"


class JsonArrays(NamedTuple):
    """``files`` (file, n_elements) and their ``elements`` (file, pos, record), with each record's text verbatim.

    A file that is not a single complete JSON array has a null ``n_elements`` and yields no elements,
    even if the leading ones are valid. Zero-byte files are omitted.
    """

    files: DataFrame
    elements: DataFrame


def read_json_arrays(
    spark: SparkSession,
    locations: Sequence[str],
    whole_up_to: int = 0,
    **of_file: Column
) -> JsonArrays:
    """Read files, or all files under folders. ``spark.sql.files.maxPartitionBytes`` bounds what one task reads.

    Files of at most ``whole_up_to`` bytes are not split, which is quicker for many and changes no result.
    ``of_file`` are further columns for both tables, which are computed from ``file`` once per file.
    """
    binary_files_df = spark.read.load(
        list(locations), "binaryFile", recursiveFileLookup=True
    )
    comma_split_df = spark.read.text(
        list(locations), lineSep=",", recursiveFileLookup=True
    )
    is_large = col("_metadata.file_size") > whole_up_to
    with _pack_small_files(spark):
        large_arrays = _read_in_ranges(
            binary_files_df.filter(is_large), comma_split_df.filter(is_large), of_file
        )
        if not whole_up_to:
            return large_arrays
        small_arrays = _read_whole_files(binary_files_df.filter(~is_large), of_file)
    return JsonArrays(
        large_arrays.files.unionByName(small_arrays.files),
        large_arrays.elements.unionByName(small_arrays.elements),
    )


def _read_whole_files(
    binary_files_df: DataFrame, of_file: dict[str, Column]
) -> JsonArrays:
    text = col("text")
    n_elements = col("n_elements")
    text_without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    exploded_df = materialize(
        binary_files_df.select(
            col("path").alias("file"), col("content").cast("string").alias("text")
        )
        .withColumn("text", when(is_valid_utf8(text), text_without_bom))
        .withColumns({"n_elements": array_length(text).cast("long"), **of_file})
        .select(
            "file",
            n_elements,
            *of_file,
            posexplode_outer(extract_array_elements(text, n_elements)).alias(
                "pos", "record"
            )
        )
    )
    files_df = exploded_df.filter(col("pos").isNull() | (col("pos") == 0)).select(
        "file", n_elements, *of_file
    )
    return JsonArrays(
        files_df,
        exploded_df.filter(n_elements > 0).select(
            "file", *of_file, col("pos").cast("long"), "record"
        ),
    )


def _read_in_ranges(
    binary_files_df: DataFrame, comma_split_df: DataFrame, of_file: dict[str, Column]
) -> JsonArrays:
    file_id = xxhash64("_metadata.file_path").alias("file_id")
    listing_df = binary_files_df.select(file_id, "path", "length")
    fields_df = comma_split_df.select(
        file_id,
        col("_metadata.file_block_start").alias("start"),
        col("value").cast("binary").alias("field"),
    )
    chunks_df = materialize(fields_df.mapInArrow(cut_ranges, CHUNK_SCHEMA))
    ranges_df = materialize_join_side(
        _compute_range_start_states(chunks_df.filter(col("n_bytes").isNotNull()))
    )
    positioned_df = _assign_element_positions(
        chunks_df.filter(col("n_bytes").isNull()), ranges_df
    )
    fragments_df = materialize(positioned_df.filter(~col("whole")))
    array_files_df = materialize_join_side(
        _find_array_files(listing_df, ranges_df, fragments_df)
    )

    unsplit_df = positioned_df.filter("whole").select(
        "file_id", "pos", _trim_whitespace(col("text")).alias("record")
    )
    elements_df = unsplit_df.unionByName(
        materialize(_reassemble_fragments(fragments_df.join(array_files_df, "file_id")))
    )
    counts_df = elements_df.groupBy("file_id").agg(
        count("*").alias("n_elements"),
        count_if(~is_single_json_value(col("record"))).alias("n_faults"),
    )
    is_complete = col("last_pos").isNotNull() & (col("n_faults") == 0)
    file_stats_df = (
        listing_df.join(counts_df, "file_id", "left")
        .fillna(0)
        .join(array_files_df, "file_id", "left")
    )
    n_elements = when(is_complete, col("n_elements")).alias("n_elements")
    files_df = materialize(
        file_stats_df.select(
            "file_id", col("path").alias("file"), n_elements
        ).withColumns(of_file)
    )
    valid_df = elements_df.join(
        materialize_join_side(files_df.filter(col("n_elements").isNotNull())), "file_id"
    )
    return JsonArrays(
        files_df.drop("file_id"), valid_df.select("file", *of_file, "pos", "record")
    )


@contextmanager
def _pack_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the file open cost so that the task count scales with data size rather than file count."""
    previous_open_cost = spark.conf.get(_OPEN_COST_CONF_KEY, None)
    spark.conf.set(
        _OPEN_COST_CONF_KEY, min(spark._jconf.filesOpenCostInBytes(), _OPEN_COST_BYTES)
    )
    try:
        yield
    finally:
        if previous_open_cost is None:
            spark.conf.unset(_OPEN_COST_CONF_KEY)
        else:
            spark.conf.set(_OPEN_COST_CONF_KEY, previous_open_cost)


def _select_scan_result() -> Column:
    return when(col("in_string"), col("if_inside")).otherwise(col("if_outside"))


def _split_point_depth() -> Column:
    """Return the absolute depth of the shallowest commas so far in a range; 1 for top-level element separators."""
    return col("first_depth") + _select_scan_result()["level"]


def _count_element_separators() -> Column:
    return when(_split_point_depth() == 1, _select_scan_result()["cuts"]).otherwise(0)


def _compute_range_start_states(range_totals_df: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_preceding(column: Column) -> Column:
        return coalesce(F.sum(column).over(preceding_window), lit(0))

    return (
        range_totals_df.withColumn("in_string", sum_preceding(col("n_quotes")) % 2 == 1)
        .withColumn("depth", _select_scan_result()["depth"])
        .withColumn("first_depth", sum_preceding(col("depth")))
        .withColumn("first_pos", sum_preceding(_count_element_separators()))
        .select(
            "file_id",
            "start",
            "n_bytes",
            "n_quotes",
            "depth",
            "in_string",
            "first_depth",
            "first_pos",
        )
    )


def _assign_element_positions(chunks_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Add each chunk's element index (``pos``) and whether it is a complete element (``whole``)."""
    return chunks_df.join(ranges_df, ["file_id", "start"]).select(
        "file_id",
        "start",
        "serial",
        col("text").cast("string"),
        (col("first_pos") + _count_element_separators()).alias("pos"),
        (_select_scan_result()["whole"] & (_split_point_depth() == 1)).alias("whole"),
        (
            (_split_point_depth() < 1) | (col("start") > 0) & (col("first_depth") < 1)
        ).alias("after_the_end"),
    )


def _find_array_files(
    listing_df: DataFrame, ranges_df: DataFrame, fragments_df: DataFrame
) -> DataFrame:
    """Return the files that start with a bracket closed only at end of file, each with its ``last_pos``."""
    file_totals_df = ranges_df.groupBy("file_id").agg(
        *(F.sum(name).alias(name) for name in ("n_bytes", "n_quotes", "depth"))
    )
    opens_array = (
        (col("start") == 0)
        & (col("serial") == 0)
        & _trim_whitespace(col("text")).startswith("[")
    )
    is_in_bounds = (F.sum(octet_length("text")) <= MAX_ELEMENT_BYTES) & ~bool_or(
        "after_the_end"
    )
    element_checks_df = fragments_df.groupBy("file_id", "pos").agg(
        bool_or(opens_array).alias("opens"), is_in_bounds.alias("fits")
    )
    file_checks_df = element_checks_df.groupBy("file_id").agg(
        (bool_or("opens") & bool_and("fits")).alias("framed"),
        F.max("pos").alias("last_pos"),
    )
    # The text reader drops a trailing comma at end of file, so compare byte counts to detect it.
    byte_count_matches = (col("length") - col("n_bytes") + 1).isin(
        0, _BYTE_ORDER_MARK_BYTES
    )
    balanced_df = listing_df.join(
        file_totals_df.filter("depth = 0 AND n_quotes % 2 = 0"), "file_id"
    ).filter(byte_count_matches)
    return balanced_df.join(file_checks_df.filter("framed"), "file_id").select(
        "file_id", "last_pos"
    )


def _reassemble_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble split elements. A file's first and last are always fragments; strip the array brackets from them."""
    sorted_fragments = sort_array(collect_list(struct("start", "serial", "text")))
    elements_df = fragments_df.groupBy("file_id", "pos", "last_pos").agg(
        array_join(sorted_fragments["text"], ",").alias("text")
    )
    text = col("text")
    is_last = col("pos") == col("last_pos")
    without_open_bracket = when(col("pos") == 0, substr(text, lit(2))).otherwise(text)
    without_close_bracket = when(~is_last, text).when(
        text.endswith("]"), left(text, length(text) - 1)
    )
    for step in (
        _trim_whitespace(text),
        without_open_bracket,
        without_close_bracket,
        _trim_whitespace(text),
    ):
        elements_df = elements_df.withColumn("text", step)
    is_empty_array = (col("last_pos") == 0) & text.eqNullSafe("")
    return elements_df.filter(~is_empty_array).select(
        "file_id", "pos", text.alias("record")
    )


def _trim_whitespace(text: Column) -> Column:
    return trim(text, lit(WHITE_SPACE))
