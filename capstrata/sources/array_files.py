"""Read folders of files that each contain one JSON array of records, either compact or multiline."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, when

from capstrata import schemas
from capstrata.filesystem import list_files
from capstrata.operators.records import is_well_formed, parse_records
from capstrata.scratch import materialize
from capstrata.sources.json_arrays import JsonArrays, read_json_arrays

_DATE_FOLDER_PATTERN = r".*[/=](\d{4}-\d\d-\d\d)/"

# A folder of pages contains many files, most of them far too small to be worth splitting.
_WHOLE_FILE_BYTES = 1 << 20


class ScannedFiles(NamedTuple):
    """A folder's well-formed records, and its rejected elements and files."""

    records: DataFrame
    rejects: DataFrame


def run_date_from_path() -> Column:
    """Extract the run date from the innermost folder in ``file`` named like ``2025-01-03`` or ``ds=2025-01-03``."""
    return regexp_extract("file", _DATE_FOLDER_PATTERN, 1).try_cast("date")


def read_array_files(spark: SparkSession, folder: str) -> JsonArrays:
    """Recursively read files of any size under ``folder``, returning the files and elements with their ``ds``."""
    files, elements = read_json_arrays(
        spark, [folder], _WHOLE_FILE_BYTES, ds=run_date_from_path()
    )
    # Spark lists zero-byte files but returns no rows for them, so a page would be dropped silently.
    empty_files = (
        list_files(spark, folder)
        .join(files, "file", "left_anti")
        .withColumn("ds", run_date_from_path())
    )
    return JsonArrays(
        files.unionByName(empty_files, allowMissingColumns=True), elements
    )


def scan_array_files(spark: SparkSession, folder: str) -> ScannedFiles:
    """Parse every element of every file into the declared record fields.

    A malformed element is rejected individually. A file that is not one complete array is rejected
    entirely, including any valid leading records. Both are listed in ``rejects`` with their ``fault``.
    """
    files, elements = read_array_files(spark, folder)
    parsed = materialize(parse_records(elements))
    fault = when(~col("is_object"), "not_an_object").otherwise("bad_fields")
    bad_elements = parsed.filter(~is_well_formed()).select(
        "file", "ds", "pos", fault.alias("fault"), "bad_fields"
    )
    bad_files = files.filter(col("n_elements").isNull()).select(
        "file", "ds", lit("unreadable_file").alias("fault")
    )
    return ScannedFiles(
        parsed.filter(is_well_formed()).select(
            "file", "ds", "pos", *schemas.RECORD_FIELDS.names
        ),
        bad_elements.unionByName(bad_files, allowMissingColumns=True),
    )
