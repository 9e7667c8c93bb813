"""Parse raw JSON records into typed columns and validate each run before it is used."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    inline,
    json_object_keys,
    size,
    struct,
    when,
)

from capstrata.functions.json_text import (
    is_json_string,
    has_json_value,
    is_unambiguous_string,
    readable,
    parse_typed_fields,
    parse_variant_fields,
    is_fully_parsed,
)
from capstrata.functions.labels import collect_matching_names
from capstrata.functions.times import parse_instant
from capstrata.schemas import RECORD_FIELDS, STRING
from capstrata.settings import REQUIRED_KEYS

_TEXT_KEYS = ("id", "symbol", "name")


def parse_records(
    records: DataFrame, required: Sequence[str] = REQUIRED_KEYS
) -> DataFrame:
    """Replace the ``record`` JSON string with its typed fields, without type coercion.

    Adds three validation columns. ``is_object`` is false for non-object JSON values.
    ``bad_fields`` lists the keys with a wrong type or an invalid timestamp; those values become
    null. ``missing`` lists the absent ``required`` keys; an explicit null counts as present.

    Values come from a single typed parse. Only ambiguous records are parsed again, as variants, to
    check their original JSON values. Nesting depth and number length never invalidate a record.
    """
    passthrough_cols = [name for name in records.columns if name != "record"]
    field_types = dict.fromkeys(required, STRING) | {
        field.name: field.dataType for field in RECORD_FIELDS
    }
    typed = col("_typed")
    variants = col("_sent")
    is_ambiguous = col("_in_doubt")
    parsed_df = (
        records.withColumn("record", readable("record"))
        .withColumn("_typed", parse_typed_fields(col("record"), field_types))
        .withColumn("_in_doubt", ~_is_typed_parse_reliable(typed, required))
        .withColumn(
            "_sent",
            when(is_ambiguous, parse_variant_fields(col("record"), field_types)),
        )
    )
    is_object = ~is_ambiguous | is_fully_parsed(variants)
    # Only strings can parse as valid timestamps, and the typed parse already rejects non-numbers in numeric fields.
    validity_checks = {
        **{key: ~is_ambiguous | is_json_string(variants[key]) for key in _TEXT_KEYS},
        "last_updated": parse_instant(typed["last_updated"]).isNotNull(),
    }
    values = {
        key: when(validity_checks.get(key, is_object), typed[key])
        for key in RECORD_FIELDS.names
    }
    invalid_flags = {
        key: col(key).isNull()
        & (typed[key].isNotNull() | has_json_value(variants[key]))
        for key in sorted(values)
    }
    return parsed_df.withColumns(values).select(
        *passthrough_cols,
        is_object.alias("is_object"),
        *values,
        when(is_object, collect_matching_names(invalid_flags)).alias("bad_fields"),
        collect_matching_names(
            {key: is_ambiguous & variants[key].isNull() for key in sorted(required)}
        ).alias("missing"),
    )


def _is_typed_parse_reliable(typed: Column, required: Sequence[str]) -> Column:
    """Return whether the typed parse proves that all required keys exist and no text field was coerced."""
    presence_checks = [typed[key].isNotNull() for key in required]
    string_checks = [
        typed[key].isNull() | is_unambiguous_string(typed[key]) for key in _TEXT_KEYS
    ]
    return reduce(and_, [is_fully_parsed(typed), *presence_checks, *string_checks])


def is_well_formed() -> Column:
    """Return whether a parsed record is an object whose fields are all correctly typed or null."""
    return col("is_object") & (size("bad_fields") == 0)


def lacks_required_key() -> Column:
    """Return whether a parsed record is missing a required key."""
    return size("missing") > 0


def find_missing_required_keys(
    records: DataFrame, required: Sequence[str] = REQUIRED_KEYS
) -> DataFrame:
    """Return the id and missing keys of each record that lacks a required key."""
    parsed_df = parse_records(records, required)
    violation = when(lacks_required_key(), array(struct("id", "missing")))
    # Avoid a filter here: predicate pushdown would repeat the parsing for every key it references.
    return parsed_df.select("ds", "src_pos", inline(violation))


def with_id_and_key_count(raw_df: DataFrame) -> DataFrame:
    """Add each ``record``'s top-level ``id`` (strings only) and ``key_count`` (objects only)."""
    json_text = col("_outline")
    fields = col("_fields")
    prepared_df = raw_df.withColumn("_outline", readable("record"))
    extracted_cols = {
        "id": when(
            is_fully_parsed(fields) & is_json_string(fields["id"]),
            fields["id"].cast("string"),
        ),
        "key_count": array_size(json_object_keys(json_text)),
    }
    return (
        prepared_df.withColumn("_fields", parse_variant_fields(json_text, ["id"]))
        .withColumns(extracted_cols)
        .drop("_outline", "_fields")
    )


def passes_raw_check() -> Column:
    """Return whether a run can be transformed: it is non-empty and has no bad records."""
    return (col("n_records") > 0) & (col("bad_records") == 0)


def validate_raw_runs(
    parsed_df: DataFrame, runs: DataFrame | None = None, strict: bool = True
) -> DataFrame:
    """Return one row per run with its validation result and first invalid record, if any.

    A run passes if it is non-empty and no record lacks a required key or, if ``strict``, is malformed.
    ``runs`` lists the started runs, since empty runs cannot be detected from the records alone.
    """
    is_invalid = (
        lacks_required_key() | ~is_well_formed() if strict else lacks_required_key()
    )
    violation = when(is_invalid, struct("src_pos", "id", "missing"))
    run_stats = (
        parsed_df.select("ds", violation.alias("finding"))
        .groupBy("ds")
        .agg(
            count("*").alias("n_records"),
            count("finding").alias("bad_records"),
            F.min("finding").alias("first"),
        )
    )
    if runs is not None:
        run_stats = run_stats.join(runs.select("ds").distinct(), "ds", "full")
        run_stats = run_stats.fillna(0, ["n_records", "bad_records"])
    return run_stats.select(
        "ds",
        "n_records",
        "bad_records",
        passes_raw_check().alias("passed"),
        col("first.src_pos").alias("first_bad_pos"),
        col("first.id").alias("first_bad_id"),
        col("first.missing").alias("first_missing"),
    )
