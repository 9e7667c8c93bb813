"""Strict JSON parsing.

A typed ``from_json`` is fast, but returns null alike for a missing key, a JSON null and a type
mismatch, and coerces the number 777 to the string "777". Variants preserve the JSON type, so values
can be inspected before casting, at several times the cost.
"""

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    is_valid_utf8,
    is_variant_null,
    json_object_keys,
    lit,
    octet_length,
    replace,
    schema_of_variant,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StructField,
    StructType,
    VariantType,
)

from capstrata.functions.brackets import (
    split_json_children,
    count_array_elements,
    evaluate_once,
)

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Any JSON object parses with this schema, since every key except the sentinel is skipped.
_SENTINEL_SCHEMA = StructType([StructField("_seal", LongType())])

# Maximum nesting depth and number length that Spark's parsers accept.
_PARSER_LIMIT = 1000


def parse_typed_fields(text: Column, field_types: Mapping[str, DataType]) -> Column:
    """Parse the given top-level keys into a struct with the given field types.

    The parser skips other keys without deserializing their values, regardless of size.
    """
    fields = [
        f"`{key}` {data_type.simpleString()}" for key, data_type in field_types.items()
    ]
    return from_json(
        text,
        ", ".join([*fields, f"{_CORRUPT_RECORD_COLUMN} string"]),
        _STRICT_JSON_OPTIONS,
    )


def parse_variant_fields(text: Column, keys: Iterable[str]) -> Column:
    """Parse the top-level ``keys`` into a struct of variants. A field is SQL null only if its key is missing."""
    return parse_typed_fields(text, dict.fromkeys(keys, VariantType()))


def is_fully_parsed(fields: Column) -> Column:
    """Check whether ``fields`` came from a JSON object with no type mismatches. Variants accept any value."""
    return fields.isNotNull() & fields[_CORRUPT_RECORD_COLUMN].isNull()


def is_unambiguous_string(text: Column) -> Column:
    """Check whether a value parsed as a string cannot have been coerced from another JSON type."""
    return text.rlike(r"\A(?!true\z|false\z)\p{L}")


def has_json_value(variant: Column) -> Column:
    """Check whether a variant is neither missing nor a JSON null."""
    return variant.isNotNull() & ~is_variant_null(variant)


def is_json_string(variant: Column) -> Column:
    """Check whether a variant is a JSON string; null if it is missing."""
    return schema_of_variant(variant) == "STRING"


def parse_object_entries(text: Column) -> Column:
    """Parse a JSON object into a map of top-level keys to variants; null for any other input."""
    return try_variant_get(try_parse_json(text), "$", "map<string, variant>")


def json_type(variant: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'null', 'object' or 'array', or SQL null for a missing value."""
    # The first two letters of Spark's type name are enough to identify the JSON type.
    types_by_prefix = {
        "ST": "string",
        "BI": "number",
        "DE": "number",
        "DO": "number",
        "BO": "boolean",
        "VO": "null",
        "OB": "object",
        "AR": "array",
    }
    lookup = expr(
        f"map({', '.join(f'{k!r}, {v!r}' for k, v in types_by_prefix.items())})"
    )
    return try_element_at(lookup, schema_of_variant(variant).substr(1, 2))


def array_length(text: Column) -> Column:
    """Return the element count if ``text`` is exactly one complete JSON array of any depth, otherwise null.

    Spark's parser is the fast path for arrays of objects. Anything it rejects falls back to bracket matching.
    """
    return coalesce(array_size(_parse_object_stubs(text)), count_array_elements(text))


def extract_array_elements(text: Column, length: Column) -> Column:
    """Return the raw JSON of each element of ``text``, or null if ``length`` (its ``array_length``) is null.

    Elements are extracted verbatim because a parser would round numbers that exceed its types' precision.
    """
    return when(length.isNotNull(), split_json_children(text))


def is_single_json_value(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value. Never returns null."""
    return (
        is_valid_utf8(text) & (array_length(concat(lit("["), text, lit("]"))) == 1)
    ).eqNullSafe(True)


@cache
def readable(column: str) -> Column:
    """Return the column's text, simplifying JSON objects that exceed Spark's nesting or number length limits.

    A simplified object keeps its keys and value types. Nested arrays and objects are emptied, and
    oversized numbers are rounded to the nearest double. Invalid JSON is returned unchanged.
    """

    def simplify_child(child: Column, pos: Column) -> Column:
        as_double = replace(
            child.try_cast("double").cast("string"), lit("Infinity"), lit("1e999")
        )
        shortened = (
            when(child.startswith("["), "[]")
            .when(child.startswith("{"), "{}")
            .when(child.startswith('"') | (octet_length(child) <= _PARSER_LIMIT), child)
            .otherwise(as_double)
        )
        return concat(
            when(pos % 2 == 1, ":").when(pos > 0, ",").otherwise(""), shortened
        )

    text = col(column)
    is_rejected = (octet_length(text) > _PARSER_LIMIT) & json_object_keys(text).isNull()
    is_object = text.rlike(r"\A\s*+\{") & (
        count_array_elements(concat(lit("["), text, lit("]"))) == 1
    )
    simplified = concat(
        lit("{"),
        array_join(transform(split_json_children(text), simplify_child), ""),
        lit("}"),
    )
    return when(~is_rejected, text).when(is_object, simplified).otherwise(text)


def _parse_object_stubs(text: Column) -> Column:
    """Return one stub per element if ``text`` is exactly one complete JSON array of objects, otherwise null.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped in
    an array with a sentinel derived from its hash, and is accepted only if the parser reaches the sentinel.
    """
    sentinel = concat(lit('[{"_seal":'), xxhash64(text).cast("string"), lit("}]"))
    wrapped = concat(lit('{"pair":['), text, lit(","), sentinel, lit("]}"))

    def unwrap(fields: Column) -> Column:
        has_sentinel = to_json(get(fields["pair"], 1)) == sentinel
        return when(is_fully_parsed(fields) & has_sentinel, get(fields["pair"], 0))

    return evaluate_once(
        parse_typed_fields(wrapped, {"pair": ArrayType(ArrayType(_SENTINEL_SCHEMA))}),
        unwrap,
    )
