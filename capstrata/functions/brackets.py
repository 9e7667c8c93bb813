"""Split and validate JSON text by bracket matching.

Spark's parsers round numbers that exceed their type's precision, and fail on deep nesting and very
long numbers. These expressions neither deserialize values nor recurse, so they have no such limits.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_min,
    array_remove,
    concat,
    flatten,
    get,
    isnotnull,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

WHITE_SPACE = " \t\r\n"

# JSON tokens as defined in RFC 8259.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_KEY = rf"{_STRING}{_SPACE}:{_SPACE}"
_LEAF = rf"(?:{_STRING}|{_NUMBER}|true|false|null|\[{_SPACE}\]|\{{{_SPACE}\}}){_SPACE}"

# The text between two commas: any opening brackets, one leaf value, then any closing brackets.
_LEAF_WITH_BRACKETS = (
    rf"(?:\[{_SPACE}(?!\])|\{{{_SPACE}{_KEY})*+{_LEAF}(?:[\]}}]{_SPACE})*+"
)
_ARRAY_TOKEN_PATTERN = rf"\A{_SPACE}(?=\[){_LEAF_WITH_BRACKETS}(?:,{_SPACE}(?:{_KEY})?+{_LEAF_WITH_BRACKETS})*+\z"

# Values nested up to this depth are matched as one token. This is an optimization and does not affect results.
_TOKEN_DEPTH = 4


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def split_json_children(text: Column) -> Column:
    """Split a valid JSON array into its elements, or an object into alternating keys and values, as raw text."""
    shallow_pattern = "(?!)"
    for _ in range(_TOKEN_DEPTH):
        shallow_pattern = (
            rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}|{shallow_pattern})*+[\]}}]'
        )
    inner_bracket = r"[\[{]|[\]}](?!\s*+\z)"
    token_pattern = rf'(?:\A\s*+[\[{{]|\G(?!\A))([\s,:]*+(?:{shallow_pattern}|{_STRING}|[^"\[\]{{}},:\s]++|{inner_bracket}))'
    return evaluate_once(
        regexp_extract_all(text, lit(token_pattern), 1), _group_by_brackets
    )


def count_array_elements(text: Column) -> Column:
    """Return the element count if ``text`` is exactly one complete JSON array, otherwise null.

    A regex validates that each token may follow the previous one. Each comma is then rewritten to
    close and reopen its array or object, which reduces the remaining check to bracket matching.
    """
    delimiters = regexp_replace(text, rf'{_STRING}|[^"\[\]{{}},:]++', "")
    brackets = replace(
        replace(replace(delimiters, lit(",:"), lit("}{")), lit(","), lit("][")),
        lit(":"),
    )
    return when(text.rlike(rf"\A{_SPACE}\[{_SPACE}\]{_SPACE}\z"), 0).when(
        text.rlike(_ARRAY_TOKEN_PATTERN),
        evaluate_once(
            regexp_extract_all(brackets, lit("."), 0), _count_top_level_pairs
        ),
    )


def _find_token_positions(
    tokens: Column, predicate: Callable[[Column], Column]
) -> Column:
    return F.filter(
        transform(tokens, lambda token, pos: when(predicate(token), pos)), isnotnull
    )


def _group_by_brackets(tokens: Column) -> Column:
    """Group tokens into top-level children.

    The depth returns to zero wherever the k-th closing bracket precedes the (k+1)-th opening bracket.
    """
    open_positions = _find_token_positions(
        tokens, lambda token: token.rlike(r"\A[\s,:]*+[\[{]\z")
    )
    close_positions = _find_token_positions(
        tokens, lambda token: token.rlike(r"\A\s*+[\]}]")
    )
    top_level_ranges = zip_with(
        concat(array(lit(-1)), close_positions),
        concat(open_positions, array(size(tokens))),
        lambda close_pos, open_pos: when(
            close_pos < open_pos, sequence(close_pos + 1, open_pos)
        ).otherwise(array()),
    )

    def join_tokens(start: Column, stop: Column) -> Column:
        child_tokens = transform(
            sequence(start, stop - 1), lambda pos: get(tokens, pos)
        )
        return ltrim(array_join(child_tokens, ""), lit(f"{WHITE_SPACE},:"))

    def split_at(starts: Column) -> Column:
        return zip_with(
            F.slice(starts, 1, size(starts) - 1),
            F.slice(starts, 2, size(starts) - 1),
            join_tokens,
        )

    return evaluate_once(flatten(top_level_ranges), split_at)


def _count_top_level_pairs(brackets: Column) -> Column:
    """Count the top-level pairs of square brackets, or return null if any bracket is unmatched.

    A bracket's depth is derived from its overall position and its rank among the opening or closing
    brackets. Sorting by depth, then position, aligns each opening bracket with its closing bracket.
    """

    def encode_by_depth(
        chars: str, depth_fn: Callable[[Column, Column], Column]
    ) -> Column:
        def sort_key(pos: Column, k: Column) -> Column:
            return array(
                depth_fn(pos, k), pos, get(brackets, pos).isin("{", "}").cast("int")
            )

        sorted_keys = sort_array(
            transform(
                _find_token_positions(brackets, lambda bracket: bracket.isin(*chars)),
                sort_key,
            )
        )
        return transform(sorted_keys, lambda key: 2 * key[0] + key[2])

    def count_pairs(open_codes: Column) -> Column:
        is_balanced = open_codes == encode_by_depth(
            "]}", lambda pos, k: pos - 2 * k - 1
        )
        is_array = (array_min(open_codes) == 0) & ~array_contains(open_codes, 1)
        return when(
            is_balanced & is_array, size(open_codes) - size(array_remove(open_codes, 0))
        )

    return evaluate_once(encode_by_depth("[{", lambda pos, k: 2 * k - pos), count_pairs)
