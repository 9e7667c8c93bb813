"""Test column functions against Python's json, datetime and decimal modules."""

import json
import math
import random
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col, lit

from capstrata.functions import json_text, numbers, times
from capstrata.schemas import STATE_DECIMALS
from tests.builders import make_df


def evaluate(spark, column_fn, values, data_type):
    """Apply ``column_fn`` to a column ``x`` holding ``values`` and return the results in input order."""
    df = make_df(
        spark,
        ({"n": n, "x": value} for n, value in enumerate(values)),
        f"n int, x {data_type}",
    )
    return (
        df.select("n", column_fn(col("x")).alias("y"))
        .toArrow()
        .sort_by("n")["y"]
        .to_pylist()
    )


def test_only_complete_iso_timestamps_are_parsed(spark):
    valid = [
        "2026-01-02T17:59:00Z",
        "2026-01-02T19:59:00.5+02:00",
        "2024-02-29T00:00:00.123456-05:30",
    ]
    invalid = [
        None,
        "2026",
        "2026-01-02 17:59:00Z",
        "2026-01-02T17:59:00",
        "2026-01-02T17:59:00.1234567Z",
        "2026-01-02T17:59:00+0200",
        "2025-02-29T00:00:00Z",
        "2026-01-02T23:59:60Z",
        " 2026-01-02T17:59:00Z",
        "2026-01-02T17:59:00Z\n",
        "٢٠٢٦-01-02T17:59:00Z",
    ]
    parsed = evaluate(spark, times.parse_instant, valid + invalid, "string")
    assert parsed == [datetime.fromisoformat(text) for text in valid] + [None] * len(
        invalid
    )


def test_utc_conversions_ignore_session_time_zone(spark):
    # The first value falls in New York's DST gap, and the next two map to the same New York local time.
    naive_times = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 5, 30),
        datetime(2025, 11, 2, 6, 30, 0, 999999),
    ]
    instants = [time.replace(tzinfo=UTC) for time in naive_times]
    assert (
        evaluate(spark, times.from_utc_time, naive_times, "timestamp_ntz") == instants
    )
    assert evaluate(spark, times.to_utc_time, instants, "timestamp") == naive_times


def test_truncate_to_millis_does_not_round(spark):
    instants = [
        datetime(year, 12, 31, 23, 59, 59, 999999, UTC) for year in (1969, 2025)
    ]
    truncated = evaluate(spark, times.truncate_to_millis, instants, "timestamp")
    assert truncated == [instant.replace(microsecond=999000) for instant in instants]


def test_format_utc_timestamp_rejects_naive_datetime():
    assert (
        times.format_utc_timestamp(datetime.fromisoformat("2026-01-02T20:00:00+02:00"))
        == "2026-01-02T18:00:00+00:00"
    )
    with pytest.raises(ValueError, match="time zone"):
        times.format_utc_timestamp(datetime(2026, 1, 2))


@pytest.mark.parametrize("kind", sorted(set(STATE_DECIMALS.values()), key=str), ids=str)
def test_decimal_conversion_rounds_from_shortest_repr_and_detects_overflow(spark, kind):
    rng = random.Random(1)
    limit = 10 ** (kind.precision - kind.scale)
    boundaries = [
        float(limit),
        limit - 0.5 * 10**-kind.scale,
        0.5 * 10**-kind.scale,
        1.005,
        2e23,
        2.0**53,
        2.0**63,
    ]
    values = [
        math.nextafter(boundary, towards)
        for boundary in boundaries
        for towards in (0, boundary, math.inf)
    ]
    values += [
        float(f"{10 ** rng.uniform(-10, 29):.{rng.randint(1, 17)}g}")
        for _ in range(5000)
    ]
    values += [-value for value in values]

    def reference_to_decimal(value):
        rounded = Decimal(repr(value)).quantize(
            Decimal(1).scaleb(-kind.scale), ROUND_HALF_UP, Context(prec=60)
        )
        return rounded if rounded.copy_abs() < limit else None

    expected = [reference_to_decimal(value) for value in values]
    assert (
        evaluate(spark, lambda x: numbers.to_decimal(x, kind), values, "double")
        == expected
    )
    assert evaluate(
        spark, lambda x: numbers.overflows_decimal(x, kind), values, "double"
    ) == [value is None for value in expected]


def test_percentages_round_exact_ties_to_even(spark):
    # 12.35% and 12.45% are ties that cannot be represented exactly as doubles.
    formatted = evaluate(
        spark,
        lambda x: numbers.format_percent(x, lit(2000)),
        [400, 625, 375, 247, 249, 2000],
        "bigint",
    )
    assert formatted == ["20.0", "31.2", "18.8", "12.4", "12.4", "100.0"]


def test_array_parsing_requires_single_well_formed_json_array(spark):
    # Synthetic response bodies, most of them intentionally malformed.
    valid = [
        "[]",
        " [\n 1,\n null ]\n",
        '["{\\"a\\": 1}", {"a": null, "b": [1e-7, "\\u00e9"]}, true, "null"]',
    ]
    valid += [
        '[{"b": "\\ud83d\\ude00\\n", "a": {}}, null, {}]',
        '[{}, "{}"]',
        '[{}, ""]',
        "[{}, [{}]]",
    ]
    valid += [
        '[{"_seal": 1}, {"_seal": "x", "_unparsed": 2}]',
        '[{"n": 123456789012345678901234567890}]',
    ]
    invalid = [
        None,
        "",
        "[1",
        "[1,]",
        "[1] x",
        "[1]]",
        "[1][2]",
        "[1],[2]",
        "[1],7]",
        "['a']",
        "[NaN]",
        '"[]"',
        "{}",
    ]
    invalid += [
        "null",
        "[{}",
        "[{},]",
        "[{}] x",
        "[{}],[{}]",
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": "line\nbreak"}]',
    ]
    invalid += ['[{}],[{"_seal":1}]]}', '[{}]],"other":[[{}]', '[{"a": tru}]']

    valid += [
        '["]", "\\\\", {"[": "\\"}"} , [[], {}]]',
        "[1," + "[" * 150 + "]" * 150 + ",2]",
    ]

    actual = evaluate(
        spark,
        lambda x: json_text.extract_array_elements(x, json_text.array_length(x)),
        valid + invalid,
        "string",
    )
    assert [
        list(map(json.loads, elements)) for elements in actual[: len(valid)]
    ] == list(map(json.loads, valid))
    assert actual[len(valid) :] == [None] * len(invalid)
    expected_lengths = [len(json.loads(text)) for text in valid] + [None] * len(invalid)
    assert (
        evaluate(spark, json_text.array_length, valid + invalid, "string")
        == expected_lengths
    )


def test_array_median(spark):
    arrays = [[], [3.0], [4.0, 1.0], [9.0, -1.0, 2.0], [5.0, 5.0, 1.0, 8.0]]
    assert evaluate(spark, numbers.array_median, arrays, "array<double>") == [
        None,
        3.0,
        2.5,
        2.0,
        5.0,
    ]


def test_json_type_distinguishes_missing_key_from_null(spark):
    expected_types = {
        '"1"': "string",
        "1": "number",
        "1.5": "number",
        "1e300": "number",
        "false": "boolean",
        "null": "null",
    }
    expected_types |= {'{"k": 1}': "object", "[]": "array"}
    json_records = [f'{{"k": {value}}}' for value in expected_types] + [
        '{"K": 1, "other": {"k": 1}}'
    ]
    actual = evaluate(
        spark,
        lambda x: json_text.json_type(json_text.parse_variant_fields(x, ["k"])["k"]),
        json_records,
        "string",
    )
    assert actual == [*expected_types.values(), None]
