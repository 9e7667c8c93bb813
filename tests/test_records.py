"""Test record parsing against a Python reference, with every edge-case value in every field."""

import json
from datetime import datetime

from capstrata.operators.records import parse_records
from capstrata.schemas import DOUBLE, RECORD_FIELDS
from capstrata.settings import REQUIRED_KEYS
from tests.builders import asset, collect_by_key, records, week

ABSENT = object()
EDGE_CASE_VALUES = [
    ABSENT,
    None,
    True,
    777,
    -1.5e30,
    "",
    "true",
    "12.5",
    "NaN",
    "1inch",
    "é",
    [],
    {"id": "inner"},
]
EDGE_CASE_VALUES += ["2026-02-30T00:00:00Z", "2026-01-02T18:00:00.5+01:00"]


def is_valid_field(key, value) -> bool:
    if RECORD_FIELDS[key].dataType == DOUBLE:
        return type(value) in (int, float)
    if key == "last_updated":
        try:
            return datetime.fromisoformat(value).tzinfo is not None
        except (TypeError, ValueError):
            return False
    return isinstance(value, str)


def expected_parsed_record(record) -> dict:
    raw_fields = record if isinstance(record, dict) else {}
    values = {
        key: raw_fields[key] if is_valid_field(key, raw_fields.get(key)) else None
        for key in RECORD_FIELDS.names
    }
    invalid_fields = sorted(
        key
        for key, value in values.items()
        if value is None and raw_fields.get(key) is not None
    )
    return {
        "is_object": isinstance(record, dict),
        **values,
        "bad_fields": invalid_fields if isinstance(record, dict) else None,
        "missing": sorted(set(REQUIRED_KEYS) - raw_fields.keys()),
    }


def test_parsing_does_not_coerce_types_and_distinguishes_missing_keys_from_null(spark):
    input_records = [
        {
            key: value
            for key, value in {**asset("plain"), field_name: edge_value}.items()
            if value is not ABSENT
        }
        for field_name in RECORD_FIELDS.names
        for edge_value in EDGE_CASE_VALUES
    ]
    input_records += [
        *EDGE_CASE_VALUES[1:],
        [asset("wrapped")],
        json.dumps(asset("encoded-twice")),
    ]

    parsed = collect_by_key(
        parse_records(records(spark, {week(0): input_records})), "src_pos"
    )

    for pos, record in enumerate(input_records):
        assert parsed[pos] == {
            "ds": week(0),
            "src_pos": pos,
            **expected_parsed_record(record),
        }, record


def test_required_key_can_be_outside_record_schema(spark):
    input_records = [asset("a", roi={"times": 2}), asset("b", roi=None), asset("c")]
    parsed = collect_by_key(
        parse_records(records(spark, {week(0): input_records}), required=["roi"])
    )
    assert {id: row["missing"] for id, row in parsed.items()} == {
        "a": [],
        "b": [],
        "c": ["roi"],
    }
