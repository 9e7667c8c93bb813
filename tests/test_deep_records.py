"""Test records that exceed Spark's JSON nesting or number length limits, from validation to the state table."""

import json
from decimal import Decimal

from capstrata.operators.records import validate_raw_runs, parse_records
from capstrata.plans.raw_archive import import_archive
from capstrata.plans.weekly_load import weekly_load
from capstrata.reports.service import summarise_quote_ages, detect_schema_drift
from capstrata.schemas import RECORD_FIELDS
from tests.builders import NOW, asset, collect_by_key, week
from tests.compare import assert_same_rows, rows_of
from tests.test_records import expected_parsed_record

# Maps the JSON text of each oversized value to a small value that must give the same result.
PLACEHOLDERS = {
    "[" * 999 + "]" * 999: [],
    "[" * 1000 + '"]"' + "]" * 1000: [],
    '{"id": ' * 5000 + "1" + "}" * 5000: {},
    "1." + "3" * 2000: 4 / 3,
    "-25" + "0" * 1500 + "e-1501": -2.5,
    # Only the last digit determines which of two adjacent doubles this rounds to.
    "9007199254740993." + "0" * 1200 + "1": 9007199254740994.0,
}


def dump_with_raw_value(record: dict, key: str, raw_value: str) -> str:
    return json.dumps({**record, key: "@"}, indent=1).replace('"@"', raw_value)


def make_records_df(spark, json_records):
    rows = [(week(0), pos, text) for pos, text in enumerate(json_records)]
    return spark.createDataFrame(rows, "ds date, src_pos long, record string")


def test_oversized_values_are_parsed_and_reported_like_small_values(spark):
    cases = [
        (key, text) for key in [*RECORD_FIELDS.names, "roi"] for text in PLACEHOLDERS
    ]
    small_records = [{**asset("a"), key: PLACEHOLDERS[text]} for key, text in cases]
    oversized_df = make_records_df(
        spark,
        [f" {dump_with_raw_value(asset('a'), key, text)}\n" for key, text in cases],
    )

    parsed = collect_by_key(parse_records(oversized_df), "src_pos")
    for pos, record in enumerate(small_records):
        assert parsed[pos] == {
            "ds": week(0),
            "src_pos": pos,
            **expected_parsed_record(record),
        }, record

    small_df = make_records_df(spark, map(json.dumps, small_records))
    runs_df = spark.createDataFrame([(week(0), NOW)], "ds date, started_at timestamp")
    assert_same_rows(detect_schema_drift(oversized_df), detect_schema_drift(small_df))
    assert_same_rows(
        summarise_quote_ages(oversized_df, runs_df),
        summarise_quote_ages(small_df, runs_df),
    )


def test_deeply_nested_syntax_error_fails_validation(spark):
    # These values are intentionally malformed.
    values = [
        "[" * 2000 + inner + "]" * 2000 for inner in ("1,", "}{", "'a'", "01", "[")
    ]
    json_records = [
        dump_with_raw_value(asset("a"), "roi", value) for value in values
    ] + ["[" * 2000 + "]" * 2000, None]
    assert rows_of(
        validate_raw_runs(parse_records(make_records_df(spark, json_records))).select(
            "n_records", "bad_records"
        )
    ) == [(7, 7)]


def test_archived_run_with_oversized_records_loads_into_state_table(
    tmp_path, warehouse
):
    json_records = [
        dump_with_raw_value(asset("deep", price=2.0), "roi", "[" * 3000 + "]" * 3000),
        dump_with_raw_value(asset("long"), "current_price", "1." + "3" * 2000),
    ]
    run_dir = tmp_path / "archive" / str(week(0))
    run_dir.mkdir(parents=True)
    (run_dir / "raw.json").write_text(f"[{','.join(json_records)}]")

    import_archive(str(run_dir.parent), warehouse)
    weekly_load(warehouse.raw.read(), warehouse, NOW)

    assert sorted(row.record for row in warehouse.raw.read().collect()) == json_records
    prices = dict(warehouse.state.read().select("id", "current_price").collect())
    assert prices == {"deep": 2, "long": Decimal("1.33333333")}
