"""Edge-case tests for the reports, with hand-calculated expected values."""

from datetime import date

import pytest

from capstrata import schemas
from capstrata.analytics import indices, listings, prices
from capstrata.operators.quality import compute_quality_verdicts
from capstrata.reports.published import check_run_schedule
from capstrata.reports.state import build_change_feed
from tests.builders import (
    collect_by_key,
    make_df,
    make_snapshot_row,
    make_snapshots_df,
    week,
)
from tests.compare import rows_of


def assert_rows(result_df, expected_rows):
    for actual, expected in zip(
        sorted(rows_of(result_df), key=lambda row: row[:2]), expected_rows, strict=True
    ):
        assert actual == tuple(
            pytest.approx(value) if isinstance(value, float) else value
            for value in expected
        )


def test_null_rate_is_flagged_above_ten_percent_and_rounded_half_to_even(spark):
    cases = [(1, 10), (1, 5), (5, 16), (3, 16), (101, 1000), (2, 2)]
    rows = [
        make_snapshot_row(week(run), f"coin-{n}", cap=None if n < null_count else 1.0)
        for run, (null_count, row_count) in enumerate(cases)
        for n in range(row_count)
    ]
    rows += [make_snapshot_row(week(6), None, price=0.0, cap=None)] * 3
    issues = {
        ds: row["qc_issues"]
        for ds, row in collect_by_key(
            compute_quality_verdicts(make_snapshots_df(spark, rows)), "ds"
        ).items()
    }
    assert [issues[week(n)] for n in range(7)] == [
        [],
        ["market_cap null rate 20.0% exceeds 10% threshold"],
        ["market_cap null rate 31.2% exceeds 10% threshold"],
        ["market_cap null rate 18.8% exceeds 10% threshold"],
        ["market_cap null rate 10.1% exceeds 10% threshold"],
        ["market_cap null rate 100.0% exceeds 10% threshold"],
        [
            "2 duplicate coin IDs",
            "one or more coins have price <= 0",
            "market_cap null rate 100.0% exceeds 10% threshold",
        ],
    ]


def test_drawdowns_use_earliest_peak_and_trough_and_recover_at_peak_price(spark):
    histories = {
        "ties": [8, 8, 4, 4, 8, 16, 8],
        "sunk": [2, 10, 1, 9],
        "rising": [1, 1, 2],
        None: [9, 1],
    }
    rows = [
        make_snapshot_row(week(n), id, float(price))
        for id, history in histories.items()
        for n, price in enumerate(history)
    ]
    assert_rows(
        prices.worst_drawdowns(make_snapshots_df(spark, rows)),
        [
            ("rising", 3, 0.0, None, None, None),
            ("sunk", 4, 0.9, week(1), week(2), None),
            ("ties", 7, 0.5, week(0), week(2), week(4)),
        ],
    )


def test_weight_cap_is_reapplied_after_redistribution(spark):
    # With 20 constituents the weight cap is 25%. Capping "a" raises "b" from 21% to 52.5%, so it is capped too.
    market_caps = {
        "a": 700.0,
        "b": 210.0,
        **{f"small-{n:02}": 5.0 for n in range(18)},
        "zero": 0.0,
        None: 1e6,
    }
    weights_df = indices.compute_capped_weights(
        make_snapshots_df(
            spark,
            [
                make_snapshot_row(week(0), id, cap=cap)
                for id, cap in market_caps.items()
            ],
        )
    )
    expected_uncapped = [(week(0), f"small-{n:02}", 0.005, 0.5 / 18) for n in range(18)]
    assert_rows(
        weights_df,
        [(week(0), "a", 0.7, 0.25), (week(0), "b", 0.21, 0.25), *expected_uncapped],
    )


def test_chained_index_uses_only_consecutive_runs_and_plausible_price_ratios(spark):
    first_run = {
        "fivefold": (1.0, 1.0),
        "fifth": (10.0, 3.0),
        "slipped": (1.0, 9.0),
        "capless": (1.0, 0.0),
    }
    first_run["away"] = (1.0, 9.0)
    second_run = {
        "fivefold": 5.0,
        "fifth": 2.0,
        "slipped": 10.0,
        "capless": 2.0,
        "new": 1.0,
    }
    rows = [
        make_snapshot_row(week(0), id, price, cap=cap)
        for id, (price, cap) in first_run.items()
    ]
    rows += [make_snapshot_row(week(5), id, price) for id, price in second_run.items()]
    rows += [
        make_snapshot_row(week(6), "away", 2.0),
        *(make_snapshot_row(week(n), None, 1.0 + n) for n in (0, 5, 6)),
    ]
    assert_rows(
        indices.compute_chained_index(make_snapshots_df(spark, rows)),
        [
            (week(0), 0, 1.0, 1000.0),
            (week(5), 2, 1.4, 1400.0),
            (week(6), 0, 1.0, 1400.0),
        ],
    )


def test_betas_require_eight_valid_runs_and_nonzero_market_variance(spark):
    rows = [make_snapshot_row(week(n), None, change=float(n)) for n in range(8)]
    rows += [
        make_snapshot_row(week(n), "double", cap=0.0, change=2.0 * n + 1)
        for n in range(9)
    ]
    rows += [make_snapshot_row(week(n), "flat", cap=-1.0, change=3.0) for n in range(8)]
    rows += [
        make_snapshot_row(week(n), "faulty", cap=0.0, change=-1000.0 if n == 0 else 1.0)
        for n in range(8)
    ]
    rows += [
        make_snapshot_row(week(n), "the market", change=4.0) for n in range(10, 18)
    ]
    assert_rows(
        indices.compute_market_betas(make_snapshots_df(spark, rows)),
        [
            ("double", 8, 2.0, 1.0, 1.0),
            ("flat", 8, 0.0, 3.0, None),
            ("the market", 8, None, None, None),
        ],
    )


def test_quarter_end_values_forward_fill_entire_row_across_empty_quarters(spark):
    rows = [
        make_snapshot_row(date(2025, 3, 1), "old", 1.0, 7.0),
        make_snapshot_row(date(2025, 3, 31), "old", 2.0, None),
    ]
    rows += [
        make_snapshot_row(date(2025, 7, 1), "new", 3.0),
        make_snapshot_row(date(2025, 7, 1), None),
    ]
    last_known_row = ("old", date(2025, 3, 31), "old", 2.0, None, 2e9)
    assert_rows(
        listings.get_quarter_end_values(make_snapshots_df(spark, rows)),
        [
            (date(2025, 3, 31), *last_known_row, 0),
            (date(2025, 6, 30), *last_known_row, 91),
            (date(2025, 9, 30), "new", date(2025, 7, 1), "new", 3.0, 100.0, 2e9, 91),
            (date(2025, 9, 30), *last_known_row, 183),
        ],
    )


def test_change_feed_compares_rounded_values_with_last_loaded_run(spark):
    state_df = make_df(
        spark,
        [{"id": "a", "symbol": "a", "name": "A", "etl_run_id": "manual"}],
        schemas.STATE,
    )
    rows = [make_snapshot_row(week(0), "a", 1.0), make_snapshot_row(week(0), "a ", 1.0)]
    rows += [
        make_snapshot_row(week(1), "a", 9.0),
        make_snapshot_row(week(1), "spoils the run", name=None),
    ]
    rows += [
        make_snapshot_row(week(2), "a", 1.000000004),
        make_snapshot_row(week(3), "a", 1.000000005, None, subset="highcap"),
    ]
    assert sorted(
        rows_of(build_change_feed(state_df, make_snapshots_df(spark, rows)))
    ) == [
        (
            week(0),
            "a",
            "update",
            ("current_price", "total_volume", "market_cap", "price_change_pct_24h"),
            "manual",
        ),
        (week(0), "a ", "insert", (), None),
        (week(2), "a", "unchanged", (), "2026-01-02"),
        (
            week(3),
            "a",
            "update",
            ("current_price", "total_volume", "subset"),
            "2026-01-16",
        ),
    ]


def test_schedule_check_detects_missing_runs_off_schedule_runs_and_late_rows(spark):
    monday = date(2026, 1, 12)
    rows = [
        make_snapshot_row(week(0), "a"),
        make_snapshot_row(week(0), "b", etl_extracted_at="2026-01-02T23:30:00-01:00"),
    ]
    rows += [
        make_snapshot_row(monday, "a", etl_extracted_at="2026-01-13T00:30:00+01:00")
    ]
    rows += [make_snapshot_row(week(2), id) for id in "abc"]
    assert {
        row[0]: row[1:]
        for row in rows_of(check_run_schedule(make_snapshots_df(spark, rows)))
    } == {
        week(0): ("published", 2, None, None, 1),
        week(1): ("missing", 0, week(0), 0.0, 0),
        monday: ("off_schedule", 1, week(0), 0.5, 0),
        week(2): ("published", 3, monday, 3.0, 0),
    }
