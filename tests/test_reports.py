"""Test reports by injecting data quality errors into inputs small enough to verify by hand."""

from decimal import Decimal

import pytest

from capstrata import schemas
from capstrata.reports.deliveries import compute_distribution_drift
from capstrata.reports.published import find_id_variants, find_decimal_shift_errors
from capstrata.reports.state import find_state_mismatches
from tests.builders import (
    asset,
    collect_by_key,
    make_df,
    make_snapshot_row,
    make_quotes_df,
    make_snapshots_df,
    week,
)
from tests.compare import rows_of


def test_unit_change_causes_drift_only_in_affected_column(spark):
    dollars = [asset(f"coin-{n}", price=2.0 * 10**n, change=n - 1.0) for n in range(4)]
    cents = [
        {**quote, "current_price": quote["current_price"] * 100} for quote in dollars
    ]
    unpriced = [
        {**quote, "current_price": price}
        for quote, price in zip(cents, [None, float("nan")] * 2, strict=True)
    ]

    drift_df = compute_distribution_drift(
        make_quotes_df(spark, {week(0): dollars, week(1): cents, week(3): unpriced})
    )

    drifted_columns = {
        (ds, column): rest
        for ds, column, *rest in rows_of(drift_df.filter("distance > 0"))
    }
    assert drifted_columns == {
        (week(1), "current_price"): [week(0), 4, 0.5, pytest.approx(100)],
        (week(3), "current_price"): [week(1), 4, 1.0, None],
    }
    assert drift_df.count() == 8


def test_corrects_price_decimal_shifts_but_not_crashes_or_market_cap_shifts(spark):
    # Per asset: (true prices, price error factors, market cap error factors).
    assets = {
        "first-and-last": ([2.0, 2.1, 2.2, 2.0, 1.9], [10, 1, 1, 1, 0.01], [1] * 5),
        "twice-in-a-row": ([5.0, 5.5, 5.0, 4.5, 5.0], [1, 10, 10, 1, 1], [1] * 5),
        "crashed": ([50.0, 50.0, 5.0, 50.0, 50.0], [1] * 5, [1] * 5),
        "slipped-cap": ([3.0] * 5, [1] * 5, [1, 1, 10, 1, 1]),
        "no-power-of-ten": ([3.0] * 5, [1, 1, 4, 1, 1], [1] * 5),
        "too-short": ([3.0] * 2, [1, 100], [1] * 2),
    }
    history = [
        make_snapshot_row(
            week(n), id, price=price * price_factor, cap=price * 1e6 * cap_factor
        )
        for id, series in assets.items()
        for n, (price, price_factor, cap_factor) in enumerate(zip(*series, strict=True))
    ]
    errors_df = find_decimal_shift_errors(make_snapshots_df(spark, history)).select(
        "id", "ds", "digits", "corrected_price"
    )
    assert {(id, ds): rest for id, ds, *rest in rows_of(errors_df)} == {
        ("first-and-last", week(0)): [1, pytest.approx(2.0)],
        ("first-and-last", week(4)): [-2, pytest.approx(1.9)],
        ("twice-in-a-row", week(1)): [1, pytest.approx(5.5)],
        ("twice-in-a-row", week(2)): [1, pytest.approx(5.0)],
    }


def test_id_variants_map_to_most_frequent_spelling(spark):
    ids_by_week = {0: ["coin", "Coin", "other", None], 1: ["coin", " COIN ", "coin\t"]}
    snapshots_df = make_snapshots_df(
        spark,
        [
            make_snapshot_row(week(n), id)
            for n, ids in ids_by_week.items()
            for id in ids
        ],
    )
    assert set(
        rows_of(
            find_id_variants(snapshots_df).select(
                "id", "usual_id", "n_spellings", "n_runs"
            )
        )
    ) == {
        ("coin", "coin", 3, 2),
        ("Coin", "coin", 3, 1),
        (" COIN ", "coin", 3, 1),
    }


def test_detects_all_state_mismatch_types(spark):
    def make_state_row(id, week_index, price=10):
        numeric_fields = {
            "current_price": price,
            "total_volume": 100,
            "market_cap": 2 * 10**9,
            "price_change_pct_24h": 1,
        }
        return {
            **asset(id),
            **{name: Decimal(x) for name, x in numeric_fields.items()},
            "etl_run_id": str(week(week_index)),
        }

    state = [
        make_state_row("agrees", 1),
        make_state_row("behind", 0),
        make_state_row("ahead", 5),
        make_state_row("altered", 1, 11),
        make_state_row("gone", 0),
    ]
    history = [
        make_snapshot_row(week(1), id)
        for id in ("agrees", "behind", "ahead", "altered", "new")
    ]
    history += [
        make_snapshot_row(week(0), "agrees", price=3.0),
        make_snapshot_row(week(2), "agrees", name=None),
    ]

    mismatches = collect_by_key(
        find_state_mismatches(
            make_df(spark, state, schemas.STATE), make_snapshots_df(spark, history)
        )
    )

    assert {
        id: (row["finding"], row["differing"]) for id, row in mismatches.items()
    } == {
        "behind": ("behind", []),
        "ahead": ("ahead", []),
        "altered": ("altered", ["current_price"]),
        "gone": ("unpublished", []),
        "new": ("not_loaded", []),
    }
