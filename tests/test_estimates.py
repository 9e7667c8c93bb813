"""Test sketches against exact counts, and models against synthetic ground truth and held-out rows."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from capstrata.analytics import sketches
from capstrata.models.dropout import score_dropouts
from capstrata.models.missing_caps import estimate_caps, fit_cap_model
from capstrata.models.segments import segment_assets
from capstrata.sources.inputs import read_input
from tests.builders import (
    asset,
    collect_by_key,
    make_snapshot_row,
    make_quotes_df,
    make_snapshots_df,
    week,
)
from tests.compare import rows_of

DATA_DIR_FIXTURES = ["hostile_dir", "sample_dir"]


def test_distinct_asset_estimates_stay_accurate_beyond_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "add_months(DATE '2024-01-05', int(id DIV 200000)) AS ds",
        "concat('coin-', id % 300000) AS id",
    )
    assert [
        row[2:] for row in rows_of(sketches.estimate_distinct_assets_by_month(df))
    ] == [
        pytest.approx((200_000, 200_000), rel=0.05),
        pytest.approx((200_000, 300_000), rel=0.05),
    ]


def test_finds_frequent_symbols_when_cardinality_exceeds_sketch_capacity(spark):
    # Every tenth row has one of 200 increasingly frequent symbols, and every third row shares a single symbol.
    symbol_expr = (
        "CASE WHEN id % 97 = 0 THEN NULL WHEN id % 10 = 0 THEN concat('mid-', int(sqrt(id / 10)))"
        " WHEN id % 3 = 0 THEN '' ELSE concat('rare-', id) END AS symbol"
    )
    df = spark.range(400_000, numPartitions=7).selectExpr(symbol_expr)
    exact_counts = Counter(
        filter(lambda value: value is not None, df.toArrow()["symbol"].to_pylist())
    )
    total = exact_counts.total()
    estimates = collect_by_key(sketches.find_frequent_symbols(df), "symbol")

    assert {
        symbol for symbol, n in exact_counts.items() if n >= 0.001 * total
    } <= estimates.keys()
    for symbol, row in estimates.items():
        assert exact_counts[symbol] >= 0.0005 * total and row["total_rows"] == total
        assert row["estimated_rows"] == pytest.approx(
            exact_counts[symbol], abs=0.0005 * total
        )


def test_segmentation_handles_constant_features_and_few_assets(spark):
    rows = [make_snapshot_row(week(n), "a", 1.0, 10.0, 1e3, -9.0) for n in range(3)] + [
        make_snapshot_row(week(0), None)
    ]
    rows += [
        make_snapshot_row(week(0), "b", 1.0, 10.0, 1e6, 9.0),
        make_snapshot_row(week(1), "b", volume=0.0),
    ]
    assert rows_of(segment_assets(make_snapshots_df(spark, rows))) == [
        ("a", 3.0, 1.0, 1.0, 0),
        ("b", 6.0, 1.0, 1.0, 1),
    ]
    assert [
        row[-1] for row in rows_of(segment_assets(make_snapshots_df(spark, rows[:3])))
    ] == [0]


def test_dropout_scores_do_not_leak_future_data(spark, sample_dir):
    history_df = read_input(spark, sample_dir, "published_snapshots")
    scoring_start = date(2024, 1, 1)
    before_cutoff = col("ds") < date(2024, 3, 1)
    expected_df = (
        score_dropouts(history_df, scoring_start).where(before_cutoff).drop("dropped")
    )
    assert rows_of(
        score_dropouts(
            history_df.where(before_cutoff).repartition(3), scoring_start
        ).drop("dropped")
    ) == rows_of(expected_df)


def test_dropouts_are_labelled_from_next_run_and_scored_without_training_data(spark):
    rows = [
        make_snapshot_row(week(0), "stays"),
        make_snapshot_row(week(0), "returns", volume=None),
        make_snapshot_row(week(1), "stays"),
    ]
    rows += [make_snapshot_row(week(2), None), make_snapshot_row(week(5), "returns")]
    assert set(rows_of(score_dropouts(make_snapshots_df(spark, rows), week(0)))) == {
        (week(0), "stays", False, 0.5),
        (week(0), "returns", True, 0.5),
        (week(1), "stays", True, 0.5),
        (week(5), "returns", None, 0.5),
    }


def test_cap_model_recovers_known_coefficients(spark):
    rng = random.Random(6)
    pairs = [(rng.lognormvariate(0, 3), rng.lognormvariate(15, 2)) for _ in range(50)]
    assets = [
        asset("known", price, volume, 40 * volume**0.9 * price**0.1)
        for price, volume in pairs
    ]
    assets += [
        asset("large", 1.0, 1e10, None),
        asset("idle", 1.0, 0.0, math.nan),
        asset("worthless", cap=0.0),
    ]
    quotes_df = make_quotes_df(spark, {week(0): assets})
    model = fit_cap_model(quotes_df)

    assert model == pytest.approx((math.log(40), 0.9, 0.1))
    assert {row[2]: row[3:] for row in rows_of(estimate_caps(quotes_df, model))} == {
        "large": (pytest.approx(4e10), "highcap"),
        "idle": (None, None),
    }


@pytest.mark.parametrize(
    "pairs",
    [[], [(1, 2), (3, 5)], [(2, 3), (2, 4), (2, 9)], [(2, 12), (3, 27), (7, 147)]],
)
def test_rank_deficient_fit_returns_null_estimates(spark, pairs):
    quotes_df = make_quotes_df(
        spark,
        {
            week(0): [asset("a", *pair, cap=sum(pair)) for pair in pairs]
            + [asset("b", cap=None)]
        },
    )
    assert [
        row[3:] for row in rows_of(estimate_caps(quotes_df, fit_cap_model(quotes_df)))
    ] == [(None, None)]
