"""Test slice-based ranks, running totals and medians against an in-memory sort, using skewed data."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import array, col, desc_nulls_last, lit

from capstrata.operators import ordering, runs
from capstrata.operators.ordering import (
    MAX_SINGLE_TASK_ROWS,
    exact_median,
    first_row_per_group,
    in_slices,
    top_n_per_group,
    with_row_number,
    with_running_totals,
)
from tests.builders import collect_by_key, make_df

SCHEMA = "n int, label string, x double"


@pytest.fixture(scope="module")
def rows():
    """Build rows covering a hot key with many ties, a null key, an all-null group, and one- and two-row groups."""
    rng = random.Random(3)
    labels = ["hot"] * 24_001 + ["wide"] * 12_000 + [None] * 500 + ["one"] + ["two"] * 2
    value_generators = {
        "hot": lambda: rng.choice([None, 0.0, 0.0, float(rng.randint(-50, 50))])
    }
    generated_rows = [
        {
            "label": label,
            "x": value_generators.get(label, lambda: rng.lognormvariate(0, 9))(),
        }
        for label in labels
    ]
    generated_rows.append({"label": "empty", "x": None})
    rng.shuffle(generated_rows)
    return [{"n": n, **row} for n, row in enumerate(generated_rows)]


def order():
    return [desc_nulls_last("x"), col("n")]


def sorted_groups(rows):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["x"] is None, -(row["x"] or 0), row["n"])
    ):
        groups[row["label"]].append(row)
    return groups


def column_by_n(df, column_name):
    return {n: row[column_name] for n, row in collect_by_key(df, "n").items()}


def test_row_numbers_match_per_group_sort(spark, rows):
    expected = {
        row["n"]: rank
        for group in sorted_groups(rows).values()
        for rank, row in enumerate(group, 1)
    }
    assert (
        column_by_n(
            with_row_number(make_df(spark, rows, SCHEMA), ["label"], order(), "place"),
            "place",
        )
        == expected
    )


def test_hot_key_is_distributed_across_slices_despite_ties(spark, rows):
    slice_sizes = Counter(
        in_slices(make_df(spark, rows, SCHEMA), ["label"], order())
        .toArrow()["_slice"]
        .to_pylist()
    )
    assert max(slice_sizes.values()) < 0.35 * len(rows)


def test_running_totals_carry_across_slices(spark, rows):
    expected = {}
    for group in sorted_groups(rows).values():
        numbers = [row["n"] for row in group]
        expected |= zip(numbers, accumulate(numbers), strict=True)
    totals_df = with_running_totals(
        make_df(spark, rows, SCHEMA), ["label"], order(), {"total": "n"}
    )
    assert column_by_n(totals_df, "total") == expected


@pytest.mark.parametrize("n", [3, 2000])
def test_top_n_per_group_handles_small_and_large_n(spark, rows, n):
    expected = {
        row["n"]: rank
        for group in sorted_groups(rows).values()
        for rank, row in enumerate(group[:n], 1)
    }
    assert (
        column_by_n(
            top_n_per_group(make_df(spark, rows, SCHEMA), ["label"], order(), n),
            "place",
        )
        == expected
    )


def test_first_row_per_group_applies_limit_before_shuffle(spark, rows):
    first_rows_df = first_row_per_group(
        make_df(spark, rows, SCHEMA), ["label"], order()
    )
    assert set(collect_by_key(first_rows_df, "n")) == {
        group[0]["n"] for group in sorted_groups(rows).values()
    }
    assert (
        "row_number(), 1, Partial"
        in first_rows_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("one_task_rows", [MAX_SINGLE_TASK_ROWS, 0])
def test_medians_are_exact(spark, rows, one_task_rows):
    groups = {
        label: [r["x"] for r in group if r["x"] is not None]
        for label, group in sorted_groups(rows).items()
    }
    medians_df = exact_median(
        make_df(spark, rows, SCHEMA), ["label"], "x", "median", one_task_rows
    )
    assert {
        label: row["median"]
        for label, row in collect_by_key(medians_df, "label").items()
    } == {
        label: statistics.median(values) for label, values in groups.items() if values
    }


@pytest.mark.parametrize(
    ("most_rows", "is_broadcast"), [(runs.MAX_PINNED_ROWS, True), (3, False)]
)
def test_slice_totals_are_broadcast_only_within_row_limit(
    spark, rows, monkeypatch, most_rows, is_broadcast
):
    monkeypatch.setattr(runs, "MAX_PINNED_ROWS", most_rows)
    expected = {
        row["n"]: rank
        for group in sorted_groups(rows).values()
        for rank, row in enumerate(group, 1)
    }
    ranked_df = with_row_number(
        make_df(spark, rows, SCHEMA), ["label"], order(), "place"
    )
    assert column_by_n(ranked_df, "place") == expected
    assert (
        "strategy=broadcast"
        in ranked_df._jdf.queryExecution().optimizedPlan().toString()
    ) == is_broadcast


def test_empty_input_returns_empty_output(spark):
    empty_df = make_df(spark, [], SCHEMA)
    assert with_row_number(empty_df, ["label"], order(), "place").isEmpty()
    assert exact_median(empty_df, ["label"], "x", "median").isEmpty()


def test_median_outside_approximate_bounds_raises(spark, monkeypatch):
    # Simulate a faulty quantile sketch by returning bounds that exclude the median.
    monkeypatch.setattr(
        ordering.F, "percentile_approx", lambda *args: array(lit(10.0), lit(20.0))
    )
    values_df = spark.range(20_000).select(
        lit(1).alias("key"), col("id").cast("double").alias("x")
    )
    with pytest.raises(Exception, match="outside its bracket"):
        exact_median(values_df, ["key"], "x", "median").collect()
