"""Predict the probability that a published asset is missing from the next run.

The listing is truncated by volume, so the risk depends mostly on an asset's distance from the cutoff
and how consistently it has been listed. The model is a logistic regression on binned features. Spark
aggregates the training rows into integer counts per bin combination. There are at most a few
thousand combinations, so the fit is small, exact and independent of partitioning.
"""

from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lead,
    lit,
    percentile_approx,
    row_number,
    try_divide,
    when,
)

from capstrata.operators.assets import (
    asset_window,
    lead_by_asset,
    cumulative_asset_window,
    drop_null_ids,
    lag_by_asset,
)
from capstrata.operators.runs import join_per_run
from capstrata.operators.tiers import volume_rank
from capstrata.scratch import materialize

# Bin edges for each feature. Nulls go into a separate bin.
BIN_EDGES = {
    # Volume rank divided by the rolling median listing size; 1 is the cutoff.
    "depth": (0.3, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.5),
    # Moving average of depth over the asset's preceding rows.
    "usual_depth": (0.3, 0.5, 0.6, 0.7, 0.8, 0.9),
    # Number of consecutive runs listing the asset, including the current one.
    "streak": (2, 3, 5, 10),
    # Fraction of runs listing the asset since it first appeared.
    "presence": (0.25, 0.5, 0.75, 0.9),
}

_RECENT_ROWS = 5
_RIDGE_PENALTY = 2.0
_NEWTON_STEPS = 25


class DropoutModel(NamedTuple):
    """Coefficients for the dropout log-odds: ``intercept`` plus one weight per feature, indexed by bin."""

    intercept: float
    weights: dict[str, list[float]]


def build_dropout_features(snapshots: DataFrame) -> DataFrame:
    """Return the binned features, ``next_ds`` and ``dropped`` label for each row with a non-null id.

    Features use no data from after the row's own run. The label is null for the latest run.
    """
    run_window = Window.orderBy("ds")
    run_sizes = snapshots.groupBy("ds").agg(
        count(when(col("id").isNotNull(), col("total_volume"))).alias("n")
    )
    # Use a rolling median so that one unusually large run does not shift the next run's cutoff.
    median_size = percentile_approx("n", 0.5).over(
        run_window.rowsBetween(-_RECENT_ROWS, 0)
    )
    runs = run_sizes.select(
        "ds",
        row_number().over(run_window).alias("run_no"),
        lead("ds").over(run_window).alias("next_ds"),
        median_size.alias("usual_size"),
    )
    ranked = volume_rank(
        drop_null_ids(snapshots).select("ds", "id", "total_volume"), within=["ds"]
    )
    depth = when(
        col("total_volume").isNotNull(), try_divide("volume_rank", "usual_size")
    )
    run_no = col("run_no")
    asset_runs = (
        join_per_run(ranked, runs)
        .withColumn("depth", depth)
        .withColumn(
            "streak_start", when(~lag_by_asset("run_no").eqNullSafe(run_no - 1), run_no)
        )
    )
    features = asset_runs.withColumns(
        {
            "usual_depth": avg("depth").over(
                asset_window().rowsBetween(-_RECENT_ROWS, -1)
            ),
            "streak": run_no
            - F.max("streak_start").over(cumulative_asset_window())
            + 1,
            "presence": count("*").over(cumulative_asset_window())
            / (run_no - F.min("run_no").over(cumulative_asset_window()) + 1),
            "dropped": when(
                col("next_ds").isNotNull(),
                ~lead_by_asset("ds").eqNullSafe(col("next_ds")),
            ),
        }
    )
    return features.select(
        "ds",
        "id",
        "next_ds",
        "dropped",
        *(_bin_index(name).alias(name) for name in BIN_EDGES)
    )


def fit_dropout_model(training: DataFrame) -> DropoutModel:
    """Fit a ridge-penalised logistic regression to the counts per bin combination using Newton's method."""
    counts = training.groupBy(*BIN_EDGES).agg(count("*"), count_if("dropped"))
    cells = np.array(sorted(counts.collect()), dtype=np.int64).reshape(
        -1, len(BIN_EDGES) + 2
    )
    n_rows, n_dropped = cells[:, -2], cells[:, -1]
    n_bins = [len(edges) + 2 for edges in BIN_EDGES.values()]
    design = np.hstack(
        [
            np.ones((len(cells), 1)),
            *(np.eye(size)[cells[:, i]] for i, size in enumerate(n_bins)),
        ]
    )
    coefficients = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        risk = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (n_dropped - n_rows * risk) - _RIDGE_PENALTY * coefficients
        )
        hessian = (
            design.T * (n_rows * risk * (1 - risk))
        ) @ design + _RIDGE_PENALTY * np.eye(len(coefficients))
        coefficients += np.linalg.solve(hessian, gradient)
    intercept, *weights = np.split(coefficients.round(9), np.cumsum([1, *n_bins[:-1]]))
    return DropoutModel(
        intercept.item(),
        {name: part.tolist() for name, part in zip(BIN_EDGES, weights, strict=True)},
    )


def score_dropouts(snapshots: DataFrame, start_date: date) -> DataFrame:
    """Return the predicted risk and actual outcome for each row on or after ``start_date``.

    The model is trained only on outcomes known before that date, so the result is a backtest.
    """
    features = materialize(build_dropout_features(snapshots))
    model = fit_dropout_model(features.filter(col("next_ds") < start_date))
    log_odds = model.intercept + sum(
        lit(weights)[col(name)] for name, weights in model.weights.items()
    )
    risk = 1 / (1 + exp(-log_odds))
    return features.filter(col("ds") >= start_date).select(
        "ds", "id", "dropped", risk.alias("risk")
    )


def _bin_index(feature: str) -> Column:
    """Return 0 for null, otherwise 1 plus the number of bin edges at or below the feature value."""
    edge_count = sum((col(feature) >= edge).cast("int") for edge in BIN_EDGES[feature])
    return coalesce(edge_count + 1, lit(0))
