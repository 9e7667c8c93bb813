"""Test state table lookups, loads, lineage and the SQL serving view."""

import re
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from capstrata import schemas
from capstrata.plans.repairs import retract_runs
from capstrata.plans.serving import load_served
from capstrata.queries.equivalent_sql import equivalent_sql
from capstrata.queries.loading import serve_state_table
from capstrata.reports.lineage import trace_state_lineage
from capstrata.sources.state_table import MAX_LOOKUP_ROWS, StateTable
from tests.builders import (
    NOW,
    asset,
    collect_by_key,
    make_df,
    make_snapshot_row,
    records,
    make_snapshots_df,
    week,
)
from tests.compare import assert_same_rows, rows_of, run_sql


@pytest.fixture
def name() -> str:
    return f"assets_{uuid4().hex}"


def make_state_df(spark, ids):
    return make_df(
        spark,
        [{"id": id, "symbol": "s", "name": "Stored"} for id in ids],
        schemas.STATE,
    )


def make_run_df(spark, week_index, ids):
    return make_snapshots_df(
        spark,
        [make_snapshot_row(week(week_index), id, price=1.0 + week_index) for id in ids],
    )


def collect_prices(df):
    return dict(rows_of(df.select("id", "current_price")))


def operators_above_stored_scans(df) -> list[str]:
    """Return the physical plan lines on the path from the root to each state table scan."""
    operators, path = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        path[re.match(r"[ :+-]*", line).end() // 3 :] = [line]
        operators += path if "capstrata_state" in line else []
    return operators


def test_lookup_finds_all_matching_rows_below_and_above_limit(spark, tmp_path):
    state = StateTable(spark, str(tmp_path))
    state.create_if_absent(make_state_df(spark, map(str, range(MAX_LOOKUP_ROWS + 50))))
    for n in (0, MAX_LOOKUP_ROWS, MAX_LOOKUP_ROWS + 1, MAX_LOOKUP_ROWS + 20):
        keys_df = spark.range(n).select(col("id").cast("string"))
        assert state.covering(keys_df).join(keys_df, "id").count() == n


def test_serve_recreates_dropped_view_and_rejects_conflicting_or_invalid_names(
    spark, warehouse, tmp_path, name
):
    warehouse.state.create_if_absent(make_state_df(spark, "a"))
    warehouse.state.serve(name)
    for rejected_name in (name, "assets; DROP TABLE x"):
        with pytest.raises(ValueError, match="name"):
            StateTable(spark, str(tmp_path / "it's another")).serve(rejected_name)
    spark.sql(f"DROP VIEW {name}")
    warehouse.state.serve(name)
    assert collect_prices(spark.table(name)) == {"a": None}


def test_quarter_with_only_rejected_runs_is_reported_and_leaves_state_unchanged(
    spark, warehouse, name
):
    history = [
        make_snapshot_row(week(0), "a"),
        make_snapshot_row(week(1), "a", 2.0, subset="highcap"),
        make_snapshot_row(week(20), None),
    ]
    assert sorted(
        rows_of(load_served(make_snapshots_df(spark, history), warehouse, name, NOW))
    ) == [
        (week(1), 1, 1, 1, 2, 2e9),
        (week(20), 0, 1, 1, 2, 2e9),
    ]
    assert list(collect_by_key(warehouse.load_refusals.read(), "ds")) == [week(20)]


def test_served_table_after_quarterly_loads_matches_single_load(
    spark, hostile_dir, tmp_path, name
):
    serve_state_table(spark, hostile_dir, name, str(tmp_path))
    assert_same_rows(
        spark.table(name), run_sql(equivalent_sql("load_state"), hostile_dir)
    )
    assert all(
        Path(file.removeprefix("file:")).is_relative_to(tmp_path)
        for file in spark.table(name).inputFiles()
    )


def test_lineage_traces_each_asset_to_source_record_and_blocking_stage(spark):
    runs = [
        [
            asset("fresh"),
            asset("cleaned"),
            asset("gated"),
            asset("cleaned", price=None),
        ],
        [asset("gated"), asset("spoiled"), asset("spoiled")],
        [7, {"id": "gated"}, {"id": 7}],
        [asset("nameless", name=None)],
        [asset("cleaned", cap=None), asset("fresh")],
    ]
    raw_df = records(spark, {week(n): run for n, run in enumerate(runs)})
    assert set(
        rows_of(
            trace_state_lineage(raw_df, make_state_df(spark, ["spoiled", "silent"]))
        )
    ) == {
        ("fresh", True, week(4), 1, week(4), 0, None),
        ("cleaned", True, week(0), 1, week(4), 1, "cleaning"),
        ("gated", True, week(0), 2, week(2), 2, "raw_check"),
        ("spoiled", True, None, None, week(1), 1, "quality"),
        ("nameless", False, None, None, week(3), 1, "load"),
        ("silent", True, None, None, None, 0, None),
    }
