"""Test the side effects of the staging, merge, load, backfill and repair jobs."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from capstrata import Warehouse, schemas
from capstrata.plans import backfill as backfill_job
from capstrata.plans.backfill import backfill, get_backfill_progress
from capstrata.plans.repairs import relabel_lowcap, retract_runs, salvage_runs
from capstrata.plans.routing import merge_tiers, publish_quotes
from capstrata.plans.staging import stage_highcap, stage_lowcap
from capstrata.plans.summaries import summarise_run, summarise_snapshots
from capstrata.plans.weekly_load import weekly_load
from capstrata.sources.versioned import VersionedTable
from tests.builders import (
    NOW,
    asset,
    collect_by_key,
    make_snapshot_row,
    make_quotes_df,
    records,
    settings,
    make_snapshots_df,
    week,
)
from tests.compare import rows_of


def read_column_per_file(table, ds, column):
    files = sorted(Path(table.path_of(ds)).glob("*.parquet"))
    return [pq.read_table(file)[column].to_pylist() for file in files]


def test_tiers_are_staged_by_descending_volume_and_merge_matches_direct_publish(
    spark, warehouse, tmp_path
):
    rng = random.Random(2)
    assets = [
        asset(f"coin-{n}", volume=float(rng.randrange(50)), cap=rng.choice([5e8, 5e9]))
        for n in range(400)
    ]
    quotes_df = make_quotes_df(
        spark, {week(0): assets, week(1): [asset("a"), asset("a", cap=1.0)]}
    )
    stage_highcap(quotes_df, warehouse, NOW)
    stage_lowcap(quotes_df, warehouse, NOW)
    merge_tiers(warehouse.highcap.read(), warehouse.lowcap.read(), warehouse)
    direct_warehouse = Warehouse(spark, str(tmp_path / "direct"))
    publish_quotes(quotes_df, direct_warehouse, NOW)

    for tier in (warehouse.highcap, warehouse.lowcap):
        volumes_per_file = sorted(
            read_column_per_file(tier, week(0), "total_volume"), reverse=True
        )
        volumes = [
            volume for file_volumes in volumes_per_file for volume in file_volumes
        ]
        assert volumes == sorted(volumes, reverse=True)
    for ranks in read_column_per_file(
        direct_warehouse.processed, week(0), "volume_rank"
    ):
        assert ranks == sorted(ranks, key=lambda rank: rank or len(assets))
    assert rows_of(warehouse.both_zones().drop("delivery", "src_pos")) == rows_of(
        direct_warehouse.both_zones().drop("delivery", "src_pos")
    )
    qc_results = collect_by_key(warehouse.verdicts.read(), "ds")
    assert [qc_results[week(n)]["qc_issues"] for n in (0, 1)] == [
        [],
        ["1 duplicate coin IDs"],
    ]


@pytest.mark.parametrize("cores", [1, 2])
def test_file_name_order_matches_rank_order_at_low_parallelism(spark, warehouse, cores):
    quotes_df = make_quotes_df(
        spark,
        {
            week(0): [
                asset(f"coin-{n}" * (n % 9 + 1), volume=n * 7.0 % 50)
                for n in range(300)
            ]
        },
    )
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": cores}):
        stage_highcap(quotes_df, warehouse, NOW)
        publish_quotes(quotes_df, warehouse, NOW)
    for table in (warehouse.highcap, warehouse.processed):
        ranks_per_file = read_column_per_file(table, week(0), "volume_rank")
        assert len(ranks_per_file) > 2 and [
            rank for ranks in ranks_per_file for rank in ranks
        ] == list(range(1, 301))


def test_invalid_timestamp_rejects_only_affected_tier(spark, warehouse):
    stage_highcap(make_quotes_df(spark, {week(0): [asset("high")]}), warehouse, NOW)
    quotes_df = make_quotes_df(
        spark,
        {
            week(0): [
                asset("high", price=None, last_updated="soon"),
                asset("low", cap=1.0),
            ]
        },
    )
    stage_highcap(quotes_df, warehouse, NOW)
    stage_lowcap(quotes_df, warehouse, NOW)

    assert (
        list(collect_by_key(warehouse.highcap.read())),
        list(collect_by_key(warehouse.lowcap.read())),
    ) == ([], ["low"])
    assert rows_of(warehouse.highcap_refusals.read()) == [(week(0), "invalid time", 1)]
    assert warehouse.lowcap_refusals.read().isEmpty()


def test_backfill_resumes_after_last_recorded_run(spark, warehouse, monkeypatch):
    runs = [
        [asset("a")],
        [asset("a", cap=None)],
        [asset("a"), asset("b")],
        [asset("a", price=0.0)],
    ]
    quotes_df = make_quotes_df(spark, {week(n): run for n, run in enumerate(runs)})

    def crash_after_writing_second_batch(batch_df, *args):
        qc_results_df = publish_quotes(batch_df, *args)
        if warehouse.finished_runs.dates():
            raise KeyboardInterrupt
        return qc_results_df

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(backfill_job, "publish_quotes", crash_after_writing_second_batch)
        backfill(quotes_df, warehouse, NOW, runs_per_step=2)
    finished_files = warehouse.processed.read([week(0)]).inputFiles()

    assert backfill(quotes_df, warehouse, NOW) == [week(2), week(3)]
    assert backfill(quotes_df, warehouse, NOW) == []
    assert warehouse.processed.read([week(0)]).inputFiles() == finished_files
    assert set(rows_of(get_backfill_progress(warehouse))) == {
        (week(0), "processed", 1, 2e9, 1),
        (week(1), "processed", 0, None, 1),
        (week(2), "processed", 2, 4e9, 2),
        (week(3), "failed", 1, 2e9, 2),
    }


def test_salvage_releases_run_from_quarantine_and_records_removed_rows(
    spark, warehouse
):
    newer_ts = "2026-01-02T18:00:00.000001Z"
    duplicates = [
        asset("a"),
        asset("a", 2.0, last_updated=newer_ts),
        asset("a", 3.0, last_updated=newer_ts),
    ]
    quotes_df = make_quotes_df(
        spark,
        {week(0): [*duplicates, asset(None), asset("b", -1.0)], week(1): [asset("a")]},
    )
    publish_quotes(quotes_df, warehouse, NOW)
    salvage_runs(quotes_df, warehouse, NOW)

    assert set(
        rows_of(warehouse.both_zones().select("zone", "ds", "current_price"))
    ) == {
        ("processed", week(0), 2.0),
        ("processed", week(1), 10.0),
    }
    assert dict(
        rows_of(warehouse.salvage_removals.read().select("src_pos", "reason"))
    ) == {0: "superseded", 2: "superseded", 3: "null_id", 4: "bad_price"}
    assert warehouse.quarantine_issues.read().isEmpty()


def test_salvage_updates_audit_and_qc_results(spark, warehouse):
    runs = {week(0): [asset("a"), asset("a"), asset("b")], week(1): [asset("a")]}
    quotes_df = make_quotes_df(spark, runs)
    weekly_load(records(spark, runs), warehouse, NOW)
    warehouse.verdicts.replace(publish_quotes(quotes_df, warehouse, NOW))
    salvage_runs(quotes_df, warehouse, NOW)

    assert rows_of(warehouse.audit.read()) == [
        (week(0), "LOADED", (), "load", 3, "load", "processed", 2, 0),
        (week(1), "LOADED", (), None, 1, None, "processed", 1, 1),
    ]
    assert collect_by_key(warehouse.verdicts.read(), "ds")[week(0)] == dict(
        ds=week(0),
        n_rows=2,
        duplicates=0,
        bad_prices=0,
        null_cap_rate=0.0,
        qc_passed=True,
        qc_issues=[],
    )


def test_summarise_run_accepts_external_data_with_required_columns(spark, tmp_path):
    run_path = tmp_path / "run.parquet"
    output_path = str(tmp_path / "summary")
    integer_columns = {
        "current_price": [1, 2],
        "market_cap": [2**62, 2**62],
        "price_change_pct_24h": [0, -1],
    }
    pq.write_table(
        pa.table(
            {**integer_columns, "subset": ["highcap"] * 2, "volume_rank": [1.0, 2.0]}
        ),
        run_path,
    )
    assert summarise_run(spark, str(run_path), output_path) == 2

    pq.write_table(pa.table(integer_columns), run_path)
    with pytest.raises(AnalysisException, match="subset"):
        summarise_run(spark, str(run_path), output_path)
    assert rows_of(spark.read.parquet(output_path)) == [
        ("highcap", 2, 1.5, 2.0**63, -0.5)
    ]


def test_relabel_updates_only_unlabelled_lowcap_rows_and_is_idempotent(spark, tmp_path):
    history = [
        make_snapshot_row(week(0), "high"),
        make_snapshot_row(week(0), "labelled", cap=1.0, subset="lowcap", volume_rank=7),
        make_snapshot_row(week(0), "quiet", volume=None, cap=1.0, volume_rank=9),
        make_snapshot_row(week(0), "busy", cap=-1.0),
    ]
    zone = VersionedTable(spark, str(tmp_path), schemas.SNAPSHOT, by_date=True)
    zone.commit(make_snapshots_df(spark, history))
    relabel_lowcap(zone.read(), zone)
    relabel_lowcap(zone.read(), zone)

    assert {
        id: (row["subset"], row["volume_rank"])
        for id, row in collect_by_key(zone.read()).items()
    } == {
        "high": (None, None),
        "labelled": ("lowcap", 7),
        "quiet": ("lowcap", 2),
        "busy": ("lowcap", 1),
    }
    assert rows_of(zone.read(2)) == rows_of(zone.read(1))
    assert rows_of(zone.read().drop("subset", "volume_rank")) == rows_of(
        zone.read(0).drop("subset", "volume_rank")
    )
