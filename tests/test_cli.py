"""Test the CLI end to end, from file ingestion to summaries."""

import json

import pyarrow.parquet as pq
import pytest

from capstrata import cli, schemas
from capstrata.queries.catalog import discover_queries
from tests.builders import (
    NOW,
    make_arrow_table,
    asset,
    collect_by_key,
    make_quote_rows,
    make_record_rows,
    week,
)
from tests.compare import rows_of

RUN = [asset("big", 4.0, 9.0), asset("small", 2.0, 5.0, cap=7.0)]


@pytest.fixture
def run(spark, warehouse):
    """Return a helper that runs a CLI command against the warehouse and asserts that it succeeds."""

    def run(command, *args):
        assert (
            cli.main([command, "--warehouse", warehouse.root, *map(str, args)], spark)
            == 0
        )

    return run


def test_loads_archive_into_warehouse_tables(spark, warehouse, run, tmp_path):
    for n in range(2):
        folder = tmp_path / "archive" / str(week(n))
        folder.mkdir(parents=True)
        (folder / "raw.json").write_text(json.dumps(RUN[n:], indent=2))
    run("land-files", tmp_path / "archive")
    run("load", "--now", NOW.isoformat(), "--label-lowcap")
    run("summarise")
    run(
        "load-database",
        "--database",
        "jdbc:derby:memory:cli;create=true",
        "--date",
        week(0),
    )

    state = collect_by_key(warehouse.state.read())
    assert {
        asset_id: (row["etl_run_id"], row["inserted_at"])
        for asset_id, row in state.items()
    } == {
        "big": ("2026-01-02", NOW),
        "small": ("2026-01-09", NOW),
    }
    assert set(
        rows_of(warehouse.summaries.read().select("ds", "subset", "total_records"))
    ) == {
        (week(0), "highcap", 2),
        (week(0), "lowcap", 2),
        (week(1), "lowcap", 1),
    }
    assert spark.read.jdbc("jdbc:derby:memory:cli", "asset_state").count() == 2

    run("retract", week(1), "--issue", "half the list is missing")
    assert {
        row["etl_run_id"] for row in collect_by_key(warehouse.state.read()).values()
    } == {"2026-01-02"}


def test_pipeline_steps_run_individually(spark, warehouse, run, tmp_path):
    input_path = tmp_path / "quotes.parquet"
    pq.write_table(
        make_arrow_table(
            make_quote_rows({week(0): RUN, week(1): RUN * 2, week(2): RUN}),
            schemas.QUOTE,
        ),
        input_path,
    )
    for tier in ("highcap", "lowcap"):
        run("stage", input_path, "--tier", tier, "--date", week(0))
    run("merge")
    run("publish", input_path, "--date", week(1))
    run("salvage", input_path)
    run("resume-backfill", input_path, "--date", week(2))
    run("load-state")
    run("relabel", tmp_path / "history")

    assert set(rows_of(warehouse.both_zones().groupBy("zone", "ds").count())) == {
        ("processed", week(n), 2) for n in range(3)
    }
    assert {
        row["etl_run_id"] for row in collect_by_key(warehouse.state.read()).values()
    } == {"2026-01-16"}
    assert (
        spark.read.parquet(str(tmp_path / "history")).filter("subset IS NULL").isEmpty()
    )


def test_follow_streams_records_from_directory(warehouse, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table(make_record_rows({week(0): RUN}), schemas.RAW_RECORD),
        tmp_path / "inbox" / "0.parquet",
    )
    run("follow", tmp_path / "inbox", "--checkpoint", tmp_path / "checkpoint")
    assert sorted(collect_by_key(warehouse.state.read())) == ["big", "small"]
    run("retract", week(0), "--issue", "not a real listing")
    assert warehouse.state.read().isEmpty()


def test_writes_audit_row_for_empty_run_in_run_log(warehouse, run, tmp_path):
    pq.write_table(
        make_arrow_table(make_record_rows({week(0): RUN}), schemas.RAW_RECORD),
        tmp_path / "records.parquet",
    )
    pq.write_table(
        make_arrow_table([{"ds": week(0)}, {"ds": week(1)}], schemas.RUN_LOG),
        tmp_path / "runs.parquet",
    )
    run(
        "load",
        "--input",
        tmp_path / "records.parquet",
        "--runs",
        tmp_path / "runs.parquet",
    )
    assert rows_of(warehouse.audit.read().select("ds", "error_stage")) == [
        (week(0), None),
        (week(1), "raw_check"),
    ]


def test_summarises_single_run_and_preserves_output_on_failure(
    spark, warehouse, run, tmp_path, caplog, capsys
):
    input_path = tmp_path / "records.parquet"
    output_path = str(tmp_path / "summary")
    pq.write_table(
        make_arrow_table(
            make_record_rows({week(0): RUN[:1], week(1): RUN}), schemas.RAW_RECORD
        ),
        input_path,
    )
    run("load", "--input", input_path)

    exit_codes = [
        cli.main(
            ["summarise-run", warehouse.processed.path_of(week(n)), output_path], spark
        )
        for n in range(3)
    ]

    assert exit_codes == [0, 0, 1]
    assert "|highcap|1" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "summarise-run",
                warehouse.processed.path_of(week(0)),
                f"file:{warehouse.root}/",
            ],
            spark,
        )
        == 1
    )
    assert warehouse.processed.read().count() == 3
    assert (
        "summarised 2 records" in caplog.text and "summarise-run failed" in caplog.text
    )
    assert set(rows_of(spark.read.parquet(output_path))) == {
        ("highcap", 1, 4.0, 2e9, 1.0),
        (None, 1, 2.0, 7.0, 1.0),
    }


def test_query_writes_result_to_parquet(spark, hostile_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["query", "tier_volume_ranks", hostile_dir, "--output", output_path], spark
        )
        == 0
    )
    assert rows_of(spark.read.parquet(output_path)) == rows_of(
        discover_queries()["tier_volume_ranks"](spark, hostile_dir)
    )
