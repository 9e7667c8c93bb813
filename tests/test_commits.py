"""Tests for detecting partially written and republished partitions after a crash."""

from pathlib import Path

import pytest

from capstrata import cli, schemas
from capstrata.plans.catch_up import catch_up
from capstrata.plans.compaction import compact_runs
from capstrata.plans.routing import publish_quotes
from capstrata.reports.storage import find_unfinished_dates
from capstrata.sources.commits import PartialWriteError
from capstrata.sources.dated import DatedTable
from capstrata.sources.ledger import Ledger
from tests.builders import (
    NOW,
    asset,
    collect_by_key,
    make_snapshot_row,
    make_quotes_df,
    records,
    make_snapshots_df,
    week,
)
from tests.compare import rows_of
from tests.test_storage import SCHEMA, make_dated_df


def simulate_crash_during_commit(monkeypatch, job, dates):
    """Run ``job`` and simulate a crash that leaves each partition in ``dates`` missing one new file."""
    original_write = DatedTable._write

    def crashing_write(table, df, folders):
        original_write(table, df, folders)
        if "_compaction" not in table.path:
            for ds in dates:
                max(Path(table.path_of(ds)).glob("*.parquet")).unlink()
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DatedTable, "_write", crashing_write)
        job()


def test_ledger_falls_back_to_last_complete_version(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    assert ledger.read() == {}
    for n in range(3):
        ledger.write({"n": n})
    for _ in range(2):
        ledger.write({"n": "cut off"})
        latest_file = next(
            file for file in tmp_path.iterdir() if "cut off" in file.read_text()
        )
        latest_file.write_text(latest_file.read_text()[:-3])
        assert ledger.read() == {"n": 2}


def test_generation_changes_only_for_modified_partitions(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), SCHEMA)
    dates = [week(n) for n in range(4)]
    table.replace(make_dated_df(spark, (0, 1), (1, 2), (2, 3)))

    def get_changed_weeks(write_fn):
        before = table.commits.generations(dates)
        write_fn()
        return [
            dates.index(ds)
            for ds, current in table.commits.generations(dates).items()
            if current != before[ds]
        ]

    assert get_changed_weeks(lambda: table.replace(make_dated_df(spark, (1, 2)))) == [1]
    assert get_changed_weeks(
        lambda: table.append(make_dated_df(spark, (0, 4), (3, 5)))
    ) == [0, 3]
    assert (
        get_changed_weeks(
            lambda: table.rearrange(
                make_dated_df(spark, (0, 4), (0, 1)).coalesce(1), [week(0)]
            )
        )
        == []
    )
    assert get_changed_weeks(lambda: table.clear([week(2)])) == [2]
    assert get_changed_weeks(lambda: table.clear([week(2)])) == []
    external_writer = make_dated_df(spark, (1, 6)).drop("ds").write.mode("overwrite")
    assert get_changed_weeks(
        lambda: external_writer.parquet(table.path_of(week(1)))
    ) == [1]
    assert sorted(row.x for row in spark.read.parquet(table.path).collect()) == [
        1,
        4,
        5,
        6,
    ]


def test_partially_written_partition_raises_until_replaced(
    spark, tmp_path, monkeypatch
):
    table = DatedTable(spark, str(tmp_path), SCHEMA, max_file_rows=1)
    table.replace(make_dated_df(spark, (0, 1), (1, 2), (2, 3)))
    rerun_df = make_dated_df(spark, (1, 4), (1, 5), (2, 6), (3, 7), (3, 8))
    partial_dates = [week(1), week(2), week(3)]
    simulate_crash_during_commit(
        monkeypatch, lambda: table.replace(rerun_df), partial_dates
    )

    assert table.commits.half_written() == partial_dates and table.whole_dates() == [
        week(0)
    ]
    table.replace(make_dated_df(spark, (4, 9)))
    assert table.commits.half_written() == partial_dates and rows_of(
        table.read([week(0)])
    ) == [(week(0), 1)]
    for operation in (
        table.read,
        lambda: table.read([week(2)]),
        lambda: table.append(rerun_df),
    ):
        with pytest.raises(PartialWriteError):
            operation()

    table.replace(make_dated_df(spark, (1, 4), (1, 5)), partial_dates)
    assert sorted(row.x for row in table.read().collect()) == [1, 4, 5, 9]


def test_catch_up_never_loads_partially_written_run(spark, warehouse, monkeypatch):
    warehouse.raw.replace(records(spark, {week(0): [asset("a"), asset("b")]}))
    zone = DatedTable(spark, warehouse.processed.path, schemas.ZONE, max_file_rows=1)
    df = make_snapshots_df(
        spark,
        [
            make_snapshot_row(week(n), id)
            for n, ids in enumerate(["ab", "cd"])
            for id in ids
        ],
    )
    simulate_crash_during_commit(
        monkeypatch, lambda: zone.replace(df), [week(0), week(1)]
    )

    report = sorted(rows_of(catch_up(warehouse, NOW)))

    assert report == [
        (week(0), "landed", None, 2, 2, 2),
        (week(1), "half_written", "transform", 0, 0, 0),
    ]
    assert collect_by_key(warehouse.state.read()).keys() == {
        "a",
        "b",
    } and zone.commits.half_written() == [week(1)]


def test_catch_up_reloads_republished_but_not_compacted_partition(
    spark, warehouse, monkeypatch
):
    publish_quotes(make_quotes_df(spark, {week(0): [asset("a", 1.0)]}), warehouse, NOW)
    catch_up(warehouse, NOW)
    publish_quotes(
        make_quotes_df(spark, {week(0): [asset("a", 2.0), asset("b", 4.0)]}),
        warehouse,
        NOW,
    )

    assert rows_of(catch_up(warehouse, NOW)) == [(week(0), "published", None, 2, 1, 2)]
    assert dict(rows_of(warehouse.state.read().select("id", "current_price"))) == {
        "a": 2,
        "b": 4,
    }
    assert rows_of(
        warehouse.summaries.read().select("coin_count", "avg_price_usd")
    ) == [(2, 3.0)]

    simulate_crash_during_commit(
        monkeypatch, lambda: compact_runs(warehouse.processed), [week(0)]
    )
    assert warehouse.processed.commits.half_written() == [week(0)]
    compact_runs(warehouse.processed)
    assert collect_by_key(warehouse.processed.read()).keys() == {"a", "b"}
    assert (
        warehouse.audit.commits.up_to_date()
        == warehouse.summaries.commits.up_to_date()
        == [week(0)]
    )


def test_status_reports_unfinished_dates_without_side_effects(
    spark, warehouse, monkeypatch, capsys
):
    def publish(*weeks):
        warehouse.processed.replace(
            make_snapshots_df(spark, [make_snapshot_row(week(n), "a") for n in weeks])
        )

    assert (
        rows_of(find_unfinished_dates(warehouse)) == []
        and not Path(warehouse.root).exists()
    )
    publish(0, 1)
    catch_up(warehouse, NOW)
    assert rows_of(find_unfinished_dates(warehouse)) == []

    publish(1, 2)
    staged_df = make_snapshots_df(
        spark, [make_snapshot_row(week(3), id) for id in "ab"]
    )
    multi_file_table = DatedTable(
        spark, warehouse.highcap.path, schemas.SNAPSHOT, max_file_rows=1
    )
    simulate_crash_during_commit(
        monkeypatch, lambda: multi_file_table.replace(staged_df), [week(3)]
    )
    assert sorted(rows_of(find_unfinished_dates(warehouse))) == [
        ("audit", week(1), "stale"),
        ("audit", week(2), "missing"),
        ("highcap", week(3), "half_written"),
        ("summaries", week(1), "stale"),
        ("summaries", week(2), "missing"),
    ]
    assert cli.main(["status", "--warehouse", warehouse.root], spark) == 0
    assert f"{week(3)}|half_written" in capsys.readouterr().out


def test_generation_changes_when_last_file_is_replaced_externally(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), SCHEMA, max_file_rows=1)
    table.replace(make_dated_df(spark, (0, 1), (0, 2), (0, 3), (1, 4)))
    before = table.commits.generations([week(0), week(1)])

    last_file = max(Path(table.path_of(week(0))).glob("*.parquet"))
    last_file.with_name("part-corrected.parquet").write_bytes(
        min(tmp_path.glob(f"ds={week(1)}/*.parquet")).read_bytes()
    )
    last_file.unlink()

    after = table.commits.generations([week(0), week(1)])
    assert [ds for ds in before if before[ds] != after[ds]] == [week(0)]
