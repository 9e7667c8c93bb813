"""Test zone compaction and importing run directories from an external producer."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from capstrata import cli, schemas
from capstrata.plans import compaction
from capstrata.plans.compaction import compact_runs
from capstrata.plans.importing import import_runs, read_imported_rows
from tests.builders import (
    make_arrow_table,
    collect_by_key,
    make_snapshot_row,
    records,
    make_snapshots_df,
    week,
)
from tests.compare import rows_of


def read_parquet_bytes(folder):
    return {file: file.read_bytes() for file in Path(folder).rglob("*.parquet")}


def write_file(path, table):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def make_run_table(ds, ids, **values):
    return make_arrow_table(
        [make_snapshot_row(ds, id, **values) for id in ids], schemas.SNAPSHOT
    ).drop_columns("ds")


def scatter(zone, ds, row_counts):
    for n, row_count in enumerate(row_counts):
        write_file(
            f"{zone.path_of(ds)}/part-{n}.parquet",
            make_run_table(ds, [f"{n}-{row}" for row in range(row_count)]),
        )


def file_row_counts(zone, ds):
    return sorted(
        pq.read_metadata(file).num_rows
        for file in Path(zone.path_of(ds)).glob("*.parquet")
    )


def test_compaction_rewrites_only_fragmented_or_oversized_runs(spark, warehouse):
    zone = warehouse.processed
    assert compact_runs(zone).collect() == []
    for n, row_counts in enumerate([[1, 2, 3, 0, 4, 1], [4, 3], [6, 1], [2, 0]]):
        scatter(zone, week(n), row_counts)
    expected_rows = rows_of(zone.read())
    already_compact_files = read_parquet_bytes(zone.path_of(week(1)))

    file_counts_df = compact_runs(zone, max_file_rows=4)

    assert sorted(file_counts_df.collect()) == [
        (week(0), 6, 3),
        (week(1), 2, 2),
        (week(2), 2, 2),
        (week(3), 2, 1),
    ]
    assert [file_row_counts(zone, week(n)) for n in range(4)] == [
        [3, 4, 4],
        [3, 4],
        [3, 4],
        [2],
    ]
    assert (
        rows_of(zone.read()) == expected_rows
        and read_parquet_bytes(zone.path_of(week(1))) == already_compact_files
    )
    files = read_parquet_bytes(zone.path)
    ids_per_file = [pq.read_table(file)["id"].to_pylist() for file in files]
    assert len(files) == 8 and all(ids == sorted(ids) for ids in ids_per_file)
    assert (
        cli.main(
            [
                "compact",
                "processed",
                "--warehouse",
                warehouse.root,
                "--max-file-rows",
                "4",
            ],
            spark,
        )
        == 0
    )
    assert read_parquet_bytes(zone.path) == files


def test_next_compaction_recovers_from_interrupted_rewrite(
    spark, warehouse, monkeypatch
):
    zone = warehouse.processed
    for n in range(4):
        scatter(zone, week(n), [2, 1])
    expected_rows = rows_of(zone.read([week(0), week(1)]))

    def fail_during_rewrite(*_):
        for file in [
            *Path(zone.path_of(week(0))).iterdir(),
            Path(zone.path_of(week(1))) / "part-0.parquet",
        ]:
            file.unlink()
        raise OSError("the job is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(compaction, "_rewrite", fail_during_rewrite)
        compact_runs(zone)
    zone.replace(
        make_snapshots_df(spark, [make_snapshot_row(week(2), "rerun")]),
        [week(2), week(3)],
    )

    assert sorted(compact_runs(zone).collect()) == [(week(n), 1, 1) for n in range(3)]
    assert rows_of(zone.read([week(0), week(1)])) == expected_rows
    assert list(collect_by_key(zone.read([week(2), week(3)]))) == ["rerun"]


def test_import_normalizes_column_types_and_reports_invalid_runs(
    spark, warehouse, tmp_path
):
    root = tmp_path / "producer"

    def replace_columns(table, **columns):
        for name, column in columns.items():
            table = table.set_column(table.column_names.index(name), name, column)
        return table

    # This falls in the ambiguous DST hour of the test session's time zone.
    instant = datetime(2025, 11, 2, 6, 30, tzinfo=UTC)
    integer_columns = {"total_volume": pa.array([2**52]), "volume_rank": pa.array([1])}
    write_file(
        root / f"{week(0)}/processed.parquet",
        replace_columns(make_run_table(week(0), ["a"]), **integer_columns),
    )
    write_file(root / f"{week(0)}/highcap.parquet", make_run_table(week(0), ["a"]))
    utc_timestamps = pa.array([instant], pa.timestamp("ms", "UTC"))
    column_overrides = {
        "volume_rank": pa.array([float("nan")]),
        "api_last_updated": utc_timestamps,
    }
    write_file(
        root / f"{week(1)}/processed.parquet",
        replace_columns(
            make_run_table(week(1), [None], volume=0.5), **column_overrides
        ),
    )
    write_file(root / f"{week(2)}/lowcap.parquet", make_run_table(week(2), ["a"]))
    write_file(root / "notes/processed.parquet", make_run_table(week(2), ["a"]))
    # Simulated corruption: truncate one file and overwrite the first page of another.
    for n, corrupt in {
        3: lambda data: data[:50],
        4: lambda data: data[:4] + b"\xff" * 40 + data[44:],
    }.items():
        write_file(
            file := root / f"{week(n)}/processed.parquet",
            make_run_table(week(n), ["a"]),
        )
        file.write_bytes(corrupt(file.read_bytes()))
    warehouse.processed.replace(
        make_snapshots_df(
            spark, [make_snapshot_row(week(n), "earlier") for n in (0, 4, 5)]
        )
    )
    source_bytes = read_parquet_bytes(root)

    assert import_runs(str(root), warehouse) == (
        [week(0), week(1)],
        [week(2), week(3), week(4)],
    )

    imported_df = read_imported_rows(warehouse).select(
        "ds", "id", "total_volume", "volume_rank", "integer_columns"
    )
    assert set(rows_of(imported_df)) == {
        (week(0), "a", 2.0**52, 1, ("total_volume", "volume_rank")),
        (week(1), None, 0.5, None, ()),
    }
    assert rows_of(warehouse.processed.read([week(1)]).select("api_last_updated")) == [
        (instant.replace(tzinfo=None),)
    ]
    reasons = {
        ds: row["reason"]
        for ds, row in collect_by_key(warehouse.import_refusals.read(), "ds").items()
    }
    assert reasons == {
        week(2): "merged file absent",
        **dict.fromkeys([week(3), week(4)], "merged file unreadable"),
    }
    rows = rows_of(warehouse.processed.read())
    assert {row[0] for row in rows if row[1] == "earlier"} == {week(4), week(5)}
    assert (
        cli.main(["import-runs", str(root), "--warehouse", warehouse.root], spark) == 0
    )
    assert (
        rows_of(warehouse.processed.read()) == rows
        and read_parquet_bytes(root) == source_bytes
    )
