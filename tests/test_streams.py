"""Batching, arrival order, restarts and replays must not change a stream's output."""

import os
import random
import time
from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from capstrata import Rules, Warehouse, schemas
from capstrata.operators.summary import subset_summary
from capstrata.plans.repairs import retract_runs
from capstrata.plans.weekly_load import weekly_load
from capstrata.queries.equivalent_sql import equivalent_sql
from capstrata.sources.inputs import INPUT_TABLES, read_input, stream_files
from capstrata.streaming import aggregates, snapshot_load
from capstrata.streaming.crossings import AlertTable, start_crossing_alerts
from capstrata.streaming.monitor import start_quality_monitor, get_qc_result_table
from capstrata.streaming.pages import PageTable, start_page_landing
from capstrata.streaming.snapshot_load import SnapshotLoader, start_snapshot_load
from tests.builders import (
    NOW,
    make_arrow_table,
    asset,
    collect_by_key,
    make_df,
    make_snapshot_row,
    make_response_row,
    week,
)
from tests.builders import make_record_rows as landed
from tests.compare import assert_same_rows, rows_of, run_sql


class Inbox:
    """An input directory for a file stream, together with the stream's checkpoint location."""

    def __init__(self, spark, folder: Path, table: str):
        self.schema = INPUT_TABLES[table]
        self.folder = folder / "inbox"
        self.folder.mkdir()
        self.checkpoint = str(folder / "checkpoint")
        self.rows = stream_files(
            spark, str(self.folder), self.schema, bytes_per_batch=1
        )
        self._numbers = count()

    def deliver(self, rows: list[dict]) -> None:
        file_index = next(self._numbers)
        file = self.folder / f"{file_index}.parquet"
        pq.write_table(make_arrow_table(rows, self.schema), file)
        # The file source orders files by modification time, so each file needs a distinct one.
        os.utime(file, (time.time() + file_index,) * 2)

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash just after writing the last batch."""
        commits_dir = Path(self.checkpoint) / "stream" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def count_parquet_rows(folder: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.glob("*.parquet"))


def stream_in_batches(inbox: Inbox, source_path: str, start_query) -> None:
    """Stream a table's rows in random order as three micro-batches, with one restart and one replayed batch."""
    rows = pq.read_table(source_path).to_pylist()
    random.Random(4).shuffle(rows)
    inbox.deliver(rows[0::3])
    inbox.deliver(rows[1::3])
    start_query().awaitTermination()
    inbox.forget_last_commit()
    inbox.deliver(rows[2::3])
    start_query().awaitTermination()


@pytest.mark.parametrize(
    ("name", "table", "aggregate", "key"),
    [
        (
            "stream_tier_summary",
            "published_snapshots",
            subset_summary,
            ["ds", "subset"],
        ),
        (
            "stream_distinct_quotes",
            "market_quotes",
            aggregates.distinct_quotes,
            ["id", "quoted_at"],
        ),
        ("stream_latest_quote", "market_quotes", aggregates.latest_quotes, ["id"]),
    ],
)
def test_streaming_aggregates_match_batch_results(
    spark, tmp_path, hostile_dir, name, table, aggregate, key
):
    inbox = Inbox(spark, tmp_path, table)
    sink = aggregates.get_aggregate_table(
        aggregate(inbox.rows), key, str(tmp_path / "table")
    )
    stream_in_batches(
        inbox,
        f"{hostile_dir}/{table}.parquet",
        lambda: aggregates.start_aggregate_upsert(
            aggregate(inbox.rows), sink, inbox.checkpoint
        ),
    )
    assert_same_rows(sink.read(), run_sql(equivalent_sql(name), hostile_dir))
    assert list(Path(inbox.checkpoint).rglob("*.changelog"))


def test_streaming_alerts_match_batch_results(spark, tmp_path, hostile_dir):
    inbox = Inbox(spark, tmp_path, "published_snapshots")
    alerts = AlertTable(spark, str(tmp_path / "alerts"))
    source_path = f"{hostile_dir}/published_snapshots.parquet"
    stream_in_batches(
        inbox,
        source_path,
        lambda: start_crossing_alerts(inbox.rows, alerts, inbox.checkpoint),
    )
    assert_same_rows(
        alerts.read(), run_sql(equivalent_sql("stream_tier_crossings"), hostile_dir)
    )


def test_late_row_retracts_crossing_and_only_changed_alerts_are_written(
    spark, tmp_path
):
    inbox = Inbox(spark, tmp_path, "published_snapshots")
    alerts = AlertTable(spark, str(tmp_path / "alerts"))

    def ingest_and_get_alerts(*rows):
        inbox.deliver(list(rows))
        start_crossing_alerts(inbox.rows, alerts, inbox.checkpoint).awaitTermination()
        return sorted(rows_of(alerts.read()))

    stable_rows = [
        make_snapshot_row(week(n), f"steady-{k}") for n in range(3) for k in range(10)
    ]
    assert ingest_and_get_alerts(
        make_snapshot_row(week(0), "a", cap=1.0),
        make_snapshot_row(week(2), "a"),
        *stable_rows,
    ) == [("a", week(2), "up", 2e9, week(0), 1.0)]
    assert ingest_and_get_alerts(make_snapshot_row(week(1), "a", cap=1e9)) == [
        ("a", week(1), "up", 1e9, week(0), 1.0)
    ]
    assert ingest_and_get_alerts(
        make_snapshot_row(week(3), "a", cap=2.0), make_snapshot_row(week(3), "steady-0")
    )[1:] == [("a", week(3), "down", 2.0, week(2), 2e9)]
    assert [
        count_parquet_rows(tmp_path / "alerts" / "changes" / f"version={n}")
        for n in range(3)
    ] == [1, 2, 1]


def test_quality_monitor_detects_duplicates_across_batches(
    spark, tmp_path, hostile_dir
):
    inbox = Inbox(spark, tmp_path, "market_quotes")
    qc_results = get_qc_result_table(spark, str(tmp_path / "verdicts"))
    source_path = f"{hostile_dir}/market_quotes.parquet"
    stream_in_batches(
        inbox,
        source_path,
        lambda: start_quality_monitor(inbox.rows, qc_results, inbox.checkpoint),
    )
    assert_same_rows(
        qc_results.read(),
        run_sql(equivalent_sql("stream_quality_monitor"), hostile_dir),
    )


def test_page_landing_keeps_best_response_per_page(spark, tmp_path, hostile_dir):
    inbox = Inbox(spark, tmp_path, "api_pages")
    pages = PageTable(spark, str(tmp_path / "pages"))
    source_path = f"{hostile_dir}/api_pages.parquet"
    stream_in_batches(
        inbox,
        source_path,
        lambda: start_page_landing(inbox.rows, pages, inbox.checkpoint),
    )

    assert_same_rows(
        pages.read().drop("body"),
        run_sql(equivalent_sql("stream_land_pages"), hostile_dir),
    )
    bodies_by_id = {
        row["response_id"]: row["body"]
        for row in pq.read_table(source_path).to_pylist()
    }
    assert all(
        body == bodies_by_id.get(id)
        for id, body in rows_of(pages.read().select("response_id", "body"))
    )


def test_body_is_stored_only_for_newly_selected_responses(spark, tmp_path):
    pages = PageTable(spark, str(tmp_path))
    first_batch = [make_response_row(n, week(0), n, [n], minute=5) for n in range(20)]
    newer_row = make_response_row(20, week(0), 0, ["better"], minute=9)
    older_row = make_response_row(21, week(0), 1, ["older"])
    second_batch = [
        newer_row,
        newer_row,
        older_row,
        first_batch[2],
        make_response_row(22, week(0), 3, "[", minute=9),
    ]
    for batch_id, batch in [(0, first_batch), (1, second_batch), (1, second_batch)]:
        pages.apply(make_df(spark, batch, schemas.RESPONSE), batch_id)

    assert [
        count_parquet_rows(tmp_path / "bodies" / f"ds={week(0)}" / f"batch={n}")
        for n in (0, 1)
    ] == [20, 1]
    assert dict(rows_of(pages.read().select("page", "body"))) == {
        n: f"[{n}]" for n in range(20)
    } | {0: '["better"]'}


def test_streaming_load_matches_batch_load(spark, tmp_path, hostile_dir, warehouse):
    inbox = Inbox(spark, tmp_path, "raw_records")
    warehouse.state.create_if_absent(read_input(spark, hostile_dir, "asset_state"))
    source_path = f"{hostile_dir}/raw_records.parquet"
    stream_in_batches(
        inbox,
        source_path,
        lambda: start_snapshot_load(inbox.rows, warehouse, inbox.checkpoint, NOW),
    )

    assert_same_rows(
        warehouse.state.read(), run_sql(equivalent_sql("market_etl"), hostile_dir)
    )
    zones_df = warehouse.both_zones().select("zone", *schemas.SNAPSHOT.names)
    assert_same_rows(zones_df, run_sql(equivalent_sql("market_etl_zones"), hostile_dir))
    expected_audit_sql = f"FROM ({equivalent_sql('market_etl_audit')}) WHERE ds IN (SELECT ds FROM raw_records)"
    audit_df = warehouse.audit.read().select("ds", "outcome", "issues", "error_stage")
    assert_same_rows(audit_df, run_sql(expected_audit_sql, hostile_dir))


def test_late_duplicate_rolls_back_loaded_run(spark, tmp_path, warehouse):
    inbox = Inbox(spark, tmp_path, "raw_records")
    seed_rows = [
        {"id": "seeded", "symbol": "s", "name": "Seeded", "etl_run_id": "manual"}
    ]
    warehouse.state.create_if_absent(make_df(spark, seed_rows, schemas.STATE))

    def ingest_and_get_run_ids(rows):
        inbox.deliver(rows)
        start_snapshot_load(
            inbox.rows, warehouse, inbox.checkpoint, NOW
        ).awaitTermination()
        return {
            id: row["etl_run_id"]
            for id, row in collect_by_key(warehouse.state.read()).items()
        }

    *newer_rows, late_duplicate = landed(
        {week(1): [asset("seeded"), asset("both"), asset("new"), asset("new")]}
    )
    assert ingest_and_get_run_ids(newer_rows) == dict.fromkeys(
        ["seeded", "both", "new"], "2026-01-09"
    )
    assert (
        ingest_and_get_run_ids(landed({week(0): [asset("both")]}))["both"]
        == "2026-01-09"
    )
    assert ingest_and_get_run_ids([late_duplicate]) == {
        "seeded": "manual",
        "both": "2026-01-02",
    }
    assert set(rows_of(warehouse.both_zones().select("zone", "ds"))) == {
        ("processed", week(0)),
        ("failed", week(1)),
    }


def test_late_older_run_does_not_overwrite_newer_rows_after_retraction(
    spark, tmp_path, warehouse
):
    inbox = Inbox(spark, tmp_path, "raw_records")

    def ingest_and_get_run_ids(runs):
        inbox.deliver(landed(runs))
        start_snapshot_load(
            inbox.rows, warehouse, inbox.checkpoint, NOW
        ).awaitTermination()
        return {
            id: row["etl_run_id"]
            for id, row in collect_by_key(warehouse.state.read()).items()
        }

    ingest_and_get_run_ids(
        {week(1): [asset("undone"), asset("bystander")], week(2): [asset("undone")]}
    )
    retract_runs([week(2)], warehouse, "prices in cents")
    assert ingest_and_get_run_ids(
        {week(0): [asset("undone"), asset("bystander"), asset("old")]}
    ) == {
        "undone": "2026-01-09",
        "bystander": "2026-01-09",
        "old": "2026-01-02",
    }


def test_small_batches_write_only_changed_rows_and_old_versions_expire(
    spark, tmp_path, warehouse
):
    seed_df = make_df(
        spark,
        [{"id": f"seeded-{n}", "symbol": "s", "name": "S"} for n in range(50)],
        schemas.STATE,
    )
    rows = landed({week(0): [asset(f"coin-{n}", volume=100.0 - n) for n in range(14)]})
    inbox = Inbox(spark, tmp_path, "raw_records")
    batch_warehouse = Warehouse(spark, str(tmp_path / "batch"))
    for target in (warehouse, batch_warehouse):
        target.state.create_if_absent(seed_df)
    for offset in range(0, len(rows), 2):
        inbox.deliver(rows[offset : offset + 2])
    warehouse.state.max_pending = 2

    start_snapshot_load(inbox.rows, warehouse, inbox.checkpoint, NOW).awaitTermination()
    weekly_load(make_df(spark, rows, schemas.RAW_RECORD), batch_warehouse, NOW)

    row_counts = {
        n: count_parquet_rows(Path(warehouse.state.path) / f"version={n}")
        for n in warehouse.state.versions()
    }
    assert row_counts == {0: 50, 3: 56, 4: 2, 5: 2, 6: 62, 7: 2}
    assert_same_rows(warehouse.state.read(), batch_warehouse.state.read())


def assert_matches_batch_load(spark, rows, warehouse, rules):
    batch_warehouse = Warehouse(spark, f"{warehouse.root}-at-once")
    weekly_load(make_df(spark, rows, schemas.RAW_RECORD), batch_warehouse, NOW, rules)
    assert_same_rows(warehouse.state.read(), batch_warehouse.state.read())
    assert_same_rows(warehouse.both_zones(), batch_warehouse.both_zones())
    assert_same_rows(warehouse.audit.read(), batch_warehouse.audit.read())


def test_run_split_into_twenty_batches_is_written_at_most_twice(
    spark, tmp_path, warehouse
):
    rng = random.Random(5)
    rules = Rules(label_lowcap=True)
    row_counts = {}
    assets = [
        asset(f"coin-{n}", volume=rng.random(), cap=rng.choice([1.0, 2e9]))
        for n in range(200)
    ]
    rows = landed({week(0): assets})
    loader = SnapshotLoader(warehouse, str(tmp_path / "checkpoint"), NOW, rules)
    warehouse.state.max_pending = 25

    def count_total_rows_written(table):
        row_counts.update(
            {
                file: pq.read_metadata(file).num_rows
                for file in Path(table.path).rglob("*.parquet")
            }
        )
        return sum(
            n_rows
            for file, n_rows in row_counts.items()
            if file.is_relative_to(table.path)
        )

    for batch_id in range(20):
        loader(
            make_df(spark, rows[10 * batch_id :][:10], schemas.RAW_RECORD).coalesce(1),
            batch_id,
        )
        assert (
            count_total_rows_written(warehouse.processed)
            == count_total_rows_written(warehouse.state)
            == 10 * (batch_id + 1)
        )
    ranks = [
        row.volume_rank
        for row in warehouse.state.read().filter("subset = 'lowcap'").collect()
    ]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))

    assert (
        loader.settle(timedelta(hours=1)) == []
        and loader.settle() == [week(0)]
        and loader.settle() == []
    )
    assert (
        count_total_rows_written(warehouse.processed) == 400
        and count_total_rows_written(warehouse.state) <= 400
    )
    assert_matches_batch_load(spark, rows, warehouse, rules)


def test_long_running_stream_finalizes_idle_run(
    spark, tmp_path, warehouse, monkeypatch
):
    inbox = Inbox(spark, tmp_path, "raw_records")
    rows = landed({week(0): [asset("a", volume=1.0), asset("b")]})
    for row in rows:
        inbox.deliver([row])
    monkeypatch.setattr(snapshot_load, "_POLL_SECONDS", 0.1)
    monkeypatch.setattr(snapshot_load, "QUIET_TIME", timedelta(milliseconds=1))
    stream = start_snapshot_load(
        inbox.rows, warehouse, inbox.checkpoint, NOW, interval="1 second"
    )
    stream.query.processAllAvailable()
    original_settle = stream.loader.settle
    settle_results = []

    def settle_and_stop(quiet_for):
        settle_results.append((original_settle(quiet_for), stream.query.isActive))
        stream.query.stop()

    monkeypatch.setattr(stream.loader, "settle", settle_and_stop)
    stream.awaitTermination()

    assert settle_results == [([week(0)], True), ([], False)]
    assert dict(rows_of(warehouse.state.read().select("id", "volume_rank"))) == {
        "b": 1,
        "a": 2,
    }


def test_batch_retry_after_zone_append_creates_no_duplicates(
    spark, tmp_path, warehouse, monkeypatch
):
    rows = landed({week(0): [asset("a", volume=1.0), asset("b", volume=2.0)]})
    first_df, second_df = (make_df(spark, [row], schemas.RAW_RECORD) for row in rows)

    def load_batch(batch_df, batch_id):
        SnapshotLoader(warehouse, str(tmp_path / "checkpoint"), NOW, Rules())(
            batch_df, batch_id
        )

    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    load_batch(first_df, 0)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(snapshot_load, "commit_newer", raise_interrupt)
        load_batch(second_df, 1)
    load_batch(second_df, 1)
    assert_matches_batch_load(spark, rows, warehouse, Rules())


def test_asset_displaced_from_top_n_by_later_row_is_deleted(spark, tmp_path, warehouse):
    rules = Rules(top_n=2)
    rows = landed({week(0): [asset(id, volume=float(n)) for n, id in enumerate("abc")]})
    loader = SnapshotLoader(warehouse, str(tmp_path / "checkpoint"), NOW, rules)
    for batch_id, batch in enumerate([rows[:2], rows[2:]]):
        loader(make_df(spark, batch, schemas.RAW_RECORD), batch_id)
    assert_matches_batch_load(spark, rows, warehouse, rules)
