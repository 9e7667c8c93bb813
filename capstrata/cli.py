"""The command line: one subcommand per job, for a scheduler or a person to start.

A command ends with status 0 when its job ran through, also if runs were quarantined on the way: the
audit and the log tell of those. On any error it logs a failure notice and ends with status 1.
"""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from capstrata import schemas
from capstrata.operators.runs import (
    MAX_PINNED_ROWS,
    is_in_dates,
    collect_distinct_dates,
    dates_to_runs,
)
from capstrata.plans import (
    extraction,
    raw_archive,
    repairs,
    routing,
    staging,
    state_load,
    summaries,
    weekly_load,
)
from capstrata.plans.backfill import backfill
from capstrata.plans.catch_up import catch_up as catch_up_runs
from capstrata.plans.compaction import MAX_FILE_ROWS, compact_runs
from capstrata.plans.importing import import_runs as import_run_folders
from capstrata.queries.catalog import discover_queries
from capstrata.reports.storage import find_unfinished_dates
from capstrata.reports.versions import get_version_changes, get_version_history
from capstrata.scratch import scratch_space
from capstrata.session import get_session
from capstrata.settings import DEFAULT_RULES, Rules
from capstrata.sources.database import DatabaseTable
from capstrata.sources.inputs import stream_files
from capstrata.sources.market_api import MarketService
from capstrata.sources.versioned import VersionedTable
from capstrata.sources.warehouse import Warehouse
from capstrata.streaming.snapshot_load import start_snapshot_load

log = logging.getLogger("capstrata")

Command = Callable[[SparkSession, argparse.Namespace], None]

# The environment variables that hold the database login, so that it shows in no process list.
DATABASE_CREDENTIAL_ENV_VARS = {
    "user": "CAPSTRATA_DB_USER",
    "password": "CAPSTRATA_DB_PASSWORD",
}


def weekly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch a run from the market service and take it all the way to the state table."""
    warehouse = _build_warehouse(spark, args)
    service = MarketService(
        args.url,
        args.per_page,
        args.timeout,
        args.retries,
        connections=args.connections,
    )
    runs = dates_to_runs(spark, args.date or [args.now.astimezone(UTC).date()])
    responses = extraction.fetch_runs(runs, service, warehouse, args.pages)
    weekly_load.land_and_load(
        responses,
        warehouse,
        args.now,
        _build_rules(args),
        _build_database_table(spark, args),
    )


def land_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land an archive of JSON array files, kept in one folder per run date, in the raw zone."""
    runs = extraction.land_array_files(args.input, _build_warehouse(spark, args))
    log.info("landed %d runs, refused %d", len(runs.accepted), len(runs.refused))


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the weekly load on landed records: those of the raw zone, or a Parquet table of them."""
    warehouse = _build_warehouse(spark, args)
    rules = _build_rules(args)
    database = _build_database_table(spark, args)
    started = args.date or (
        collect_distinct_dates(spark.read.schema(schemas.RUN).parquet(args.runs))
        if args.runs
        else []
    )
    if args.input is None:
        dates = args.date or {*warehouse.raw.dates(), *started}
        weekly_load.load_landed_runs(
            sorted(dates), warehouse, args.now, rules, database
        )
        return
    runs = dates_to_runs(spark, started) if started else None
    weekly_load.weekly_load(
        _read_input(spark, args, schemas.RAW_RECORD),
        warehouse,
        args.now,
        rules,
        runs,
        database,
    )


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the weekly load as a stream over a folder that Parquet files of records arrive in."""
    records = stream_files(
        spark, args.input, schemas.RAW_RECORD, bytes_per_batch=args.bytes_per_batch
    )
    warehouse = _build_warehouse(spark, args)
    start_snapshot_load(
        records,
        warehouse,
        args.checkpoint,
        rules=_build_rules(args),
        interval=args.interval,
        quiet_for=args.quiet_minutes,
    ).awaitTermination()


def stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage one tier of a table of parsed quotes."""
    job = staging.stage_highcap if args.tier == "highcap" else staging.stage_lowcap
    job(
        _read_input(spark, args, schemas.QUOTE),
        _build_warehouse(spark, args),
        args.now,
        _build_rules(args),
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the staged tiers and send each run to the processed or the failed zone."""
    warehouse = _build_warehouse(spark, args)
    routing.merge_tiers(
        warehouse.highcap.read(args.date),
        warehouse.lowcap.read(args.date),
        warehouse,
        _build_rules(args),
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a delivery of parsed quotes, replacing its dates in both zones."""
    quotes = _read_input(spark, args, schemas.QUOTE)
    routing.publish_quotes(
        quotes,
        _build_warehouse(spark, args),
        args.now,
        _build_rules(args),
        args.delivery,
    )


def resume_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the runs of a table of parsed quotes that no earlier start has finished."""
    done = backfill(
        _read_input(spark, args, schemas.QUOTE),
        _build_warehouse(spark, args),
        args.now,
        _build_rules(args),
    )
    log.info("finished %d runs", len(done))


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the dates that are half-written, or whose summary or audit row is stale or missing. Nothing is changed."""
    find_unfinished_dates(_build_warehouse(spark, args)).orderBy(
        "ds", "table_name"
    ).show(MAX_PINNED_ROWS, truncate=False)


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry every run on from the furthest stage that holds it, and show how far each got and the summaries."""
    warehouse = _build_warehouse(spark, args)
    report = catch_up_runs(warehouse, args.now, _build_rules(args))
    for table in (
        report.orderBy("ds"),
        warehouse.summaries.read().drop("delivery").orderBy("ds", "subset"),
    ):
        table.show(MAX_PINNED_ROWS, truncate=False)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of a zone, so that each run lies in as few files as possible."""
    zone = getattr(_build_warehouse(spark, args), args.zone)
    compact_runs(zone, args.max_file_rows).orderBy("ds").show(MAX_PINNED_ROWS)


def import_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take another producer's run folders into the processed zone, whatever the types of their files."""
    runs = import_run_folders(args.input, _build_warehouse(spark, args))
    log.info("imported %d runs, refused %d", len(runs.accepted), len(runs.refused))


def import_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take another producer's raw archive, one JSON array per run however large, into the raw zone."""
    runs = raw_archive.import_archive(args.input, _build_warehouse(spark, args))
    log.info("imported %d runs, refused %d", len(runs.accepted), len(runs.refused))


def serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make the state table readable by name in SQL, through a view that every later load moves on."""
    _build_warehouse(spark, args).state.serve(args.name)


def fold_state(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold the changes that loads have written into one full copy of the state table."""
    _build_warehouse(spark, args).state.fold(args.buckets)


def state_versions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the versions of the state table that can be read, compared and restored."""
    get_version_history(_build_warehouse(spark, args).state).orderBy("version").show(
        MAX_PINNED_ROWS
    )


def state_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the rows that each version of the state table inserted, updated or deleted, as they were and became."""
    get_version_changes(_build_warehouse(spark, args).state, args.since).write.parquet(
        args.output
    )


def restore_state(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the state table back to an earlier version. The zones and the audit stay as they are."""
    _build_warehouse(spark, args).state.restore(args.version)


def salvage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish what is sound in the runs of a delivery that fail the quality rules."""
    repairs.salvage_runs(
        _read_input(spark, args, schemas.QUOTE),
        _build_warehouse(spark, args),
        args.now,
        _build_rules(args),
    )


def retract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine published runs that turned out to be wrong, and undo their load."""
    done = repairs.retract_runs(
        args.dates, _build_warehouse(spark, args), args.issue, args.baseline_version
    )
    log.info("retracted %d of %d runs", len(done), len(args.dates))


def relabel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the processed zone, with its low-cap rows labelled and ranked, as a new table version."""
    history = VersionedTable(spark, args.output, schemas.ZONE, by_date=True)
    repairs.relabel_lowcap(
        _build_warehouse(spark, args).processed.read(args.date),
        history,
        _build_rules(args),
    )


def load_state(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert runs of the processed zone into the state table."""
    warehouse = _build_warehouse(spark, args)
    state_load.load_snapshots(warehouse.processed.read(args.date), warehouse, args.now)


def load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert runs of the processed zone into a database table; by default the newest loadable one."""
    target = _build_database_table(spark, args)
    snapshots = _build_warehouse(spark, args).processed.read(args.date)
    for ds in sorted(args.date) if args.date else [None]:
        log.info(
            "loaded run %s into %s",
            state_load.load_database(snapshots, target, args.now, ds),
            args.table,
        )


def summarise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the stored tier summaries in line with the processed zone."""
    warehouse = _build_warehouse(spark, args)
    dates = args.date or warehouse.summaries.dates()
    summaries.summarise_snapshots(warehouse.processed.read(args.date), warehouse, dates)


def summarise_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Summarise the one run at an input path per tier, overwrite an output path, and show the summary."""
    n_records = summaries.summarise_run(spark, args.input, args.output)
    log.info("summarised %d records of %s in %s", n_records, args.input, args.output)
    spark.read.parquet(args.output).orderBy("subset").show(truncate=False)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder, and show its first rows or store all of them."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(
        prog="capstrata", description=__doc__.partition("\n")[0]
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        run: Command, *shared: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for add_options in shared:
            add_options(command)
        return command

    batch = (_warehouse_options, _run_options, _rule_options)

    command = add(weekly, *batch, _database_options)
    command.add_argument(
        "--url", required=True, help="address of the service's market listing"
    )
    command.add_argument(
        "--pages", type=_page_limit, default=1, help="how many pages to fetch, or 'all'"
    )
    command.add_argument("--per-page", type=int, default=MarketService.per_page)
    command.add_argument(
        "--timeout",
        type=float,
        default=MarketService.timeout,
        help="seconds per request",
    )
    command.add_argument("--retries", type=int, default=MarketService.retries)
    command.add_argument("--connections", type=int, default=MarketService.connections)

    add(land_files, _warehouse_options).add_argument(
        "input", help="folder of JSON array files"
    )

    command = add(load, *batch, _database_options)
    command.add_argument("--input", help="Parquet table of (ds, src_pos, record)")
    command.add_argument(
        "--runs",
        help="Parquet table of the started runs, so that empty ones are audited too",
    )

    command = add(follow, _warehouse_options, _rule_options)
    command.add_argument(
        "input", help="folder of Parquet files of (ds, src_pos, record)"
    )
    command.add_argument(
        "--checkpoint", required=True, help="folder in which the stream keeps its place"
    )
    command.add_argument(
        "--interval",
        help="keep running, with batches this far apart, as in '5 minutes'",
    )
    command.add_argument("--bytes-per-batch", type=int)
    command.add_argument(
        "--quiet-minutes",
        type=_minutes,
        help="rank a run for good this long after its last row",
    )

    add(stage, *batch, _quotes_input).add_argument(
        "--tier", required=True, choices=["highcap", "lowcap"]
    )
    add(merge, *batch)
    add(publish, *batch, _quotes_input).add_argument("--delivery", type=int, default=1)
    add(resume_backfill, *batch, _quotes_input)
    add(salvage, *batch, _quotes_input)
    add(status, _warehouse_options)
    add(catch_up, _warehouse_options, _clock_option, _rule_options)
    add(import_runs, _warehouse_options).add_argument(
        "input", help="folder with one yyyy-MM-dd folder per run"
    )
    add(import_archive, _warehouse_options).add_argument(
        "input", help="folder with one yyyy-MM-dd/raw.json per run"
    )
    add(serve, _warehouse_options).add_argument(
        "name", help="name of the view, as in market.asset_state"
    )
    add(fold_state, _warehouse_options).add_argument(
        "--buckets", type=int, help="a new number of buckets"
    )
    add(state_versions, _warehouse_options)
    add(restore_state, _warehouse_options).add_argument("version", type=int)

    command = add(state_changes, _warehouse_options)
    command.add_argument("output", help="new folder for the changes, as Parquet")
    command.add_argument(
        "--since", type=int, help="the last version that the consumer has seen"
    )

    command = add(compact, _warehouse_options)
    command.add_argument(
        "zone", choices=["processed", "failed", "highcap", "lowcap", "responses"]
    )
    command.add_argument("--max-file-rows", type=int, default=MAX_FILE_ROWS)

    command = add(retract, _warehouse_options)
    command.add_argument("dates", type=date.fromisoformat, nargs="+", metavar="date")
    command.add_argument("--issue", required=True, help="what is wrong, for the audit")
    command.add_argument(
        "--baseline-version",
        type=int,
        default=0,
        help="the state table before the zone's first run",
    )

    add(relabel, *batch).add_argument(
        "output", help="folder of the versioned, repaired history"
    )
    add(load_state, _warehouse_options, _run_options)
    add(
        load_database,
        _warehouse_options,
        _run_options,
        partial(_database_options, required=True),
    )

    add(summarise, _warehouse_options, _run_options)
    command = add(summarise_run)
    command.add_argument("input", help="folder of one run in the processed zone")
    command.add_argument("output")

    command = add(query)
    command.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    command.add_argument("data_dir", help="folder of the input tables")
    command.add_argument("--output", help="new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = spark or get_session(f"capstrata {args.command}")
        with scratch_space(spark):
            args.run(spark, args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0


def _warehouse_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--warehouse", required=True, help="folder of the zones and tables"
    )
    command.add_argument(
        "--location",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="keep one zone or table elsewhere, as in failed=s3a://quarantine/market",
    )


def _run_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--date",
        type=date.fromisoformat,
        action="append",
        help="only this run; repeatable",
    )
    _clock_option(command)


def _clock_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="the time that rows are stamped with, as ISO text with an offset",
    )


def _rule_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--highcap-threshold", type=float, default=DEFAULT_RULES.highcap_threshold
    )
    command.add_argument(
        "--max-null-cap-rate", type=float, default=DEFAULT_RULES.max_null_cap_rate
    )
    command.add_argument(
        "--label-lowcap", action="store_true", help="label and rank the low tier too"
    )
    command.add_argument(
        "--top-n", type=int, help="keep only each run's most traded assets"
    )


def _database_options(command: argparse.ArgumentParser, required: bool = False) -> None:
    command.add_argument(
        "--database",
        required=required,
        help="JDBC address of a database to upsert the runs into",
    )
    command.add_argument("--table", default="asset_state")
    command.add_argument("--database-connections", type=int, default=8)


def _page_limit(text: str) -> int | None:
    if text != "all" and int(text) < 1:
        raise ValueError(text)
    return None if text == "all" else int(text)


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _quotes_input(command: argparse.ArgumentParser) -> None:
    command.add_argument("input", help="Parquet table of parsed quotes")


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        args.warehouse,
        **dict(location.split("=", 1) for location in args.location),
    )


def _build_database_table(
    spark: SparkSession, args: argparse.Namespace
) -> DatabaseTable | None:
    if args.database is None:
        return None
    login = {
        key: os.environ[name]
        for key, name in DATABASE_CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return DatabaseTable(
        spark, args.database, args.table, login, args.database_connections
    )


def _build_rules(args: argparse.Namespace) -> Rules:
    return Rules(
        highcap_threshold=args.highcap_threshold,
        max_null_cap_rate=args.max_null_cap_rate,
        label_lowcap=args.label_lowcap,
        top_n=args.top_n,
    )


def _read_input(
    spark: SparkSession, args: argparse.Namespace, schema: StructType
) -> DataFrame:
    rows = spark.read.schema(schema).parquet(args.input)
    return rows.filter(is_in_dates(args.date)) if args.date else rows
