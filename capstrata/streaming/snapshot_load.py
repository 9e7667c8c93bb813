"""Streaming version of the weekly load, where a batch's cost scales with its newly landed records.

Each batch updates the counts of its runs, appends its rows to their zone, and upserts its ids into
the state table. Only the final volume ranks are deferred, since one more row can shift every rank in
a run. New rows are provisionally ranked after the existing ones, which is already correct if they
arrive in descending volume order, as the service sends them. Once a run is idle it is finalised by
``settle``: re-ranked and rewritten in full, once.
"""

import time
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from itertools import chain
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit, when
from pyspark.sql.streaming import StreamingQuery

from capstrata import schemas
from capstrata.operators.audit import build_audit_rows
from capstrata.operators.records import parse_records
from capstrata.operators.runs import is_in_dates, pin_to_driver
from capstrata.operators.tallies import (
    RunCounts,
    build_outcomes_from_counts,
    compute_incremental_counts,
)
from capstrata.operators.tiers import select_quotes_for_load, build_merged_snapshot
from capstrata.plans.routing import report_quarantine, write_zones
from capstrata.plans.state_load import commit_newer, release_unlisted, undo_loads
from capstrata.plans.weekly_load import get_loadable_dates
from capstrata.scratch import scratch_space
from capstrata.settings import DEFAULT_RULES, HIGHCAP, Rules
from capstrata.sources.dated import ArrivalLog
from capstrata.sources.ledger import Ledger
from capstrata.sources.warehouse import Warehouse
from capstrata.streaming.runner import start_stream

# Idle timeout after which a long-running stream finalises a run, and the polling interval for that check.
QUIET_TIME = timedelta(minutes=15)
_POLL_SECONDS = 10


@dataclass
class _RunState:
    """Checkpointed state of a run: its counts, its QC result, and the zone generations after its last write."""

    tally: RunCounts = field(default_factory=Counter)
    qc_passed: bool | None = None
    generations: list[str] = field(default_factory=list)
    settled: bool = False
    last_arrival: float = 0.0


class SnapshotLoader:
    """Loads micro-batches of records into the zones, the state table and the audit table.

    A run's QC result covers all its rows received so far. If an id appears in several loaded runs, the
    latest date takes precedence. A late row can fail a run that was already loaded. Its ids then
    revert to their best remaining run, or to the state table's first version. Apart from retractions
    of finalised runs, the stream must be that table's only writer. It expires its own old versions.

    A run is rewritten in full from the arrival log when its QC result changes or its zone generations
    differ from the checkpointed ones. The latter makes it safe to retry a partially written batch.
    """

    def __init__(
        self, warehouse: Warehouse, checkpoint: str, now: datetime | None, rules: Rules
    ) -> None:
        self.warehouse = warehouse
        self.now = now
        self.rules = rules
        self.arrivals = ArrivalLog(
            warehouse.spark, f"{checkpoint}/arrivals", schemas.PARSED_RECORD
        )
        self._progress = Ledger(warehouse.spark, f"{checkpoint}/progress")
        self._one_at_a_time = Lock()

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        with self._one_at_a_time:
            last_batch_id, runs = self._remembered()
            if batch_id <= last_batch_id:
                return
            self.warehouse.state.create_if_absent()
            if affected_dates := self.arrivals.record(
                parse_records(records, self.rules.required_keys), batch_id
            ):
                runs |= self._take_in(affected_dates, runs, batch_id)
                self._remember(batch_id, runs)

    def settle(self, quiet_for: timedelta = timedelta(0)) -> list[date]:
        """Finalise the ranks of runs that have been idle for at least ``quiet_for``, and return their dates."""
        with self._one_at_a_time:
            last_batch_id, runs = self._remembered()
            idle_cutoff = time.time() - quiet_for.total_seconds()
            if idle_runs := {
                ds: run
                for ds, run in runs.items()
                if not run.settled and run.last_arrival <= idle_cutoff
            }:
                self._publish(idle_runs, {}, last_batch_id)
                self._remember(last_batch_id, runs)
            return sorted(idle_runs)

    def _take_in(
        self,
        affected_dates: list[date],
        known_runs: Mapping[date, _RunState],
        batch_id: int,
    ) -> dict[date, _RunState]:
        # A new row can displace an older one from the top N, so top-N runs are fully recounted. Such runs are small.
        previous_runs = {
            ds: known_runs[ds]
            for ds in affected_dates
            if ds in known_runs and self.rules.top_n is None
        }
        arrivals_df = self.arrivals.read(affected_dates)
        is_counted = is_in_dates(previous_runs) & (col("batch") < batch_id)
        count_deltas = compute_incremental_counts(
            arrivals_df.filter(~is_counted), arrivals_df.filter(is_counted), self.rules
        )
        runs = {
            ds: _RunState(
                previous_runs.get(ds, _RunState()).tally + count_deltas[ds],
                last_arrival=time.time(),
            )
            for ds in affected_dates
        }
        self._publish(runs, previous_runs, batch_id)
        return runs

    def _publish(
        self,
        runs: Mapping[date, _RunState],
        before: Mapping[date, _RunState],
        batch_id: int,
    ) -> None:
        """Write ``runs`` to the warehouse, appending only this batch if the QC result and generations match ``before``."""
        warehouse = self.warehouse
        now = self.now or datetime.now(UTC)
        outcomes_df = pin_to_driver(
            build_outcomes_from_counts(
                warehouse.spark, {ds: run.tally for ds, run in runs.items()}, self.rules
            )
        )
        qc_results = dict(outcomes_df.select("ds", "qc_passed").collect())
        current_generations = self._generations(before)
        incremental_runs = {
            ds: run
            for ds, run in before.items()
            if run.qc_passed == qc_results[ds]
            and run.generations == current_generations[ds]
        }
        rewrite_dates = runs.keys() - incremental_runs
        loadable_dates = get_loadable_dates(outcomes_df)
        routed_dates = {
            ds for ds, qc_passed in qc_results.items() if qc_passed is not None
        }
        with scratch_space(warehouse.spark):
            if rewrite_dates:
                snapshot_df = self._snapshot(
                    rewrite_dates & routed_dates, col("batch") <= batch_id, now
                )
                write_zones(snapshot_df, outcomes_df, warehouse, rewrite_dates)
            written_df = warehouse.processed.read(
                rewrite_dates.intersection(loadable_dates)
            )
            if append_runs := {
                ds: run for ds, run in incremental_runs.items() if ds in routed_dates
            }:
                written_df = written_df.unionByName(
                    self._append(append_runs, batch_id, now).filter(
                        is_in_dates(loadable_dates)
                    )
                )
            undo_loads(runs.keys() - loadable_dates, warehouse)
            commit_newer(
                written_df, loadable_dates, warehouse.state, now, may_fold=True
            )
            if self.rules.top_n is not None:
                release_unlisted(loadable_dates, warehouse)
        warehouse.state.expire_own_versions()
        report_quarantine(outcomes_df, warehouse, runs.keys())
        warehouse.audit.replace(build_audit_rows(outcomes_df))
        for ds, generations in self._generations(runs).items():
            runs[ds].qc_passed, runs[ds].generations, runs[ds].settled = (
                qc_results[ds],
                generations,
                ds not in append_runs,
            )

    def _append(
        self, runs: Mapping[date, _RunState], batch_id: int, now: datetime
    ) -> DataFrame:
        """Append a batch's rows to their runs' zones, ranked after the existing rows, and return them."""

        def get_previous_count(metric: str) -> Column:
            entries = chain.from_iterable(
                (ds, run.tally[metric]) for ds, run in runs.items()
            )
            return create_map(*map(lit, entries))[col("ds")]

        highcap_count = get_previous_count("high_rows")
        rank_offset = when(col("subset") == HIGHCAP, highcap_count).otherwise(
            get_previous_count("n_rows") - highcap_count
        )
        snapshot_df = self._snapshot(runs.keys(), col("batch") == batch_id, now)
        ranked_df = schemas.conform_to_schema(
            snapshot_df.withColumn("volume_rank", col("volume_rank") + rank_offset),
            schemas.ZONE,
        )
        for qc_passed, zone in (
            (False, self.warehouse.failed),
            (True, self.warehouse.processed),
        ):
            if dates := [ds for ds, run in runs.items() if run.qc_passed == qc_passed]:
                zone.append(ranked_df.filter(is_in_dates(dates)))
        return ranked_df

    def _snapshot(
        self, dates: Collection[date], batch_filter: Column, now: datetime
    ) -> DataFrame:
        return build_merged_snapshot(
            select_quotes_for_load(
                self.arrivals.read(dates).filter(batch_filter), self.rules
            ),
            now,
            self.rules,
        )

    def _generations(self, dates: Collection[date]) -> dict[date, list[str]]:
        zone_generations = [
            zone.commits.generations(dates)
            for zone in (self.warehouse.processed, self.warehouse.failed)
        ]
        return {
            ds: [generations[ds] for generations in zone_generations] for ds in dates
        }

    def _remembered(self) -> tuple[int, dict[date, _RunState]]:
        progress = self._progress.read()
        runs = {
            date.fromisoformat(ds): _RunState(**run | {"tally": Counter(run["tally"])})
            for ds, run in progress.get("runs", {}).items()
        }
        return progress.get("batch", -1), runs

    def _remember(self, batch_id: int, runs: Mapping[date, _RunState]) -> None:
        self._progress.write(
            {
                "batch": batch_id,
                "runs": {str(ds): vars(run) for ds, run in runs.items()},
            }
        )


@dataclass(frozen=True)
class SnapshotStream:
    """Handle to a running load. Spark calls the loader only when rows arrive, so idle runs are finalised here."""

    query: StreamingQuery
    loader: SnapshotLoader
    quiet_for: timedelta

    def awaitTermination(self) -> None:
        """Wait for the stream to terminate, finalising runs as they become idle."""
        terminated = False
        while not terminated:
            terminated = self.query.awaitTermination(_POLL_SECONDS)
            # An availableNow query that is still running has more rows to process, however long a run has been idle.
            if terminated or self.quiet_for:
                self.loader.settle(self.quiet_for)

    def stop(self) -> None:
        """Stop the stream and finalise every run."""
        self.query.stop()
        self.loader.settle()


def start_snapshot_load(
    records: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    now: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
    quiet_for: timedelta | None = None,
) -> SnapshotStream:
    """Load a stream of (ds, src_pos, record). If ``now`` is omitted, each batch uses the current time.

    By default, a stream with an ``interval`` finalises a run after ``QUIET_TIME``, and one without
    finalises all runs on termination. Set ``quiet_for`` if the latter is scheduled frequently.
    """
    loader = SnapshotLoader(warehouse, checkpoint, now, rules)
    if quiet_for is None:
        quiet_for = QUIET_TIME if interval else timedelta(0)
    return SnapshotStream(
        start_stream(records, loader, checkpoint, interval), loader, quiet_for
    )
