"""Commit record for a date-partitioned table: each partition's generation and whether it is complete.

Spark overwrites a partition by deleting its folder and moving the new files in, so an interrupted
write can leave some old files, some new files, or none. The record is therefore marked as open before
every write and closed afterwards. While it is open, a partition whose files differ from the record is
partially written. If they differ while it is closed, an external writer has republished the partition.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from capstrata.filesystem import SubfolderChangeDetector, list_partition_values
from capstrata.sources.ledger import Ledger


class PartialWriteError(RuntimeError):
    """Raised when reading partitions whose write was interrupted or is still in progress."""


class Commit(NamedTuple):
    """Commit entry for one partition. ``generation`` is its ``files`` fingerprint when its current rows were first written.

    ``sources`` holds the generations of the upstream partitions it was built from.
    """

    generation: str = ""
    files: str = ""
    sources: Sequence[str] = ()
    half_written: bool = False


class CommitRecord:
    """Commit record for the table at ``path``. ``follows`` holds the records of its upstream tables.

    It has one entry per date partition. Files are listed only for partitions that are queried or written.
    """

    def __init__(
        self, spark: SparkSession, path: str, follows: Sequence["CommitRecord"] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.follows = follows
        self._ledger = Ledger(spark, f"{path}/_commits")

    def generations(self, dates: Collection[date]) -> dict[date, str]:
        """Return each date's generation id, which changes when its rows are rewritten and is empty if never written."""
        commits = self._recorded(dates)
        commits |= self._changed(commits, dates)
        entries = {ds: commits.get(ds, Commit()) for ds in dates}
        return {
            ds: f"part of {entry.files}" if entry.half_written else entry.generation
            for ds, entry in entries.items()
        }

    def half_written(self, dates: Collection[date] | None = None) -> list[date]:
        """Return the dates left partially written and not overwritten since, optionally limited to ``dates``."""
        commits = self._recorded(dates)
        return sorted(
            ds
            for ds, commit in commits.items()
            if commit.half_written and (dates is None or ds in dates)
        )

    def up_to_date(self) -> list[date]:
        """Return the dates that are fully written and whose upstream partitions have not changed since."""
        commits = self._recorded()
        sources = self._sources(commits)
        return sorted(
            ds
            for ds, latest in sources.items()
            if not commits[ds].half_written and commits[ds].sources == latest
        )

    @contextmanager
    def writing(
        self, dates: Collection[date], same_rows: bool = False
    ) -> Iterator[Callable[[], set[date]]]:
        """Commit the block's writes to ``dates``, and to any other partition it overwrites.

        Yields a function that returns which of ``dates`` still have their old files. Set ``same_rows``
        if the block only changes the file layout, so that the partitions keep their generation.
        """
        commits = self._recorded()
        commits |= self._changed(
            commits, {*dates, *(self._stored_dates() - commits.keys())}
        )
        self._store(commits, is_open=True)
        detector = SubfolderChangeDetector(self.spark, self.path)

        def find_unchanged(candidates: Iterable[date] = dates) -> set[date]:
            return {
                ds
                for ds in candidates
                if detector.still_holds(f"ds={ds}", commits.get(ds, Commit()).files)
            }

        yield find_unchanged
        other_dates = self._stored_dates().difference(dates)
        repaired = {
            ds: commits[ds] for ds in commits.keys() & dates if commits[ds].half_written
        }
        written = repaired | self._changed(
            commits, [*dates, *(other_dates - find_unchanged(other_dates))]
        )
        for ds, sources in self._sources(written).items():
            generation = (
                commits[ds].generation
                if same_rows and ds in commits
                else written[ds].files
            )
            commits[ds] = Commit(generation, written[ds].files, sources)
        self._store(commits, is_open=False)

    def _recorded(self, dates: Collection[date] | None = None) -> dict[date, Commit]:
        record = self._ledger.read()
        commits = {
            date.fromisoformat(ds): Commit(**fields)
            for ds, fields in record.get("dates", {}).items()
        }
        if record.get("open"):
            modified = self._changed(
                commits,
                self._stored_dates() | commits.keys() if dates is None else dates,
            )
            for ds, current in modified.items():
                commits[ds] = commits.get(ds, Commit())._replace(
                    files=current.files, half_written=True
                )
        return commits

    def _changed(
        self, commits: dict[date, Commit], dates: Iterable[date]
    ) -> dict[date, Commit]:
        """Return a commit with a new generation for each of ``dates`` whose files differ from the record."""
        detector = SubfolderChangeDetector(self.spark, self.path)
        current = {ds: detector.footprint(f"ds={ds}") for ds in dates}
        return {
            ds: Commit(files, files)
            for ds, files in current.items()
            if files != commits.get(ds, Commit()).files
        }

    def _sources(self, dates: Collection[date]) -> dict[date, list[str]]:
        upstream_generations = [record.generations(dates) for record in self.follows]
        return {
            ds: [generations[ds] for generations in upstream_generations]
            for ds in dates
        }

    def _stored_dates(self) -> set[date]:
        return set(
            map(date.fromisoformat, list_partition_values(self.spark, self.path, "ds"))
        )

    def _store(self, commits: dict[date, Commit], is_open: bool) -> None:
        self._ledger.write(
            {
                "open": is_open,
                "dates": {str(ds): commits[ds]._asdict() for ds in sorted(commits)},
            }
        )
