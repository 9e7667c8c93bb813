"""Version history and change feed of the state table."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, when

from capstrata import schemas
from capstrata.functions.labels import find_changed_fields
from capstrata.reports.state import QUOTED_FIELDS
from capstrata.sources.inputs import create_empty_df
from capstrata.sources.state_table import StateTable

_VERSION_SCHEMA = schemas.columns(
    version=schemas.INT,
    is_full_copy=schemas.BOOLEAN,
    loaded_runs=schemas.INT,
    last_loaded=schemas.DATE,
)
_CHANGE_SCHEMA = schemas.columns(
    version=schemas.INT,
    id=schemas.STRING,
    action=schemas.STRING,
    changed=schemas.STRINGS,
    before=schemas.TRACKED_STATE,
    after=schemas.TRACKED_STATE,
)


def get_version_history(state: StateTable) -> DataFrame:
    """List each version with its full-copy flag, loaded run count and last loaded run. Reads metadata only."""
    runs = {version: state.loaded_runs(version) for version in state.versions()}
    rows = [
        (v, state.is_full_copy(v), len(dates), dates[-1] if dates else None)
        for v, dates in runs.items()
    ]
    return state.spark.createDataFrame(rows, _VERSION_SCHEMA)


def get_version_changes(state: StateTable, since: int | None = None) -> DataFrame:
    """Return the ``changes`` introduced by each ``version`` after ``since``, which defaults to the first version.

    For an update, ``changed`` lists the quoted fields that differ; it is empty if the row was only
    reloaded. A consumer that tracks the last version it read gets each change exactly once. Changes from
    expired versions are attributed to the next retained version. An expired ``since`` raises ``ValueError``.
    """
    versions = state.versions()
    if since is not None:
        if since not in versions:
            raise ValueError(f"{state.path} has no committed version {since}")
        versions = versions[versions.index(since) :]
    changed_fields = find_changed_fields(col("before"), col("after"), QUOTED_FIELDS)
    changed = when(col("action") == "update", changed_fields).otherwise(array())
    version_diffs = (
        state.changes(old, new).withColumns({"version": lit(new), "changed": changed})
        for old, new in pairwise(versions)
    )
    return reduce(
        DataFrame.unionByName,
        version_diffs,
        create_empty_df(state.spark, _CHANGE_SCHEMA),
    )
