"""Test state table version diffs, version history and restore."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from capstrata.reports.versions import get_version_changes, get_version_history


def test_table_without_versions_has_empty_history_and_restore_raises(warehouse):
    assert (
        get_version_changes(warehouse.state).isEmpty()
        and get_version_history(warehouse.state).isEmpty()
    )
    with pytest.raises(ValueError, match="no committed version"):
        warehouse.state.restore(0)
