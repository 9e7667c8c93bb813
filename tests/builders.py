"""Builders for small test inputs. All assets and their values are synthetic."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from capstrata import schemas

NOW = datetime(2026, 1, 2, 18, tzinfo=UTC)


def week(n: int) -> date:
    """Return the date of the n-th Friday run (zero-based)."""
    return date(2026, 1, 2) + timedelta(weeks=n)


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table with the given ``schema``; missing values are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from ``rows`` and a schema or DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def asset(
    id: str | None, price=10.0, volume=100.0, cap=2e9, change=1.0, **others
) -> dict:
    """Build a valid asset record in the market service's format."""
    return {
        "id": id,
        "symbol": (id or "none")[:3],
        "name": (id or "none").title(),
        "current_price": price,
        "total_volume": volume,
        "market_cap": cap,
        "price_change_percentage_24h": change,
        "last_updated": "2026-01-02T17:59:00.000Z",
        **others,
    }


def make_record_rows(runs: dict[date, list]) -> list[dict]:
    """Build raw record rows from each run's list of JSON values."""
    return [
        {"ds": ds, "src_pos": pos, "record": json.dumps(value)}
        for ds, values in runs.items()
        for pos, value in enumerate(values)
    ]


def make_quote_rows(runs: dict[date, list[dict]]) -> list[dict]:
    """Build parsed quote rows from each run's list of assets."""
    return [
        {"ds": ds, "src_pos": pos, **quote}
        for ds, quotes in runs.items()
        for pos, quote in enumerate(quotes)
    ]


def records(spark: SparkSession, runs: dict[date, list]) -> DataFrame:
    """Return the output of ``make_record_rows`` as a DataFrame."""
    return make_df(spark, make_record_rows(runs), schemas.RAW_RECORD)


def make_quotes_df(spark: SparkSession, runs: dict[date, list[dict]]) -> DataFrame:
    """Return the output of ``make_quote_rows`` as a DataFrame."""
    return make_df(spark, make_quote_rows(runs), schemas.QUOTE)


def make_snapshot_row(
    ds: date, id: str | None, price=10.0, volume=100.0, cap=2e9, change=1.0, **others
) -> dict:
    """Build a processed-zone row."""
    return {
        **asset(id, price, volume, cap),
        "ds": ds,
        "price_change_pct_24h": change,
        "api_last_updated": datetime(ds.year, ds.month, ds.day, 17, 59),
        "etl_run_id": ds.isoformat(),
        "etl_extracted_at": f"{ds}T18:00:00+00:00",
        **others,
    }


def make_snapshots_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from processed-zone rows."""
    return make_df(spark, rows, schemas.SNAPSHOT)


def make_response_row(
    response_id: int,
    ds: date,
    page: int,
    body,
    status: int | None = 200,
    minute: int = 0,
) -> dict:
    """Build a response log row. A list body is encoded as JSON; a string is used as is."""
    return {
        "response_id": response_id,
        "ds": ds,
        "page": page,
        "attempt": 1 + minute % 3,
        "fetched_at": NOW + timedelta(minutes=minute),
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, list) else body,
    }


def collect_by_key(df: DataFrame, key_col: str = "id") -> dict:
    """Collect the rows as dictionaries, keyed by a unique column."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key_col]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key_col} is not unique"
    return rows_by_key


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    """Temporarily set session config values. The keys are unset on exit, so they must not already be set."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
