"""Clean parsed quotes. Every step is a row-level transformation, so no shuffle is needed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from capstrata.functions.numbers import nan_to_null
from capstrata.functions.times import (
    format_utc_timestamp,
    parse_instant,
    to_utc_time,
    truncate_to_millis,
)
from capstrata.schemas import QUOTE

NUMERIC_COLUMNS = (
    "current_price",
    "total_volume",
    "market_cap",
    "price_change_pct_24h",
)


def project_market_columns(quotes: DataFrame) -> DataFrame:
    """Select the run date, the source position and the eight fields used by the load."""
    return quotes.select(QUOTE.names)


def rename_market_columns(quotes: DataFrame) -> DataFrame:
    """Rename the 24-hour price change column to its downstream name."""
    return quotes.withColumnRenamed(
        "price_change_percentage_24h", "price_change_pct_24h"
    )


def normalise_quotes(quotes: DataFrame) -> DataFrame:
    """Project and rename the quote columns and replace NaN with null, keeping all rows."""
    renamed = rename_market_columns(project_market_columns(quotes))
    return renamed.withColumns(
        {name: nan_to_null(col(name)) for name in NUMERIC_COLUMNS}
    )


def is_complete() -> Column:
    """Return whether a normalised quote has a price and a 24-hour change."""
    return col("current_price").isNotNull() & col("price_change_pct_24h").isNotNull()


def is_snapshot_eligible() -> Column:
    """Return whether a normalised quote qualifies for a snapshot: it is complete and has a cap for tiering."""
    return is_complete() & col("market_cap").isNotNull()


def filter_eligible_quotes(quotes: DataFrame) -> DataFrame:
    """Normalise quotes and keep those eligible for a snapshot."""
    return normalise_quotes(quotes).filter(is_snapshot_eligible())


def parse_quote_timestamp() -> Column:
    """Parse ``last_updated`` at full precision, returning null if it is missing or invalid."""
    return parse_instant(col("last_updated"))


def has_invalid_timestamp() -> Column:
    """Return whether ``last_updated`` is present but cannot be parsed."""
    return col("last_updated").isNotNull() & parse_quote_timestamp().isNull()


def drop_incomplete_rows(quotes: DataFrame) -> DataFrame:
    """Drop rows without a price or a 24-hour change. Nulls in other columns are allowed."""
    return quotes.filter(is_complete())


def normalise_timestamps(quotes: DataFrame) -> DataFrame:
    """Replace the ``last_updated`` string with ``api_last_updated``, in UTC and truncated to milliseconds."""
    utc_time = to_utc_time(truncate_to_millis(parse_quote_timestamp()))
    parsed = quotes.withColumns(
        {"api_last_updated": utc_time, "bad_time": has_invalid_timestamp()}
    )
    return parsed.drop("last_updated")


def with_lineage(df: DataFrame, now: datetime) -> DataFrame:
    """Add lineage columns for the run id and the transformation time."""
    return df.withColumns(
        {
            "etl_run_id": col("ds").cast("string"),
            "etl_extracted_at": lit(format_utc_timestamp(now)),
        }
    )


def clean_rows(quotes: DataFrame, now: datetime) -> DataFrame:
    """Convert normalised quotes to snapshot rows: drop incomplete rows, convert times to UTC and add lineage."""
    return with_lineage(normalise_timestamps(drop_incomplete_rows(quotes)), now)


def clean_quotes(quotes: DataFrame, now: datetime) -> DataFrame:
    """Run all cleaning steps, converting source quotes to snapshot rows without a tier."""
    return clean_rows(normalise_quotes(quotes), now)
