"""Tables backed by stateful streaming aggregations.

Each aggregation below is a plain ``groupBy`` that also works on a batch DataFrame. The aggregates
are order-independent and combine map-side, so a hot key costs one state row and late rows need no
watermark. Use ``start_aggregate_upsert`` to write any of them to a table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from capstrata.functions.times import truncate_to_millis
from capstrata.operators.cleaning import normalise_quotes, parse_quote_timestamp
from capstrata.sources.versioned import KeyedTable
from capstrata.streaming.runner import start_stream


def get_aggregate_table(
    aggregate_df: DataFrame, key_cols: Sequence[str], path: str
) -> KeyedTable:
    """Return the table at ``path`` that stores an aggregate keyed by ``key_cols``."""
    return KeyedTable(aggregate_df.sparkSession, path, aggregate_df.schema, key_cols)


def start_aggregate_upsert(
    aggregate_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table``, writing only the keys that each batch changes."""
    return start_stream(
        aggregate_df, table.apply, checkpoint, interval, output_mode="update"
    )


def distinct_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes by id and millisecond timestamp, since stale quotes repeat across runs.

    The price comes from the first occurrence. Rows without an id or a valid timestamp are ignored.
    """
    valid_df = _filter_valid_quotes(quotes, truncate_to_millis(parse_quote_timestamp()))
    first_seen = F.min(struct("ds", "src_pos", "current_price"))
    return valid_df.groupBy("id", "quoted_at").agg(
        count("*").alias("times_seen"),
        first_seen["ds"].alias("first_ds"),
        F.max("ds").alias("last_ds"),
        first_seen["current_price"].alias("current_price"),
    )


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return each id's latest quote with a positive price, by event time rather than arrival order."""
    priced_df = _filter_valid_quotes(quotes, parse_quote_timestamp()).filter(
        col("current_price") > 0
    )
    quote = struct(
        "quoted_at",
        "ds",
        "src_pos",
        "symbol",
        "current_price",
        "total_volume",
        "market_cap",
    )
    return (
        priced_df.groupBy("id")
        .agg(F.max(quote).alias("newest"))
        .select("id", "newest.*")
    )


def _filter_valid_quotes(quotes: DataFrame, quoted_at: Column) -> DataFrame:
    timestamped_df = normalise_quotes(quotes).withColumn("quoted_at", quoted_at)
    return timestamped_df.filter(col("id").isNotNull() & col("quoted_at").isNotNull())
