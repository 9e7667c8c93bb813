"""Update each run's quality check (QC) result as its quotes stream in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when
from pyspark.sql.streaming import StreamingQuery

from capstrata import schemas
from capstrata.operators.cleaning import is_snapshot_eligible, normalise_quotes
from capstrata.operators.quality import has_invalid_price
from capstrata.schemas import BIGINT
from capstrata.sources.dated import ArrivalLog, RunTable, repartition_for_write
from capstrata.streaming.runner import start_stream

_COUNTS_SCHEMA = schemas.columns(
    schemas.RUN, id=schemas.STRING, n_rows=BIGINT, kept_rows=BIGINT, bad_prices=BIGINT
)
_QC_RESULT_SCHEMA = schemas.columns(
    schemas.RUN,
    n_rows=BIGINT,
    kept_rows=BIGINT,
    duplicates=BIGINT,
    bad_prices=BIGINT,
    qc_passed=schemas.BOOLEAN,
)


def get_qc_result_table(spark: SparkSession, path: str) -> RunTable:
    """Return the table with one row per run, holding its running counts and current QC result."""
    return RunTable(spark, path, _QC_RESULT_SCHEMA)


def start_quality_monitor(
    quotes_df: DataFrame,
    qc_result_table: RunTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates ``qc_result_table``, detecting a run's duplicate ids across all batches.

    Each batch is aggregated to one row of counts per run and id. Unlike a streaming ``dropDuplicates``,
    this combines duplicates before the shuffle and keeps the ids of old runs in files, not the state store.
    """
    arrival_log = ArrivalLog(
        qc_result_table.spark, f"{checkpoint}/arrivals", _COUNTS_SCHEMA
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_dates = arrival_log.record(
            repartition_for_write(_aggregate_quality_counts(batch_df)), batch_id
        )
        qc_result_table.replace(_evaluate_quality(arrival_log.read(affected_dates)))

    return start_stream(quotes_df, write_batch, checkpoint, interval)


def _aggregate_quality_counts(quotes_df: DataFrame) -> DataFrame:
    return (
        normalise_quotes(quotes_df)
        .groupBy("ds", "id")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_snapshot_eligible()).alias("kept_rows"),
            count_if(is_snapshot_eligible() & has_invalid_price()).alias("bad_prices"),
        )
    )


def _evaluate_quality(counts_df: DataFrame) -> DataFrame:
    eligible_id_count = count_distinct(when(col("kept_rows") > 0, struct("id")))
    totals_df = counts_df.groupBy("ds").agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "kept_rows", "bad_prices")),
        (F.sum("kept_rows") - eligible_id_count).alias("duplicates"),
    )
    return totals_df.withColumn(
        "qc_passed", (col("duplicates") == 0) & (col("bad_prices") == 0)
    )
