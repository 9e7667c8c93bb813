"""Alerts for assets whose market cap crosses the tier threshold, updated as rows are published."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, when
from pyspark.sql.streaming import StreamingQuery

from capstrata import schemas
from capstrata.operators.ordering import first_row_per_group
from capstrata.scratch import materialize, scratch_space
from capstrata.settings import HIGHCAP_THRESHOLD
from capstrata.sources.dated import ArrivalLog, repartition_for_write
from capstrata.sources.versioned import KeyedTable
from capstrata.streaming.runner import start_stream

_MARKET_CAP_SCHEMA = schemas.columns(
    id=schemas.STRING, ds=schemas.DATE, market_cap=schemas.DOUBLE
)
_ALERT_SCHEMA = schemas.columns(
    id=schemas.STRING,
    ds=schemas.DATE,
    direction=schemas.STRING,
    market_cap=schemas.DOUBLE,
    prev_ds=schemas.DATE,
    prev_cap=schemas.DOUBLE,
)


class AlertTable(KeyedTable):
    """One row per threshold crossing. A retracted alert is stored as a tombstone with a null direction."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, _ALERT_SCHEMA, ["id", "ds"])

    def read(self) -> DataFrame:
        """Return the active alerts, excluding tombstones."""
        return super().read().filter(col("direction").isNotNull())


def start_crossing_alerts(
    snapshots_df: DataFrame,
    alert_table: AlertTable,
    checkpoint: str,
    threshold: float = HIGHCAP_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Detect crossings by comparing each row with its id's previous row by date, regardless of arrival order.

    A row can affect only its own alert and the next row's, so only those are written.
    An in-order row needs just the asset's latest stored row. The full history is read only for
    assets with a late row, which may add, update or retract an alert.
    """
    spark = snapshots_df.sparkSession
    history_log = ArrivalLog(spark, f"{checkpoint}/history", _MARKET_CAP_SCHEMA)
    latest_table = KeyedTable(spark, f"{checkpoint}/newest", _MARKET_CAP_SCHEMA, ["id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_dates = history_log.record(
            repartition_for_write(
                batch_df.filter(col("id").isNotNull()).select(_MARKET_CAP_SCHEMA.names)
            ),
            batch_id,
        )
        incoming_df = (
            history_log.read(affected_dates)
            .filter(col("batch") == batch_id)
            .drop("batch")
        )
        with scratch_space(spark):
            earliest_dates_df = incoming_df.groupBy("id").agg(
                F.min("ds").alias("earliest")
            )
            latest_df = materialize(latest_table.read().join(earliest_dates_df, "id"))
            previous_df, late_assets_df = latest_df.filter("ds < earliest").drop(
                "earliest"
            ), latest_df.filter("ds >= earliest")
            if has_late_rows := not late_assets_df.isEmpty():
                history_df = (
                    history_log.read().filter(col("batch") < batch_id).drop("batch")
                )
                previous_df = previous_df.unionByName(
                    history_df.join(late_assets_df, "id", "left_semi")
                )
            affected_df = _detect_crossings(previous_df, incoming_df, threshold)
            changes_df = affected_df.filter(col("direction").isNotNull())
            if has_late_rows:
                retracted_df = affected_df.filter(col("direction").isNull()).join(
                    alert_table.read(), ["id", "ds"], "left_semi"
                )
                changes_df = changes_df.unionByName(retracted_df)
            # Write the alerts first: once ``latest_table`` includes a batch, a replay cannot recompute them.
            alert_table.apply(changes_df, batch_id)
            latest_table.apply(
                first_row_per_group(
                    incoming_df.unionByName(latest_df.drop("earliest")),
                    ["id"],
                    [desc("ds")],
                ),
                batch_id,
            )

    return start_stream(snapshots_df, write_batch, checkpoint, interval)


def _detect_crossings(
    previous_df: DataFrame, incoming_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the incoming rows and their immediate successors, with ``direction`` set on threshold crossings."""
    combined_df = previous_df.withColumn("is_new", lit(False)).unionByName(
        incoming_df.withColumn("is_new", lit(True))
    )
    asset_window = Window.partitionBy("id").orderBy("ds", "market_cap")
    lagged_df = combined_df.withColumns(
        {
            "prev_ds": lag("ds").over(asset_window),
            "prev_cap": lag("market_cap").over(asset_window),
            "follows_new": lag("is_new").over(asset_window),
        }
    )
    is_highcap = col("market_cap") >= threshold
    was_highcap = col("prev_cap") >= threshold
    direction = when(is_highcap & ~was_highcap, "up").when(
        was_highcap & ~is_highcap, "down"
    )
    return (
        lagged_df.filter("is_new OR follows_new")
        .withColumn("direction", direction)
        .select(_ALERT_SCHEMA.names)
    )
