"""Track the best response for each page as the response log streams in."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct
from pyspark.sql.streaming import StreamingQuery

from capstrata import schemas
from capstrata.operators.pages import (
    RESPONSE_KEY,
    deduplicate_responses,
    get_distinct_bodies,
    is_usable_response,
    with_element_counts,
)
from capstrata.operators.runs import collect_distinct_dates
from capstrata.scratch import materialize, scratch_space
from capstrata.sources.dated import ArrivalLog, repartition_for_write
from capstrata.streaming.runner import start_stream

_KEY_SCHEMA = schemas.columns(
    schemas.RUN, page=schemas.BIGINT, response_id=schemas.BIGINT
)
_HEADER_SCHEMA = schemas.columns(
    _KEY_SCHEMA, fetched_at=schemas.INSTANT, n_elements=schemas.INT
)


class PageTable:
    """Metadata for all responses, plus the body of each one ever selected for a page, partitioned by date.

    A body is written only once, in the batch where its response is selected.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._headers = ArrivalLog(spark, f"{path}/responses", _HEADER_SCHEMA)
        self._bodies = ArrivalLog(
            spark, f"{path}/bodies", schemas.columns(_KEY_SCHEMA, body=schemas.STRING)
        )

    def choices(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return one row per page with its ``responses`` count and the selected response, if any was usable."""
        headers_df = self._headers.read(dates).drop("batch")
        counts_df = headers_df.groupBy("ds", "page").agg(
            count_distinct("response_id").alias("responses")
        )
        return counts_df.join(
            deduplicate_responses(headers_df.filter(is_usable_response())),
            ["ds", "page"],
            "left",
        )

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return ``choices`` joined with the ``body`` of each selected response."""
        selected_df = self.choices(dates)
        return selected_df.join(self._bodies.read(dates), RESPONSE_KEY, "left").select(
            *selected_df.columns, "body"
        )

    def apply(self, responses_df: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch. Bodies are written first, so readers never see a selected response without one."""
        with scratch_space(self.spark):
            headers_df = materialize(
                with_element_counts(responses_df).select(_HEADER_SCHEMA.names)
            )
            previous_df = (
                self._headers.read(collect_distinct_dates(headers_df))
                .filter(col("batch") < batch_id)
                .drop("batch")
            )
            selected_df = deduplicate_responses(
                headers_df.unionByName(previous_df).filter(is_usable_response())
            )
            newly_selected_df = selected_df.join(previous_df, RESPONSE_KEY, "left_anti")
            self._bodies.record(
                get_distinct_bodies(responses_df).join(
                    newly_selected_df, RESPONSE_KEY, "left_semi"
                ),
                batch_id,
            )
            self._headers.record(repartition_for_write(headers_df), batch_id)


def start_page_landing(
    responses_df: DataFrame,
    page_table: PageTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream responses into ``page_table``. Bodies are parsed once, on arrival, and never enter the state store."""
    return start_stream(responses_df, page_table.apply, checkpoint, interval)
