"""Reports on the market service: response health, schema drift and quote freshness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    map_entries,
    unix_micros,
)

from capstrata.functions.json_text import (
    json_type,
    parse_object_entries,
    readable,
    parse_typed_fields,
)
from capstrata.functions.times import parse_instant
from capstrata.operators.ordering import exact_median
from capstrata.operators.pages import HTTP_OK, is_usable_response, with_element_counts
from capstrata.operators.runs import join_per_run
from capstrata.schemas import STRING
from capstrata.scratch import materialize

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_WEEK = 7 * 24 * _SECONDS_PER_HOUR


def summarise_response_health(responses: DataFrame) -> DataFrame:
    """Count each run's responses by outcome, and the pages that were retried or never fetched successfully.

    Response bodies are validated during the scan and dropped before the log rows are deduplicated.
    """
    status = col("http_status")
    outcomes = {
        "timeouts": status.isNull(),
        "http_errors": status != HTTP_OK,
        "bad_bodies": (status == HTTP_OK) & ~is_usable_response(),
        "usable": is_usable_response(),
    }
    page_stats = (
        with_element_counts(responses)
        .drop("body")
        .distinct()
        .groupBy("ds", "page")
        .agg(
            count("*").alias("responses"),
            *(
                count_if(condition).alias(outcome)
                for outcome, condition in outcomes.items()
            ),
            F.max("attempt").alias("attempts"),
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
        )
    )
    n_failed_pages = count_if(col("usable") == 0)
    return page_stats.groupBy("ds").agg(
        *(F.sum(name).alias(name) for name in ("responses", *outcomes)),
        count("*").alias("pages"),
        count_if(col("attempts") > 1).alias("retried_pages"),
        n_failed_pages.alias("dead_pages"),
        (n_failed_pages == 0).alias("complete"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Count object records per run, top-level key and JSON type, with the first and last dates seen.

    Fields that are added, removed or change type show up in ``share``, ``first_ds`` and ``last_ds``.
    """
    # Append a null-key sentinel entry to every object, so that the same pass also counts the objects.
    sentinel = expr(
        "array(struct(CAST(NULL AS string) AS key, CAST(NULL AS variant) AS value))"
    )
    entries = records.select(
        "ds",
        inline(concat(map_entries(parse_object_entries(readable("record"))), sentinel)),
    )
    counts = materialize(
        entries.groupBy(
            "ds",
            col("key").alias("json_key"),
            json_type(col("value")).alias("json_type"),
        ).agg(count("*").alias("n_records"))
    )
    is_sentinel = col("json_key").isNull()
    object_counts = counts.filter(is_sentinel).select(
        "ds", col("n_records").alias("n_objects")
    )
    field_window = Window.partitionBy("json_key", "json_type")
    return join_per_run(counts.filter(~is_sentinel), object_counts).select(
        "ds",
        "json_key",
        "json_type",
        "n_records",
        (col("n_records") / col("n_objects")).alias("share"),
        F.min("ds").over(field_window).alias("first_ds"),
        F.max("ds").over(field_window).alias("last_ds"),
    )


def summarise_quote_ages(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarise each run's quote ages, in seconds, as of the run's ``started_at``."""
    # Only a JSON string can parse as a valid timestamp.
    last_updated = parse_typed_fields(readable("record"), {"last_updated": STRING})[
        "last_updated"
    ]
    with_start = join_per_run(records, runs.select("ds", "started_at"))
    age_micros = unix_micros("started_at") - unix_micros(parse_instant(col("text")))
    ages = materialize(
        with_start.withColumn("text", last_updated).select(
            "ds", (age_micros / 1e6).alias("age")
        )
    )
    age = col("age")
    counts = ages.groupBy("ds").agg(
        count("*").alias("n_records"),
        count_if(age.isNull()).alias("no_time"),
        count_if(age < 0).alias("in_future"),
        count_if(age > _SECONDS_PER_HOUR).alias("over_hour"),
        count_if(age > _SECONDS_PER_WEEK).alias("over_week"),
        F.max(age).alias("max_age"),
    )
    medians = exact_median(ages, ["ds"], "age", "median_age")
    return counts.join(medians, "ds", "left").select(
        *counts.columns[:-1], "median_age", "max_age"
    )
