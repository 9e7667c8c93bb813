"""From the log of the market service's responses to one ordered list of records per run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, posexplode, when

from capstrata.functions.json_text import extract_array_elements, array_length
from capstrata.operators.ordering import first_row_per_group, with_running_totals

HTTP_OK = 200

RESPONSE_KEY = ["ds", "page", "response_id"]


def with_element_counts(responses: DataFrame) -> DataFrame:
    """Add ``n_elements``: the length of a usable response's array, and null for any other.

    A response is usable if its status is 200 and its body is one complete JSON array.
    """
    return responses.withColumn(
        "n_elements", when(col("http_status") == HTTP_OK, array_length(col("body")))
    )


def is_usable_response() -> Column:
    """Whether a response with ``n_elements`` can stand for its page."""
    return col("n_elements").isNotNull()


def deduplicate_responses(counted: DataFrame) -> DataFrame:
    """One response per page: the last usable one, or an unusable one if the page never arrived."""
    preference = [is_usable_response().desc(), desc("fetched_at"), desc("response_id")]
    return first_row_per_group(counted, ["ds", "page"], preference)


def compute_page_totals(pages: DataFrame) -> DataFrame:
    """Per run, from its best responses: ``n_elements``, and as ``n_faults`` the pages that never arrived."""
    return pages.groupBy("ds").agg(
        F.sum("n_elements").alias("n_elements"),
        count_if(~is_usable_response()).alias("n_faults"),
    )


def get_distinct_bodies(responses: DataFrame) -> DataFrame:
    """The ``body`` of every answered response, once however often it was logged."""
    answered = responses.filter(col("http_status") == HTTP_OK).select(
        *RESPONSE_KEY, "body"
    )
    return first_row_per_group(answered, RESPONSE_KEY, [col("response_id")])


def pages_to_records(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Every element of the chosen ``pages``, unchecked, with ``src_pos`` counting from 0 through its run.

    Where a page starts follows from the lengths of the pages before it. That is settled without the
    bodies, which are only then taken from ``responses``. One shuffle both drops the copies of a
    response that was logged twice and brings it to its start.
    """
    running = with_running_totals(
        pages, ["ds"], [col("page")], {"elements_so_far": "n_elements"}
    )
    start = col("elements_so_far") - col("n_elements")
    starts = running.select(*RESPONSE_KEY, "n_elements", start.alias("start"))
    # Without the hint, bodies that compress well on disk could be mistaken for the small side.
    bodies = get_distinct_bodies(responses).join(
        starts.hint("shuffle_hash"), RESPONSE_KEY
    )
    elements = posexplode(extract_array_elements(col("body"), col("n_elements"))).alias(
        "pos", "record"
    )
    return bodies.select("ds", "page", "start", elements).select(
        "ds", (col("start") + col("pos")).alias("src_pos"), "page", "record"
    )
