"""Test that a salted join matches a regular join and distributes a skewed key without AQE."""

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from capstrata.llm.salting import salted_join
from tests.builders import settings
from tests.llm.corpus import sort_rows

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where 90% of rows have key 0 and a few have a null key."""
    key = when(col("id") % 10 > 0, 0).when(col("id") > 50, col("id") % 70)
    return spark.range(4000).withColumn("key", key)


@pytest.fixture(scope="module")
def side(spark):
    return spark.range(60).select(
        (col("id") % 50).alias("key"), col("id").alias("partner")
    )


def test_distributes_skewed_key_without_dropping_or_duplicating_rows(spark, rows, side):
    with settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = salted_join(
            rows,
            side,
            "key",
            rows.groupBy("key").agg(count("*").alias("length")),
            "id",
            100,
        )
        assert sort_rows(joined_df.collect()) == sort_rows(
            rows.join(side, "key").collect()
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.5 * sum(partition_sizes)


def test_incorrect_or_missing_key_counts_do_not_affect_result(spark, rows, side):
    incorrect_counts_df = spark.range(10, 30).select(
        col("id").alias("key"), lit(10**12).alias("length")
    )
    expected = sort_rows(rows.join(side, "key").collect())
    for key_counts_df in (incorrect_counts_df, incorrect_counts_df.filter("false")):
        assert (
            sort_rows(
                salted_join(rows, side, "key", key_counts_df, "id", 100).collect()
            )
            == expected
        )
