"""Add group aggregates to rows without a window, which would send a whole group to one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

_NUM_SALT_BUCKETS = 256


def with_group_aggregates(
    df: DataFrame, key: str, salt_column: str, *aggregates: Column
) -> DataFrame:
    """Add per-``key`` aggregates to every row, using a salted join to handle skew.

    Rows are salted by a hash of ``salt_column``. Each group's aggregates are replicated only for the
    salt values present in that group, so small groups incur no extra cost.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(salt_column), lit(_NUM_SALT_BUCKETS)))
    aggregated = salted.groupBy(key).agg(
        *aggregates, collect_set("_salt").alias("_salt")
    )
    replicated = aggregated.withColumn("_salt", explode("_salt"))
    return salted.join(replicated, [key, "_salt"]).drop("_salt")
