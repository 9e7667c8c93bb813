"""Salted joins for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from capstrata.llm.tasks import get_shuffle_partitions
from capstrata.operators.runs import broadcast_if_small, pin_to_driver

# Caps the broadcast size. Any key outside the N most frequent accounts for less than 1/N of the rows.
_MAX_SALTED_KEYS = 100_000
_SALTS_PER_TASK = 4


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_key: str,
    key_counts: DataFrame,
    salt_by: str,
    rows_per_salt: int,
) -> DataFrame:
    """Inner join on ``join_key``, distributing hot keys across tasks by a hash of ``salt_by``.

    The ``length`` column of ``key_counts`` is each key's row count in ``skewed_df``. A hot key gets one salt
    per ``rows_per_salt`` rows, and its rows in ``other_df`` are replicated for each salt. No other rows are
    replicated, and the result matches an unsalted join even if the counts are inaccurate.
    """
    salts_per_key = least(
        ceil(col("length") / rows_per_salt),
        lit(_SALTS_PER_TASK * get_shuffle_partitions(skewed_df.sparkSession)),
    )
    hot_keys = (
        key_counts.filter(col("length") > rows_per_salt)
        .orderBy(desc("length"))
        .limit(_MAX_SALTED_KEYS)
    )
    salt_counts = broadcast_if_small(
        pin_to_driver(
            hot_keys.select(join_key, salts_per_key.cast("int").alias("_salt"))
        )
    )
    n_salts = coalesce("_salt", lit(1))
    salted_df = skewed_df.join(salt_counts, join_key, "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), n_salts).cast("int")
    )
    replicated_df = other_df.join(salt_counts, join_key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "_salt"]).drop("_salt")
