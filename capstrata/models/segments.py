"""Segments of assets by size, trading activity and price movement: finer than the two tiers."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    log10,
    stddev_pop,
    struct,
)

from capstrata.operators.assets import drop_null_ids
from capstrata.scratch import materialize

FEATURES = ("log_cap", "log_volume", "log_move")

_ASSETS_PER_PARTITION = 100_000
_MIN_PARTITIONS = 4

# Means of equal logarithms can spread by this much through rounding alone.
_ROUNDING_TOLERANCE = 1e-12


def build_asset_features(snapshots: DataFrame) -> DataFrame:
    """Per asset, over its rows with a positive cap and volume: the mean logarithm of each trait."""
    traded = drop_null_ids(snapshots).filter(
        (col("market_cap") > 0) & (col("total_volume") > 0)
    )
    return traded.groupBy("id").agg(
        avg(log10("market_cap")).alias("log_cap"),
        avg(log10("total_volume")).alias("log_volume"),
        avg(log10(1 + F.abs("price_change_pct_24h"))).alias("log_move"),
    )


def segment_assets(
    snapshots: DataFrame, n_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster the assets by k-means on standardised features, numbering segments from small to large.

    The seeding of k-means draws partition by partition. The assets are therefore laid out by id and
    by their number alone, so the segments depend neither on file layout nor on cluster size.
    """
    assets = materialize(build_asset_features(snapshots))
    stats = assets.agg(
        count("*").alias("n_assets"),
        *(
            struct(avg(name).alias("mean"), stddev_pop(name).alias("spread")).alias(
                name
            )
            for name in FEATURES
        ),
    ).first()
    scaled = [
        (col(name) - stats[name].mean) / stats[name].spread
        for name in FEATURES
        if stats.n_assets and stats[name].spread > _ROUNDING_TOLERANCE
    ]
    if not scaled:
        return assets.withColumn("segment", lit(0))
    partitions = max(_MIN_PARTITIONS, ceil(stats.n_assets / _ASSETS_PER_PARTITION))
    point = array_to_vector(array(*scaled)).alias("features")
    training = (
        assets.repartition(partitions, "id").sortWithinPartitions("id").select(point)
    )
    model = KMeans(k=n_segments, seed=seed, maxIter=30, tol=0.01).fit(training)

    centres = sorted(centre.tolist() for centre in model.clusterCenters())
    distances = array(
        *(
            sum((x - at) * (x - at) for x, at in zip(scaled, centre, strict=True))
            for centre in centres
        )
    )
    nearest = array_position(col("distances"), array_min("distances")) - 1
    return assets.withColumn("distances", distances).select(
        "id", *FEATURES, nearest.cast("int").alias("segment")
    )
