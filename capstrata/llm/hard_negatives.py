"""Exact hard negative mining for contrastive training, using one candidate ranking per anchor cluster.

The search follows MAXIMUS (Abuzaid et al., 2019). Anchors are clustered by direction. If every anchor
is within the angle ``spread`` of its cluster's centroid, then for a candidate ``x``::

    anchor . x  <=  |anchor| * |x| * cos(max(angle(x, centroid) - spread, 0))

Candidates are sorted by this upper bound once per cluster. Each anchor scans the sorted list and
stops early once the bound proves that no remaining candidate can enter its top k.

The vectors are materialized once, hash-partitioned by id, so duplicate vectors or a dominant label
cause no skew. They are not shuffled again. Instead, anchors are broadcast in batches of bounded
size. Each task processes its vectors block by block and emits only its top k matches across all
blocks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    floor,
    forall,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from capstrata.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_run_starts,
)
from capstrata.llm.tasks import Columns, map_partitions
from capstrata.operators.ordering import (
    first_row_per_group,
    top_n_per_group,
    with_row_number,
)
from capstrata.scratch import (
    early_shuffle_cleanup,
    materialize,
    scratch_space,
    new_scoped_scratch_path,
)

_MATCH_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
)
_RESULT_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

_KMEANS_ITERATIONS = 8
_MEMBER_BATCH_SIZE = 256
_FIRST_STEP, _LONGEST_STEP = 128, 2048
# Added to every cosine so that rounding errors can only extend a scan, never end it too early.
_BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MiningConfig:
    """Number of positives per anchor and negatives per positive.

    A negative must score between ``min_ratio`` and ``max_ratio`` times its positive's score. Lower
    scores give little training signal, and higher scores are likely to be false negatives.
    """

    positives: int = 5
    negatives: int = 10
    min_ratio: float = 0.3
    max_ratio: float = 0.9


@dataclass(frozen=True)
class BlockSizes:
    """Block, batch and cluster sizes. These do not affect the result.

    A candidate block holds at most ``components`` vector elements. An anchor batch has the same limit
    and at most ``anchors`` rows, which caps its broadcast at about 36 MB by default.
    """

    components: int = 4_000_000
    anchors: int = 20_000
    cluster_anchors: int = 64


def quantize_vector(vector: Column, scale: int = 256) -> Column:
    """Apply ``floor(scale * x)`` to each element. Return null if the vector or any element is null or non-finite."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(scale * x.cast("double"))))


def mine_hard_negatives(
    df: DataFrame,
    vector: Column,
    label: Column,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    blocks: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return triplets of ``anchor_id``, ``positive_id`` and ``negative_id`` with a 1-based ``rank`` and both scores.

    ``df`` must have a ``vec_id`` column, and ``vector`` must be an integer array. Candidates are
    ranked by descending inner product with the anchor, with ties broken by ascending id. Positives
    are the top-ranked other rows with the anchor's ``label``. Negatives are the top-ranked rows with
    a different label that score within the configured ratios. A positive with no such negative,
    including any with a score below 0, produces no output.

    Rows with a null id, label, vector or vector element are dropped. Shorter or empty vectors are
    zero-padded. Rows are deduplicated by id deterministically. Other columns are ignored, and the
    result is empty if there are no anchors. Vectors whose inner products could overflow 64 bits
    raise an error.
    """
    spark = df.sparkSession
    output_path = new_scoped_scratch_path(df.sparkSession)
    with scratch_space(spark), early_shuffle_cleanup(spark):
        vectors = materialize(_filter_and_deduplicate(df, vector, label, is_anchor))
        n_anchors, max_dim = vectors.agg(
            count_if("is_anchor"), F.max(size("vector"))
        ).first()
        block_rows = max(blocks.components // (max_dim or 1), 1)
        batch_rows = min(blocks.anchors, block_rows)
        anchors = materialize(
            _cluster_anchors(
                vectors.filter("is_anchor"), batch_rows, blocks.cluster_anchors
            )
        )
        for batch_id in range(max(-(-n_anchors // batch_rows), 1)):
            with scratch_space(spark):
                batch = anchors.filter(col("turn") == batch_id).drop("turn")
                _mine_anchor_batch(
                    batch, vectors.drop("is_anchor"), block_rows, config
                ).write.parquet(output_path, "append")
    return spark.read.schema(_RESULT_SCHEMA).parquet(output_path)


def _filter_and_deduplicate(
    df: DataFrame, vector: Column, label: Column, is_anchor: Column
) -> DataFrame:
    projected = df.select(
        col("vec_id").cast("long"),
        when(label.isNotNull(), xxhash64(label)).alias("label"),
        vector.cast("array<long>").alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    valid = projected.dropna().filter(forall("vector", lambda x: x.isNotNull()))
    return first_row_per_group(
        valid, ["vec_id"], [col("vector"), col("label"), col("is_anchor")]
    )


def _cluster_anchors(
    anchors: DataFrame, batch_rows: int, anchors_per_cluster: int
) -> DataFrame:
    """Assign each anchor to a batch (``turn``) of at most ``batch_rows`` rows and a ``cluster`` within that batch."""

    def assign_clusters(batch: pa.Table) -> pa.Table:
        batch = batch.take(np.argsort(splitmix64(batch["vec_id"].to_numpy())))
        cluster_ids = spherical_k_means(
            Vectors(batch).directions(), -(-len(batch) // anchors_per_cluster)
        )
        return batch.append_column("cluster", pa.array(cluster_ids, pa.int32()))

    numbered = with_row_number(anchors, [], [col("vec_id")], "place")
    batched = numbered.select(
        "vec_id", "label", "vector", expr(f"(place - 1) DIV {batch_rows}").alias("turn")
    )
    return batched.groupBy("turn").applyInArrow(
        assign_clusters, f"{batched.schema.toNullable().toDDL()}, cluster int"
    )


def _mine_anchor_batch(
    anchors: DataFrame, candidates: DataFrame, block_rows: int, config: MiningConfig
) -> DataFrame:
    """Find positives in one unbounded score range (*band*), then negatives in one band per positive."""

    def make_band(
        positive_id: Column, score: Column, low: Column, high: Column
    ) -> Column:
        fields = {
            "positive_id": positive_id,
            "positive_score": score,
            "low": low,
            "high": high,
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    unbounded_bands = array(make_band(lit(0), lit(0), lit(-(2**63)), lit(2**63 - 1)))
    positive_queries = anchors.withColumn("bands", unbounded_bands)
    positives = _find_top_k(
        positive_queries, candidates, block_rows, config.positives, same_label=True
    )
    low, high = (
        col("score") * lit(Decimal(str(ratio)))
        for ratio in (config.min_ratio, config.max_ratio)
    )
    bands = collect_list(make_band(col("vec_id"), col("score"), ceil(low), floor(high)))
    anchor_bands = positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        bands.alias("bands")
    )
    negatives = _find_top_k(
        anchors.join(anchor_bands, "vec_id"),
        candidates,
        block_rows,
        config.negatives,
        same_label=False,
    )
    return negatives.withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}
    )


def _find_top_k(
    anchors: DataFrame, candidates: DataFrame, block_rows: int, k: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` candidates and their ``rank`` for each of the ``bands`` in an anchor batch."""
    broadcast_anchors = anchors.sparkSession.sparkContext.broadcast(anchors.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return search_blocks(
            broadcast_anchors.value, iter_blocks(batches, block_rows), k, same_label
        )

    try:
        matches = map_partitions(candidates, search_partition, _MATCH_SCHEMA)
        order_by = [desc("score"), col("vec_id")]
        return materialize(
            top_n_per_group(matches, ["anchor_id", "positive_id"], order_by, k, "rank")
        )
    finally:
        broadcast_anchors.destroy()


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.Table]:
    """Rechunk ``batches`` into tables of ``block_rows`` rows. The last may be smaller, but none is empty."""
    buffered = []
    for batch in batches:
        remaining = pa.Table.from_batches([*buffered, batch])
        while len(remaining) >= block_rows:
            yield remaining[:block_rows]
            remaining = remaining[block_rows:]
        buffered = remaining.to_batches() if len(remaining) else []
    if buffered:
        yield pa.Table.from_batches(buffered)


class Vectors:
    """A table's ids, labels and vectors as NumPy arrays, with vectors zero-padded to the same dimension."""

    def __init__(self, table: pa.Table):
        self.ids = table["vec_id"].to_numpy()
        self.labels = table["label"].to_numpy()
        vectors = table["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        self.exact = np.zeros((len(lengths), lengths.max()), np.int64)
        self.exact[np.arange(lengths.max()) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        self.doubles = self.exact.astype(float)
        self.norms = np.linalg.norm(self.doubles, axis=1)

    def directions(self) -> np.ndarray:
        return _l2_normalize(self.doubles)

    def angles_to(self, direction: np.ndarray) -> np.ndarray:
        """Return each vector's angle to ``direction``. Zero vectors are treated as orthogonal to everything."""
        cosines = _inner_products(self.doubles, direction[None])[:, 0] / np.maximum(
            self.norms, 1
        )
        return np.arccos(cosines.clip(-1, 1))

    def scores(
        self, indices: np.ndarray, other: "Vectors", other_indices: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products. Doubles are much faster, and exact while all partial sums are below 2**53."""
        upper_bound = (
            self.norms[indices].max()
            * other.norms[other_indices].max()
            * (1 + _BOUND_TOLERANCE)
        )
        if upper_bound >= 2.0**63:
            raise OverflowError(
                "inner products could exceed 64 bits; quantize with a smaller scale"
            )
        if upper_bound >= 2.0**53:
            return _inner_products(self.exact[indices], other.exact[other_indices])
        return _inner_products(self.doubles[indices], other.doubles[other_indices])


def spherical_k_means(unit_vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return the cluster id of each unit vector, using farthest-first centroid initialization."""
    seed_indices = []
    max_similarity = np.where(unit_vectors.any(axis=1), -np.inf, np.inf)
    for _ in range(n_clusters):
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[seed_indices[-1]]
        )
    centroids = unit_vectors[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        cluster_ids = (unit_vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, cluster_ids, unit_vectors)
        centroids = _l2_normalize(sums)
    return cluster_ids


def rank_candidates_by_bound(
    members: Vectors, candidates: Vectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate indices and their score upper bounds for a unit-length cluster member, highest bound first."""
    centroid = _l2_normalize(members.directions().sum(axis=0, keepdims=True))[0]
    min_angles = np.maximum(
        candidates.angles_to(centroid) - members.angles_to(centroid).max(), 0
    )
    bounds = candidates.norms * (np.cos(min_angles) + _BOUND_TOLERANCE)
    order = np.argsort(-bounds)
    return order, bounds[order]


def search_blocks(
    anchors: pa.Table, blocks: Iterable[pa.Table], k: int, same_label: bool
) -> Iterator[Columns]:
    """Yield the top ``k`` candidates across all ``blocks`` for each band of each anchor.

    An anchor's matches so far set its pruning threshold for the next block, so its scans get shorter.
    """
    if not len(anchors):
        return
    anchors, clusters = anchors.sort_by("cluster"), []
    for start, stop in pairwise(
        [*find_run_starts(anchors["cluster"].to_numpy()), len(anchors)]
    ):
        chunks = (
            anchors[offset : min(offset + _MEMBER_BATCH_SIZE, stop)]
            for offset in range(start, stop, _MEMBER_BATCH_SIZE)
        )
        member_batches = [
            (Vectors(chunk), _BestInBands(chunk["bands"].combine_chunks(), k))
            for chunk in chunks
        ]
        clusters.append((Vectors(anchors[start:stop]), member_batches))
    for candidates in map(Vectors, blocks):
        for cluster, member_batches in clusters:
            order, bounds = rank_candidates_by_bound(cluster, candidates)
            for members, top_k in member_batches:
                _walk(members, top_k, candidates, order, bounds, same_label)
    yield from (
        top_k.columns(members.ids)
        for _, member_batches in clusters
        for members, top_k in member_batches
    )


def _walk(
    members: Vectors,
    top_k: "_BestInBands",
    candidates: Vectors,
    order: np.ndarray,
    bounds: np.ndarray,
    same_label: bool,
) -> None:
    """Scan the sorted candidates for all members at once, dropping each member once none of its bands can improve."""
    offset, step = 0, _FIRST_STEP
    while offset < len(order):
        thresholds = top_k.least_useful_scores()
        active = np.flatnonzero(members.norms * bounds[offset] >= thresholds)
        if not len(active):
            break
        chunk = order[offset : offset + step]
        scores = members.scores(active, candidates, chunk)
        row, column = np.nonzero(scores >= thresholds[active, None])
        member_idx = active[row]
        candidate_idx = chunk[column]
        mask = (
            members.labels[member_idx] == candidates.labels[candidate_idx]
        ) == same_label
        mask &= members.ids[member_idx] != candidates.ids[candidate_idx]
        top_k.offer(
            member_idx[mask],
            scores[row[mask], column[mask]].astype(np.int64),
            candidates.ids[candidate_idx[mask]],
        )
        offset = offset + step
        step = min(2 * step, _LONGEST_STEP)


class _BestInBands:
    """Running top ``k`` (score, id) pairs for each band of a set of anchors, and the minimum score to qualify."""

    def __init__(self, bands: pa.ListArray, k: int):
        self.k = k
        self.bands = bands.flatten()
        self.counts = bands.value_lengths().to_numpy()
        self.first_band = lengths_to_offsets(self.counts)[:-1]
        self.low, self.high = (
            self.bands.field("low").to_numpy().copy(),
            self.bands.field("high").to_numpy(),
        )
        self.held = np.zeros((3, 0), np.int64)

    def least_useful_scores(self) -> np.ndarray:
        return np.minimum.reduceat(self.low, self.first_band)

    def offer(
        self, anchor_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        counts = self.counts[anchor_idx]
        incoming = np.array(
            [
                concat_ranges(self.first_band[anchor_idx], counts),
                scores.repeat(counts),
                ids.repeat(counts),
            ]
        )
        band, score, _ = incoming
        entries = np.hstack(
            [
                self.held,
                incoming[:, (score >= self.low[band]) & (score <= self.high[band])],
            ]
        )
        band, score, _ = entries = entries[
            :, np.lexsort((entries[2], -entries[1], entries[0]))
        ]
        rank = np.arange(len(band)) - np.searchsorted(band, band) + 1
        self.low[band[rank == self.k]] = score[rank == self.k]
        self.held = entries[:, rank <= self.k]

    def columns(self, anchor_ids: np.ndarray) -> Columns:
        band, score, ids = self.held
        positives = {
            name: self.bands.field(name).take(band)
            for name in ("positive_id", "positive_score")
        }
        return {
            "anchor_id": anchor_ids[lengths_to_row_indices(self.counts)[band]],
            **positives,
            "vec_id": ids,
            "score": score,
        }


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    dim = min(left.shape[1], right.shape[1])
    return left[:, :dim] @ right[:, :dim].T


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
