"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Word n-grams are hashed into buckets. A bucket's *log ratio* is the log of its relative frequency in
the target divided by that in the corpus, so the model is a single array, and a document's weight is
the mean log ratio of its features. Adding Gumbel noise to the weights and taking the top scores
samples without replacement. All values are fixed-point integers in thousandths, so summation order
cannot affect a rank.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    floor,
    lit,
    log,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from capstrata.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from capstrata.llm.regular_sampling import SortSizes, with_exact_rank
from capstrata.llm.tasks import (
    Columns,
    map_partitions,
    apply_text_udf,
    row_key,
    slice_batches,
    select_text_columns,
    sanitize_text,
)
from capstrata.llm.words import NOT_ALPHANUMERIC, WordBatch
from capstrata.operators.ordering import first_row_per_group
from capstrata.scratch import materialize, result_only

_FIXED_POINT_SCALE = 1000
_CRC_TABLE_BYTES = 32


@dataclass(frozen=True)
class ResamplingConfig:
    """Feature and sampling settings. ``share`` is the fraction sampled of documents with at least ``min_words``."""

    share: float = 0.25
    min_words: int = 20
    longest_gram: int = 2
    buckets: int = 10_000
    seed: int = 7

    def __post_init__(self) -> None:
        if not 0 <= self.share <= 1 or min(self.longest_gram, self.buckets) < 1:
            raise ValueError(
                "the share must lie between 0 and 1, and features need a word and a bucket"
            )


def compute_bucket_log_ratios(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> np.ndarray:
    """Compute each bucket's log ratio in thousandths, rounded down, from all texts in both DataFrames.

    Add-one smoothing is applied to both sides, so either DataFrame may be empty.
    """
    corpus_counts, target_counts = (
        _count_features_by_bucket(df, config) + 1.0 for df in (docs, target)
    )
    return np.floor(
        _FIXED_POINT_SCALE
        * np.log(
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
    ).astype(np.int64)


def rank_by_importance(
    docs: DataFrame,
    log_ratios: np.ndarray,
    config: ResamplingConfig = ResamplingConfig(),
    sort_sizes: SortSizes = SortSizes(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and 1-based ``rank`` (null if not sampled).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A null
    or empty text has no features and a weight of 0. The noise depends only on the seed and the id,
    and ties are broken by ascending id. A null id is hashed as an empty string for the noise and
    sorts last. Duplicate rows are counted and ranked separately. ``row_key`` lets
    ``get_sampled_documents`` join each result row back to its document.
    """

    def compute_weights(texts: pa.Array) -> Columns:
        features = list(hash_ngram_features(texts, config))
        n_features = sum(counts for _, counts in features)
        total = sum(
            row_sums(log_ratios[buckets], lengths_to_offsets(counts))
            for buckets, counts in features
        )
        return {
            "n_words": features[0][1],
            "n_features": n_features,
            "weight": total // np.maximum(n_features, 1),
        }

    def compute() -> DataFrame:
        measures = apply_text_udf(
            compute_weights, "n_words long, n_features long, weight long"
        )
        weighted = select_text_columns(docs).select(
            "doc_id", row_key().alias("row_key"), measures.alias("measures")
        )
        score = col("measures.weight") + _gumbel_noise(config.seed)
        scored = materialize(
            weighted.select("doc_id", "row_key", "measures.*", score.alias("score"))
        )
        is_eligible = col("n_words") >= config.min_words
        eligible = scored.filter(is_eligible)
        sample_size = int(Fraction(str(config.share)) * eligible.count())
        ranked = with_exact_rank(
            eligible, [-col("score"), col("doc_id"), col("row_key")], sort_sizes
        )
        ranking = ranked.select(
            "row.*", when(col("rank") <= sample_size, col("rank")).alias("rank")
        )
        return ranking.unionByName(
            scored.filter(~is_eligible), allowMissingColumns=True
        )

    return result_only(docs.sparkSession, compute)


def get_sampled_documents(docs: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return the ``rank`` and document columns (as the struct ``row``) of each row ``rank_by_importance`` sampled."""
    sampled = ranking.filter(col("rank").isNotNull()).select(
        "doc_id", "row_key", "rank"
    )
    keyed = select_text_columns(docs, struct("*").alias("row")).withColumn(
        "row_key", row_key()
    )
    join_key = struct("doc_id", "row_key").alias("identity")
    deduplicated = first_row_per_group(
        keyed.select(join_key, "row"), ["identity"], [xxhash64(to_json("row"))]
    )
    return (
        sampled.select(join_key, "rank")
        .join(deduplicated, "identity")
        .select("rank", "row")
    )


def hash_ngram_features(
    texts: pa.Array, config: ResamplingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bucket of every n-gram and the n-gram count of each text, for each n starting at 1.

    The bucket comes from the CRC-32 of the n-gram's space-joined words. Only distinct words are hashed
    directly. CRC is linear, so an n-gram's checksum can be combined from the checksums of its parts.
    """
    words = WordBatch(texts, NOT_ALPHANUMERIC, lower=True)
    vocabulary, word_ids = words.spellings()
    word_crcs = np.fromiter(
        map(zlib.crc32, vocabulary.to_numpy(zero_copy_only=False)), np.uint32
    )[word_ids]
    checksums = word_crcs
    lengths = words.ends - words.starts
    for prefix_len in range(config.longest_gram):
        if prefix_len:
            prefix_crcs = _shift_crcs(
                checksums[:-1], np.ones_like(lengths[prefix_len:])
            ) ^ np.uint32(zlib.crc32(b" "))
            checksums = (
                _shift_crcs(prefix_crcs, lengths[prefix_len:]) ^ word_crcs[prefix_len:]
            )
        counts = np.maximum(words.counts - prefix_len, 0)
        yield checksums[
            concat_ranges(words.offsets[:-1], counts)
        ] % config.buckets, counts


def _shift_crc(checksum: int, n_bytes: int) -> int:
    """Shift a prefix's checksum so that XOR with the checksum of an ``n_bytes`` suffix gives the combined CRC."""
    zeros = bytes(n_bytes)
    return zlib.crc32(zeros, checksum) ^ zlib.crc32(zeros)


# Precomputed CRC shifts for each of a checksum's four bytes, indexed by short suffix length and byte value.
_CRC_SHIFT_TABLE = np.array(
    [
        [
            _shift_crc(value << shift, n)
            for n in range(_CRC_TABLE_BYTES)
            for value in range(256)
        ]
        for shift in (0, 8, 16, 24)
    ],
    np.uint32,
)


def _shift_crcs(checksums: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    offsets = 256 * np.minimum(n_bytes, _CRC_TABLE_BYTES - 1)
    shifted = np.zeros_like(checksums)
    for byte_idx, table in enumerate(_CRC_SHIFT_TABLE):
        shifted ^= table[offsets + (checksums >> 8 * byte_idx & 255)]
    fallback_idx = np.flatnonzero(n_bytes >= _CRC_TABLE_BYTES)
    shifted[fallback_idx] = list(
        map(
            _shift_crc, checksums[fallback_idx].tolist(), n_bytes[fallback_idx].tolist()
        )
    )
    return shifted


def _count_features_by_bucket(df: DataFrame, config: ResamplingConfig) -> np.ndarray:
    """Count features per bucket. Each task pre-aggregates, so it shuffles at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(config.buckets, np.int64)
        for batch in slice_batches(batches):
            for buckets, _ in hash_ngram_features(batch["text"], config):
                counts += np.bincount(buckets, minlength=config.buckets)
        yield {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_partitions(
        df.select(sanitize_text().alias("text")),
        count_partition,
        "bucket int, count long",
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    counts = np.zeros(config.buckets, np.int64)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return counts


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(digest.substr(1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-_FIXED_POINT_SCALE * log(-log(uniform)))
