"""Detect exact or edited copies of benchmark items in training documents using seeded alignment.

Items are split into overlapping segments and documents into overlapping passages, so no step
depends on the length of either. A passage and a segment form a candidate pair if the passage contains
one of the segment's rare n-grams. Each pair is then scored by word-level Smith-Waterman alignment.

An n-gram is rare if its words are unlikely to co-occur by chance, given their corpus frequencies.
The n-gram's observed frequency is ignored, since the most widely leaked items would otherwise lose
their seeds. Skip-grams with regular gaps are also used on both sides, so a copy with every third
word substituted, inserted or deleted still shares some seeds.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)

from capstrata.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    combine_hashes,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from capstrata.llm.tasks import (
    Columns,
    map_partitions,
    map_slices,
    row_key,
    select_text_columns,
    sanitize_text,
)
from capstrata.llm.words import WordBatch, tokenize_words
from capstrata.operators.runs import materialize_join_side
from capstrata.scratch import materialize, result_only

# Chunks overlap by 50%, so any span of up to half the chunk size is fully contained in one chunk.
SEGMENT_WORDS = 64
PASSAGE_WORDS = 256

_MATCH, _MISMATCH, _GAP = 2, 1, 1
_BLOOM_FILTER_BITS = 1 << 26
_PAIR_BATCH_SIZE = 512

# Scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

# Offsets of an n-gram's words relative to its first word.
SeedShape = Sequence[int]


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for selecting seeds and flagging alignments as contamination.

    A segment's seeds are its n-grams with a per-position probability of at most ``max_seed_chance``,
    and always include the rarest 25%. An alignment scores +2 per matching word and -1 per substitution,
    insertion or deletion. It is flagged if it reaches both ``min_score`` of the segment's maximum score and
    the score of ``min_words`` matches, if it reaches the score of ``enough_words`` matches, or if it is exact.
    """

    seed_words: int = 3
    max_seed_chance: float = 2.0**-26
    min_score: float = 0.5
    min_words: int = 8
    enough_words: int = 20

    def shapes(self) -> list[SeedShape]:
        """Return the seed shapes: consecutive words, two of every three words, and every other word."""
        positions = range(self.seed_words)
        return [
            list(positions),
            [n + n // 2 for n in positions],
            [2 * n for n in positions],
        ]


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Flag whether each document is ``contaminated`` by ``benchmark`` (item_id, text).

    ``item_ids`` is the sorted list of matched items. ``score`` (0 to 1), ``first_word`` and
    ``last_word`` describe the best match, with ties going to the earliest. A clean document has no
    items, a score of 0 and null positions. Words are case-insensitive runs of letters and digits,
    or single characters in scripts without spaces.

    An item shorter than a seed matches wherever it appears in full, so exclude answers such as "yes"
    from the benchmark. An item with a null ID flags documents but is not listed in ``item_ids``.
    Null or empty items match nothing, and null or empty documents are clean.
    """
    matches = _detect_contamination_by_row(docs, benchmark, rules)
    return (
        select_text_columns(docs)
        .select("doc_id", row_key().alias("row"))
        .join(matches, "row", "left")
        .select(
            "doc_id",
            col("best").isNotNull().alias("contaminated"),
            coalesce("best.score", lit(0.0)).alias("score"),
            coalesce("item_ids", array()).alias("item_ids"),
            "best.first_word",
            "best.last_word",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` flags, preserving all columns."""
    contaminated_keys = materialize_join_side(
        _detect_contamination_by_row(docs, benchmark, rules).select("row")
    )
    keyed_docs = select_text_columns(docs, struct("*").alias("whole")).select(
        row_key().alias("row"), "whole"
    )
    return keyed_docs.join(contaminated_keys, "row", "left_anti").select("whole.*")


def _detect_contamination_by_row(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    def compute() -> DataFrame:
        texts = select_text_columns(docs).select(row_key().alias("row"), "text")
        segments = materialize(_segment_benchmark(benchmark))
        seeds = materialize_join_side(_select_rare_seeds(segments, texts, rules))
        short_lengths = (
            segments.select(size("hashes"))
            .filter(size("hashes") < rules.seed_words)
            .distinct()
            .collect()
        )
        shapes = [*rules.shapes(), *(range(length) for length, in short_lengths)]
        passages = materialize(
            _find_candidate_passages(texts, _BloomFilter(seeds), shapes)
        )
        candidates = (
            passages.select("row", "start", explode("seeds").alias("hash"))
            .join(seeds, "hash")
            .select("row", "start", "segment")
            .distinct()
        )
        item_words = materialize_join_side(
            segments.select("segment", "item_id", "item_words")
        )
        pairs = candidates.join(passages.drop("seeds"), ["row", "start"]).join(
            item_words, "segment"
        )
        schema = "row long, item_id long, points int, perfect int, first_word long, last_word long"
        raw_score = col("points")
        max_score = col("perfect")
        threshold = greatest(rules.min_score * max_score, lit(_MATCH * rules.min_words))
        matches = map_partitions(pairs, _align_pairs, schema).filter(
            raw_score >= least(threshold, max_score, lit(_MATCH * rules.enough_words))
        )
        score = raw_score / max_score
        span = ("first_word", "last_word")
        best_match = min_by(struct(score.alias("score"), *span), struct(-score, *span))
        return matches.groupBy("row").agg(
            best_match.alias("best"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )

    return result_only(docs.sparkSession, compute)


class _BloomFilter:
    """Fixed-size Bloom filter on a table's ``hash`` column, used to prefilter joins. Allows a few false positives."""

    def __init__(self, table: DataFrame):
        hash_halves = table.select(
            explode(array("hash", shiftrightunsigned("hash", 32))).alias("half")
        )
        bit_index = pmod("half", lit(_BLOOM_FILTER_BITS))
        cells = hash_halves.select(
            shiftright(bit_index, 6).alias("cell"),
            (bit_index % 64).cast("int").alias("bit"),
        )
        bitmasks = (
            cells.groupBy("cell")
            .agg(bit_or(expr("shiftleft(1L, bit)")).alias("bits"))
            .toArrow()
        )
        self.cells = np.zeros(_BLOOM_FILTER_BITS // 64, np.uint64)
        self.cells[bitmasks["cell"].to_numpy()] = (
            bitmasks["bits"].to_numpy().view(np.uint64)
        )

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        indices = np.flatnonzero(self._is_set(hashes))
        return indices[self._is_set(hashes[indices] >> np.uint64(32))]

    def _is_set(self, hash_halves: np.ndarray) -> np.ndarray:
        bits = hash_halves & np.uint64(_BLOOM_FILTER_BITS - 1)
        return (
            self.cells[(bits >> np.uint64(6)).view(np.int64)] >> (bits & np.uint64(63))
            & np.uint64(1)
        ).astype(bool)


class _OverlappingChunks:
    """Texts split into chunks of ``chunk_size`` words with 50% overlap. The last chunk is aligned to the text's end."""

    def __init__(self, texts: pa.Array, chunk_size: int):
        words = _split_words(texts)
        stride = chunk_size // 2
        counts = np.where(
            words.counts > 0,
            -(-np.maximum(words.counts - chunk_size, 0) // stride) + 1,
            0,
        )
        self.text = lengths_to_row_indices(counts)
        self.lengths = np.minimum(words.counts[self.text], chunk_size)
        self.starts = np.minimum(
            stride * concat_ranges(np.zeros_like(counts), counts),
            words.counts[self.text] - self.lengths,
        )
        self.hashes, self.first_words = (
            words.hashes(),
            words.offsets[self.text] + self.starts,
        )

    def words(self, indices=slice(None)) -> pa.Array:
        """Encode the selected chunks as binary, with one 32-bit hash per word."""
        lengths = self.lengths[indices]
        word_hashes = self.hashes[
            concat_ranges(self.first_words[indices], lengths)
        ].astype(np.uint32)
        return to_binary_array(word_hashes.tobytes(), 4 * lengths_to_offsets(lengths))


def _split_words(texts: pa.Array) -> WordBatch:
    return tokenize_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


def _gather_ngram_values(values: np.ndarray, shape: SeedShape) -> list[np.ndarray]:
    """Return one array per offset in ``shape``, holding that offset's value for every n-gram in ``values``."""
    n_starts = max(len(values) - shape[-1], 0)
    return [values[offset : offset + n_starts] for offset in shape]


def _hash_ngrams(hashes: np.ndarray, shape: SeedShape) -> np.ndarray:
    """Hash each n-gram of the given shape. The hash depends on the words, not on the gaps between them."""
    columns = _gather_ngram_values(hashes, shape)
    return combine_hashes(columns, len(columns[0]))


def _segment_benchmark(benchmark: DataFrame) -> DataFrame:
    def split_segments(batch: pa.RecordBatch) -> Columns:
        chunks = _OverlappingChunks(batch["text"], SEGMENT_WORDS)
        hashes = chunks.hashes[concat_ranges(chunks.first_words, chunks.lengths)]
        return {
            "item_id": batch["item_id"].take(chunks.text),
            "item_words": chunks.words(),
            "hashes": to_list_array(hashes.view(np.int64), chunks.lengths),
        }

    items = benchmark.select(col("item_id").cast("long"), sanitize_text().alias("text"))
    segments = map_slices(
        items, split_segments, "item_id long, item_words binary, hashes array<long>"
    )
    return segments.withColumn(
        "segment", xxhash64("item_id", "item_words")
    ).dropDuplicates(["segment"])


def _select_rare_seeds(
    segments: DataFrame, texts: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return the seeds as (hash, segment) rows. Counting the benchmark's words requires a full scan of ``texts``."""
    word_positions = segments.select(
        "segment", posexplode("hashes").alias("place", "hash")
    )
    vocab_filter = _BloomFilter(word_positions)

    def count_words(batch: pa.RecordBatch) -> Columns:
        hashes = _split_words(batch["text"]).hashes()
        vocab_hashes, counts = np.unique(
            hashes[vocab_filter.passing(hashes)], return_counts=True
        )
        return {
            "hash": [None, *vocab_hashes.view(np.int64).tolist()],
            "count": np.append(len(hashes), counts),
        }

    def select_segment_seeds(hashes: np.ndarray, word_probs: np.ndarray) -> np.ndarray:
        shapes = (
            rules.shapes() if len(hashes) >= rules.seed_words else [range(len(hashes))]
        )
        ngrams = np.concatenate(
            [_hash_ngrams(hashes.view(np.uint64), shape) for shape in shapes]
        )
        ngram_probs = np.concatenate(
            [
                np.prod(_gather_ngram_values(word_probs, shape), axis=0)
                for shape in shapes
            ]
        )
        return np.unique(
            ngrams[
                ngram_probs
                <= max(rules.max_seed_chance, np.quantile(ngram_probs, 0.25))
            ]
        ).view(np.int64)

    def select_partition_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            columns = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("hash", "chance")
            )
            yield {
                "segment": batch["segment"],
                "seeds": list(map(select_segment_seeds, *columns)),
            }

    partial_counts = map_slices(texts, count_words, "hash long, count long")
    counts = materialize(
        partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    )
    total_words = (
        counts.filter(col("hash").isNull()).agg(F.sum("count")).first()[0] or 0
    )
    word_prob = ((coalesce("count", lit(0)) + 1) / (total_words + 1)).alias("chance")
    ordered_words = sort_array(collect_list(struct("place", "hash", word_prob))).alias(
        "words"
    )
    segment_words = (
        word_positions.join(counts, "hash", "left")
        .groupBy("segment")
        .agg(ordered_words)
    )
    word_arrays = segment_words.select("segment", "words.hash", "words.chance")
    segment_seeds = map_partitions(
        word_arrays, select_partition_seeds, "segment long, seeds array<long>"
    )
    return segment_seeds.select(explode("seeds").alias("hash"), "segment")


def _find_candidate_passages(
    texts: DataFrame, seed_filter: _BloomFilter, shapes: Sequence[SeedShape]
) -> DataFrame:
    def find_seed_hits(chunks: _OverlappingChunks, shape: SeedShape) -> np.ndarray:
        ngrams = _hash_ngrams(chunks.hashes, shape)
        hits = seed_filter.passing(ngrams)
        first_hit = np.searchsorted(hits, chunks.first_words)
        counts = np.maximum(
            np.searchsorted(hits, chunks.first_words + chunks.lengths - shape[-1])
            - first_hit,
            0,
        )
        return np.array(
            [
                lengths_to_row_indices(counts),
                ngrams[hits[concat_ranges(first_hit, counts)]].view(np.int64),
            ]
        )

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        chunks = _OverlappingChunks(batch["text"], PASSAGE_WORDS)
        chunk_indices, ngrams = np.hstack(
            [find_seed_hits(chunks, shape) for shape in shapes]
        )
        candidate_indices, counts = np.unique(chunk_indices, return_counts=True)
        return {
            "row": batch["row"].take(chunks.text[candidate_indices]),
            "start": chunks.starts[candidate_indices],
            "words": chunks.words(candidate_indices),
            "seeds": to_list_array(ngrams[np.argsort(chunk_indices)], counts),
        }

    return map_slices(
        texts, extract_passages, "row long, start long, words binary, seeds array<long>"
    )


def _align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for offset in range(0, len(batch), _PAIR_BATCH_SIZE):
            pairs = batch.slice(offset, _PAIR_BATCH_SIZE)
            items = _pad_to_matrix(pairs["item_words"], -1)
            passages = _pad_to_matrix(pairs["words"], -2)
            scores, ends = smith_waterman(items, passages)
            # Align in reverse from the end of the best alignment to find its start.
            prefixes = np.where(
                np.arange(passages.shape[1]) <= ends[:, None], passages, -2
            )
            starts = (
                passages.shape[1]
                - 1
                - smith_waterman(items[:, ::-1], prefixes[:, ::-1])[1]
            )
            yield {
                "row": pairs["row"],
                "item_id": pairs["item_id"],
                "points": scores,
                "perfect": _MATCH * (items >= 0).sum(axis=1),
                "first_word": pairs["start"].to_numpy() + starts,
                "last_word": pairs["start"].to_numpy() + ends,
            }


def _pad_to_matrix(words: pa.Array, pad_value: int) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    lengths = np.diff(offsets) // 4
    matrix = np.full((len(lengths), lengths.max()), pad_value, np.int32)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = (
        np.frombuffer(data, np.uint32) >> 1
    )
    return matrix


def smith_waterman(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best local alignment score and its earliest end position in the passage for each pair of rows.

    The scoring matrix is filled one item word at a time, vectorized across all pairs. The gap
    penalty is linear, so gaps along a row reduce to a cumulative maximum.
    """
    gap_penalties = (_GAP * np.arange(passages.shape[1])).astype(np.int16)
    row = np.zeros((len(passages), passages.shape[1] + 1), np.int16)
    best_scores = np.zeros(passages.shape, np.int16)
    for words in items.T:
        diagonal = (
            row[:, :-1]
            + (passages == words[:, None]) * np.int16(_MATCH + _MISMATCH)
            - _MISMATCH
        )
        partial_scores = np.maximum(np.maximum(diagonal, row[:, 1:] - _GAP), 0)
        row[:, 1:] = (
            np.maximum.accumulate(partial_scores + gap_penalties, axis=1)
            - gap_penalties
        )
        np.maximum(best_scores, row[:, 1:], out=best_scores)
    return best_scores.max(axis=1), best_scores.argmax(axis=1)
