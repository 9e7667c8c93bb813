"""Quality filters for within-document repetition, measured with a word-level suffix array.

Suffixes that share a prefix are adjacent in the suffix array and form an interval whose depth is
their longest common prefix (LCP). The deepest interval containing a suffix therefore gives the longest
repeat starting at that word. Repeat coverage is the union of these spans.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from capstrata.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
)
from capstrata.llm.tasks import Columns, select_document_metrics, apply_text_udf
from capstrata.llm.words import WordBatch

_SYMBOLS = b"#*$%&|<>"
_SHORT_REPEAT_WORDS = 3
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_maximal_repeats long, covered_words long, longest_repeat long, spans array<struct<start: long, stop: long>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for rejecting short or repetitive documents. Lengths are in words; values equal to a limit pass."""

    min_words: int = 50
    max_short_repeat_percent: int = 50
    min_repeat: int = 10
    max_covered_share: float = 0.3
    max_longest_repeat: int = 200


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics for each document and set ``kept`` if it passes ``rules``.

    Words are split on ASCII whitespace and compared exactly. A repeat is a word sequence that
    occurs at least twice. All occurrences count, including the first and any that overlap.

    - ``word_chars``, ``n_symbols``, ``n_dup_lines``: counts of code points in words, characters in
      ``#*$%&|<>``, and non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in repeats of three or more words. ``base_failed`` is true if
      their share exceeds the limit or the text is too short, which includes null and empty text.
    - ``n_maximal_repeats``, ``covered_words``, ``spans``: number of repeat occurrences of at least ``min_repeat``
      words not contained in a longer one, and their union as a word count and as half-open word ranges.
    - ``longest_repeat``: the length of the longest repeat.
    """
    metrics_df = select_document_metrics(
        docs,
        apply_text_udf(
            lambda texts: _compute_metrics(texts, rules.min_repeat), _METRICS_SCHEMA
        ),
    )
    n_words = col("n_words")
    too_many_short_repeats = (
        100 * col("n_repeat_words") > rules.max_short_repeat_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | too_many_short_repeats
    is_repetitive = (col("covered_words") > rules.max_covered_share * n_words) | (
        col("longest_repeat") > rules.max_longest_repeat
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~is_repetitive}
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with the next. The last symbol must be unique.

    Uses prefix doubling: each pass sorts only the suffixes that are still tied, on twice as many symbols.
    LCP lengths are then recovered from the saved ranks, one bit per pass.
    """
    n = len(symbols)
    suffix_array = np.arange(n)
    tied = np.arange(n)
    keys = symbols
    rank, ranks_by_pass = np.zeros(n, np.int32), []
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied], keys = suffix_array[tied][sort_order], keys[sort_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank = rank.copy()
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_group_start[:-1], tied, 0)
        )
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = (
            rank[suffix_array[tied]].astype(np.int64) * n
            + rank[suffix_array[tied] + (1 << len(ranks_by_pass))]
        )
        ranks_by_pass.append(rank)
    left = suffix_array[:-1].copy()
    right = suffix_array[1:].copy()
    for bit, rank in reversed(list(enumerate(ranks_by_pass[:-1]))):
        matches = np.flatnonzero(rank[left] == rank[right])
        left[matches] += 1 << bit
        right[matches] += 1 << bit
    return suffix_array, left - suffix_array[:-1]


def _find_longest_repeats(words: WordBatch) -> np.ndarray:
    """Return the length of the longest within-text repeat starting at each word.

    Each text is followed by a sentinel with repeat length 0. Texts use disjoint symbol ranges,
    so a single suffix array covers the whole batch.
    """
    vocabulary, codes = words.spellings()
    terminated_codes = np.insert(codes.astype(np.int64) + 1, words.offsets[1:], 0)
    suffix_array, lcp = build_suffix_array(
        lengths_to_row_indices(words.counts + 1) * (len(vocabulary) + 1)
        + terminated_codes
    )
    repeat_lengths = np.empty(len(suffix_array), np.int64)
    repeat_lengths[suffix_array] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    return repeat_lengths


def _repeat_coverage_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            np.where(repeat_lengths >= min_length, positions + repeat_lengths, 0)
        )
        > positions
    )


def _count_duplicate_lines(texts: pa.Array, words: WordBatch) -> np.ndarray:
    lines = WordBatch(texts, b"\n")
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_indices = lines.text_of()[has_words]
    line_codes = lines.spellings()[1][has_words]
    unique_line_text_indices = np.unique(text_indices * len(lines) + line_codes) // max(
        len(lines), 1
    )
    return np.bincount(text_indices, minlength=len(texts)) - np.bincount(
        unique_line_text_indices, minlength=len(texts)
    )


def _compute_metrics(texts: pa.Array, min_repeat: int) -> Columns:
    words = WordBatch(texts)
    data = np.frombuffer(words.data, np.uint8)
    is_symbol = np.frombuffer(
        words.data.translate(bytes(byte in _SYMBOLS for byte in range(256))), bool
    )
    repeat_lengths = _find_longest_repeats(words)
    offsets = lengths_to_offsets(words.counts + 1)
    is_covered = _repeat_coverage_mask(repeat_lengths, min_repeat)
    is_maximal = (repeat_lengths >= min_repeat) & (
        repeat_lengths >= np.append(0, repeat_lengths[:-1])
    )
    starts, stops = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], stops - offsets[text_indices]],
        ["start", "stop"],
    )
    return {
        "n_words": words.counts,
        "word_chars": row_sums(
            words.in_word & (data & 0xC0 != 0x80), words.text_offsets
        ),
        "n_symbols": row_sums(is_symbol, words.text_offsets),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": row_sums(
            _repeat_coverage_mask(repeat_lengths, _SHORT_REPEAT_WORDS), offsets
        ),
        "n_maximal_repeats": row_sums(is_maximal, offsets),
        "covered_words": row_sums(is_covered, offsets),
        "longest_repeat": np.maximum.reduceat(repeat_lengths, offsets[:-1]),
        "spans": to_list_array(spans, np.bincount(text_indices, minlength=len(texts))),
    }
