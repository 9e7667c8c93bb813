"""Licence detection using k-gram matching and diagonal voting.

Each text's word k-grams are joined to an index of template k-gram positions. All hits from a verbatim
copy share one *diagonal* (text position minus template position), and an inserted or deleted word
shifts later hits to an adjacent one. Hits are counted as votes for diagonals, nearby diagonals are
merged into bands, and only spans with enough votes are aligned against the template.
Each hit carries the hashes of its surrounding words, which avoids shuffling or re-reading the text.
"""

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    greatest,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
)

from capstrata.llm.arrays import to_binary_array, to_list_array
from capstrata.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from capstrata.llm.tasks import (
    Columns,
    map_partitions,
    apply_text_udf,
    row_key,
    slice_batches,
    create_local_df,
    select_text_columns,
)
from capstrata.llm.words import NOT_ALPHANUMERIC, WordBatch
from capstrata.operators.runs import MAX_PINNED_ROWS
from capstrata.scratch import result_only

GRAM_WORDS = 3

_MATCH_SCHEMA = "struct<template: int, label: string, first_word: long, last_word: long, similarity: double>"
_WORD_BYTES = 4


class _Match(NamedTuple):
    template: int
    label: str
    first_word: int
    last_word: int
    similarity: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = BASE_PHRASES + NOTICES,
    min_similarity: float = 0.75,
    max_drift: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, licence ``matches``, sorted distinct ``labels`` and the top similarity ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased, and
    are indexed from 0. Each match holds its ``template`` index, word span and ``similarity``: the
    number of aligned words divided by the length of the span or template, whichever is longer.
    Exact templates match at every occurrence, including overlapping ones. Fuzzy templates allow up
    to ``max_drift`` consecutive inserted or deleted words. Overlapping matches with different labels
    are resolved by most aligned words, then highest similarity, then lowest template index. A null
    or empty text has no words, no matches and a score of 0.
    """
    spark = docs.sparkSession
    texts_df = select_text_columns(docs).withColumn("row", row_key())
    template_words = _split_words(
        pa.array([template.text for template in templates], pa.string())
    )
    if (
        not 0 < len(template_words) <= MAX_PINNED_ROWS
        or not template_words.counts.all()
    ):
        raise ValueError(
            f"every template needs a word, and all together may have {MAX_PINNED_ROWS}"
        )
    template_hashes = to_list_array(
        template_words.hashes().astype(np.uint32), template_words.counts
    ).to_pylist()

    def verify_spans(spans: list[dict]) -> list[_Match]:
        aligned_counts = {}
        for span in spans:
            idx, (start, span_hashes) = span["template"], _merge_windows(
                span["windows"]
            )
            first, last, n_aligned = _align_span(span_hashes, template_hashes[idx])
            similarity = n_aligned / max(len(template_hashes[idx]), last - first + 1)
            if similarity >= (1 if templates[idx].exact else min_similarity):
                aligned_counts[
                    _Match(
                        idx,
                        templates[idx].label,
                        start + first,
                        start + last,
                        similarity,
                    )
                ] = n_aligned
        return _resolve_overlapping_matches(aligned_counts, templates)

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "row": batch["row"],
                "matches": list(map(verify_spans, batch["spans"].to_pylist())),
            }

    spans_df = _find_candidate_spans(
        texts_df, templates, template_words, min_similarity, max_drift
    )
    matches_df = result_only(
        spark,
        lambda: map_partitions(
            spans_df, verify_partition, f"row long, matches array<{_MATCH_SCHEMA}>"
        ),
    )
    n_words = apply_text_udf(
        lambda texts: {"n_words": _split_words(texts).counts}, "n_words long"
    )["n_words"]
    joined_df = (
        texts_df.select("doc_id", n_words.alias("n_words"), "row")
        .join(matches_df, "row", "left")
        .drop("row")
    )
    return joined_df.withColumn("matches", coalesce("matches", array())).withColumns(
        {
            "labels": array_sort(array_distinct("matches.label")),
            "score": coalesce(array_max("matches.similarity"), lit(0.0)),
        }
    )


def _split_words(texts: pa.Array) -> WordBatch:
    return WordBatch(texts, NOT_ALPHANUMERIC, lower=True)


def _find_candidate_spans(
    texts_df: DataFrame,
    templates: Sequence[LicenseTemplate],
    template_words: WordBatch,
    min_similarity: float,
    max_drift: int,
) -> DataFrame:
    """Return candidate ``spans`` (a template and one window per diagonal) for each ``row`` that has any."""
    # A template with fewer than GRAM_WORDS words is indexed as a single, shorter k-gram.
    lengths = template_words.counts.tolist()
    gram_sizes = sorted({min(length, GRAM_WORDS) for length in lengths})
    index_rows = []
    for gram_size in gram_sizes:
        grams, counts = template_words.grams(template_words.hashes(), gram_size)
        for idx, template_grams in enumerate(
            np.split(grams.view(np.int64), np.cumsum(counts)[:-1])
        ):
            if min(lengths[idx], GRAM_WORDS) == gram_size:
                # Each changed word invalidates up to k of the k-grams.
                max_misses = (
                    0
                    if templates[idx].exact
                    else gram_size * int((1 - min_similarity) * lengths[idx])
                )
                match_params = (
                    lengths[idx],
                    max(len(template_grams) - max_misses, 1),
                    0 if templates[idx].exact else max_drift,
                )
                index_rows += [
                    (gram, idx, position, *match_params)
                    for position, gram in enumerate(template_grams.tolist())
                ]
    index_schema = (
        "gram long, template int, place int, length int, min_votes int, drift int"
    )
    index_df = create_local_df(texts_df.sparkSession, index_rows, index_schema)

    def compute_rolling_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            words = _split_words(batch["text"])
            hashes = words.hashes()
            packed_hashes = to_binary_array(
                hashes.astype(np.uint32).tobytes(), _WORD_BYTES * words.offsets
            )
            for grams, counts in (
                words.grams(hashes, gram_size) for gram_size in gram_sizes
            ):
                yield {
                    "row": batch["row"],
                    "words": packed_hashes,
                    "grams": to_list_array(grams.view(np.int64), counts),
                }

    group_cols = ["row", "template", "length", "min_votes", "drift"]
    start = greatest(col("diagonal") - col("drift"), lit(0))
    n_words = col("diagonal") + col("length") + col("drift") - start
    context_hashes = substring("words", _WORD_BYTES * start + 1, _WORD_BYTES * n_words)
    context_window = struct(start.alias("start"), context_hashes.alias("words"))
    diagonals_df = (
        map_partitions(
            texts_df.select("row", "text"),
            compute_rolling_hashes,
            "row long, words binary, grams array<long>",
        )
        .select("row", "words", posexplode("grams").alias("position", "gram"))
        .join(broadcast(index_df), "gram")
        .withColumn("diagonal", col("position") - col("place"))
        .select(*group_cols, "diagonal", "place", context_window.alias("window"))
        .groupBy(*group_cols, "diagonal")
        .agg(collect_set("place").alias("places"), F.first("window").alias("window"))
    )
    window_spec = Window.partitionBy("row", "template").orderBy("diagonal")
    is_band_start = coalesce(
        col("diagonal") - lag("diagonal").over(window_spec) > col("drift"), lit(True)
    )
    bands_df = (
        diagonals_df.withColumn(
            "band", F.sum(is_band_start.cast("int")).over(window_spec)
        )
        .groupBy(*group_cols, "band")
        .agg(
            size(array_distinct(flatten(collect_list("places")))).alias("votes"),
            sort_array(collect_list("window")).alias("windows"),
        )
    )
    spans = collect_list(struct("template", "windows"))
    return (
        bands_df.filter("votes >= min_votes").groupBy("row").agg(spans.alias("spans"))
    )


def _merge_windows(windows: list[dict]) -> tuple[int, list[int]]:
    """Merge sorted, overlapping windows and return the start position and the word hashes they cover."""
    start, merged = windows[0]["start"], bytearray()
    for window in windows:
        merged += window["words"][
            len(merged) - _WORD_BYTES * (window["start"] - start) :
        ]
    return start, np.frombuffer(merged, np.uint32).tolist()


def _align_span(
    span_hashes: list[int], template_hashes: list[int]
) -> tuple[int, int, int]:
    """Return the first and last span positions that align with the template, and the aligned word count."""
    if span_hashes == template_hashes:
        return 0, len(span_hashes) - 1, len(span_hashes)
    blocks = SequenceMatcher(
        None, span_hashes, template_hashes, autojunk=False
    ).get_matching_blocks()[:-1]
    if not blocks:
        return 0, 0, 0
    return (
        blocks[0].a,
        blocks[-1].a + blocks[-1].size - 1,
        sum(block.size for block in blocks),
    )


def _resolve_overlapping_matches(
    aligned_counts: dict[_Match, int], templates: Sequence[LicenseTemplate]
) -> list[_Match]:
    """Resolve label conflicts greedily, best match first, and return the selected matches in text order."""
    selected, word_labels = [
        match for match in aligned_counts if templates[match.template].always
    ], {}
    for match in sorted(
        aligned_counts.keys() - selected,
        key=lambda match: (-aligned_counts[match], -match.similarity, match),
    ):
        positions = range(match.first_word, match.last_word + 1)
        if all(
            word_labels.get(position, match.label) == match.label
            for position in positions
        ):
            word_labels |= dict.fromkeys(positions, match.label)
            selected.append(match)
    return sorted(
        selected, key=lambda match: (match.first_word, match.last_word, match.template)
    )
