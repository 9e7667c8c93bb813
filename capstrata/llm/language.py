"""Language identification with hyperdimensional profiles.

Each letter maps to a fixed random vector of +1 and -1. A trigram vector is the element-wise product
of its three letter vectors, each rotated by its position (*binding*). A text vector is the sum of its
trigram vectors (*bundling*), and a language prototype is the sum of its training text vectors. See
Joshi, Halseth and Kanerva, "Language Geometry using Random Indexing" (2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from capstrata.llm.arrays import (
    flatten_code_points,
    splitmix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    find_run_starts,
)
from capstrata.llm.tasks import (
    Columns,
    map_partitions,
    select_document_metrics,
    apply_text_udf,
    slice_batches,
    sanitize_text,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

# Maximum number of texts and trigrams per matrix multiplication.
_TEXT_BATCH_SIZE = 128
_TRIGRAM_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained languages in sorted order, each with an L2-normalized prototype vector."""

    languages: list[str]
    prototypes: np.ndarray
    seed: int


def train_language_profiles(
    examples: DataFrame, dimensions: int = 2048, seed: int = 0
) -> LanguageProfiles:
    """Train one prototype per language from ``examples`` (text, lang), skipping rows with no label or no letters.

    Vectors are pre-aggregated within each partition, so a dominant language does not cause skew.
    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels, since the prototypes are sent to every task.
    """
    if dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64")
    labelled_df = examples.filter(col("lang").isNotNull()).select(
        sanitize_text().alias("text"), "lang"
    )

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums_by_lang: dict[str, np.ndarray] = {}
        for batch in slice_batches(batches):
            labels = batch["lang"].dictionary_encode()
            lang_vectors = _sum_trigram_vectors(
                batch["text"], labels.indices.to_numpy(), dimensions, seed
            )
            for lang, vector in zip(
                labels.dictionary.to_pylist(), lang_vectors, strict=True
            ):
                if vector.any():
                    sums_by_lang[lang] = sums_by_lang.get(lang, 0) + vector.astype(
                        np.int64
                    )
        yield {"lang": list(sums_by_lang), "bundle": list(sums_by_lang.values())}

    totals = (
        map_partitions(
            labelled_df, aggregate_partition, "lang string, bundle array<long>"
        )
        .select("lang", posexplode("bundle").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .limit(MAX_LANGUAGES * dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    if totals.num_rows > MAX_LANGUAGES * dimensions:
        raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
    prototypes = totals["value"].to_numpy().reshape(-1, dimensions)
    return LanguageProfiles(
        totals["lang"].to_pylist()[::dimensions], _l2_normalize(prototypes), seed
    )


def predict_language(profiles: LanguageProfiles, text: Column | str = "text") -> Column:
    """Return a struct of the nearest language (``lang_pred``) and its cosine similarity, floored at 0 (``score``).

    Ties resolve to the first language in sorted order. Returns ``und`` with a score of 0 if the text
    is null or has no letters, or if ``profiles`` contains no languages.
    """
    labels = np.array([*profiles.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> Columns:
        vectors = _sum_trigram_vectors(
            texts, np.arange(len(texts)), profiles.prototypes.shape[1], profiles.seed
        )
        scores = _l2_normalize(vectors) @ profiles.prototypes.T
        scores = np.column_stack(
            [scores, np.where(vectors.any(axis=1), -np.inf, np.inf)]
        )
        best_idx = scores.argmax(axis=1)
        return {
            "lang_pred": labels[best_idx],
            "score": scores[:, :-1].max(axis=1, initial=0).clip(0, 1).round(9),
        }

    return apply_text_udf(
        predict, "lang_pred string, score double", text, max_rows=_TEXT_BATCH_SIZE
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id`` with the ``lang_pred`` and ``score`` from ``predict_language``."""
    return select_document_metrics(docs, predict_language(profiles))


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.08
) -> DataFrame:
    """Keep rows that score at least ``min_score`` against a trained language, preserving all columns.

    Unrelated vectors have a cosine similarity of about ``1 / sqrt(dimensions)``; the default
    threshold is 3.6 times that. Null texts and texts with no letters are dropped.
    """
    return docs.filter(predict_language(profiles)["score"] >= min_score)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _build_letter_vectors(
    code_points: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    counters = splitmix64(code_points + (seed << 21))[:, None] + np.arange(
        dimensions // 64, dtype=np.uint64
    )
    return (
        np.unpackbits(splitmix64(counters).view(np.uint8), axis=1).view(np.int8) * 2 - 1
    )


def _count_trigrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the observed alphabet and parallel (trigram ID, text index, count) arrays sorted by trigram.

    Texts are lower-cased and padded with a space at each end, and runs of non-letters collapse to
    one space. Each trigram is encoded as a three-digit number in base ``len(alphabet)``.
    """
    code_points, lengths = flatten_code_points(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts).cast("string"), " ", "")
    )
    observed = np.flatnonzero(np.bincount(code_points))
    alphabet = np.array(
        [
            ord(" "),
            *(
                code_point
                for code_point in observed.tolist()
                if chr(code_point).isalpha()
            ),
        ]
    )
    digit_lookup = np.zeros(observed[-1] + 1, np.int32)
    digit_lookup[alphabet] = np.arange(len(alphabet))
    digits = digit_lookup[code_points]
    keep_mask = digits != 0
    keep_mask[1:] |= digits[:-1] != 0
    keep_mask[lengths_to_offsets(lengths)[:-1]] = True
    base = len(alphabet)
    dtype = np.int32 if base**3 * len(texts) < 2**31 else np.int64
    digits = digits[keep_mask].astype(dtype)
    text_idx = np.repeat(np.arange(len(texts), dtype=dtype), lengths)[keep_mask]
    keys = ((digits[:-2] * base + digits[1:-1]) * base + digits[2:]) * len(
        texts
    ) + text_idx[2:]
    keys, counts = np.unique(keys[text_idx[:-2] == text_idx[2:]], return_counts=True)
    return alphabet, *np.divmod(keys, len(texts)), counts


def _sum_trigram_vectors(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Sum trigram vectors by group, where ``group_ids`` gives the group of each text.

    Each trigram is weighted by the rounded square root of its count in the text, so a repeated word
    cannot dominate. The weights are integers, which makes the sums order-independent.
    """
    alphabet, trigram_ids, text_idx, counts = _count_trigrams(texts)
    letter_vectors = _build_letter_vectors(alphabet, dimensions, seed)
    rotated = [np.roll(letter_vectors, shift, axis=1) for shift in (2, 1, 0)]
    offsets = np.append(find_run_starts(trigram_ids), len(trigram_ids))
    group_sums = np.zeros((group_ids.max() + 1, dimensions), np.float32)
    for start in range(0, len(offsets) - 1, _TRIGRAM_BATCH_SIZE):
        batch_offsets = offsets[start : start + _TRIGRAM_BATCH_SIZE + 1]
        entries = slice(batch_offsets[0], batch_offsets[-1])
        n_trigrams = len(batch_offsets) - 1
        flat_idx = group_ids[text_idx[entries]].astype(
            np.int64
        ) * n_trigrams + lengths_to_row_indices(np.diff(batch_offsets))
        weights = np.bincount(
            flat_idx, np.rint(np.sqrt(counts[entries])), len(group_sums) * n_trigrams
        )
        a, b, c = np.unravel_index(trigram_ids[batch_offsets[:-1]], [len(alphabet)] * 3)
        trigram_vectors = rotated[0][a] * rotated[1][b] * rotated[2][c]
        group_sums += weights.reshape(-1, n_trigrams).astype(
            np.float32
        ) @ trigram_vectors.astype(np.float32)
    return group_sums
