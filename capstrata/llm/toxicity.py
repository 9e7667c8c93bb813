"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting.

Terms and their weights are learned from labelled documents. A word is a *hit* if it fuzzy-matches
a ``Lexicon`` term and is not on the allowlist of harmless spellings. Each hit is weighted by its
context window: down inside quotation marks or after a reporting word, up near a second-person
word. A small logistic regression converts a document's hits into a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    octet_length,
    xxhash64,
)

from capstrata.llm.arrays import to_list_array, splitmix64
from capstrata.llm.lexicon import NO_TERM, Lexicon
from capstrata.llm.tasks import (
    Columns,
    map_partitions,
    map_slices,
    slice_batches,
    select_text_columns,
)
from capstrata.llm.words import BoundedCache, WordBatch, tokenize_words
from capstrata.scratch import materialize, scratch_space

# Context cues in English, German, French and Spanish.
REPORTING_WORDS = (
    "said says called calling wrote quote quoted word term slur "
    "sagte nannte schrieb wort begriff "
    "dit écrit traité mot terme "
    "dijo llamó escribió palabra término"
).split()
ADDRESSING_WORDS = "you your yourself dich dein deine toi vous eres tú usted".split()

WINDOW_WORDS = 12
_PER_EDIT = 0.5
_QUOTED = 0.1
_REPORTED = 0.4
_ADDRESSED = 1.5
_MAX_TERM_WEIGHT = 4.0
# The terms and harmless spellings are shipped to every task. Training fails if either list exceeds this size.
MAX_WORD_LIST_BYTES = 16 << 20
# Initial coefficients and regularisation target. The positive slopes make the score increase with evidence.
_PRIOR_COEFFICIENTS = (-3.0, 1.0, 1.0, 1.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted lower-case terms, an allowlist of harmless fuzzy matches, and regression coefficients.

    A model can also be built manually; a weight of 4 marks an unambiguous insult.
    """

    terms: dict[str, float]
    harmless: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_chance: float = 1e-3,
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` rows of ``labels`` (doc_id, toxic), sampled by id hash.

    A word becomes a term if the p-value bound for its association with toxic documents is at most
    ``max_chance``; terms are not filtered by count or length. Near-duplicates count as one
    document. Null labels are ignored, and an id with conflicting labels is treated as toxic. No
    terms are learned unless both classes are present.
    """
    with scratch_space(docs.sparkSession):
        sampled_labels = _sample_examples(docs, labels, max_examples)
        examples = select_text_columns(docs).join(broadcast(sampled_labels), "doc_id")
        doc_counts = map_slices(
            examples, _count_documents_per_word, "word string, toxic long, clean long"
        )
        vocabulary = materialize(
            doc_counts.groupBy("word")
            .sum("toxic", "clean")
            .toDF("word", "toxic", "clean")
        )
        n_toxic, n_total = sampled_labels.agg(
            coalesce(F.sum("toxic"), lit(0)), count("*")
        ).first()
        terms = (
            _select_toxic_terms(vocabulary, n_toxic / n_total, max_chance)
            if 0 < n_toxic < n_total
            else {}
        )
        model = ToxicityModel(terms, _find_harmless_spellings(vocabulary, terms))
        by_id = _extract_features(examples, model, "toxic int").groupBy(
            "doc_id", "toxic"
        )
        training = (
            by_id.agg(F.max("features").alias("features")).toArrow().sort_by("doc_id")
        )
    features = (
        training["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_PRIOR_COEFFICIENTS))
    )
    return replace(
        model, coefficients=_fit_logistic(features, training["toxic"].to_numpy())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5), ``n_hits`` and ``n_quoted``.

    Words are case-insensitive sequences of letters and digits. All texts without a hit, including
    null and empty ones, get the same low score.
    """
    logit = sum(
        col("features")[i] * float(coefficient)
        for i, coefficient in enumerate(model.coefficients)
    )
    scored = _extract_features(select_text_columns(docs), model).withColumn(
        "score", 1 / (1 + exp(-logit))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", "score", predicted.alias("predicted"), "n_hits", "n_quoted"
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a deduplicated sample (doc_id, toxic), capped at ``max_examples`` rows so it can be broadcast."""
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = materialize(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled = select_text_columns(docs).join(broadcast(sample), "doc_id")
    buckets = map_slices(
        labelled, _compute_minhash, "doc_id long, toxic int, family long"
    ).groupBy("family", "toxic")
    return materialize(
        buckets.agg(F.min("doc_id").alias("doc_id")).drop("family").distinct()
    )


def _compute_minhash(batch: pa.RecordBatch) -> Columns:
    """Compute each text's MinHash over five-word shingles. Near-duplicates usually collide; other texts rarely do."""
    words = tokenize_words(batch["text"])
    shingles, counts = words.grams(words.hashes(), 5)
    minhashes = splitmix64(batch["doc_id"].to_numpy())
    minhashes[counts > 0] = np.minimum.reduceat(
        shingles, (np.cumsum(counts) - counts)[counts > 0]
    )
    return {
        "doc_id": batch["doc_id"],
        "toxic": batch["toxic"],
        "family": minhashes.view(np.int64),
    }


def _count_documents_per_word(batch: pa.RecordBatch) -> Columns:
    words = tokenize_words(batch["text"])
    spellings, codes = words.spellings()
    text_idx, word_idx = np.divmod(
        np.unique(words.text_of() * len(spellings) + codes), max(len(spellings), 1)
    )
    is_toxic = batch["toxic"].to_numpy()[text_idx] > 0
    toxic, clean = (
        np.bincount(word_idx[mask], minlength=len(spellings))
        for mask in (is_toxic, ~is_toxic)
    )
    return {"word": spellings, "toxic": toxic, "clean": clean}


def _select_toxic_terms(
    vocabulary: DataFrame, base_rate: float, max_chance: float
) -> dict[str, float]:
    """Select words found mostly in toxic documents, most significant first, with higher weights for precise terms."""
    toxic, clean = col("toxic"), col("clean")
    rate = toxic / (toxic + clean)
    # Negative log of the Chernoff bound on the probability that this many documents with the word are toxic.
    neg_log_p = toxic * log(rate / base_rate) + coalesce(
        clean * log((1 - rate) / (1 - base_rate)), lit(0)
    )
    significant = vocabulary.filter(
        (rate > (1 + base_rate) / 2) & (neg_log_p >= -math.log(max_chance))
    )
    ranked = sorted(
        _collect_words(significant.withColumn("surprise", neg_log_p)),
        key=lambda row: (-row.surprise, row.word),
    )
    return {
        row.word: min(
            math.log((row.toxic + row.clean) / (row.clean + 2)), _MAX_TERM_WEIGHT
        )
        for row in ranked
    }


def _find_harmless_spellings(
    vocabulary: DataFrame, terms: dict[str, float]
) -> frozenset[str]:
    """Return words that fuzzy-match a term but occur mostly in clean documents."""
    lexicon = Lexicon(list(terms))

    def filter_fuzzy_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(lexicon.nearest(batch["word"])[1] > 0)

    mostly_clean = vocabulary.filter("clean > toxic")
    return frozenset(
        row.word
        for row in _collect_words(
            mostly_clean.mapInArrow(filter_fuzzy_matches, mostly_clean.schema)
        )
    )


def _collect_words(words: DataFrame) -> list[Row]:
    materialized = materialize(words)
    if (
        materialized.agg(F.sum(octet_length("word"))).first()[0] or 0
    ) > MAX_WORD_LIST_BYTES:
        raise ValueError(
            "the model is too large to send to every task; lower max_chance or max_examples"
        )
    return materialized.collect()


def _extract_features(
    texts: DataFrame, model: ToxicityModel, *passthrough_fields: str
) -> DataFrame:
    lexicon = Lexicon(list(model.terms))
    weights = np.array([*model.terms.values(), 0.0])
    harmless = pa.array(
        [spelling.encode() for spelling in model.harmless], pa.large_binary()
    )

    def compute_weights(spellings: list[bytes]) -> list[float]:
        spellings = pa.array(spellings, pa.large_binary())
        term_idx, edit_distances = lexicon.nearest(spellings)
        term_idx[pc.is_in(spellings, harmless).to_numpy(zero_copy_only=False)] = NO_TERM
        return (weights[term_idx] * _PER_EDIT**edit_distances).tolist()

    def extract_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        weight_cache = BoundedCache(compute_weights)
        for batch in slice_batches(batches):
            yield {
                **dict(zip(batch.column_names, batch.columns, strict=True)),
                **_compute_batch_features(batch["text"], weight_cache),
            }

    schema = ", ".join(
        [
            "doc_id long",
            *passthrough_fields,
            "n_hits long, n_quoted long, features array<double>",
        ]
    )
    return map_partitions(texts, extract_partition_features, schema)


def _compute_batch_features(texts: pa.Array, weight_cache: BoundedCache) -> Columns:
    """Compute hit counts and features: a bias term and log1p of total, per-100-word and maximum window evidence."""
    words = tokenize_words(pc.replace_substring_regex(texts, "[“”„«»]", '"'))
    spellings, codes = words.spellings()
    weights = np.array(weight_cache(spellings), float)
    hits = np.flatnonzero((weights > 0)[codes])
    text_idx = np.searchsorted(words.offsets, hits, "right") - 1
    text_start = words.offsets[text_idx]
    text_end = words.offsets[text_idx + 1]

    def has_nearby_cue(cues: list[str], before: int, after: int) -> np.ndarray:
        is_cue = pc.is_in(spellings, pa.array(cues).cast(pa.large_binary())).to_numpy(
            zero_copy_only=False
        )
        cue_positions = np.flatnonzero(is_cue[codes])
        window = np.maximum(hits - before, text_start), np.minimum(
            hits + after + 1, text_end
        )
        return np.searchsorted(cue_positions, window[1]) > np.searchsorted(
            cue_positions, window[0]
        )

    is_quoted = _is_quoted(words, hits, text_idx)
    context_weights = np.where(
        is_quoted,
        _QUOTED,
        np.where(has_nearby_cue(ADDRESSING_WORDS, 4, 2), _ADDRESSED, 1.0),
    )
    evidence = (
        weights[codes[hits]]
        * context_weights
        * np.where(has_nearby_cue(REPORTING_WORDS, 4, 0), _REPORTED, 1.0)
    )
    prefix_sums = np.append(0, np.cumsum(evidence))
    window_sums = (
        prefix_sums[
            np.searchsorted(hits, np.minimum(hits + 2 * WINDOW_WORDS + 1, text_end))
        ]
        - prefix_sums[:-1]
    )
    total = np.bincount(text_idx, evidence, len(texts))
    window_max = np.zeros(len(texts))
    np.maximum.at(window_max, text_idx, window_sums.round(6))
    log_features = np.log1p(
        [total, 100 * total / np.maximum(words.counts, 100), window_max]
    )
    features = np.column_stack([np.ones(len(texts)), *log_features])
    return {
        "n_hits": np.bincount(text_idx, minlength=len(texts)),
        "n_quoted": np.bincount(text_idx[is_quoted], minlength=len(texts)),
        "features": to_list_array(
            features.ravel(), np.full(len(texts), len(_PRIOR_COEFFICIENTS))
        ),
    }


def _is_quoted(words: WordBatch, hits: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Return whether each hit is inside a quotation that opens and closes within its context window."""
    quote_offsets = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord('"'))
    next_quote = np.searchsorted(quote_offsets, words.starts[hits])
    has_opening_quote = (
        next_quote - np.searchsorted(quote_offsets, words.text_offsets[text])
    ) % 2 == 1
    has_closing_quote = next_quote < np.searchsorted(
        quote_offsets, words.text_offsets[text + 1]
    )
    words_before = np.append(np.searchsorted(words.starts, quote_offsets), 0)
    in_window = (hits - words_before[next_quote - 1] <= WINDOW_WORDS) & (
        words_before[next_quote] - hits <= WINDOW_WORDS + 1
    )
    return has_opening_quote & has_closing_quote & in_window


def _fit_logistic(features: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Fit by Newton's method with clipped steps. A ridge penalty towards the prior limits small-sample overfitting."""
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    ridge = np.eye(len(_PRIOR_COEFFICIENTS))
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-features @ coefficients))
        gradient = (
            features.T @ (probabilities - toxic) + coefficients - _PRIOR_COEFFICIENTS
        )
        step = np.linalg.solve(
            (features.T * probabilities * (1 - probabilities)) @ features + ridge,
            gradient,
        )
        coefficients -= step / max(1, np.abs(step).max())
    return tuple(coefficients.tolist())
