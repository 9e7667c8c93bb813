"""Entry points that run each operator on a full table in a data directory with production settings."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    size,
)

from capstrata.llm.decontamination import detect_contamination
from capstrata.llm.hard_negatives import mine_hard_negatives, quantize_vector
from capstrata.llm.importance import compute_bucket_log_ratios, rank_by_importance
from capstrata.llm.katz import score_documents, train_katz
from capstrata.llm.language import (
    LanguageProfiles,
    identify_languages,
    train_language_profiles,
)
from capstrata.llm.license_templates import BASE_PHRASES
from capstrata.llm.licenses import scan_licenses
from capstrata.llm.mixing import Source, mix_sources
from capstrata.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from capstrata.llm.prefix_counts import count_prefix_tokens
from capstrata.llm.repetition import evaluate_repetition
from capstrata.llm.sharding import write_shuffled_shards
from capstrata.llm.tasks import word_count
from capstrata.llm.token_shards import write_token_shards
from capstrata.llm.toxicity import train_toxicity_model, score_toxicity
from capstrata.scratch import (
    materialize,
    new_scratch_path,
    result_only,
    new_scoped_scratch_path,
)

CONTEXT_TOKENS = 2048
COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.tiktoken"
DOCUMENT_SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, one of five deterministic folds. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def build_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train language profiles from the language labels in ``docs``, holding out fold 0."""
    return train_language_profiles(docs.filter(~in_fold(0)))


def repeating_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [i % 3 + 1 for i in range(len(sources))]


def run_toxicity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, using a model trained without the fold 0 labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold(0))
    )
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", in_fold(0).alias("held_out"), *scores.columns[1:])


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses each document names or quotes, and the positions of the four base phrases."""
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        array_join(array_sort(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def run_near_duplicate_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def run_repetition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return evaluate_repetition(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_maximal_repeats",
        "covered_words",
        "longest_repeat",
    )


def run_contamination_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and list the matching item IDs."""
    contamination_df = detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.withColumn("item_ids", array_join("item_ids", ","))


def run_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards in the shared scratch directory and return the sequence index."""
    return build_token_shards(read_table(spark, data_dir, "documents"))


def build_token_shards(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as new token shards and return their index, with the output path in ``folder``."""
    folder = new_scratch_path(docs.sparkSession, "token-shards")
    index_df = write_token_shards(
        docs, folder, get_tokenizer_path(TRAINING_TOKENIZER), CONTEXT_TOKENS
    )
    return index_df.withColumn("folder", lit(folder))


def run_source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document when sources are mixed with cycling weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    word_counts = materialize(
        docs.select("doc_id", "source", word_count().alias("words"))
    )
    source_share = col("shares")[0]
    return mix_sources(
        word_counts, array("source"), col("words"), repeating_weights
    ).select(
        "row.doc_id",
        "size",
        source_share["source_size"].alias("source_size"),
        source_share["target"].alias("target"),
        "taken",
        "row.source",
    )


def run_language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained with fold 0 held out."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, build_language_profiles(docs))
    return predictions.select(
        "doc_id", in_fold(0).alias("held_out"), "lang_pred", "score"
    )


def run_language_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a bigram model trained with fold 1 held out."""
    docs = read_table(spark, data_dir, "documents")

    def train_and_score() -> DataFrame:
        model = train_katz(docs.filter(~in_fold(1)), new_scoped_scratch_path(spark))
        return score_documents(docs, model).select(
            "doc_id",
            in_fold(1).alias("held_out"),
            "n_tokens",
            "n_known",
            lit(model.n_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )

    return result_only(spark, train_and_score)


def run_token_counting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and the characters that fit in the context window."""
    docs = read_table(spark, data_dir, "documents")
    return count_prefix_tokens(
        docs, get_tokenizer_path(COUNTING_TOKENIZER), [CONTEXT_TOKENS]
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        col(f"chars_within_{CONTEXT_TOKENS}").alias("chars_within_limit"),
    )


def run_importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark texts and rank the 25% that are sampled."""
    docs = read_table(spark, data_dir, "documents")
    ranked_df = rank_by_importance(
        docs, compute_bucket_log_ratios(docs, read_table(spark, data_dir, "benchmark"))
    )
    return ranked_df.select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def run_document_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into equal-length shards in the shared scratch directory and list their records.

    Record size is the text's byte length plus eight bytes for the ID. Null text has zero bytes and checksum 0.
    """
    folder = new_scratch_path(spark, "document-shards")
    text_bytes = coalesce("text", lit("")).cast("binary")
    return write_shuffled_shards(
        read_table(spark, data_dir, "documents"), folder, DOCUMENT_SHARDS
    ).select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def run_hard_negative_mining(embeddings: DataFrame) -> DataFrame:
    """Mine ten hard negatives for each of five positives per anchor (1% of the vec_id, embedding, label rows)."""
    return mine_hard_negatives(
        embeddings,
        quantize_vector(col("embedding")),
        col("label"),
        col("vec_id") % 100 == 0,
    )
