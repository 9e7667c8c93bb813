"""Convert raw documents into token shards in training order.

Run with ``spark-submit corpus_pipeline.py DATA_DIR INDEX_DIR``. ``DATA_DIR`` contains
``documents.parquet`` and ``benchmark.parquet``. The shards are written to a new directory under
``spark.checkpoint.dir``, which the index in ``INDEX_DIR`` references.

Every stage processes texts without truncation, passes extra columns through regardless of their
names, and returns an empty DataFrame for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from capstrata.llm.decontamination import drop_contaminated
from capstrata.llm.language import filter_known_languages
from capstrata.llm.mixing import mix_sources, expand_mix
from capstrata.llm.near_duplicates import drop_near_duplicates
from capstrata.llm.queries import (
    build_language_profiles,
    read_table,
    repeating_weights,
    build_token_shards,
)
from capstrata.llm.tasks import word_count
from capstrata.scratch import materialize, result_only
from capstrata.session import get_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus's language profiles, including null and empty texts.

    If no document has a language label, all are dropped. Duplicate rows are treated identically.
    """
    return filter_known_languages(docs, build_language_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (five-word shingles, similarity of at least 0.8).

    The row with the smallest id is kept, with ties broken by ascending text. Null and empty
    texts are never considered duplicates, and rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited.

    Null and empty texts never match. Only text is compared, so duplicates are treated identically and ids may be null.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times to match source weights that cycle through 1, 2, 3 (null source last).

    Documents are never split, and those with no words are dropped. Duplicate rows are treated identically.
    """
    return expand_mix(
        mix_sources(docs, array("source"), word_count(), repeating_weights)
    )


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row's tokens in training order and return one row per sequence (none for empty input)."""
    return build_token_shards(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each stage reads the previous stage's Parquet output.

    Only the last intermediate table and the shards are retained in the shared directory.
    """
    *preprocessing_stages, (_, final_stage) = STAGES

    def preprocess_documents() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for i, (_, stage) in enumerate(preprocessing_stages):
            docs = stage(spark, materialize(docs) if i else docs, sf_dir)
        return docs

    return final_stage(spark, result_only(spark, preprocess_documents), sf_dir)


if __name__ == "__main__":
    data_dir, index_dir = sys.argv[1:]
    run(get_session("corpus pipeline"), data_dir).write.parquet(index_dir)
