"""Test the built-in queries on the sample tables against Python reference implementations."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from capstrata.llm import queries
from capstrata.llm.license_templates import BASE_PHRASES
from capstrata.llm.near_duplicates import SimilarityConfig
from tests.llm.corpus import collect_by_id, sort_rows, split_words
from tests.llm.test_hard_negatives import expected_hard_negatives
from tests.llm.test_importance import expected_ranking
from tests.llm.test_katz import ReferenceKatzModel
from tests.llm.test_licenses import license_words
from tests.llm.test_near_duplicates import brute_force_deduplicate
from tests.llm.test_prefix_counts import count_tokens
from tests.llm.test_repetition import expected_base_metrics
from tests.llm.test_sharding import assert_balanced_and_contiguous
from tests.llm.test_token_shards import REFERENCE_TOKENIZER, read_stored_documents


@pytest.fixture(scope="module")
def docs(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


def test_license_scan(spark, sample_dir, docs):
    findings = collect_by_id(queries.run_license_scan(spark, sample_dir))
    for doc in docs:
        words, row = license_words(doc["text"]), findings[doc["doc_id"]]
        matches = [
            (start, template.label)
            for template in BASE_PHRASES
            for template_words in [license_words(template.text)]
            for start in range(len(words))
            if words[start : start + len(template_words)] == template_words
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert (row.n_words, row.n_base, row.base_labels) == (
            len(words),
            len(matches),
            ",".join(labels),
        )
        assert (row.first_word, row.last_word) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert set(labels) <= set(row.labels.split(","))
    assert any(row.labels != row.base_labels for row in findings.values())


def test_near_duplicate_components(spark, sample_dir, docs):
    expected = brute_force_deduplicate(
        [(doc["doc_id"], doc["text"]) for doc in docs], SimilarityConfig(3, 0.85)
    )
    assert (
        sort_rows(queries.run_near_duplicate_detection(spark, sample_dir).collect())
        == expected
    )


def test_repetition_check(spark, sample_dir, docs):
    results = collect_by_id(queries.run_repetition_check(spark, sample_dir))
    for doc in docs:
        row = results[doc["doc_id"]]
        assert row[:6] == expected_base_metrics(doc["doc_id"], doc["text"])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_benchmark_contamination(spark, sample_dir, docs):
    benchmark = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    items = [" ".join(license_words(item["text"])) for item in benchmark]
    normalized_texts = {
        doc["doc_id"]: " ".join(license_words(doc["text"])) for doc in docs
    }
    exact_match_ids = {
        doc_id
        for doc_id, text in normalized_texts.items()
        if any(item in text for item in items)
    }
    flagged_ids = set(
        collect_by_id(
            queries.run_contamination_check(spark, sample_dir).filter("contaminated")
        )
    )
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids - exact_match_ids) <= 0.005 * len(docs)
    )


def test_sequence_packing(spark, sample_dir, docs):
    index = queries.run_sequence_packing(spark, sample_dir).collect()
    assert sorted(read_stored_documents(index[0].folder, index)) == sorted(
        REFERENCE_TOKENIZER.encode_ordinary(d["text"]) for d in docs
    )
    assert sorted(row.n_tokens for row in index)[1:] == [2048] * (len(index) - 1)


def test_source_mixing(spark, sample_dir, docs):
    results = collect_by_id(queries.run_source_mixing(spark, sample_dir))
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc in docs:
        row = results[doc["doc_id"]]
        assert row.size == len(split_words(doc["text"])) and row.taken <= 3 * row.size
        source_sizes[doc["source"]] += row.size
        sampled_sizes[doc["source"]] += row.taken
    weights = {source: n % 3 + 1 for n, source in enumerate(sorted(source_sizes))}
    for row in results.values():
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(
            source_sizes.total() * weights[row.source] / sum(weights.values())
        )
        assert sampled_sizes[row.source] == round(row.target)


def test_language_model_scores(spark, sample_dir, docs):
    held_out = {
        doc["doc_id"]: zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 1 for doc in docs
    }
    reference_model = ReferenceKatzModel(
        [doc["text"] for doc in docs if not held_out[doc["doc_id"]]], 2
    )
    scores = collect_by_id(queries.run_language_model_scoring(spark, sample_dir))
    for doc in docs[::10]:
        row = scores[doc["doc_id"]]
        assert (row.held_out, row.train_tokens) == (
            held_out[row.doc_id],
            reference_model.after[()].total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            reference_model.row(doc["text"])
        )
    base_score, score = np.sum(
        [(row.base_score, row.score) for row in scores.values() if row.held_out], axis=0
    )
    assert len(scores) == len(docs) and score > base_score


def test_token_counts(spark, sample_dir, docs):
    counts = collect_by_id(queries.run_token_counting(spark, sample_dir))
    for doc in docs:
        row, text = counts[doc["doc_id"]], doc["text"]
        assert row[1:4] == (
            len(text.encode()),
            n_tokens := count_tokens(text),
            n_tokens > 2048,
        )
        if row.over_limit:
            assert (
                count_tokens(text[: row.chars_within_limit])
                <= 2048
                < count_tokens(text[: row.chars_within_limit + 1])
            )


def test_importance_resampling(spark, sample_dir, docs):
    target_texts = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    expected = expected_ranking(
        [(doc["doc_id"], doc["text"]) for doc in docs], target_texts
    )
    assert (
        sort_rows(
            queries.run_importance_resampling(spark, sample_dir)
            .drop("n_words")
            .collect()
        )
        == expected
    )


def test_document_sharding(spark, sample_dir, docs):
    records = collect_by_id(queries.run_document_sharding(spark, sample_dir))
    assert_balanced_and_contiguous(records.values(), 24)
    assert {doc_id: row[1:4] for doc_id, row in records.items()} == {
        doc["doc_id"]: (
            len(doc["text"].encode()) + 8,
            zlib.crc32(doc["text"].encode()),
            "rows",
        )
        for doc in docs
    }


def test_hard_negatives(spark, sample_dir):
    embeddings_df = queries.read_table(spark, sample_dir, "embeddings")
    rows = [
        (row.vec_id, [math.floor(256 * x) for x in row.embedding], row.label)
        for row in embeddings_df.collect()
    ]
    expected = expected_hard_negatives(rows, every=100)
    assert (
        expected
        and sort_rows(queries.run_hard_negative_mining(embeddings_df).collect())
        == expected
    )
