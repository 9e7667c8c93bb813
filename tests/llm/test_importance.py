"""Test importance resampling and its underlying distributed sort against a pure-Python reference."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from capstrata.llm.importance import (
    ResamplingConfig,
    compute_bucket_log_ratios,
    get_sampled_documents,
    hash_ngram_features,
    rank_by_importance,
)
from capstrata.llm.regular_sampling import SortSizes, with_exact_rank
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    sort_rows,
    random_text,
)

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def hash_ngrams(text, n):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    return [
        zlib.crc32(" ".join(words[start : start + n]).encode()) % 10_000
        for start in range(len(words) - n + 1)
    ]


def expected_ranking(rows, target_texts, percent=25):
    def extract_features(text):
        return hash_ngrams(text, 1) + hash_ngrams(text, 2)

    corpus_counts = Counter(
        bucket for row in rows for bucket in extract_features(row[1])
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in extract_features(text)
    )
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = [
        (target_counts[bucket] + 1)
        * corpus_total
        / ((corpus_counts[bucket] + 1) * target_total)
        for bucket in range(10_000)
    ]
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    scored = []
    eligible = []
    for doc_id, text, *_ in rows:
        doc_log_ratios = [log_ratios[bucket] for bucket in extract_features(text)]
        weight = sum(doc_log_ratios) // max(len(doc_log_ratios), 1)
        id_hash = int(
            hashlib.sha256(
                f"7:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append(
            [doc_id, len(doc_log_ratios), weight, weight + gumbel_noise, None]
        )
        if len(hash_ngrams(text, 1)) >= 20:
            eligible.append(scored[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return sort_rows(scored)


@given(
    st.lists(
        st.lists(st.sampled_from([*"aZ9 _\né漢", "x" * 31, "y" * 70])).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_combined_checksums_match_crc32_of_joined_words(texts):
    for n, (buckets, counts) in enumerate(
        hash_ngram_features(pa.array(texts), ResamplingConfig(longest_gram=3)), 1
    ):
        assert buckets.tolist() == [
            bucket for text in texts for bucket in hash_ngrams(text, n)
        ]
        assert counts.tolist() == [len(hash_ngrams(text, n)) for text in texts]


@pytest.mark.parametrize(
    "sizes",
    [SortSizes(500), SortSizes(500, 40)],
    ids=["few samples", "samples ranked in turn"],
)
def test_ranks_are_exact_and_task_size_is_bounded_under_key_skew(spark, sizes):
    rng = random.Random(1)
    keys = [0] * 2500 + [
        rng.randint(-(2**63), 2**63 - 2) >> rng.randrange(64) for _ in range(3497)
    ]
    df = spark.createDataFrame(
        pa.table({"key": [*keys, -(2**63), 256, None], "serial": range(6000)})
    )
    ranked = sorted(
        with_exact_rank(df, [col("key")], sizes).collect(), key=lambda row: row.rank
    )
    assert [row.rank for row in ranked] == list(range(1, 6001))
    assert [row.row.key for row in ranked] == [*sorted([*keys, -(2**63), 256]), None]
    assert len({row.row.serial for row in ranked}) == 6000
    assert max(Counter(row.segment for row in ranked).values()) <= 2 * sizes.task_rows


def test_sampling_favours_documents_similar_to_target(spark):
    docs = make_documents_df(
        spark, [random_text(n, 40, 30 if n < 50 else 5_000) for n in range(200)]
    )
    target = make_documents_df(
        spark, [random_text(-n, 2_000, 30) for n in range(1, 11)]
    )
    sampled = get_sampled_documents(
        docs, rank_by_importance(docs, compute_bucket_log_ratios(docs, target))
    ).collect()
    assert sorted(row.rank for row in sampled) == list(range(1, 51))
    assert sum(row.row.doc_id < 50 for row in sampled) >= 30


def test_handles_edge_case_rows(odd_docs):
    target = odd_docs.filter("doc_id < 8")
    ranking = rank_by_importance(
        odd_docs, compute_bucket_log_ratios(odd_docs, target), ResamplingConfig(share=1)
    )
    expected = expected_ranking(
        EDGE_CASE_ROWS, [row.text for row in target.collect()], percent=100
    )
    assert sort_rows(ranking.select(COLUMNS).collect()) == expected
    eligible = [
        row for row in odd_docs.collect() if len(hash_ngrams(row.text, 1)) >= 20
    ]
    assert sort_rows(
        row.row for row in get_sampled_documents(odd_docs, ranking).collect()
    ) == sort_rows(eligible)


def test_handles_empty_corpus_and_target_and_rejects_invalid_share(spark, no_docs):
    assert (
        rank_by_importance(
            no_docs, compute_bucket_log_ratios(no_docs, no_docs)
        ).collect()
        == []
    )
    texts = [random_text(n, 25) for n in range(7)]
    docs = make_documents_df(spark, texts)
    ranking = rank_by_importance(docs, compute_bucket_log_ratios(docs, no_docs))
    assert sort_rows(ranking.select(COLUMNS).collect()) == expected_ranking(
        list(enumerate(texts)), []
    )
    with pytest.raises(ValueError, match="share"):
        ResamplingConfig(share=25)
