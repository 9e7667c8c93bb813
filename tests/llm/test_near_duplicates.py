"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import pytest

from capstrata.llm import near_duplicates
from capstrata.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    apply_random_edits,
    make_documents_df,
    sort_rows,
    random_text,
    split_words,
)


def shingles(text, n):
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def brute_force_deduplicate(rows, similarity):
    shingle_sets = [
        (row[0], shingles(row[1], similarity.shingle_words)) for row in rows
    ]
    component = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if len(left & right) >= Fraction(str(similarity.threshold)) * len(left | right):
            low, high = sorted([component[left_id], component[right_id]])
            component = {
                doc_id: low if root == high else root
                for doc_id, root in component.items()
            }
    return sort_rows(
        (doc_id, len(doc_shingles), component[doc_id], component[doc_id] == doc_id)
        for doc_id, doc_shingles in shingle_sets
    )


def make_edge_case_texts():
    """Build a large cluster near the threshold, a chain of edits, texts sharing only a passage, and short texts."""
    base = random_text(1, 150)
    passage = random_text(2, 120)
    chain = [random_text(3, 300)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], step, 5))
    return [
        *(apply_random_edits(base, seed, seed % 9) for seed in range(120)),
        *reversed(chain),
        *(f"{passage} {random_text(seed, 4 + seed % 40)}" for seed in range(100, 140)),
        *(
            random_text(4, length)
            for length in (1, 2, 3, 4, 19, 21, 22, 23, 26, 60, 66, 70, 76)
        ),
        *["A b", "a B", "a  b\n", "É", "é", "la " * 9, "la " * 90],
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(3, 0.85, block_docs=16),
        SimilarityConfig(salt_docs=8),
    ],
    ids=["whole cells", "cells cut into blocks", "salted lists"],
)
def test_connected_components_match_brute_force(spark, similarity):
    texts = make_edge_case_texts()
    expected = brute_force_deduplicate(list(enumerate(texts)), similarity)
    assert 20 < sum(row[3] for row in expected) < len(texts) - 40
    assert (
        sort_rows(
            find_near_duplicate_groups(
                make_documents_df(spark, texts), similarity
            ).collect()
        )
        == expected
    )


def test_templated_pages_shuffle_each_shingle_set_at_most_twice(spark, monkeypatch):
    template = random_text(1, 100, 10**7)
    similarity = SimilarityConfig(3, 0.85, block_docs=16)
    texts = [f"{template} {random_text(n, 15, 10**7)}" for n in range(2, 602)]
    texts += [f"{text} twin" for text in texts[:100]]
    shuffled_counts = []
    original_compare = near_duplicates._compared

    def compare_spy(rows, similarity):
        shuffled_counts.append(rows.count())
        return original_compare(rows, similarity)

    monkeypatch.setattr(near_duplicates, "_compared", compare_spy)
    groups = find_near_duplicate_groups(
        make_documents_df(spark, texts), similarity
    ).collect()

    assert sort_rows(groups) == brute_force_deduplicate(
        list(enumerate(texts)), similarity
    )
    assert sum(not row.kept for row in groups) == 100 and sum(
        shuffled_counts
    ) <= 2 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    words = random_text(5, 22, 10**7).split()
    texts = [" ".join(words), " ".join(words[:19]), " ".join(words[4:])]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(3, 0.85)
    )
    assert sorted(map(tuple, groups_df.collect())) == [
        (0, 20, 0, True),
        (1, 17, 0, False),
        (2, 16, 2, True),
    ]


def test_rejects_threshold_too_low_for_sketches(no_docs):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_groups(no_docs, SimilarityConfig(threshold=0.5))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert sort_rows(
        find_near_duplicate_groups(odd_docs).collect()
    ) == brute_force_deduplicate(EDGE_CASE_ROWS, SimilarityConfig())
    assert find_near_duplicate_groups(no_docs).collect() == []


def test_deduplication_keeps_one_row_per_group_and_all_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected = (1, 2, 3, 4, 5, 6, 7, 9, 12, 13, None, None)
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        (doc_id,) for doc_id in expected
    )
