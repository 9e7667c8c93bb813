"""Test suffix-array repetition rules against brute-force counts."""

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from capstrata.llm.repetition import (
    RepetitionRules,
    evaluate_repetition,
    build_suffix_array,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    sort_rows,
    random_text,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def repeated_ngram_positions(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def expected_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_ngram_positions(words, 3)),
    )


@given(st.lists(st.integers(1, 3), max_size=60))
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    for left, right, length in zip(suffix_array, suffix_array[1:], lcp):
        assert symbols[left : left + length] == symbols[right : right + length]
        assert symbols[left + length] != symbols[right + length]


def test_metrics_match_brute_force_on_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "é ", "#|", "\n", "\n", " \n", "a\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(150)]
    for doc_id, row in collect_by_id(
        evaluate_repetition(
            make_documents_df(spark, texts), RepetitionRules(min_repeat=4)
        )
    ).items():
        words = split_words(texts[doc_id])
        assert tuple(row[name] for name in BASE_COLUMNS) == expected_base_metrics(
            doc_id, texts[doc_id]
        )
        assert {
            position for start, stop in row.spans for position in range(start, stop)
        } == repeated_ngram_positions(words, 4)
        assert row.covered_words == len(repeated_ngram_positions(words, 4))
        assert row.longest_repeat == max(
            (n for n in range(1, len(words)) if repeated_ngram_positions(words, n)),
            default=0,
        )


def test_each_threshold_rejects_independently(spark):
    passage = random_text(1, 20)
    long_passage = random_text(2, 201)
    texts = [
        random_text(3, 50),
        random_text(3, 49),
        "spam " * 60,
        f"{passage} {random_text(4, 60)} {passage}",
        f"{passage} {random_text(4, 200)} {passage}",
        f"{long_passage} {random_text(5, 3000)} {long_passage}",
    ]
    rows = collect_by_id(evaluate_repetition(make_documents_df(spark, texts)))
    flags = [(rows[n].base_failed, rows[n].kept) for n in range(len(texts))]
    assert flags == [
        (False, True),
        (True, False),
        (True, False),
        (False, False),
        (False, True),
        (False, False),
    ]
    assert [tuple(span) for span in rows[3].spans] == [(0, 20), (80, 100)]
    assert rows[3].n_maximal_repeats == 2


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    metrics = evaluate_repetition(odd_docs).select(BASE_COLUMNS).collect()
    assert sort_rows(metrics) == sort_rows(
        expected_base_metrics(*row[:2]) for row in EDGE_CASE_ROWS
    )
    assert evaluate_repetition(no_docs).collect() == []
