"""Test prefix token counts against encoding every prefix with the reference tokenizer."""

import random
from array import array
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, length, lit, sequence
from tokenizers import Tokenizer

from capstrata.llm.prefix_counts import (
    PrefixTokenCounter,
    count_prefix_tokens,
    longest_prefix,
    tokens_in_prefix,
)
from capstrata.llm.queries import COUNTING_TOKENIZER, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows

TOKENIZER_PATH = get_tokenizer_path(COUNTING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
COUNTER = PrefixTokenCounter(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))
FRAGMENTS = [
    *"aeilnrstvAİΣß'!.<|7 \n ̣́漢😀‍각Å",
    *["'re", "'ll", "ing", "inter", "national", "<|endoftext|>", "<|startoftext|>"],
]


def count_tokens(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids)


def expected_prefix_counts(text):
    return [count_tokens(text[:n]) for n in range(len(text) + 1)]


@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
    | st.text(max_size=12)
)
@example("we'LL!<|endoftext|>'ve internationalisation" + "a" * 70)
@settings(deadline=None, max_examples=1500)
def test_prefix_counts_match_reference_tokenizer(text):
    chunks = [text, "", *text.split()]
    for chunk, deltas in zip(
        chunks, COUNTER.steps(pa.array(chunks).cast("binary")).to_pylist(), strict=True
    ):
        assert [*accumulate(array("b", deltas), initial=0)] == expected_prefix_counts(
            chunk
        )


def actual_prefix_counts(text):
    return [
        *accumulate(
            array("b", COUNTER.steps(pa.array([text]).cast("binary"))[0].as_py()),
            initial=0,
        )
    ]


def test_handles_combining_marks_that_reorder_compose_and_merge():
    rng = random.Random(1)
    marks = "\u0301\u0323\u0307\u0308\u0334\u0332\u0344\u0345\u034f\u0361\u0e48\u0e38\u094d\u093e\u0f73\u1df9\u1161"
    for _ in range(150):
        mark_sequence = "".join(rng.choices(rng.sample(marks, rng.randint(1, 5)), k=90))
        text = (
            rng.choice(["", "a", "I", "J", "x!<", "ก", "it'", "7"])
            + mark_sequence
            + rng.choice(["", "s", "!"])
        )
        assert actual_prefix_counts(text) == expected_prefix_counts(text)


@pytest.mark.parametrize(
    "marks", ["\u0301\u0323" * 50_000, "\u0301\u0323\u0301\u034f" * 25_000], ids=len
)
def test_counts_are_exact_for_100k_combining_marks(marks):
    counts = actual_prefix_counts(f"a{marks}")
    assert all(
        counts[n] == count_tokens(f"a{marks}"[:n]) for n in (777, 50_003, 100_001)
    )


def test_counts_table_supports_truncation_and_token_budget_queries(spark):
    text = "Internationalisation  isn't  easy,\n<|endoftext|> café 2025"
    counts = expected_prefix_counts(text)
    assert any(after < before for before, after in zip(counts, counts[1:]))
    counts_df = count_prefix_tokens(
        make_documents_df(spark, [text]), TOKENIZER_PATH, budgets=[2]
    )
    query_df = counts_df.withColumn("n", explode(sequence(lit(0), lit(len(text) + 1))))
    result_df = query_df.select(
        "n",
        tokens_in_prefix(query_df.steps, query_df.n),
        longest_prefix(query_df.steps, query_df.n),
    )

    def max_prefix_length(budget):
        return max(n_chars for n_chars, count in enumerate(counts) if count <= budget)

    assert sorted(map(tuple, result_df.collect())) == [
        (n, count_tokens(text[:n]), max_prefix_length(n)) for n in range(len(text) + 2)
    ]
    assert counts_df.first().chars_within_2 == max_prefix_length(2)


def test_rejects_whitespace_preserving_tokenizer(no_docs):
    with pytest.raises(ValueError, match="word ends"):
        count_prefix_tokens(no_docs, get_tokenizer_path("byte_bpe_50k.json"))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    counts_df = count_prefix_tokens(odd_docs, TOKENIZER_PATH).select(
        "doc_id", "n_bytes", "n_tokens", length("steps")
    )
    expected = [
        (row[0], len((row[1] or "").encode()), count_tokens(row[1]), len(row[1] or ""))
        for row in EDGE_CASE_ROWS
    ]
    assert sort_rows(counts_df.collect()) == sort_rows(expected)
    assert count_prefix_tokens(no_docs, TOKENIZER_PATH).collect() == []
