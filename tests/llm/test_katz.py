"""Test the sharded Katz backoff model against an in-memory reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from capstrata.llm import katz, packets
from capstrata.llm.katz import (
    good_turing_discounts,
    load_katz,
    score_documents,
    train_katz,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    random_text,
    split_words,
)

BEGIN, END = 0, 1


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        self.discounts = {}
        for n in range(1, order + 1):
            counts = Counter(ngram for text in texts for ngram in self.grams(text, n))
            count_of_counts = Counter(counts.values())
            self.discounts[n] = good_turing_discounts(
                np.array([count_of_counts[count] for count in range(8)])
            )
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
        self.weights = cache(self.weights)
        leftover_mass = (
            sum(
                count * (1 - self.discounts[1][min(count, 6)])
                for count in self.after[()].values()
            )
            or 1
        )
        self.n_unknown = math.ceil(2 * leftover_mass / self.discounts[1][1] - 1e-6)

    @staticmethod
    def grams(text, n):
        tokens = [BEGIN] * (n - 1) + split_words(ascii_lower(text)) + [END]
        return list(zip(*(tokens[offset:] for offset in range(n))))

    def weights(self, context):
        counts = self.after.get(context, {})
        discounted = {
            word: count * self.discounts[len(context) + 1][min(count, 6)]
            for word, count in counts.items()
        }
        total = sum(counts.values()) + (discounted == counts)
        lower_order_mass = (
            sum(self.chance(context[1:], word) for word in counts) if context else 0
        )
        return {word: mass / total for word, mass in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / (1 - lower_order_mass)

    def chance(self, context, word):
        probabilities, backoff = self.weights(context)
        return probabilities.get(word) or backoff * (
            self.chance(context[1:], word) if context else 1 / self.n_unknown
        )

    def row(self, text):
        unigrams = self.after[()]
        counts = [unigrams[word] for word, in self.grams(text, 1)]
        unigram_score = sum(
            math.log10((count + 0.5) / (unigrams.total() + 0.5 * (len(unigrams) + 1)))
            for count in counts
        )
        score = sum(
            math.log10(self.chance(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text, self.order)
        )
        return len(counts), sum(map(bool, counts)), unigram_score, score


def zipf_texts(seed, n_texts):
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(40)))
        for _ in range(n_texts)
    ]


def assert_scores(scores_df, rows, reference):
    expected = sorted(((row[0] or -1, *reference.row(row[1])) for row in rows))
    actual = sorted((row.doc_id or -1, *row[1:]) for row in scores_df.collect())
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-9, abs=1e-9)


def test_discounts_match_katz_formula_and_reserve_singleton_mass():
    count_of_counts = np.array([0, 1000, 300, 150, 90, 60, 40, 500])
    discounts = good_turing_discounts(count_of_counts)
    assert discounts[1] == pytest.approx((0.6 - 0.24) / 0.76)
    assert sum(
        count * count_of_counts[count] * (1 - discounts[count]) for count in range(1, 6)
    ) == pytest.approx(1000)
    assert good_turing_discounts(np.zeros(8, int)).tolist() == [1] * 7


@pytest.mark.parametrize(
    "order, head_size, fan_out", [(2, 100_000, 3), (3, 300, packets.FAN_OUT)]
)
def test_scores_match_reference_model(
    spark, tmp_path, monkeypatch, order, head_size, fan_out
):
    monkeypatch.setattr(packets, "FAN_OUT", fan_out)
    monkeypatch.setattr(katz, "HEAD_SIZE", head_size)
    train_texts = zipf_texts(1, 600)
    held_out_texts = zipf_texts(2, 100)
    reference = ReferenceKatzModel(train_texts, order)
    assert all(discounts[1] < 1 for discounts in reference.discounts.values())
    train_katz(
        make_documents_df(spark, train_texts),
        str(tmp_path / "model"),
        order,
        tokens_per_shard=2_000,
    )
    texts = [*train_texts[:50], *held_out_texts, random_text(1, 30, 10**9)]
    scores_df = score_documents(
        make_documents_df(spark, texts), load_katz(spark, str(tmp_path / "model"))
    )
    assert_scores(scores_df, list(enumerate(texts)), reference)
    *other_scores, gibberish_score = (
        row.score / row.n_tokens for row in sorted(scores_df.collect())
    )
    assert gibberish_score < min(other_scores)


def test_reference_model_distributions_sum_to_one():
    reference = ReferenceKatzModel(zipf_texts(1, 300), 3)
    vocabulary = [
        *reference.after[()],
        *(f"unknown{n}" for n in range(reference.n_unknown)),
    ]
    for context in [
        (),
        ("w1",),
        ("never",),
        (BEGIN, BEGIN),
        ("w1", "w2"),
        ("never", "w1"),
        *list(reference.after)[-20:],
    ]:
        assert sum(
            reference.chance(context, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, tmp_path):
    model = train_katz(odd_docs, str(tmp_path / "odd"))
    assert model.n_tokens == sum(len(split_words(row[1])) + 1 for row in EDGE_CASE_ROWS)
    assert_scores(
        score_documents(odd_docs, model),
        EDGE_CASE_ROWS,
        ReferenceKatzModel([row[1] for row in EDGE_CASE_ROWS], 2),
    )
    assert score_documents(no_docs, model).collect() == []
    assert_scores(
        score_documents(odd_docs, train_katz(no_docs, str(tmp_path / "none"))),
        EDGE_CASE_ROWS,
        ReferenceKatzModel([], 2),
    )
