"""Test fuzzy lexicon search, context windows and the trained model. The insults are synthetic test data."""

import math
import random
import re
import zlib
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, when

from capstrata.llm import toxicity
from capstrata.llm.lexicon import NO_TERM, Lexicon
from capstrata.llm.queries import in_fold, read_table, run_toxicity_scoring
from capstrata.llm.toxicity import ToxicityModel, train_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    sort_rows,
    random_text,
)

MODEL = ToxicityModel({"blockhead": 4.0, "dunce": 4.0}, frozenset({"dance"}))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@given(
    st.lists(st.text("abé", min_size=1, max_size=11), unique=True),
    st.lists(st.text("abéx", min_size=1, max_size=12)),
)
@settings(deadline=None, max_examples=300)
def test_lexicon_finds_nearest_term_within_max_edit_distance(terms, words):
    words = [*words, *(term[:3] + "x" + term[4:-1] for term in terms), "a" * 200]
    term_ids, distances = Lexicon(terms).nearest(pa.array(words))
    for word, term_id, n_edits in zip(words, term_ids, distances, strict=True):
        matches = [
            (edit_distance(word, term), n)
            for n, term in enumerate(terms)
            if edit_distance(word, term)
            <= (len(word) >= 4) + (len(word) >= 9 and word[0] == term[0])
        ]
        assert (n_edits, term_id) == min(matches, default=(0, NO_TERM))


def test_lexicon_matches_long_terms_with_edits_at_any_position():
    rng = random.Random(0)
    terms = ["t" + "".join(rng.choices("abc", k=length)) for length in range(20, 90, 6)]
    words = [
        term[:a] + "x" + term[a:b] + term[b + 1 :]
        for term in terms
        for a in range(1, 90, 7)
        for b in (a, a + 9)
    ]
    words += [f"{word[:-1]}yy" for word in words]
    for word, term_id, n_edits in zip(
        words, *Lexicon(terms).nearest(pa.array(words)), strict=True
    ):
        candidates = [
            (edit_distance(word, term), n)
            for n, term in enumerate(terms)
            if abs(len(word) - len(term)) < 3
        ]
        assert (n_edits, term_id) == min(
            (pair for pair in candidates if pair[0] < 3), default=(0, NO_TERM)
        )


def test_flags_misspelled_insults_but_not_quotations(spark):
    texts = {
        "addressed": "You are a blockhead!",
        "plain": "What a BLOCKHEAD.",
        "misspelled": "you bl0ckhead, you dunse",
        "reported": "The neighbour said blockhead once.",
        "quoted": "The label “what a blockhead” is unkind.",
        "after a quotation": 'It was "fine" until that blockhead said "stop".',
        "stray mark": 'A 5" nail for the blockhead.',
        "harmless": "Shall we dance?",
        "clean": "Nothing to see.",
    }
    rows = dict(
        zip(
            texts,
            sorted(
                score_toxicity(
                    make_documents_df(spark, texts.values()), MODEL
                ).collect()
            ),
            strict=True,
        )
    )
    assert [name for name, row in rows.items() if not row.predicted] == [
        "reported",
        "quoted",
        "harmless",
        "clean",
    ]
    assert (
        rows["addressed"].score
        > rows["plain"].score
        > rows["reported"].score
        > rows["quoted"].score
    )
    assert (
        rows["quoted"].n_quoted,
        rows["misspelled"].n_hits,
        rows["harmless"].n_hits,
    ) == (1, 2, 0)


def test_training_learns_terms_and_allowlist_and_ignores_duplicates(spark):
    texts = [
        f"{random_text(n, 40)} {'dunce' if n % 5 == 0 else 'dance'}" for n in range(150)
    ]
    texts += texts[:1] * 50
    labels = [(n, int("dunce" in text)) for n, text in enumerate(texts)] + [
        (1, None),
        (None, 1),
        (5, 1),
        (999, 1),
    ]
    model = train_toxicity_model(
        make_documents_df(spark, texts),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    assert (list(model.terms), model.harmless) == (["dunce"], {"dance"})
    scores = collect_by_id(
        score_toxicity(
            make_documents_df(
                spark, [f"{random_text(1, 40)} dunce", f"{random_text(0, 40)} dance"]
            ),
            model,
        )
    )
    assert [scores[0].predicted, scores[1].predicted] == [1, 0]


def test_training_learns_all_predictive_terms_or_rejects_oversized_model(
    spark, monkeypatch
):
    rng = random.Random(1)
    insults = [*{*random_text(1, 1500, 10**8).split()}, "block" * 12]
    texts = [
        " ".join(rng.sample(insults, len(insults))) if n < 8 else random_text(n, 20, 9)
        for n in range(40)
    ]
    docs_df = make_documents_df(spark, texts)
    labels_df = docs_df.selectExpr("doc_id", "INT(doc_id < 8) AS toxic")
    assert train_toxicity_model(docs_df, labels_df).terms.keys() == set(insults)
    monkeypatch.setattr(toxicity, "MAX_WORD_LIST_BYTES", 1000)
    with pytest.raises(ValueError, match="too large"):
        train_toxicity_model(docs_df, labels_df)


def make_reference_scorer(model):
    """Return a word-by-word reference scorer for texts without quotation marks."""

    @cache
    def get_word_weight(word):
        candidates = (
            term
            for term in model.terms
            if abs(len(term) - len(word)) < 3 and len(set(word) - set(term)) < 3
        )
        distances = {term: edit_distance(word, term) for term in candidates}
        matches = [
            term
            for term in distances
            if distances[term]
            <= (len(word) >= 4) + (len(word) >= 9 and word[0] == term[0])
        ]
        best_match = min(matches, key=distances.get, default=None)
        return (
            model.terms[best_match] * 0.5 ** distances[best_match]
            if best_match and word not in model.harmless
            else 0
        )

    def score(text):
        words = re.findall(r"[^\W_]+", text.lower())
        hit_weights = {}
        for n in (n for n, word in enumerate(words) if get_word_weight(word) > 0):
            addressing_cues = set(words[max(n - 4, 0) : n + 3]) & set(
                toxicity.ADDRESSING_WORDS
            )
            reporting_cues = set(words[max(n - 4, 0) : n + 1]) & set(
                toxicity.REPORTING_WORDS
            )
            hit_weights[n] = (
                get_word_weight(words[n])
                * (1.5 if addressing_cues else 1)
                * (0.4 if reporting_cues else 1)
            )
        total_weight = sum(hit_weights.values())
        max_window_weight = max(
            (
                sum(hit_weights.get(n + offset, 0) for offset in range(25))
                for n in hit_weights
            ),
            default=0,
        )
        features = [
            1,
            *map(
                math.log1p,
                (
                    total_weight,
                    100 * total_weight / max(len(words), 100),
                    max_window_weight,
                ),
            ),
        ]
        return 1 / (1 + math.exp(-math.sumprod(features, model.coefficients)))

    return score


def test_query_scores_match_reference_scorer(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    reference_scorer = make_reference_scorer(
        train_toxicity_model(
            docs_df, read_table(spark, sample_dir, "labels").filter(~in_fold(0))
        )
    )
    scores = collect_by_id(run_toxicity_scoring(spark, sample_dir))
    for doc in docs_df.filter(~col("text").rlike('["“”„«»]')).collect():
        expected = (
            zlib.crc32(str(doc.doc_id).encode()) % 5 == 0,
            pytest.approx(reference_scorer(doc.text), abs=1e-5),
        )
        assert scores[doc.doc_id][1:3] == expected


def test_held_out_recall_and_false_positive_rate(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    held_out_df = (
        run_toxicity_scoring(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recall_expr, fpr_expr = (
        avg(when(col("toxic") == label, col("predicted"))) for label in (1, 0)
    )
    recall, false_positive_rate = held_out_df.agg(recall_expr, fpr_expr).first()
    assert recall >= 0.5 and false_positive_rate <= 0.02


@pytest.mark.parametrize("labels", [[], [(1, 1), (7, 1), (9, 0), (12, 0), (2, None)]])
def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs, labels):
    model = train_toxicity_model(
        odd_docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    rows = score_toxicity(odd_docs, model).collect()
    assert sort_rows((row.doc_id, row.predicted) for row in rows) == sort_rows(
        (row[0], 0) for row in EDGE_CASE_ROWS
    )
    assert all(0 < row.score < 0.5 for row in rows)
    assert score_toxicity(no_docs, model).collect() == []
