"""Test hyperdimensional language identification."""

import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from capstrata.llm import language
from capstrata.llm.language import (
    identify_languages,
    filter_known_languages,
    train_language_profiles,
)
from capstrata.llm.queries import run_language_identification, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    sort_rows,
    table,
)

EXAMPLES = [
    (
        1,
        "the weather is fine and the children are playing in the garden with their friends",
        "en",
    ),
    (
        2,
        "das Wetter ist schön und die Kinder spielen mit ihren Freunden in dem Garten",
        "de",
    ),
    (3, "погода хорошая и дети играют в саду со своими друзьями", "ru"),
    (4, "ignored for want of a label", None),
    (5, "12345", "digits"),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return train_language_profiles(table(spark, EXAMPLES))


def test_text_vector_is_weighted_sum_of_bound_and_rotated_letter_vectors():
    normalized = " ab ab ab ab çé "
    letter_vectors = {
        char: language._build_letter_vectors(np.array([ord(char)]), 128, 3)[0]
        for char in normalized
    }
    trigrams = Counter(zip(normalized, normalized[1:], normalized[2:]))
    expected = sum(
        round(count**0.5)
        * np.roll(letter_vectors[a], 2)
        * np.roll(letter_vectors[b], 1)
        * letter_vectors[c]
        for (a, b, c), count in trigrams.items()
    )
    text_vectors = language._sum_trigram_vectors(
        pa.array(["other", "AB, ab  ab-ab 7 Çé!"]), np.arange(2), 128, 3
    )
    assert text_vectors[1].tolist() == expected.tolist()


def test_classifies_unseen_texts_and_marks_texts_without_letters_undetermined(
    spark, profiles
):
    texts = [
        "THE FRIENDS ARE IN THE GARDEN",
        "die Kinder und ihre Freunde",
        "дети в саду",
        None,
        "",
        "1 + 2",
        "漢字文章",
    ]
    rows = collect_by_id(identify_languages(make_documents_df(spark, texts), profiles))
    assert profiles.languages == ["de", "en", "ru"]
    assert [rows[n].lang_pred for n in range(6)] == [
        "en",
        "de",
        "ru",
        "und",
        "und",
        "und",
    ]
    assert [rows[n].score for n in (3, 4, 5)] == [0, 0, 0]
    filtered_df = filter_known_languages(make_documents_df(spark, texts), profiles)
    assert (
        sorted(collect_by_id(filtered_df)) == [0, 1, 2]
        and filtered_df.columns == make_documents_df(spark, texts).columns
    )


def test_ties_resolve_to_first_language_alphabetically(spark):
    tied_profiles = train_language_profiles(
        table(spark, [(1, "same text", "b"), (2, "same text", "a")])
    )
    assert tuple(
        identify_languages(
            make_documents_df(spark, ["same text"]), tied_profiles
        ).first()
    ) == (0, "a", 1.0)


def test_query_matches_cosine_similarity_to_reference_prototypes(
    spark, sample_dir, tmp_path
):
    read_table(spark, sample_dir, "documents").filter("doc_id < 150").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    docs = read_table(spark, str(tmp_path), "documents").collect()
    prototypes = defaultdict(int)

    @cache
    def rotate_letter_vector(char, shift):
        return np.roll(
            language._build_letter_vectors(np.array([ord(char)]), 2048, 0)[0], shift
        ).astype(int)

    @cache
    def encode_text(text):
        normalized = " ".join(
            [
                "",
                *"".join(
                    char if char.isalpha() else " " for char in text.lower()
                ).split(),
                "",
            ]
        )
        trigrams = Counter(zip(normalized, normalized[1:], normalized[2:])).items()
        trigram_vectors = (
            round(n**0.5)
            * rotate_letter_vector(a, 2)
            * rotate_letter_vector(b, 1)
            * rotate_letter_vector(c, 0)
            for (a, b, c), n in trigrams
        )
        return sum(trigram_vectors, np.zeros(2048))

    for doc in docs:
        prototypes[doc.lang] += encode_text(doc.text) * (
            zlib.crc32(str(doc.doc_id).encode()) % 5 != 0
        )
    predicted = collect_by_id(run_language_identification(spark, str(tmp_path)))
    for doc in (doc for doc in docs if encode_text(doc.text).any()):
        unit_vector = encode_text(doc.text) / np.linalg.norm(encode_text(doc.text))
        cosine, lang = max(
            (unit_vector @ prototype / np.linalg.norm(prototype), lang)
            for lang, prototype in prototypes.items()
        )
        assert predicted[doc.doc_id][2:] == (
            lang,
            pytest.approx(max(cosine, 0), abs=1e-6),
        )


def test_held_out_accuracy(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    held_out = (
        run_language_identification(spark, sample_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert (
        held_out.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, profiles):
    rows = identify_languages(odd_docs, train_language_profiles(odd_docs)).collect()
    expected_undetermined = [
        (row[0], not any(char.isalpha() for char in row[1] or ""))
        for row in EDGE_CASE_ROWS
    ]
    assert sort_rows((row.doc_id, row.lang_pred == "und") for row in rows) == sort_rows(
        expected_undetermined
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert {
        row[1:]
        for row in identify_languages(
            odd_docs, train_language_profiles(no_docs)
        ).collect()
    } == {("und", 0.0)}
    assert identify_languages(no_docs, profiles).collect() == []
