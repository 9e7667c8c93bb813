"""Test word splitting, hashing and batch slicing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from capstrata.llm.tasks import slice_batches
from capstrata.llm.words import BoundedCache, WordBatch, map_chunks
from tests.llm.corpus import ascii_lower, split_words

TEXTS = st.lists(st.none() | st.text("abAB é\n\t\x00 漢", max_size=40), max_size=8)


@given(TEXTS)
@settings(deadline=None)
def test_words_map_one_to_one_to_hashes_and_codes(texts):
    words = WordBatch(pa.array(["skipped", *texts], pa.string()).slice(1), lower=True)
    expected = [word for text in texts for word in split_words(ascii_lower(text))]
    vocabulary, codes = words.spellings()
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert [vocabulary[code].as_py().decode() for code in codes] == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_hashes_distinguish_words_by_suffix_and_byte_order():
    texts = [
        "a" * 99 + "b",
        "a" * 100,
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "a",
        "a\0",
    ]
    assert len(set(WordBatch(pa.array(texts)).hashes())) == len(texts)


@given(TEXTS)
@settings(deadline=None)
def test_map_chunks_round_trips_text_when_cache_overflows(texts):
    identity_cache = BoundedCache(lambda chunks: chunks, capacity=1)
    for _ in range(2):
        assert map_chunks(pa.array(texts, pa.string()), identity_cache).to_pylist() == [
            (text or "").encode() for text in texts
        ]


def test_slice_batches_does_not_split_oversized_text():
    texts = pa.array(["aa", "bb", "c" * 50, "", "d", "e", "f"])
    slices = [
        batch.to_pylist() for batch in slice_batches([texts], max_bytes=5, max_rows=3)
    ]
    assert slices == [["aa", "bb"], ["c" * 50], ["", "d", "e"], ["f"]]
