"""Helpers for building small document DataFrames in tests. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators also use, added to the input to test for name collisions.
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "kept",
    "size",
    "pattern",
    "copies",
    "measures",
    "whole",
    "draw",
    "hash",
    "toxic",
    "spans",
)


def random_text(seed: int, n_words: int, vocab_size: int = 5_000) -> str:
    """Return a text of ``n_words`` random alphabetic words."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocab_size)) for _ in range(n_words))


def _make_word(word_id: int) -> str:
    syllables = ["ka", "lo", "mi", "ren", "tu", "sa", "vor", "ne", "pi", "dal"]
    return "".join(syllables[int(digit)] for digit in str(word_id))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Replace, insert or delete words at random positions in the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = random_text(
            rng.random(), rng.randint(0, 1), 10**7
        ).split()
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n ", "en", None),
    (4, "Word", "en", "b"),
    (5, "12 + 34 = 46 !!!", "de", "b"),
    (6, "Größe İstanbul ΟΔΟΣ 漢字 😀 é a b   c \x00 d", "de", "b"),
    (7, random_text(7, 60), "en", "a"),
    (7, random_text(7, 60), "en", "a"),
    (8, random_text(7, 60), "fr", "c"),
    (9, random_text(9, 70), "fr", "c"),
    (9, random_text(10, 80), "fr", "c"),
    (None, random_text(11, 55), "en", "a"),
    (None, None, None, None),
    (12, random_text(12, 400_000, 300), "en", "a"),
    (13, "x" * 20_000, "en", "b"),
]


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, ...) tuples and add the ``CONFLICTING_COLUMNS``."""
    padded = [(*row, None, None)[:4] for row in rows]
    docs = spark.createDataFrame(
        spark.sparkContext.parallelize(padded, 3), DOCUMENT_SCHEMA
    )
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts))


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in the text."""
    return (text or "").encode().lower().decode()
