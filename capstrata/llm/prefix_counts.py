"""Compute the exact token count of every prefix of every text with dynamic programming.

Truncating a text changes the tokens at the boundary, so a prefix's token count cannot be derived
from the tokens of the full text. ``BpePrefixEncoder`` finds the last token of every prefix of a word,
and each prefix has one more token than the prefix ending before that token. The counts are
delta-encoded as one signed byte per character, so later queries do not need a tokenizer.
"""

import json
import re
import unicodedata
from array import array
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate, pairwise, takewhile
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, octet_length, substring
from tokenizers import Tokenizer

from capstrata.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_code_points,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_run_starts,
)
from capstrata.llm.last_tokens import IncrementalWordEncoder, BpePrefixEncoder
from capstrata.llm.tasks import (
    Columns,
    map_partitions,
    slice_batches,
    select_text_columns,
)
from capstrata.llm.words import map_chunks

_SLICE_BYTES = 4 << 20
_MAX_PLAIN_CHUNK_LENGTH = 64

# Character categories for pre-tokenization. _CONTEXTUAL characters depend on their neighbours.
_SPACE, _LETTER, _SYMBOL, _ALONE, _CONTEXTUAL = range(5)
_COMPOSING_CHAR_PATTERN = regex.compile(r"[\p{M}\u1100-\u11ff]")
# Matches a character plus any following characters that normalization may compose with it or reorder.
_NFC_CLUSTER_PATTERN = regex.compile(r".[\P{ccc=0}\P{NFC_QC=Y}]*", regex.DOTALL)


def count_prefix_tokens(
    docs: DataFrame, tokenizer_file: str, budgets: Sequence[int] = ()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``steps`` (count deltas) and ``chars_within_<n>`` for each budget.

    ``tokenizer_file`` is a ``tokenizers`` JSON file for byte-level BPE that marks word ends and
    drops whitespace. No tokens are added; a special token's string in a text counts as that token.
    A null or empty text has no tokens and empty ``steps``. A run of combining marks of any length is
    counted mark by mark, although normalization reorders each of its prefixes differently.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    PrefixTokenCounter(tokenizer_json)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counter = PrefixTokenCounter(tokenizer_json)
        for batch in slice_batches(batches, _SLICE_BYTES):
            encoded_counts = map_chunks(batch["text"], counter.steps)
            deltas, offsets = flatten_bytes(encoded_counts)
            yield {
                "doc_id": batch["doc_id"],
                "n_bytes": batch["n_bytes"],
                "n_tokens": row_sums(np.frombuffer(deltas, np.int8), offsets),
                "steps": encoded_counts,
                **{
                    f"chars_within_{n}": _find_longest_prefixes(
                        encoded_counts, [n] * len(batch)
                    )
                    for n in budgets
                },
            }

    budget_fields = "".join(f", chars_within_{n} long" for n in budgets)
    texts = select_text_columns(docs).withColumn("n_bytes", octet_length("text"))
    return map_partitions(
        texts,
        count_partition,
        f"doc_id long, n_bytes long, n_tokens long, steps binary{budget_fields}",
    )


def tokens_in_prefix(steps: Column, n_chars: Column) -> Column:
    """Return the token count of the first ``n_chars`` characters encoded on their own. Null counts as 0."""

    def count_tokens(encoded_counts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(encoded_counts)
        return pa.array(row_sums(np.frombuffer(data, np.int8), offsets))

    return arrow_udf(count_tokens, "long")(substring(steps, 1, n_chars))


def longest_prefix(steps: Column, budget: Column) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens, or 0 for a null budget."""

    def find_prefix_lengths(encoded_counts: pa.Array, budgets: pa.Array) -> pa.Array:
        return pa.array(
            _find_longest_prefixes(encoded_counts, budgets.fill_null(-1).to_pylist()),
            pa.int64(),
        )

    return arrow_udf(find_prefix_lengths, "long")(steps, budget)


def _find_longest_prefixes(
    encoded_counts: pa.Array, budgets: Sequence[int]
) -> list[int]:
    """Return the length of each text's longest prefix within its token budget.

    Counts can decrease as a word is completed, so the search cannot stop at the first prefix over budget.
    """
    data, offsets = flatten_bytes(encoded_counts)
    deltas = np.frombuffer(data, np.int8)
    within_budget = (
        np.flatnonzero(np.cumsum(deltas[start:stop], dtype=np.int32) <= budget)
        for (start, stop), budget in zip(pairwise(offsets), budgets, strict=True)
    )
    return [
        int(positions[-1]) + 1 if len(positions) else 0 for positions in within_budget
    ]


def _sum_deltas(deltas: bytes) -> int:
    return sum(array("b", deltas))


def _delta_encode(counts: Sequence[int]) -> bytes:
    return array(
        "b", [current - previous for previous, current in pairwise(counts)]
    ).tobytes()


class PrefixTokenCounter:
    """Computes per-character token count deltas using a tokenizer's own normalizer and pre-tokenizer."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        if (
            not spec["model"].get("end_of_word_suffix")
            or tokenizer.encode(" ", add_special_tokens=False).ids
        ):
            raise ValueError(
                "prefix counts need a BPE tokenizer that marks word ends and drops white space"
            )
        self.last_tokens = BpePrefixEncoder(spec["model"])
        special_tokens = [token["content"] for token in spec["added_tokens"]]
        self.specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self.contextual = {"'", *(token[0] for token in special_tokens)}
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.classify, self.marks_of = cache(self._classify), cache(self._marks_of)

    def steps(self, chunks: pa.Array) -> pa.Array:
        """Return the token count delta for each character of each chunk.

        Short chunks without context-dependent characters take a vectorized fast path. The few
        remaining chunks fall back to the library's pre-tokenizer, one at a time.
        """
        code_points, lengths = flatten_code_points(chunks)
        offsets = lengths_to_offsets(lengths)
        unique_code_points = np.flatnonzero(np.bincount(code_points))
        lookup = np.zeros((2, code_points.max(initial=0) + 1), np.uint32)
        lookup[:, unique_code_points] = (
            np.array([self.classify(chr(cp)) for cp in unique_code_points])
            .reshape(-1, 2)
            .T
        )
        categories = lookup[0].astype(np.uint8)[code_points]
        fallback_rows = np.flatnonzero(
            (row_sums(categories == _CONTEXTUAL, offsets) > 0)
            | (lengths > _MAX_PLAIN_CHUNK_LENGTH)
        )
        fallback_positions = concat_ranges(
            offsets[fallback_rows], lengths[fallback_rows]
        )
        categories[fallback_positions] = _SPACE

        is_word_start = categories == _ALONE
        is_word_start[find_run_starts(categories)] = is_word_start[
            offsets[:-1][lengths > 0]
        ] = True
        in_word = categories != _SPACE
        deltas = np.zeros(len(code_points), np.int8)
        deltas[in_word] = self.last_tokens.steps(
            lookup[1][code_points[in_word]], np.flatnonzero(is_word_start[in_word])
        )
        fallback_deltas = (
            self._any_text(chunk.decode())
            for chunk in chunks.take(fallback_rows).to_pylist()
        )
        deltas[fallback_positions] = np.frombuffer(b"".join(fallback_deltas), np.int8)
        return to_binary_array(deltas, offsets)

    def _classify(self, char: str) -> tuple[int, int]:
        """Return a character's category and normalized code point."""
        normalized = self.normalize(char)
        if (
            len(normalized) != 1
            or normalized in self.contextual
            or _COMPOSING_CHAR_PATTERN.match(char)
        ):
            return _CONTEXTUAL, 0
        n_words_doubled = len(self.split(2 * normalized))
        n_words_after_letter = len(self.split("a" + normalized))
        return {
            0: _SPACE,
            1: _LETTER if n_words_after_letter == 1 else _SYMBOL,
            2: _ALONE,
        }[n_words_doubled], ord(normalized)

    def _marks_of(self, char: str) -> list[tuple[int, bytes]]:
        """Return (combining class, UTF-8 bytes) for each mark that ``char`` normalizes to.

        The list is empty if the normalizer does not reorder the character.
        """
        normalized = self.normalize(char)
        high_class_mark = "\u0301"
        low_class_mark = "\u0334"
        if self.normalize(high_class_mark + char + low_class_mark).endswith(
            normalized + low_class_mark
        ) and self.normalize(high_class_mark + char).startswith(high_class_mark):
            return []
        return [(unicodedata.combining(mark), mark.encode()) for mark in normalized]

    def _any_text(self, text: str) -> bytes:
        parts, deltas = self.specials.split(text), []
        # A special token's string is treated as plain text until its last character.
        for plain_text, special_token in zip(parts[::2], parts[1::2], strict=False):
            segment_deltas = self._ordinary(plain_text + special_token[:-1])
            deltas += [
                segment_deltas,
                _delta_encode([_sum_deltas(segment_deltas[len(plain_text) :]), 1]),
            ]
        return b"".join([*deltas, self._ordinary(parts[-1])])

    def _ordinary(self, text: str) -> bytes:
        clusters = _NFC_CLUSTER_PATTERN.findall(text)
        normalized_clusters = [self.normalize(cluster) for cluster in clusters]
        normalized = "".join(normalized_clusters)
        normalized_counts = [
            *accumulate(array("b", self._normalised(normalized)), initial=0)
        ]
        counts = [0]
        word_starts = [0, *(start for _, (start, _) in self.split(normalized))]
        for cluster, (start, stop) in zip(
            clusters, pairwise(accumulate(map(len, normalized_clusters), initial=0))
        ):
            prefix_length = 1
            while prefix_length < len(cluster):
                prefix = self.normalize(cluster[:prefix_length])
                context = self._context(
                    normalized,
                    word_starts[max(bisect_left(word_starts, start) - 3, 0)],
                    start,
                )
                if normalized.startswith(prefix, start):
                    counts.append(normalized_counts[start + len(prefix)])
                else:
                    # This prefix composes differently from the full cluster, so recount its trailing tokens.
                    n_added = _sum_deltas(
                        self._normalised(context + prefix)
                    ) - _sum_deltas(self._normalised(context))
                    counts.append(normalized_counts[start] + n_added)
                if len(cluster) > _MAX_PLAIN_CHUNK_LENGTH:
                    for delta in self._further_marks(
                        context + prefix, cluster[prefix_length:-1]
                    ):
                        counts.append(counts[-1] + delta)
                        prefix_length += 1
                prefix_length += 1
            counts.append(normalized_counts[stop])
        return _delta_encode(counts)

    def _context(self, normalized: str, start: int, stop: int) -> str:
        """Return the left context from ``start`` to ``stop``, shortened if it ends in marks that BPE never merges."""
        for position in range(stop - 1, start, -1):
            if not _COMPOSING_CHAR_PATTERN.match(normalized[position]):
                break
            if all(
                map(self.marks_of, pair := normalized[position - 1 : position + 1])
            ) and self.last_tokens.never_joins(*pair):
                return normalized[position:stop]
        return normalized[start:stop]

    def _further_marks(self, normalized: str, next_chars: str) -> Iterator[int]:
        """Yield deltas for ``next_chars`` while each shares a combining class with a trailing mark of ``normalized``.

        Such a mark never composes. Normalization only places it after the other marks of its class.
        """
        bytes_per_class, encoder = Counter(), None
        for mark in takewhile(self.marks_of, reversed(normalized)):
            bytes_per_class[unicodedata.combining(mark)] += len(mark.encode())
        for marks in map(self.marks_of, next_chars):
            if not marks or not all(
                mark_class in bytes_per_class for mark_class, _ in marks
            ):
                return
            encoder = encoder or IncrementalWordEncoder(
                normalized[self.split(normalized)[-1][1][0] :], self.last_tokens
            )
            delta = 0
            for mark_class, mark in marks:
                n_trailing_bytes = sum(
                    n_bytes
                    for other_class, n_bytes in bytes_per_class.items()
                    if other_class > mark_class
                )
                delta += encoder.insert(len(encoder.data) - n_trailing_bytes, mark)
                bytes_per_class[mark_class] += len(mark)
            yield delta

    def _normalised(self, text: str) -> bytes:
        deltas = bytearray(len(text))
        for _, (start, stop) in self.split(text):
            deltas[start:stop] = _delta_encode(
                [0, *self.last_tokens.counts(text[start:stop])]
            )
            if stop - start == 3 and text[start] == "'" and text[start + 1].isalpha():
                # When truncated, a contraction such as 're splits into two words: an apostrophe and a letter.
                counts = [
                    deltas[start],
                    _sum_deltas(self._normalised(text[start : stop - 1])),
                    _sum_deltas(deltas[start:stop]),
                ]
                deltas[start + 1 : stop] = _delta_encode(counts)
        return bytes(deltas)
