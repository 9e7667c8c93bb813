"""Compute the last byte-pair encoding (BPE) token of every prefix of a word.

A token sequence is a valid encoding if and only if every adjacent pair is a valid encoding of its own
text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A candidate is therefore a
prefix's last token if re-encoding it with the preceding token leaves it unchanged. The search starts
from the prefix's last byte and replaces the candidate with the pair's last token until it converges.

Each prefix has two last tokens: one for when the word continues, which longer prefixes build on, and
one with the end-of-word suffix for when the text is truncated there.
"""

from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import count, pairwise

import numpy as np

from capstrata.llm.arrays import splitmix64

_PAIR_CACHE_SIZE = 1 << 21


def _build_byte_symbols() -> list[str]:
    """Map bytes to vocabulary symbols: printable non-space bytes to themselves, the rest to code points from 256."""
    fallback_code_points = count(256)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


class BpePrefixEncoder:
    """Dynamic programming prefix encoder for a tokenizer file's BPE ``model``, for single words or batches."""

    def __init__(self, model: dict):
        self.ids = model["vocab"]
        self.word_end = model["end_of_word_suffix"]
        self.tokens = sorted(self.ids, key=self.ids.get)
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.ranks = {tuple(merge): rank for rank, merge in enumerate(merges)}
        self.widths = np.array(
            [len(token.removesuffix(self.word_end)) for token in self.tokens], np.int32
        )
        self.bytes = np.array(
            [
                [self.ids[symbol + suffix] for symbol in _build_byte_symbols()]
                for suffix in ("", self.word_end)
            ]
        )
        self.known_pairs = np.full(_PAIR_CACHE_SIZE, -1)
        self.known_ends = np.zeros(_PAIR_CACHE_SIZE, np.int32)
        self.end_of_pair = lru_cache(100_000)(self._end_of_pair)
        self.known_starts = lru_cache(10_000)(self.token_starts)

    def steps(self, code_points: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
        """Return how much each code point changes its word's token count, given concatenated words."""
        data = np.frombuffer(
            code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
        )
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        starts = char_offsets[word_starts]
        lengths = np.diff(starts, append=len(data))
        last_tokens = np.zeros(len(data), np.int32)
        counts = np.zeros((2, len(data)), np.int16)
        for offset in range(lengths.max(initial=0)):
            starts = starts[lengths > offset]
            lengths = lengths[lengths > offset]
            positions = starts + offset
            for is_word_end in (1, 0):
                last_tokens[positions] = self._last_tokens(
                    self.bytes[is_word_end][data[positions]],
                    positions,
                    offset,
                    last_tokens,
                )
                widths = self.widths[last_tokens[positions]]
                counts[is_word_end, positions] = (
                    np.where(widths <= offset, counts[0, positions - widths], 0) + 1
                )
        totals = counts[1, char_offsets[1:] - 1]
        deltas = np.diff(totals, prepend=0)
        deltas[word_starts] = totals[word_starts]
        return deltas

    def counts(self, word: str) -> Iterator[int]:
        """Yield the token count of ``word`` truncated after each character. Supports words of any length."""
        data, last_tokens, counts = word.encode(), [], [0]
        for byte, next_byte in pairwise([*data, 0]):
            if next_byte & 0xC0 != 0x80:
                yield counts[
                    -self.widths[self._last_token(last_tokens, byte, True)]
                ] + 1
            last_tokens.append(self._last_token(last_tokens, byte, False))
            counts.append(counts[-self.widths[last_tokens[-1]]] + 1)

    def token_starts(self, data: bytes, is_word_end: bool) -> bytes:
        """Return a per-byte mask of token starts for a word fragment encoded in isolation."""
        last_tokens = []
        start_mask = bytearray(len(data))
        position = len(data)
        for prefix_length, byte in enumerate(data, 1):
            last_tokens.append(
                self._last_token(
                    last_tokens, byte, is_word_end and prefix_length == len(data)
                )
            )
        while position:
            position -= self.widths[last_tokens[position - 1]]
            start_mask[position] = 1
        return bytes(start_mask)

    def never_joins(self, left_char: str, right_char: str) -> bool:
        """Return True if no token can span the two characters, so each side can be encoded independently."""
        left, right = (
            self.tokens[self.bytes[0, byte]]
            for byte in (left_char.encode()[-1], right_char.encode()[0])
        )
        return (left, right) not in self._neighbours

    @cached_property
    def _neighbours(self) -> set[tuple[str, str]]:
        return {(left[-1], right[0]) for left, right in self.ranks}

    def _last_token(self, last_tokens: list[int], byte: int, is_word_end: bool) -> int:
        token = int(self.bytes[int(is_word_end), byte])
        while (prev_position := len(last_tokens) - self.widths[token]) >= 0:
            candidate = token
            token = self.end_of_pair(last_tokens[prev_position], token)
            if token == candidate:
                break
        return token

    def _last_tokens(
        self,
        candidates: np.ndarray,
        positions: np.ndarray,
        offset: int,
        last_tokens: np.ndarray,
    ) -> np.ndarray:
        pending = np.arange(len(candidates) if offset else 0)
        while len(pending):
            tokens = candidates[pending]
            candidates[pending] = end_tokens = self._ends_of_pairs(
                last_tokens[positions[pending] - self.widths[tokens]], tokens
            )
            pending = pending[
                (end_tokens != tokens) & (self.widths[end_tokens] <= offset)
            ]
        return candidates

    def _ends_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Apply ``_end_of_pair`` to arrays of tokens, using a direct-mapped cache."""
        keys = left.astype(np.int64) * len(self.tokens) + right
        slots = (splitmix64(keys) % np.uint64(_PAIR_CACHE_SIZE)).view(np.int64)
        end_tokens = self.known_ends[slots]
        misses = np.flatnonzero(self.known_pairs[slots] != keys)
        new_keys, first_idx, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        computed = np.array(
            [
                self.end_of_pair(*divmod(key, len(self.tokens)))
                for key in new_keys.tolist()
            ],
            np.int32,
        )
        end_tokens[misses] = computed[inverse]
        (
            self.known_pairs[slots[misses[first_idx]]],
            self.known_ends[slots[misses[first_idx]]],
        ) = (new_keys, computed)
        return end_tokens

    def _end_of_pair(self, left: int, right: int) -> int:
        """Re-encode the concatenated text of two tokens and return the last token."""
        symbols = list(
            self.tokens[left] + self.tokens[right].removesuffix(self.word_end)
        )
        if self.tokens[right].endswith(self.word_end):
            symbols[-1] += self.word_end
        get_rank = self.ranks.get
        no_merge_rank = len(self.ranks)
        ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(symbols)]
        while ranks and (best_rank := min(ranks)) < no_merge_rank:
            idx = ranks.index(best_rank)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
            del ranks[idx]
            if idx:
                ranks[idx - 1] = get_rank(
                    (symbols[idx - 1], symbols[idx]), no_merge_rank
                )
            if idx < len(ranks):
                ranks[idx] = get_rank((symbols[idx], symbols[idx + 1]), no_merge_rank)
        return self.ids[symbols[-1]]


class IncrementalWordEncoder:
    """Maintains a word's BPE encoding as bytes are inserted at arbitrary positions.

    Only a window of tokens around each insertion is re-encoded. If its first and last tokens are
    unchanged, they still form valid pairs with their neighbours, so the rest of the word is unaffected.
    """

    def __init__(self, word: str, prefix_encoder: BpePrefixEncoder):
        self.last_tokens = prefix_encoder
        self.data = bytearray(word.encode())
        # Append a sentinel token start to mark the end of the word.
        self.starts = bytearray(prefix_encoder.token_starts(self.data, True) + b"\1")

    def insert(self, position: int, fragment: bytes) -> int:
        """Insert ``fragment`` before the byte at ``position`` and return the change in token count."""
        size, start_mask = len(self.data), self.starts
        left, right = self._token_bounds(position - 1, position + 1)
        while True:
            left, right = self._token_bounds(2 * left - position, 2 * right - position)
            window = bytes(
                self.data[left:position] + fragment + self.data[position:right]
            )
            old_mask = start_mask[left:right]
            new_mask = self.last_tokens.known_starts(window, right == size)
            first_unchanged = left == 0 or new_mask.find(1, 1) == old_mask.find(1, 1)
            if first_unchanged and (
                right == size
                or len(new_mask) - new_mask.rindex(1)
                == len(old_mask) - old_mask.rindex(1)
            ):
                self.data[position:position], start_mask[left:right] = (
                    fragment,
                    new_mask,
                )
                return new_mask.count(1) - old_mask.count(1)

    def _token_bounds(self, start: int, end: int) -> tuple[int, int]:
        return self.starts.rindex(1, 0, max(start, 0) + 1), self.starts.index(
            1, min(end, len(self.data))
        )
