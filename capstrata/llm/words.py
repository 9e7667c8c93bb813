"""Vectorised word tokenization and hashing for batches of texts."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from capstrata.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    combine_hashes,
    splitmix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
)

# The two sets of ASCII word separators. All other characters are treated as part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class WordBatch:
    """A flat index of the words in ``texts``; text ``i`` spans words ``offsets[i]`` to ``offsets[i + 1]``.

    ``starts`` and ``ends`` are byte offsets into ``data``, the concatenated UTF-8 texts. If ``lower``
    is set, ASCII letters are lower-cased.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        data, self.text_offsets = flatten_bytes(texts)
        self.data = data.lower() if lower else data
        self.in_word = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self.in_word > continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word > continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return lengths_to_row_indices(self.counts)

    def spellings(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words as bytes and each word's dictionary index."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self.in_word]
        encoded = to_binary_array(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in eight-byte blocks."""
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        sums = splitmix64(blocks[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tails = (
            blocks[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTES[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        sums[long_words] += row_sums(
            splitmix64(tails + splitmix64(byte_offsets)),
            lengths_to_offsets(tail_counts),
        )
        return splitmix64(sums + lengths.astype(np.uint64))

    def grams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word n-gram hashes and the n-gram count per text. N-grams never cross text boundaries."""
        n_windows = max(len(hashes) - n + 1, 0)
        window_hashes = combine_hashes(
            [hashes[shift : shift + n_windows] for shift in range(n)], n_windows
        )
        counts = np.maximum(self.counts - n + 1, 0)
        return window_hashes[concat_ranges(self.offsets[:-1], counts)], counts


def tokenize_words(texts: pa.Array) -> WordBatch:
    """Split texts into lower-case sequences of Unicode letters and digits."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    return WordBatch(normalised, NOT_ALPHANUMERIC)


class BoundedCache:
    """A cache of ``compute`` results per spelling, cleared once it exceeds ``capacity`` entries."""

    def __init__(self, compute: Callable[[list[bytes]], list], capacity: int = 400_000):
        self.compute = compute
        self.capacity = capacity
        self.known = {}

    def __call__(self, spellings: pa.Array) -> list:
        if len(self.known) > self.capacity:
            self.known.clear()
        cache = self.known
        keys = spellings.to_numpy(zero_copy_only=False).tolist()
        misses = [key for key in keys if key not in cache]
        cache.update(zip(misses, self.compute(misses), strict=True))
        return [cache[key] for key in keys]


def map_chunks(
    texts: pa.Array, encode: Callable[[pa.Array], Sequence[bytes] | pa.Array]
) -> pa.Array:
    """Call ``encode`` once on the distinct chunks of ``texts`` and concatenate the encoded bytes per text.

    A chunk is a word with its leading whitespace. Tokens from a word-splitting tokenizer never
    cross chunk boundaries, and most chunks repeat, so few of them need encoding.
    """
    words = WordBatch(texts)
    padded = np.frombuffer(b"\0\0\0" + words.data, np.uint8)
    # Non-ASCII whitespace starts with one of these lead bytes and must not be split from the whitespace after it.
    after_space = (padded[words.ends + 1] == 0xC2) | (
        padded[words.ends] - np.uint8(0xE1) < 3
    )
    is_boundary = np.zeros(len(words.data) + 1, bool)
    is_boundary[words.ends[~after_space]] = is_boundary[words.text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = to_binary_array(words.data, boundaries).dictionary_encode()
    encoded, offsets = flatten_bytes(
        pa.array(encode(chunks.dictionary), pa.large_binary()).take(chunks.indices)
    )
    return to_binary_array(
        encoded, offsets[np.searchsorted(boundaries, words.text_offsets)]
    )
