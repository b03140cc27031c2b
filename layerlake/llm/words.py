"""Vectorized word tokenization and hashing for batches of texts."""

import numpy as np
import pyarrow as pa

from layerlake.llm.arrays import mix64, sizes_to_offsets, concat_ranges, row_sums

SPACE = ord(" ")
_PADDING = b" " * 8
_ALL_BYTES = [bytes([code]) for code in range(256)]

# An alphabet maps each UTF-8 byte to its normalized form, or to a space if it is a word delimiter.
# Keeps letters, digits and all non-ASCII bytes, and lowercases A-Z:
CASE_FOLDED_ALPHABET = b"".join(
    b.lower() if b.isalnum() or not b.isascii() else b" " for b in _ALL_BYTES
)
# Keeps everything except ASCII whitespace unchanged:
VERBATIM_ALPHABET = b"".join(b" " if b.isspace() else b for b in _ALL_BYTES)

_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``raw`` holds the texts, each surrounded by eight spaces, and ``data`` holds the same bytes
    translated through the alphabet. Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` is
    ``raw[text_starts[t]:text_ends[t]]`` and has ``counts[t]`` words, starting at ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes):
        values = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        sizes = np.fromiter(map(len, values), np.int64, len(values))
        self.text_ends = np.cumsum(sizes + len(_PADDING))
        self.text_starts = self.text_ends - sizes
        self.raw = _PADDING.join([b"", *values, b""])
        self.data = np.frombuffer(self.raw.translate(alphabet), np.uint8)
        in_word = self.data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.append(0, np.searchsorted(self.starts, self.text_ends))
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte blocks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_block(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_view[starts] & _PREFIX_MASKS[np.minimum(sizes, 8)]
            ) + sizes.view(np.uint64)

        sizes = self.ends - self.starts
        hashes = hash_block(self.starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        extra_blocks = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        byte_offsets = 8 * concat_ranges(1, extra_blocks)
        tail_hashes = mix64(
            hash_block(
                self.starts[word_idx] + byte_offsets, sizes[word_idx] - byte_offsets
            )
        )
        hashes[long_words] += row_sums(tail_hashes, sizes_to_offsets(extra_blocks))
        return hashes


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of the n-gram starting at each word.

    Use ``valid_ngram_mask`` to exclude n-grams that run past the end of their text.
    """
    ngrams = hashes.copy()
    padded = np.pad(hashes, (0, n))
    for offset in range(1, n):
        ngrams *= _HASH_BASE
        ngrams += padded[offset : offset + len(hashes)]
    return mix64(ngrams)


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Like ``ngram_hashes``, but for the given short, variable-length spans."""
    spans = np.zeros(len(starts), np.uint64)
    for offset in range(sizes.max(initial=0)):
        extended = spans * _HASH_BASE + hashes.take(starts + offset, mode="clip")
        spans = np.where(offset < sizes, extended, spans)
    return mix64(spans)


def valid_ngram_mask(offsets: np.ndarray, n: int) -> np.ndarray:
    """Return whether the n-gram starting at each word lies entirely within its text."""
    is_valid = np.ones(offsets[-1], bool)
    tail_sizes = np.minimum(np.diff(offsets), n - 1)
    is_valid[concat_ranges(offsets[1:] - tail_sizes, tail_sizes)] = False
    return is_valid
