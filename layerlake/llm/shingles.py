"""Hashed word n-gram (shingle) sets and their MinHash signatures."""

import numpy as np
import pyarrow as pa

from layerlake.llm import arrays
from layerlake.llm.words import (
    CASE_FOLDED_ALPHABET,
    TokenizedTexts,
    ngram_hashes,
    span_hashes,
)

SIGNATURE_SIZE = 128
_PERMUTATIONS = arrays.high_32_bits(arrays.mix64(np.arange(1, SIGNATURE_SIZE + 1))) | 1


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingles as a flat array with offsets.

    A non-empty text with fewer than ``shingle_words`` words produces a single shingle.
    """
    words = TokenizedTexts(texts, CASE_FOLDED_ALPHABET)
    hashes = words.hashes()
    first_words = words.offsets[:-1]
    ngrams = ngram_hashes(hashes, shingle_words)
    is_short = (words.counts > 0) & (words.counts < shingle_words)
    ngrams[first_words[is_short]] = span_hashes(
        hashes, first_words[is_short], words.counts[is_short]
    )
    sizes = np.maximum(words.counts - shingle_words + 1, is_short)
    shingles = ngrams[arrays.concat_ranges(first_words, sizes)]
    offsets = arrays.sizes_to_offsets(sizes)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_unique = np.ones(len(shingles) + 1, bool)
    is_unique[1:-1] = shingles[1:] != shingles[:-1]
    is_unique[offsets] = True
    unique_indices = np.flatnonzero(is_unique)
    return shingles[unique_indices[:-1]], np.searchsorted(unique_indices, offsets)


def minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row per set with its minimum hash per permutation, or zeros for an empty set."""
    hashes32 = arrays.high_32_bits(shingles) | 1
    non_empty = np.flatnonzero(np.diff(offsets))
    min_hashes = np.zeros((SIGNATURE_SIZE, len(offsets) - 1), np.uint32)
    starts = offsets[non_empty]
    for row, multiplier in zip(min_hashes, _PERMUTATIONS):
        row[non_empty] = np.minimum.reduceat(hashes32 * multiplier, starts)
    return min_hashes.T


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a matrix into a binary value."""
    return arrays.pack(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
