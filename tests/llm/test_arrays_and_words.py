"""Test the NumPy helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from layerlake.llm import arrays
from layerlake.llm.shingles import build_shingle_sets, minhash_signatures
from layerlake.llm.words import CASE_FOLDED_ALPHABET, VERBATIM_ALPHABET, TokenizedTexts
from tests.llm.corpus import (
    folded_words,
    make_ngrams,
    generate_words,
    spaced_words,
    text,
)

TEXTS = st.lists(
    st.none() | st.text("aAbé \n.\x00😀", max_size=40), min_size=1, max_size=6
)
no_deadline = settings(deadline=None)


@no_deadline
@given(
    TEXTS,
    st.sampled_from(
        [(CASE_FOLDED_ALPHABET, folded_words), (VERBATIM_ALPHABET, spaced_words)]
    ),
)
def test_word_hashes_are_equal_iff_words_are_equal(texts, tokenization):
    alphabet, tokenize = tokenization
    words = TokenizedTexts(pa.array(["sliced off", *texts], pa.string())[1:], alphabet)
    expected = [word for value in texts for word in tokenize(value)]
    assert words.counts.tolist() == [len(tokenize(value)) for value in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    word = "abcdefgh" + "ijklmnop" + "qrstuvwx" + "yz"
    variants = [word[:i] + "_" + word[i + 1 :] for i in range(len(word))]
    variants += [
        word,
        word[:8] + word[16:24] + word[8:16] + word[24:],
        word[:24],
        word[:16],
    ]
    assert len(
        set(TokenizedTexts(pa.array(variants), VERBATIM_ALPHABET).hashes())
    ) == len(variants)


@no_deadline
@given(TEXTS)
def test_shingle_sets_have_one_hash_per_distinct_shingle(texts):
    tokenized = map(folded_words, texts)
    expected = [
        len(set(make_ngrams(words, min(3, len(words))))) if words else 0
        for words in tokenized
    ]
    assert (
        np.diff(build_shingle_sets(pa.array(texts, pa.string()), 3)[1]).tolist()
        == expected
    )


def test_minhash_agreement_approximates_jaccard_similarity():
    pairs = [
        (generate_words(seed, 184), generate_words(-seed, 20)) for seed in range(1, 201)
    ]
    texts = [
        text(words[:164], suffix)
        for words, other in pairs
        for suffix in (words[164:], other)
    ]
    signatures = minhash_signatures(*build_shingle_sets(pa.array(texts), 5))
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert abs(agreement.mean() - 0.8) < 0.01 and agreement.std() < 0.045


@no_deadline
@given(
    st.lists(st.tuples(st.integers(0, 5), st.booleans()), max_size=30),
    st.integers(1, 9),
)
def test_window_min_positions_returns_minima_of_allowed_windows(entries, width):
    values = np.array([2 * value for value, _ in entries], np.uint32)
    allowed = np.array([flag for _, flag in entries], bool)
    expected = {
        position
        for start in range(len(values) - width + 1)
        for position in range(start, start + width)
        if allowed[start] and values[position] == min(values[start : start + width])
    }
    assert arrays.window_min_positions(values, width, allowed).tolist() == sorted(
        expected
    )


@no_deadline
@given(st.lists(st.integers(0, 9), max_size=20))
def test_slice_by_size_covers_all_rows_within_size_limit(sizes):
    chunks = [
        sizes[row_slice] for row_slice in arrays.slice_by_size(np.array(sizes), 6)
    ]
    assert sum(chunks, []) == sizes and all(
        sum(chunk) <= 6 or len(chunk) == 1 for chunk in chunks
    )
