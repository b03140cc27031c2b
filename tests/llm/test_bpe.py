"""Test tree merging and the word cache against full-text encoding by the tokenizers library."""

import hashlib
import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from layerlake.llm import bpe, queries
from layerlake.llm.tokenizer import Encoder, tokenizer_path
from tests.comparing import create_df, collect_sorted
from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    text,
)

WORD = "word_bpe_49k.json"
BYTE = "byte_bpe_50k.json"
parametrize_tokenizers = pytest.mark.parametrize("name", [WORD, BYTE])

# Fragments whose tokenization depends on the surrounding text, in some cases across long runs.
_TEXT_FRAGMENTS = [*" \n\t  　\x85\x1c'sa1!=Σİẹ́́각😀à", "'ll", "the"]
_TEXT_FRAGMENTS += ["ab", " a", "<|endoftext|>", "<|", "ing ", "\r\n"]
_FRAGMENT_RUNS = st.tuples(
    st.sampled_from(_TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 17, 150])
)
EDGE_CASE_TEXT_STRATEGY = st.lists(_FRAGMENT_RUNS, max_size=25).map(
    lambda runs: "".join(fragment * n for fragment, n in runs)
)
UNICODE_TEXT_STRATEGY = st.text(
    st.characters(max_codepoint=0x52F) | st.sampled_from("  .,aZ")
)


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name):
    return Encoder(library(name))


def whole(name, value):
    return library(name).encode(value or "", add_special_tokens=False).ids


@parametrize_tokenizers
@settings(deadline=None, max_examples=150)
@example(value="a" + "\u0316" * 400 + "\u0301", leaf_chars=200)
@given(value=EDGE_CASE_TEXT_STRATEGY, leaf_chars=st.sampled_from([3, 40, 200]))
def test_merged_leaves_match_full_text_encoding(name, value, leaf_chars):
    chunks = list(bpe.split_into_leaves(value, leaf_chars))
    leaves = list(map(bpe.EncodedText, chunks, encoder(name).encode_each(chunks)))
    merged = bpe.merge_leaves(encoder(name), leaves)
    assert (merged.text, merged.ids.tolist()) == (value, whole(name, value))


@parametrize_tokenizers
@settings(deadline=None, max_examples=150)
@given(
    values=st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text() | UNICODE_TEXT_STRATEGY,
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, values):
    packed = encoder(name).encode(pa.array(values)).to_pylist()
    for ids, value in zip(packed, values, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole(name, value)


def test_merging_prose_reencodes_only_a_small_window(monkeypatch):
    word_encoder, reencoded_texts = encoder(WORD), []
    chunks = list(bpe.split_into_leaves(text(generate_words(0, 2000)), 5000))
    leaves = list(map(bpe.EncodedText, chunks, word_encoder.encode_each(chunks)))
    encode = word_encoder.encode_each
    monkeypatch.setattr(
        word_encoder,
        "encode_each",
        lambda texts: reencoded_texts.extend(texts) or encode(texts),
    )
    bpe.merge_leaves(word_encoder, leaves)
    assert max(map(len, reencoded_texts)) <= 256


@parametrize_tokenizers
@pytest.mark.parametrize("packed", [False, True])
def test_encode_and_decode_match_library_on_edge_case_and_long_texts(
    spark, name, packed
):
    texts = [
        *EDGE_CASE_TEXTS,
        text(generate_words(0, 3000)),
        "".join(generate_words(1, 2000)),
        "a<|endoftext|>b" * 200,
    ]
    encoded_df = bpe.encode(
        documents(spark, texts), tokenizer_path(name), 1000, packed, decoded=True
    )
    rows = collect_by_id(bpe.decode(encoded_df, tokenizer_path(name), text_col="again"))
    for row, value in zip(rows, texts, strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids
        assert ids == whole(name, value)
        assert (
            row.decoded
            == row.again
            == library(name).decode(ids, skip_special_tokens=False)
        )
        assert name == WORD or row.decoded == (value or "")


def test_encode_supports_cross_word_tokens_and_ignores_truncation(spark, tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE)).read_text())
    config["pre_tokenizer"]["use_regex"] = False
    custom_tokenizer = Tokenizer.from_str(json.dumps(config))
    value = "a \n\n b.  c\n" * 90
    expected = custom_tokenizer.encode(value).ids
    custom_tokenizer.enable_truncation(5)
    custom_tokenizer.save(str(tmp_path / "changed.json"))
    result_df = bpe.encode(
        documents(spark, [value]), str(tmp_path / "changed.json"), 300
    )
    assert collect_sorted(result_df) == [(0, expected)]


def test_encode_preserves_duplicate_rows_and_duplicate_or_null_ids(spark):
    text_a = text(generate_words(0, 50))
    text_b = text(generate_words(1, 50))
    rows = [
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (None, text_a),
        (None, text_a),
        (None, None),
    ]
    docs_df = corpus.with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), "tree", "leaf", "copies"
    )
    expected_df = create_df(
        spark,
        [(doc_id, whole(WORD, value)) for doc_id, value in rows],
        "n long, i array<int>",
    )
    assert collect_sorted(
        bpe.encode(docs_df, tokenizer_path(WORD), 100)
    ) == collect_sorted(expected_df)
    assert bpe.encode(docs_df.limit(0), tokenizer_path(WORD)).count() == 0


def test_decode_skips_null_and_unknown_token_ids(spark):
    token_ids = [99_999, None, *whole(WORD, "a")]
    df = create_df(spark, [(0, None), (1, token_ids)], "n int, ids array<int>")
    assert collect_sorted(bpe.decode(df, tokenizer_path(WORD)).drop("ids")) == [
        (0, ""),
        (1, "a</w>"),
    ]


def test_round_trip_job_digests_match_library_output(spark, small):
    rows = collect_by_id(queries.bpe_round_trip(spark, small.folder))
    for row, document in zip(
        rows, corpus.read_sample_table(small, "documents"), strict=True
    ):
        ids = whole(WORD, document["text"])
        decoded = library(WORD).decode(ids, skip_special_tokens=False).encode()
        digests = (
            hashlib.sha256(data).hexdigest() for data in (np.array(ids, "<u4"), decoded)
        )
        assert row == (document["doc_id"], len(ids), *digests)
