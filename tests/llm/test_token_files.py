"""Test per-document token counts in flat token files across block sizes."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from layerlake.llm.token_files import count_tokens, write_token_files
from layerlake.llm.tokenizer import tokenizer_path
from tests.comparing import create_df, collect_sorted
from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_words,
    text,
)

END = 0x0101
TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT = 50256


@pytest.mark.parametrize(
    ("token_bytes", "block_bytes"), [(2, 1), (2, 64), (4, 30), (4, 2**20)]
)
def test_counts_documents_across_block_boundaries(
    spark, tmp_path, token_bytes, block_bytes
):
    sizes = [0, 0, 3, 400, 0, 1, *random.Random(0).choices(range(40), k=30)]
    # Adjacent tokens form the separator's byte sequence at an unaligned offset.
    tokens = [
        token for size in sizes for token in [*([0x0100, 0x0001] * size)[:size], END]
    ]
    for name, content in {
        "a": tokens,
        "b": [*tokens, 7, 7],
        "c": [],
        "d": [7] * 99,
    }.items():
        np.array(content, f"<u{token_bytes}").tofile(tmp_path / name)
    terminated_docs = [
        (i, sum(sizes[:i]) + i, size, True) for i, size in enumerate(sizes)
    ]
    actual = collect_sorted(
        count_tokens(spark, str(tmp_path), END, token_bytes, block_bytes)
    )
    unterminated_docs = [(len(sizes), len(tokens), 2, False), (0, 0, 99, False)]
    assert [
        row[1:] for row in actual
    ] == terminated_docs + terminated_docs + unterminated_docs


def test_round_trip_preserves_token_counts(spark, tmp_path):
    rows = [(n, text(generate_words(n, n))) for n in range(99)] + [
        (None, body) for body in EDGE_CASE_TEXTS
    ]
    rows += [(1, "a<|endoftext|>b")] * 2
    docs = corpus.with_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA), "file")
    output_dir = f"{tmp_path}/out"
    manifest_df = write_token_files(
        docs.repartition(3), tokenizer_path(TOKENIZER), output_dir, END_OF_TEXT
    )
    counts_df = count_tokens(spark, output_dir, END_OF_TEXT, block_bytes=1000)
    result_df = manifest_df.join(counts_df, ["file", "document"], "full").select(
        "doc_id", "n_tokens"
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    tokenizer.encode_special_tokens = True
    assert to_multiset(result_df) == to_multiset(
        (doc_id, len(tokenizer.encode(body or ""))) for doc_id, body in rows
    )


def test_empty_input_produces_no_files_or_documents(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    assert write_token_files(
        documents(spark, []), tokenizer_path(TOKENIZER), output_dir, END
    ).isEmpty()
    assert count_tokens(spark, output_dir, END).isEmpty()


def test_separator_collision_raises_and_leaves_no_output_files(spark, tmp_path):
    with pytest.raises(Exception, match="holds the separator"):
        write_token_files(
            documents(spark, ["!"]), tokenizer_path(TOKENIZER), f"{tmp_path}/out", 0
        )
    assert not list((tmp_path / "out").glob("part-*"))


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "odd").write_bytes(b"abc")
    with pytest.raises(Exception, match="ends inside a token"):
        count_tokens(spark, str(tmp_path), END)
