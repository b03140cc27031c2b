"""Test the Naive Bayes language classifier against an unhashed reference and on held-out data."""

import math
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from layerlake.llm import queries
from layerlake.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from tests.comparing import create_df
from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    to_multiset,
    collect_by_id,
    documents,
)

EXAMPLES = [
    ("aa", "the cat sat"),
    ("aa", "That Hat"),
    ("bb", "ça été très"),
    ("cc", "中文 文字"),
]


def train_model(spark, rows=EXAMPLES, **options):
    return train_language_model(
        create_df(spark, rows, "lang string, text string"), **options
    )


def test_scores_match_unhashed_reference(spark):
    def extract_ngrams(value):
        return [
            ngram
            for size in (1, 2, 3)
            for ngram in corpus.make_ngrams(f" {value.lower()} ", size)
        ]

    counts = {language: Counter() for language, _ in EXAMPLES}
    for language, value in EXAMPLES:
        counts[language].update(extract_ngrams(value))
    model = train_model(
        spark, [*EXAMPLES, (None, "tata")], longest_gram=3, bits=20, smoothing=0.5
    )
    texts = ["hat", "TRÈS", "t", "a 文", "q"]
    for row, value in zip(
        collect_by_id(identify_language(documents(spark, texts), model)), texts
    ):
        known_ngrams = [
            ngram
            for ngram in extract_ngrams(value)
            if any(ngram in lang_counts for lang_counts in counts.values())
        ]
        scores = {
            language: sum(label == language for label, _ in EXAMPLES)
            * math.prod(
                (lang_counts[ngram] + 0.5) / (lang_counts.total() + 2**19)
                for ngram in known_ngrams
            )
            ** (1 / 3)
            for language, lang_counts in counts.items()
        }
        assert row.lang_pred == max(scores, key=scores.get)
        assert row.score == pytest.approx(max(scores.values()) / sum(scores.values()))


def test_only_texts_without_letters_are_undetermined(spark):
    model = train_model(spark, [*EXAMPLES, ("bb", None)])
    texts = [*EDGE_CASE_TEXTS, "12 ² 😀", "ж"]
    for row, value in zip(
        collect_by_id(identify_language(documents(spark, texts), model)), texts
    ):
        has_letter = any(map(str.isalpha, value or ""))
        assert (row.lang_pred != "und") == (0 < row.score <= 1) == has_letter


def test_ties_are_broken_alphabetically(spark):
    model = train_model(spark, [("y", "same"), ("x", "same")])
    assert identify_language(documents(spark, ["same"]), model).first()[2:] == (
        "x",
        0.5,
    )


def test_filter_by_language_returns_matching_rows_unchanged(spark):
    rows = [(None, "the hat"), (1, "été"), (1, "été"), (2, None), (3, "4 + 4")]
    docs_df = corpus.with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), "score", "lang_pred"
    )
    rows_with_letters = to_multiset(docs_df.filter("doc_id IS NULL OR doc_id = 1"))
    assert (
        to_multiset(filter_by_language(docs_df, train_model(spark)))
        == rows_with_letters
    )
    assert to_multiset(
        filter_by_language(docs_df, train_model(spark), ["bb"])
    ) == to_multiset(docs_df.filter("doc_id = 1"))
    assert (
        to_multiset(filter_by_language(docs_df, train_model(spark, [])))
        == rows_with_letters
    )
    assert to_multiset(
        identify_language(docs_df, train_model(spark, [])).select("lang_pred")
    ) == {("und",): 5}
    assert filter_by_language(docs_df.limit(0), train_model(spark)).count() == 0


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, small, tmp_path
):
    rows = corpus.read_sample_table(small, "documents")
    held_out = [zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2 for row in rows]
    masked_rows = [
        row | {"lang": "xx"} if is_held_out else row
        for row, is_held_out in zip(rows, held_out)
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    predictions = collect_by_id(queries.language_predictions(spark, str(tmp_path)))
    assert [row.held_out for row in predictions] == held_out
    is_correct = [
        pred.lang_pred == row["lang"]
        for pred, row in zip(predictions, rows)
        if pred.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) and "xx" not in {
        row.lang_pred for row in predictions
    }
