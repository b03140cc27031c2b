"""Test winnowing-based decontamination against a brute-force n-gram search."""

import random

import pytest

from layerlake.llm import queries, sql
from layerlake.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import get_final_plan, create_df
from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    to_multiset,
    collect_by_id,
    documents,
    folded_words,
    generate_words,
    text,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force(value, items, window):
    words = folded_words(value)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        if item_words := folded_words(item_text):
            size = min(window, len(item_words))
            item_ngrams = set(corpus.make_ngrams(item_words, size))
            starts = [
                i
                for i, ngram in enumerate(corpus.make_ngrams(words, size))
                if ngram in item_ngrams
            ]
            hit_positions.update(
                start + offset for start in starts for offset in range(size)
            )
            matched_ids.update([item_id] * bool(starts))
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


def assert_matches_brute_force(spark, texts, items, window=10):
    rows = collect_by_id(
        find_contamination(
            documents(spark, texts), create_df(spark, items, ITEMS_SCHEMA), window
        )
    )
    for row, value in zip(rows, texts, strict=True):
        hit_positions = [
            position
            for span in row.hit_spans
            for position in range(span.start, span.end)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force(
            value, items, window
        )
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions),
        )
    return rows


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")


def test_detects_ten_word_overlaps_but_not_nine_word_overlaps(spark, either_join):
    item = generate_words(0, 40)
    excerpts = [item[start : start + size] for size in (9, 10) for start in range(31)]
    texts = [
        text(generate_words(i + 1, i % 7), excerpt, generate_words(~i, i % 3))
        for i, excerpt in enumerate(excerpts)
    ]
    rows = assert_matches_brute_force(spark, texts, [(7, text(item))])
    assert [row.n_hit for row in rows] == [0] * 31 + [10] * 31


def test_handles_edge_case_texts_and_benchmark_items(spark, either_join):
    long_item = generate_words(1, 25)
    items = [
        (1, text(long_item)),
        (1, text(long_item)),
        (2, "X"),
        (None, "la " * 12),
        (3, None),
        (4, "?"),
    ]
    items += [
        (10 + size, text(generate_words(size + 50, size))) for size in range(2, 11)
    ]
    texts = [
        ", ".join(long_item).title(),
        text(long_item[:5]),
        text(long_item[5:14]),
        text(long_item, long_item[:12]),
    ]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_TEXTS, *texts, *(f"({item})" for _, item in items)], items
    )


@pytest.mark.parametrize("window", [1, 4, 10, 13])
def test_handles_hash_ties_from_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [text(rng.choices("ab", k=rng.randrange(90))) for _ in range(110)]
    assert_matches_brute_force(spark, texts[:100], list(enumerate(texts[100:])), window)


def test_handles_null_or_duplicate_ids_and_conflicting_columns(spark, either_join):
    leaked_text = text(generate_words(0, 12))
    clean_text = text(generate_words(1, 12))
    rows = [
        (None, leaked_text),
        (None, clean_text),
        (1, leaked_text),
        (1, clean_text),
        (1, clean_text),
        (2, None),
    ]
    docs_df = corpus.with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), "contaminated", "N_HIT"
    )
    benchmark_df = create_df(spark, [(0, leaked_text)], ITEMS_SCHEMA)
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        docs_df.filter(~docs_df.text.eqNullSafe(leaked_text))
    )
    assert to_multiset(find_contamination(docs_df, benchmark_df).select("n_hit")) == {
        (12,): 2,
        (0,): 4,
    }


def test_empty_tables(spark, either_join):
    assert_matches_brute_force(spark, [], [(1, "a b")])
    assert_matches_brute_force(spark, ["a b", None], [])


def test_benchmark_overlap_matches_sql_without_shuffle(spark, small):
    result_df = queries.benchmark_overlap(spark, small.folder)
    statement = sql.load_statement("benchmark_overlap")
    assert to_multiset(result_df) == to_multiset(
        corpus.run_sql(statement, small.folder, "documents", "benchmark")
    )
    assert (
        "Exchange" not in get_final_plan(result_df)
        and not result_df.filter("contaminated").isEmpty()
    )
