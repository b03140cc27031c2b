"""Test chunking and passage deduplication against reference implementations and invariants."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa

from layerlake.llm import queries
from layerlake.llm.substrings import chunk_texts, gear_hashes, remove_repeated_passages
from tests.comparing import create_df
from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    to_multiset,
    collect_by_id,
    documents,
    generate_words,
    spaced_words,
    text,
)


def get_removed_word_indices(row):
    return {
        index for span in row.removed_spans for index in range(span.start, span.end)
    }


def brute_force_removed_words(texts):
    """Yield the word indices to remove per text, chunking each separately and tracking all digests."""
    seen_digests = set()
    for doc_text in texts:
        duplicate_mask = []
        for _, _, size, digest in chunk_texts(
            pa.array([doc_text], pa.string()), 8
        ).T.tolist():
            duplicate_mask += [digest in seen_digests] * size
            seen_digests.add(digest)
        groups = groupby(range(len(duplicate_mask)), duplicate_mask.__getitem__)
        duplicate_runs = (list(run) for is_duplicate, run in groups if is_duplicate)
        yield {index for run in duplicate_runs if len(run) >= 31 for index in run}


def assert_matches_brute_force(rows, texts):
    for row, doc_text, expected in zip(
        rows, texts, brute_force_removed_words(texts), strict=True
    ):
        assert get_removed_word_indices(row) == expected and row.n_removed_words == len(
            expected
        )
        remaining_words = [
            word for i, word in enumerate(spaced_words(doc_text)) if i not in expected
        ]
        assert (
            spaced_words(row.text) == remaining_words
            if expected
            else row.text == doc_text
        )


def test_gear_hashes_match_rolling_hash():
    data = np.frombuffer(random.Random(0).randbytes(100), np.uint8)
    rolling_hash = 0
    for i, actual in enumerate(gear_hashes(data).tolist()):
        rolling_hash = (
            (rolling_hash << 4) + int(gear_hashes(data[i : i + 1])[0])
        ) % 2**32
        assert actual == rolling_hash


def test_insertion_changes_only_nearby_chunks():
    words = generate_words(0, 2000)
    texts = pa.array(
        [text(words), text(["new"], words[:900], ["more", "words"], words[900:])]
    )
    row_indices, _, sizes, digests = chunk_texts(texts, 8)
    assert set(sizes) == set(range(1, 9)) and sizes.sum() == 4003
    assert len(set(digests[row_indices == 0]) - set(digests[row_indices == 1])) < 12


def test_removes_50_word_duplicates_and_keeps_30_word_duplicates(spark):
    rng = random.Random(0)
    passages = [generate_words(seed, 50 if seed < 150 else 30) for seed in range(250)]
    passages += [rng.choices("abcdefghijklmnopqrstuvwxyz", k=50) for _ in range(100)]
    texts = [
        text(
            [f"{copy}{n}-{k}" for k in range(20)],
            passage,
            [f"{k}+{n}{copy}" for k in range(20)],
        )
        for copy in (0, 1)
        for n, passage in enumerate(passages)
    ]
    rows = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert not any(row.n_removed_words for row in rows[: len(passages)])
    for row, passage in zip(rows[len(passages) :], passages, strict=True):
        assert (
            (row.n_removed_words >= 31)
            if len(passage) == 50
            else not row.n_removed_words
        )
        assert get_removed_word_indices(row) <= set(range(20, 70))


def test_edge_case_texts_and_high_frequency_passage(spark, as_if_large):
    passage = generate_words(0, 70)
    lines = "\n".join([text(generate_words(1, 20))] * 9)
    texts = [
        text(
            generate_words(n + 2, n % 40),
            passage * (n % 3 == 0),
            generate_words(-n, n % 9),
        )
        for n in range(240)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        lines,
        f" {lines}\n",
        text(generate_words(5, 30_000), generate_words(5, 99)),
    ]
    assert_matches_brute_force(
        collect_by_id(remove_repeated_passages(documents(spark, texts))), texts
    )


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    text_a = text(generate_words(0, 60))
    text_b = text(generate_words(1, 60))
    rows = [
        (None, text_a),
        (4, text_a),
        (4, text_a),
        (5, text_a),
        (5, text_b),
        (None, None),
    ]
    docs = corpus.with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), "removed_spans", "place"
    )
    expected = [
        (None, ""),
        (4, text_a),
        (4, text_a),
        (5, ""),
        (5, text_b),
        (None, None),
    ]
    for num_partitions in (1, 6):
        result_df = remove_repeated_passages(docs.repartition(num_partitions))
        assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(expected)
    assert result_df.columns == [*docs.columns, "n_removed_words"]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_job_deduplicates_all_50_word_passages(spark, small):
    rows = collect_by_id(queries.deduplicated_passages(spark, small.folder))
    texts = [
        document["text"] for document in corpus.read_sample_table(small, "documents")
    ]
    assert_matches_brute_force(rows, texts)
    seen_hashes = set()
    for row, doc_text in zip(rows, texts):
        removed_indices = get_removed_word_indices(row)
        for start, ngram_hash in enumerate(
            map(hash, corpus.make_ngrams(spaced_words(doc_text), 50))
        ):
            assert ngram_hash not in seen_hashes or start + 25 in removed_indices
            seen_hashes.add(ngram_hash)
