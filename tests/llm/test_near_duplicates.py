"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random

from layerlake.llm import chosen_path, queries
from layerlake.llm.chosen_path import SearchConfig
from layerlake.llm.exact_links import SET_OVERHEAD
from layerlake.llm.near_duplicates import drop_near_duplicates, jaccard_classes
from tests.comparing import create_df, collect_sorted
from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    folded_words,
    generate_words,
    text,
)


def brute_force(texts, threshold_percent=80):
    tokenized = map(folded_words, texts)
    shingle_sets = [
        set(map(hash, corpus.make_ngrams(words, min(5, len(words)) or 1)))
        for words in tokenized
    ]
    neighbors = [[] for _ in shingle_sets]
    for i, shingles in enumerate(shingle_sets):
        for j in range(i):
            overlap = len(shingles & shingle_sets[j])
            if overlap and 100 * overlap >= threshold_percent * (
                len(shingles) + len(shingle_sets[j]) - overlap
            ):
                neighbors[i].append(j)
                neighbors[j].append(i)
    cluster_ids = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = root
                stack += neighbors[node]
    return [
        (doc_id, cluster_ids[doc_id], len(neighbors[doc_id]))
        for doc_id in range(len(shingle_sets))
    ]


def apply_random_edits(words, seed, num_edits):
    rng = random.Random(seed)
    edited_words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        edited_words[position] = f"edit{rng.randrange(10**9)}"
    return text(edited_words)


def test_clusters_duplicates_transitive_chains_and_edge_cases(spark):
    words = generate_words(0, 400)
    chain = [text(words[start : start + 200]) for start in range(0, 200, 15)]
    duplicate_cases = [
        "Short one.",
        "short, ONE",
        "short one too",
        "?!",
        "z" * 70_000,
        *[chain[3]] * 30,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *chain,
        *duplicate_cases,
        *(text(generate_words(seed, 60)) for seed in range(1, 30)),
    ]
    random.Random(0).shuffle(texts)
    assert collect_sorted(jaccard_classes(documents(spark, texts))) == brute_force(
        texts
    )


def test_finds_pairs_at_threshold_and_none_below(spark):
    texts = []
    for seed in range(600):
        words = generate_words(seed, 104)
        texts += [text(words), text(words[: 84 - seed % 2])]
    actual = collect_sorted(jaccard_classes(documents(spark, texts)))
    expected = brute_force(texts)
    assert sum(n_links for *_, n_links in expected) == 600
    assert all(
        actual_row[2] <= expected_row[2]
        for actual_row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(n_links for *_, n_links in actual) >= 0.99 * 600


def test_large_cluster_with_outliers_and_documents_sharing_a_passage(
    spark, as_if_large
):
    words = generate_words(0, 300)
    passage = generate_words(1, 70)
    texts = [apply_random_edits(words, seed, seed % 9) for seed in range(260)]
    texts += [
        text(passage, generate_words(seed // 2 + 9, 40), ["end"] * (seed % 2))
        for seed in range(200)
    ]
    result_df = jaccard_classes(
        documents(spark, texts), SearchConfig(bucket_sets=12), block_load=20_000
    )
    assert collect_sorted(result_df) == brute_force(texts)


def test_links_are_counted_once_when_small_block_size_leaves_empty_blocks(spark):
    texts = [
        apply_random_edits(generate_words(seed // 2, 300), seed, 1)
        for seed in range(60)
    ]
    texts += [
        apply_random_edits(generate_words(99, 300), seed, seed % 9)
        for seed in range(40)
    ]
    result_df = jaccard_classes(documents(spark, texts), block_load=300 + SET_OVERHEAD)
    assert collect_sorted(result_df) == brute_force(texts)


def test_deduplicating_large_sparse_cluster_keeps_representative_and_outliers(spark):
    texts = [
        apply_random_edits(generate_words(0, 300), seed, 1 + seed % 9)
        for seed in range(300)
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts), block_load=20_000
    ).select("doc_id")
    assert collect_sorted(deduplicated_df) == [
        (doc_id,) for doc_id, root, _ in brute_force(texts) if doc_id == root
    ]


def test_custom_threshold(spark):
    texts = [
        apply_random_edits(generate_words(seed % 5, 100), seed, seed % 11)
        for seed in range(80)
    ]
    assert collect_sorted(
        jaccard_classes(documents(spark, texts), SearchConfig(0.6))
    ) == brute_force(texts, 60)


def test_adds_runs_when_bucket_split_depth_increases(spark, monkeypatch):
    run_batches, config = [], SearchConfig()
    empty_df = create_df(spark, [], "node long, signature binary, a long, b long")
    monkeypatch.setattr(
        chosen_path,
        "_wave",
        lambda _, runs, __: run_batches.append(runs) or (empty_df, 19),
    )
    chosen_path.find_candidate_edges(empty_df, config)
    assert len(run_batches) == 2 and [*run_batches[0], *run_batches[1]] == list(
        range(config.runs_needed(19))
    )
    assert SearchConfig(recall=0.9).runs_needed(19) < config.runs_needed(19)
    assert SearchConfig(threshold=1).runs_needed(19) == 1


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    text_a, text_b, text_c = (text(generate_words(seed, 80)) for seed in range(3))
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (7, text_a + " more"),
        (7, text_b),
        (None, text_c),
    ]
    rows += [(None, text_c), (9, None), (9, None)]
    docs = corpus.with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), "n_links", "leader"
    )
    expected = [(None, 5, 3), (5, 5, 3), (5, 5, 3), (7, 5, 3), (7, 7, 0)]
    assert to_multiset(jaccard_classes(docs)) == to_multiset(
        expected + [(None, None, 1), (9, 9, 0)] * 2
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [rows[1], *rows[4:6], *rows[7:]]
    )


def test_empty_input(spark):
    assert jaccard_classes(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, small):
    texts = [
        document["text"] for document in corpus.read_sample_table(small, "documents")
    ]
    assert collect_sorted(
        queries.near_duplicate_classes(spark, small.folder)
    ) == brute_force(texts)
