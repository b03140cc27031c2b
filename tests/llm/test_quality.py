"""Test text statistics against a Python reference and evaluate learned rules on held-out rows."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col, expr

from layerlake.llm import quality, queries
from layerlake.llm.decision_list import DecisionList, learn_decision_list
from layerlake.operators.execution import scratch_table
from tests.comparing import get_final_plan, create_df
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

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(value):
    words = spaced_words(value)
    lines = [line for line in (value or "").split("\n") if spaced_words(line)]
    trigrams = corpus.make_ngrams(words, 3)
    counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", value or "")),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 50 or 2 * len(repeated_indices) > len(words),
    )


def test_edge_case_counts_match_brute_force_without_python_udfs(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n \nx\n \nx\r\n<#>",
        text(generate_words(0, 150_000)),
    ]
    texts += ["".join(rng.choices("ab \n\x0b*", k=size)) for size in range(0, 400, 7)]
    result_df = quality.with_text_statistics(documents(spark, texts)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert [row[1:] for row in collect_by_id(result_df)] == list(
        map(brute_force, texts)
    )
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))


def test_character_class_and_word_ratios(spark):
    [row] = quality.with_text_statistics(documents(spark, ["Aé1 [É]\nab! 2"])).collect()
    assert (row.capital_share, row.digit_share, row.punctuation_share) == (
        0.2,
        0.2,
        0.3,
    )
    assert (row.mean_word_chars, row.words_per_line, row.distinct_word_share) == (
        2.5,
        2,
        1,
    )


def test_learns_conjunction_and_threshold_from_noisy_labels(spark):
    random_exprs = (
        f"pmod(hash(id, '{name}'), 1000) / 1000 AS {name}" for name in [*"xyz", "noise"]
    )
    df = spark.range(8000).selectExpr("id", *random_exprs)
    true_label = expr("x >= 0.8 OR (y < 0.3 AND z >= 0.5)")
    bin_widths = dict.fromkeys("xyz", 0.05)
    noisy_label = true_label != (col("noise") < 0.04)
    rules = learn_decision_list(df.where("id < 6000"), noisy_label, bin_widths)
    misclassified_df = df.where("id >= 6000").where(
        expr(rules.sql()).isNotNull() != true_label
    )
    assert misclassified_df.count() < 20 and sorted(map(len, rules.rules)) == [1, 2]


def test_learns_no_rules_from_empty_single_class_or_null_input(spark):
    df = spark.range(60).selectExpr("double(id) AS x", "double(NULL) AS y")
    for train_df, target in ((df.limit(0), "x > 3"), (df, "true"), (df, "y > 0")):
        assert (
            learn_decision_list(train_df, expr(target), {"x": 1, "y": 1})
            == DecisionList()
        )
    [rule] = learn_decision_list(df, expr("x < 30"), {"x": 10, "y": 1}).rules
    assert rule == (("x", "<", 30),)


def test_handles_nulls_and_duplicates_in_documents_and_labels(spark):
    rows = [
        (None, text(generate_words(0, 60))),
        (1, None),
        (2, text(generate_words(1, 60))),
        (2, text(generate_words(1, 60))),
    ]
    docs = corpus.with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), "kept", "N_WORDS", "rule", "poor"
    )
    labels = create_df(
        spark, [(None, 0), (1, None), (2, 0), (2, 1)], "doc_id long, quality int"
    )
    stats_df = quality.with_text_statistics(docs)
    rules = quality.learn_quality_rules(stats_df, labels)
    classified_df = quality.apply_quality_rules(stats_df, rules)
    assert to_multiset(classified_df.select("doc_id", "kept")) == {
        (None, True): 1,
        (1, False): 1,
        (2, True): 2,
    }
    assert quality.with_text_statistics(docs.limit(0)).count() == 0


def test_learned_rules_generalize_to_held_out_labels(spark, medium):
    docs, labels = (
        queries.read_table(spark, medium.folder, name)
        for name in ("documents", "labels")
    )
    stats_df = scratch_table(
        quality.with_text_statistics(docs.repartition(8)).drop("text")
    )
    rules = quality.learn_quality_rules(stats_df, labels.where("doc_id % 2 = 0"))
    classified_df = quality.apply_quality_rules(stats_df, rules).where(
        "NOT base_failed"
    )
    confusion = to_multiset(
        classified_df.join(labels.where("doc_id % 2 = 1"), "doc_id").select(
            "quality", "kept"
        )
    )
    assert (
        confusion[1, False] < 0.01 * confusion[1, True]
        and confusion[0, True] < 0.1 * confusion[0, False]
    )


def test_job_matches_brute_force_and_rejects_base_filter_failures(spark, small):
    rows = collect_by_id(queries.quality_verdicts(spark, small.folder))
    for row, document in zip(
        rows, corpus.read_sample_table(small, "documents"), strict=True
    ):
        assert row[1:7] == brute_force(document["text"]) and not (
            row.kept and row.base_failed
        )
