"""Test the window network against numerical gradients and check its scores on held-out text."""

import math
import random
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from layerlake.llm import batches, masked_lm, queries
from layerlake.llm.masked_lm import score_documents, train_masked_model
from layerlake.llm.window_network import Adagrad, WindowNetwork
from tests.comparing import create_df
from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    spaced_words,
    text,
)

NETWORK = WindowNetwork(np.array([90, 30, 9, 5, 3, 2, 1, 1, 1]), 2, 3, 4, classes=4)


def random_weights():
    rng = np.random.default_rng(0)
    initial_weights = NETWORK.initial_weights(0)
    return {
        name: rng.normal(0, 0.4, values.shape).astype(np.float32)
        for name, values in initial_weights.items()
    }


def generate_word_pairs(seed, count):
    """Generate word pairs so that each word is predictable from its left or right neighbor."""
    pair_ids = random.Random(seed).choices(range(30), k=count)
    return [
        word for pair_id in pair_ids for word in (f"open{pair_id}", f"close{pair_id}")
    ]


def test_windows_do_not_cross_document_boundaries():
    windows = NETWORK.windows(np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]))
    assert windows.tolist() == [
        [1, 9, 9, 2, 3],
        [2, 9, 1, 3, 9],
        [3, 1, 2, 9, 9],
        [4, 9, 9, 9, 9],
    ]


def test_token_probabilities_sum_to_one():
    windows = np.array([[token, 9, 0, 4, 4] for token in range(9)])
    assert np.exp(
        NETWORK.log_probabilities(random_weights(), windows)
    ).sum() == pytest.approx(1)
    untrained_probs = np.exp(
        NETWORK.log_probabilities(NETWORK.initial_weights(0), windows)
    )
    assert untrained_probs == pytest.approx(
        NETWORK.counts / NETWORK.counts.sum(), rel=1e-5
    )


def test_gradients_match_finite_differences():
    weights, gradients = random_weights(), {}
    windows = NETWORK.windows(np.array([8, 0, 3, 3, 1, 5, 2]), np.array([0, 7]))
    NETWORK.log_probabilities(weights, windows, gradients)
    for name, values in weights.items():
        for index in np.ndindex(values.shape):
            log_likelihoods = []
            for delta in (-2e-3, 2e-3):
                perturbed = weights | {name: values.copy()}
                perturbed[name][index] += delta
                log_likelihoods.append(
                    NETWORK.log_probabilities(perturbed, windows).sum()
                )
            assert gradients[name][index] == pytest.approx(
                (log_likelihoods[0] - log_likelihoods[1]) / 4e-3, abs=5e-3
            )


def test_grouped_tokens_have_exact_probabilities_and_gradients():
    network = replace(NETWORK, classes=2, groups=3)
    rng = np.random.default_rng(0)
    assert np.diff(network.group_offsets).max() > 4
    windows = np.array([[token, 9, 0, 4, 4] for token in range(9)])
    weights = network.initial_weights(0)
    gradients = {}
    untrained_probs = np.exp(network.log_probabilities(weights, windows))
    assert untrained_probs == pytest.approx(
        network.counts / network.counts.sum(), rel=1e-5
    )
    for values in weights.values():
        values[:] = rng.normal(0, 0.4, values.shape)
    assert np.exp(
        network.log_probabilities(weights, windows, gradients)
    ).sum() == pytest.approx(1)
    for name, values in weights.items():
        for index in np.ndindex(values.shape):
            log_likelihoods = []
            for delta in (-2e-3, 2e-3):
                perturbed = weights | {name: values.copy()}
                perturbed[name][index] += delta
                log_likelihoods.append(
                    network.log_probabilities(perturbed, windows).sum()
                )
            assert gradients[name][index] == pytest.approx(
                (log_likelihoods[0] - log_likelihoods[1]) / 4e-3, abs=5e-3
            )


def test_log_probabilities_are_numerically_stable_for_large_logits():
    weights = random_weights()
    windows = np.array([[token, 9, 0, 4, 4] for token in range(9)])
    expected = NETWORK.log_probabilities(weights, windows)
    weights["classes"][:, -1] += 200
    weights["groups"][:, -1] -= 200
    assert NETWORK.log_probabilities(weights, windows) == pytest.approx(
        expected, abs=1e-3
    )


def test_large_batch_step_matches_dense_adagrad():
    network = WindowNetwork(np.arange(5000, 0, -1), groups=64)
    windows = np.random.default_rng(0).integers(0, 5000, (2000, 5))
    weights = network.initial_weights(0)
    gradients = {}
    weights["forks"] += 0.1
    network.log_probabilities(weights, windows, gradients)
    optimizer = Adagrad(network, weights, 0.1)
    optimizer.step(windows)
    for name, gradient in gradients.items():
        expected = weights[name] - 0.1 * gradient / np.sqrt(1 + gradient**2)
        np.testing.assert_allclose(optimizer.weights[name], expected, atol=1e-5)


def test_large_batch_matches_minibatch_scores_and_summed_gradients():
    network = WindowNetwork(np.arange(20_000, 0, -1), classes=2)
    rng = np.random.default_rng(0)
    windows = rng.integers(0, 20_000, (6000, 5))
    weights, gradients, minibatch_gradients = network.initial_weights(0), {}, {}
    for values in weights.values():
        values[:] = rng.normal(0, 0.2, values.shape)
    actual = network.log_probabilities(weights, windows, gradients)
    for start in range(0, len(windows), 100):
        expected = network.log_probabilities(
            weights, windows[start : start + 100], minibatch_gradients
        )
        np.testing.assert_allclose(actual[start : start + 100], expected, atol=1e-4)
        gradients = {
            name: values - minibatch_gradients[name]
            for name, values in gradients.items()
        }
    assert max(np.abs(residual).max() for residual in gradients.values()) < 5e-3


def test_scoring_does_not_hold_all_activations_in_memory():
    network = WindowNetwork(np.arange(5000, 0, -1), groups=64)
    windows = np.random.default_rng(0).integers(0, 5000, (100_000, 5), dtype=np.int32)
    weights = network.initial_weights(0)
    tracemalloc.start()
    try:
        network.log_probabilities(weights, windows)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * network.hidden_size * len(windows)


def test_scoring_sends_each_document_to_python_once(spark, monkeypatch):
    original_slices = batches.slices
    text_count = spark.sparkContext.accumulator(0)

    def counting_slices(texts, *args):
        text_count.add(len(texts))
        return original_slices(texts, *args)

    docs = documents(
        spark,
        [text([*generate_word_pairs(seed, 50), f"rare{seed}"]) for seed in range(30)],
    )
    model = train_masked_model(docs, epochs=0)
    for module in (batches, masked_lm):
        monkeypatch.setattr(module, "slices", counting_slices)
    assert [row.n_tokens for row in score_documents(docs, model).collect()] == [
        101
    ] * 30
    assert text_count.value == 30


def test_word_count_does_not_emit_a_row_per_word_per_task(spark, monkeypatch):
    doc_text = text([f"word{i}" for i in range(20_000)])
    docs = documents(spark, [doc_text] * 8).repartitionByRange(8, "doc_id")
    original_map_in_arrow = type(docs).mapInArrow
    output_row_count = spark.sparkContext.accumulator(0)

    def counting_map_in_arrow(df, func, schema):
        def count_output_rows(input_batches):
            for batch in func(input_batches):
                output_row_count.add(len(batch))
                yield batch

        return original_map_in_arrow(df, count_output_rows, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", counting_map_in_arrow)
    counts_df = train_masked_model(docs, epochs=0).counts.rows
    assert Counter(row["count"] for row in counts_df.collect()) == {8: 20_000}
    assert output_row_count.value < 30_000


def test_vocabulary_resolves_lookup_collisions(monkeypatch):
    monkeypatch.setattr(masked_lm, "_GUESSES", 16)
    texts = pa.array([text([f"word{i}" for i in range(300)])])
    hashes, tokens, _ = masked_lm.Vocabulary(np.empty(0, np.int64), 7).encode(texts)
    assert tokens.tolist() == (hashes % 7).tolist()
    _, tokens, _ = masked_lm.Vocabulary(hashes[:200], 7).encode(texts)
    assert tokens.tolist() == [*range(200), *(200 + hashes[200:] % 7)]


def test_weight_chunks_have_sequential_ids_and_are_lossless():
    weights = WindowNetwork(np.arange(20_000, 0, -1)).initial_weights(0)
    chunk_ids, chunks = zip(*masked_lm._iter_weight_chunks(weights))
    payloads = pa.concat_arrays(chunks).to_pylist()
    assert np.concatenate(chunk_ids).tolist() == list(range(len(payloads)))
    assert b"".join(payloads) == b"".join(
        values.tobytes() for values in weights.values()
    )


@pytest.mark.parametrize("settings", [{}, {"mask_rate": 1, "epochs": 2, "rounds": 2}])
def test_predicts_held_out_text_from_bidirectional_context(spark, settings):
    docs = documents(
        spark, [text(generate_word_pairs(seed, 100)) for seed in range(300)]
    )
    model = train_masked_model(docs, **settings)
    held_out = generate_word_pairs(999, 200)
    texts = [text(held_out), text(random.Random(0).sample(held_out, len(held_out)))]
    fluent, shuffled = collect_by_id(score_documents(documents(spark, texts), model))
    # The best possible perplexity is sqrt(30) with left context only, and 60 with no context.
    assert fluent.pseudo_perplexity < 2 and shuffled.pseudo_perplexity > 60


def test_every_word_is_a_training_target_by_default(spark, monkeypatch):
    target_count = spark.sparkContext.accumulator(0)

    class CountingAdagrad(Adagrad):
        def step(self, windows):
            target_count.add(len(windows))

    monkeypatch.setattr(masked_lm, "Adagrad", CountingAdagrad)
    train_masked_model(
        documents(spark, [text(generate_word_pairs(seed, 50)) for seed in range(30)])
    )
    assert target_count.value == 3000


def test_duplicate_windows_are_counted_per_document():
    tokens = np.array([1] * 7 + [1] * 5)
    offsets = np.array([0, 7, 7, 12])
    windows_with_counts = masked_lm._with_window_counts(
        NETWORK.windows(tokens, offsets), offsets
    )
    assert windows_with_counts[:, -1].tolist() == [1, 1, 3, 3, 3, 1, 1] + [1] * 5
    weighted_optimizer, reference_optimizer = (
        Adagrad(NETWORK, random_weights(), 0.1) for _ in range(2)
    )
    weighted_optimizer.step(windows_with_counts[2:5])
    reference_optimizer.step(windows_with_counts[2:3, :-1])
    for name, values in reference_optimizer.weights.items():
        np.testing.assert_allclose(weighted_optimizer.weights[name], values, atol=1e-6)


def test_untrained_model_scores_by_unigram_counts(spark):
    model = train_masked_model(documents(spark, ["a A b", "a c d", None]), 1, epochs=0)
    [row] = score_documents(documents(spark, ["a b unseen"]), model).collect()
    assert row.pseudo_log_likelihood == pytest.approx(
        math.log(3 / 7 * (4 / 7 / 4) ** 2)
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_large_vocabulary_scores_each_word_by_its_count(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("as_if_large")
    counts = Counter({f"common{i}": 20 + i % 3 for i in range(9000)})
    counts.update({f"rare{i}": 1 + i % 19 for i in range(500)})
    words = list(counts.elements())
    docs = documents(spark, [text(words[start::50]) for start in range(50)])
    model = train_masked_model(docs, epochs=0)
    texts = ["rare0", "rare7", "rare18 common4 rare18 unseen rare2", "unseen"]
    texts += ["rare5 rare9"] * 30 + [f"common{i}" for i in range(0, 9000, 100)]
    scored_df = score_documents(documents(spark, texts), model)
    total_count = model.network.counts.sum()
    for doc_text, row in zip(texts, collect_by_id(scored_df), strict=True):
        expected = sum(
            math.log(counts.get(word, 1) / total_count) for word in doc_text.split()
        )
        assert row.pseudo_log_likelihood == pytest.approx(expected, rel=1e-5)
    assert len(model.vocabulary.hashes) == 9000
    assert total_count == len(words) + model.vocabulary.hashed_tokens


def test_rare_words_are_distinguishable_as_context(spark):
    texts = [f"rare{i} word{i % 7}" for i in range(10_000)]
    model = train_masked_model(documents(spark, texts), rounds=1)
    texts = [f"word0 rare{i} word0" for i in range(40)]
    _, tokens, offsets = model.vocabulary.encode(pa.array(texts))
    windows = model.network.windows(tokens, offsets, offsets[:-1])
    assert len(set(model.network.log_probabilities(model.weights, windows))) > 30


def test_edge_case_scores_depend_only_on_text(spark):
    rows = [(None, doc_text) for doc_text in EDGE_CASE_TEXTS * 2]
    docs = corpus.with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), "n_tokens", "draw"
    )
    for model in (
        train_masked_model(docs, rounds=1),
        train_masked_model(docs.limit(0), rounds=1),
    ):
        scores_by_text = {}
        for row in score_documents(docs, model).collect():
            assert row.n_tokens == len(spaced_words(row.text))
            assert (row.pseudo_perplexity is None) == (row.n_tokens == 0)
            score = row.pseudo_log_likelihood
            assert -math.inf < score <= 0
            assert score == pytest.approx(scores_by_text.setdefault(row.text, score))
        assert score_documents(docs.limit(0), model).count() == 0


def test_job_assigns_higher_perplexity_to_low_quality_documents(spark, small):
    scored_df = queries.pseudo_likelihoods(spark, small.folder)
    labeled_df = scored_df.join(
        queries.read_table(spark, small.folder, "labels"), "doc_id"
    )
    medians = dict(
        labeled_df.groupBy("quality").agg({"pseudo_perplexity": "median"}).collect()
    )
    assert scored_df.count() == 1000 and medians[0] > 1.5 * medians[1]
