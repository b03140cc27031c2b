"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring").

The vocabulary is built from exact word counts over the whole corpus, so it grows with the corpus.
The network is trained on every word of every document, in rounds: each task trains a replica on its
own partition, and the replicas' weights are averaged chunk by chunk. Scoring then predicts each
word from its left and right context, and joins rare words against the word count table.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct, xxhash64

from layerlake.functions.expressions import column
from layerlake.llm import arrays, packed
from layerlake.llm.batches import map_batches, map_groups, slices
from layerlake.llm.columns import sanitize_text, unique_column_name, with_struct_fields
from layerlake.llm.grouping import materialize_lookup
from layerlake.llm.window_network import Adagrad, Weights, WindowNetwork, aligned_copy
from layerlake.llm.words import VERBATIM_ALPHABET, TokenizedTexts
from layerlake.operators.execution import scratch_table
from layerlake.operators.joins import LookupTable

_ALPHABET = VERBATIM_ALPHABET.lower()
_COUNTED_BYTES = 2**24
_SHUFFLED_BYTES = 2**22
_SCORED_BYTES = 2**21
_TRAINING_BATCH_SIZE = 2**11
# The batch size shrinks for small inputs so that each slice still yields this many training steps.
_MIN_STEPS = 32
_RARE_WORDS_PER_TOKEN = 32
_AVERAGED_WEIGHTS, _SENT_WEIGHTS = 2**14, 2**18
_GUESSES = 2**18


@dataclass(frozen=True)
class Vocabulary:
    """One token per word in ``hashes``, followed by ``hashed_tokens`` hash buckets for other words."""

    hashes: np.ndarray
    hashed_tokens: int

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    @cached_property
    def _guesses(self) -> np.ndarray:
        """Direct-mapped cache from a hash's low bits to the first (most frequent) matching token."""
        cache = np.zeros(_GUESSES, np.int32)
        low_bits, tokens = np.unique(
            self.hashes[:_GUESSES] & (_GUESSES - 1), return_index=True
        )
        cache[low_bits] = tokens
        return cache

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word hashes, their token ids, and the per-text offsets."""
        words = TokenizedTexts(texts, _ALPHABET)
        hashes = words.hashes().view(np.int64)
        if not len(self.hashes):
            return hashes, hashes % self.hashed_tokens, words.offsets
        # Most words hit the cache, which is much cheaper than a lookup in the full index.
        tokens = self._guesses.take(hashes & (_GUESSES - 1)).astype(np.int64)
        misses = np.flatnonzero(self.hashes.take(tokens) != hashes)
        indices = self._index.get_indexer(missed_hashes := hashes.take(misses))
        tokens[misses] = np.where(
            indices < 0, len(self.hashes) + missed_hashes % self.hashed_tokens, indices
        )
        return hashes, tokens, words.offsets


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained network with the materialized word ``counts`` of its training corpus."""

    counts: LookupTable
    vocabulary: Vocabulary
    network: WindowNetwork
    weights: Weights


def _init_model(
    texts: DataFrame, min_count: int, context_radius: int, seed: int
) -> MaskedLanguageModel:
    """Build an untrained model with a token for each word that occurs at least ``min_count`` times."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[packed.Entries]:
        for batch in batches:
            for chunk_slice in slices(batch["text"], _COUNTED_BYTES):
                chunk = batch["text"][chunk_slice]
                hashes = [
                    TokenizedTexts(chunk[row_slice], _ALPHABET).hashes()
                    for row_slice in slices(chunk)
                ]
                yield np.unique(
                    np.concatenate(hashes).view(np.int64), return_counts=True
                )

    counts = materialize_lookup(
        packed.sum_by_key(texts, count_words, "long").toDF("word", "count")
    )
    is_rare = col("count") < min_count
    frequent_words = counts.rows.where(~is_rare).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    hashed_tokens = (
        counts.stats["row_count"] - len(frequent_words)
    ) // _RARE_WORDS_PER_TOKEN + 1
    rare_counts = counts.rows.where(is_rare).groupBy(
        pmod("word", lit(hashed_tokens)).alias("token")
    )
    rare_counts = rare_counts.agg(F.sum("count").alias("count")).toArrow()
    # Add-one smoothing: each hashed token reserves one count for words not seen in the corpus.
    hashed_counts = np.ones(hashed_tokens, np.int64)
    hashed_counts[rare_counts["token"].to_numpy()] += rare_counts["count"].to_numpy()
    network = WindowNetwork(
        np.append(frequent_words["count"].to_numpy(), hashed_counts), context_radius
    )
    vocabulary = Vocabulary(frequent_words["word"].to_numpy(), hashed_tokens)
    return MaskedLanguageModel(
        counts, vocabulary, network, network.initial_weights(seed)
    )


def _average_weights(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Sequence]:
    """Average each weight chunk across replicas, weighted by their example counts."""
    weights, weight_offsets = arrays.unpack(batch["weights"], np.float32)
    example_counts = batch["examples"].to_numpy().astype(float)
    means = []
    for start, stop in zip(offsets, offsets[1:]):
        replicas = weights[weight_offsets[start] : weight_offsets[stop]]
        counts = example_counts[start:stop]
        mean = (
            np.einsum("i,ij->j", counts, replicas.reshape(len(counts), -1))
            / counts.sum()
        )
        means.append(mean.astype(np.float32).tobytes())
    yield batch["piece"].take(offsets[:-1]), means


def _iter_weight_chunks(weights: Weights) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Split the weights into chunks and yield them with their ids, in small batches."""
    next_chunk_id = 0
    for values in weights.values():
        for start in range(0, values.size, _SENT_WEIGHTS):
            block = values.ravel()[start : start + _SENT_WEIGHTS]
            starts = np.arange(0, len(block), _AVERAGED_WEIGHTS)
            yield next_chunk_id + np.arange(len(starts)), arrays.pack(
                block, np.append(starts, len(block))
            )
            next_chunk_id += len(starts)


def _sort_by_high_bits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the high bits of unsigned keys in ascending order, with their original indices."""
    # Packing each index into its key's low bits and sorting is several times faster than ``argsort``.
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    keys = keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    order = keys & index_mask
    keys ^= order
    return keys, order.view(np.int64)


def _with_window_counts(windows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append a column with the number of times each window occurs in its own text."""
    multipliers = arrays.mix64(np.arange(1, windows.shape[1] + 1)).view(np.int64) | 1
    text_salts = arrays.mix64(np.arange(len(offsets) - 1) + 2**32).view(np.int64)
    hashes = text_salts.repeat(np.diff(offsets)) + windows @ multipliers
    # Most windows are already unique by the high bits of their hash, so they need no counting.
    high_bits, order = _sort_by_high_bits(hashes.view(np.uint64))
    is_tied = np.pad(high_bits[1:] == high_bits[:-1], 1)
    candidates = order.take(np.flatnonzero(is_tied[1:] | is_tied[:-1]))
    codes = pd.factorize(hashes.take(candidates))[0]
    counts = np.ones(len(windows), windows.dtype)
    counts[candidates] = np.bincount(codes).take(codes)
    return np.column_stack([windows, counts])


def _build_examples(
    batch: pa.RecordBatch,
    vocabulary: Vocabulary,
    network: WindowNetwork,
    mask_rate: float,
) -> np.ndarray:
    """Return the batch's masked windows, shuffled. Works in slices to keep temporary arrays small."""
    windows, keys = [], []
    for row_slice in slices(batch["text"]):
        _, tokens, offsets = vocabulary.encode(batch["text"][row_slice])
        # Masking and shuffle order are seeded from the texts, so task retries are deterministic.
        draws = arrays.mix64(
            arrays.concat_ranges(
                batch["draw"][row_slice].to_numpy() >> 1, np.diff(offsets)
            )
        )
        masked = draws / 2**64 <= mask_rate if mask_rate < 1 else slice(None)
        windows.append(
            _with_window_counts(network.windows(tokens, offsets), offsets)[masked]
        )
        keys.append(draws[masked])
    windows = np.concatenate(windows)
    keys = np.concatenate(keys)
    return windows.take(_sort_by_high_bits(keys)[1], axis=0)


def _train_round(
    texts: DataFrame,
    model: MaskedLanguageModel,
    mask_rate: float,
    learning_rate: float,
    seed: int,
) -> Weights:
    """Train one replica per partition and return their average, weighted by example count."""
    sc = texts.sparkSession.sparkContext
    broadcast_model = sc.broadcast((model.vocabulary, model.network, model.weights))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        vocabulary, network, weights = broadcast_model.value
        optimizer = Adagrad(network, weights, learning_rate)
        num_examples = 0
        for batch in batches:
            for row_slice in slices(batch["text"], _SHUFFLED_BYTES):
                windows = _build_examples(
                    batch[row_slice], vocabulary, network, mask_rate
                )
                batch_size = int(
                    np.clip(len(windows) // _MIN_STEPS, 2**7, _TRAINING_BATCH_SIZE)
                )
                for start in range(0, len(windows), batch_size):
                    optimizer.step(windows[start : start + batch_size])
                num_examples += len(windows)
        if num_examples:
            for chunk_ids, chunks in _iter_weight_chunks(optimizer.weights):
                yield chunk_ids, np.full(len(chunk_ids), num_examples), chunks

    # Every replica's weights go through a shuffle, so cap the partition count at the number of cores.
    seeded_df = texts.withColumn("draw", xxhash64("text", lit(seed)))
    seeded_df = seeded_df.coalesce(sc.defaultParallelism)
    replicas_df = map_batches(
        seeded_df, train_partition, "piece long, examples long, weights binary"
    )
    averaged = map_groups(
        replicas_df, ["piece"], _average_weights, "piece long, weights binary"
    ).toArrow()
    broadcast_model.destroy()
    if not len(averaged):
        return model.weights
    flat_weights, _ = arrays.unpack(
        averaged.sort_by("piece")["weights"].combine_chunks(), np.float32
    )
    old_weights = model.weights.values()
    means = np.split(flat_weights, np.cumsum([old.size for old in old_weights]))
    return {
        name: mean.reshape(old.shape)
        for name, old, mean in zip(model.weights, old_weights, means)
    }


def train_masked_model(
    docs: DataFrame,
    min_count: int = 20,
    context_radius: int = 2,
    mask_rate: float = 1.0,
    epochs: int = 1,
    rounds: int = 3,
    learning_rate: float = 0.1,
    seed: int = 0,
    text_col: str = "text",
) -> MaskedLanguageModel:
    """Train a network to predict a word from the ``context_radius`` words on either side of it.

    Text is split on ASCII whitespace, with A-Z lowercased. Every word that occurs at least
    ``min_count`` times gets its own token, with no cap on vocabulary size. Rarer words provide too
    few examples, so they are hashed into shared tokens and distinguished by their own counts. The
    weights take about 200 bytes per token, and each task holds a full copy.

    A context window excludes its centre word, so an epoch uses every word of every document as a
    target unless ``mask_rate`` is lowered. Each document is assigned to one of the epoch's ``rounds``,
    and the tasks' weights are averaged after each round. Duplicate rows are not deduplicated. An empty
    corpus gives a model with an empty vocabulary. The weights depend on the partitioning and the
    number of cores, but not on task retries.

    Duplicate windows within a text share the weight of one example. Otherwise the network would
    memorise a text that repeats a few words, and then score it as fluent.
    """
    texts = docs.select(sanitize_text(text_col).alias("text"))
    model = _init_model(texts, min_count, context_radius, seed)
    for step in range(epochs * rounds):
        round_df = texts.where(pmod(xxhash64("text"), lit(rounds)) == step % rounds)
        decayed_rate = learning_rate / (step + 1) ** 0.5
        model = replace(
            model,
            weights=_train_round(round_df, model, mask_rate, decayed_rate, seed + step),
        )
    return model


def _score_texts(texts: DataFrame, model: MaskedLanguageModel) -> LookupTable:
    """Return ``n_tokens`` and ``pseudo_log_likelihood``, keyed by the text hash ``version``."""
    sc = texts.sparkSession.sparkContext
    broadcast_model = sc.broadcast((model.vocabulary, model.network, model.weights))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        vocabulary, network, weights = broadcast_model.value
        weights = {name: aligned_copy(values) for name, values in weights.items()}
        for batch in batches:
            for row_slice in slices(batch["text"], _SCORED_BYTES):
                hashes, tokens, offsets = vocabulary.encode(batch["text"][row_slice])
                rare_idx = np.flatnonzero(tokens >= len(vocabulary.hashes))
                log_probs = network.log_probabilities(
                    weights, network.windows(tokens, offsets)
                )
                log_probs[rare_idx] -= np.log(network.counts[tokens[rare_idx]])
                rare_words = arrays.to_list_array(
                    hashes[rare_idx],
                    arrays.positions_to_rows(offsets, rare_idx),
                    len(offsets) - 1,
                )
                log_likelihoods = arrays.row_sums(log_probs, offsets)
                yield batch["version"][row_slice], np.diff(
                    offsets
                ), log_likelihoods, rare_words

    schema = "version long, n_tokens long, likelihood double, rare array<long>"
    scored_df = scratch_table(map_batches(texts, score_partition, schema))
    broadcast_model.destroy()
    log_counts_df = packed.sum_lookup_values(
        scored_df.selectExpr("version AS owner", "rare AS keys"),
        model.counts.rows.where("count > 1").selectExpr(
            "word AS key", "ln(count) AS value"
        ),
    ).toDF("version", "log_counts")
    likelihoods_df = scored_df.drop("rare")
    # Every row with the same text contributes to ``log_counts``, so divide by the row count.
    likelihood_sql = "min(likelihood) + zeroifnull(sum(log_counts)) / count(n_tokens)"
    return materialize_lookup(
        likelihoods_df.unionByName(log_counts_df, allowMissingColumns=True)
        .groupBy("version")
        .agg(
            expr("min(n_tokens) AS n_tokens"),
            expr(f"{likelihood_sql} AS pseudo_log_likelihood"),
        )
    )


def score_documents(
    docs: DataFrame, model: MaskedLanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity``.

    The likelihood is the sum of the natural log probabilities of all words given their context.
    A rare word gets a share of its token's probability proportional to its count, and an unseen
    word has a count of one. Null and empty texts have no tokens, likelihood 0 and a null
    perplexity. Each row's score depends only on its text. ``docs`` is read twice: eagerly to score
    the texts, and again when the result is evaluated.
    """
    text = sanitize_text(text_col)
    scores_col = unique_column_name(docs, "scores")
    # Hash the raw text so that the second read can skip UTF-8 validation.
    text_hash = xxhash64(column(text_col).cast("string")).alias("version")
    scores = _score_texts(docs.select(text_hash, text.alias("text")), model)
    scored_df = scores.join(
        docs.select(struct("*").alias("document"), text_hash), ["version"], "left"
    )
    scored_df = scored_df.select(
        "document.*", struct("n_tokens", "pseudo_log_likelihood").alias(scores_col)
    )
    perplexity = expr("exp(-try_divide(pseudo_log_likelihood, n_tokens))")
    return (
        with_struct_fields(scored_df, col(scores_col))
        .drop(scores_col)
        .withColumn("pseudo_perplexity", perplexity)
    )
