"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from layerlake.functions.expressions import column
from layerlake.llm import arrays
from layerlake.llm.batches import map_batches, sliced_udf, slices
from layerlake.llm.columns import sanitize_text, with_struct_fields
from layerlake.session import BROADCAST_BYTES, get_tuning_value

UNDETERMINED = "und"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 2**17


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and log-probabilities for each n-gram hash bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_gram: int
    bits: int


def _has_letter(texts: pa.Array) -> np.ndarray:
    has_letter = pc.match_substring_regex(texts, "[A-Za-z]").to_numpy(
        zero_copy_only=False
    )
    unmatched_rows = np.flatnonzero(~has_letter)
    has_letter[unmatched_rows] = [
        any(map(str.isalpha, text)) for text in texts.take(unmatched_rows).to_pylist()
    ]
    return has_letter


def _hash_ngrams(
    texts: pa.Array, longest_gram: int, bits: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return a sparse text-by-bucket matrix as bucket indices per n-gram length and row offsets.

    Texts are lowercased and padded with a space on each side. An n-gram that extends past the end
    of its text is assigned to the sentinel bucket ``2 ** bits``.
    """
    padded_texts = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    text_lengths = pc.utf8_length(padded_texts).to_numpy()
    offsets = arrays.sizes_to_offsets(text_lengths)
    joined_text = (
        str(arrays.unpack(padded_texts, np.uint8)[0], "utf-8") + " " * longest_gram
    )
    code_points = np.maximum(
        np.frombuffer(joined_text.encode("utf-32-le"), "<u4"), ord(" ")
    )
    hashes = np.zeros(offsets[-1], np.uint32)
    buckets_by_length = []
    for shift in range(longest_gram):
        hashes ^= hashes >> 15
        hashes += code_points[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        buckets = (hashes >> (32 - bits)).astype(np.intp)
        overrun = np.minimum(text_lengths, shift)
        buckets[arrays.concat_ranges(offsets[1:] - overrun, overrun)] = 2**bits
        buckets_by_length.append(buckets)
    return buckets_by_length, offsets


def train_language_model(
    docs: DataFrame,
    longest_gram: int = 4,
    bits: int = 16,
    smoothing: float = 0.1,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a model by counting the n-grams of labelled rows in ``2 ** bits`` buckets per language.

    Counts are pre-aggregated in each task, so a frequent language causes no skew and only the
    final matrix is collected. Raises ``ValueError`` if that matrix would be too large to broadcast.
    Rows are not deduplicated. If there are no labelled rows, the model has no languages.
    """
    labelled_df = docs.select(
        column(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    ).filter("lang IS NOT NULL")
    num_buckets = 2**bits + 1
    max_languages = max(
        get_tuning_value(docs.sparkSession, BROADCAST_BYTES), 2**27
    ) // (8 * num_buckets)
    languages_df = (
        labelled_df.select("lang").distinct().orderBy("lang").limit(max_languages + 1)
    )
    languages = [row.lang for row in languages_df.collect()]
    if len(languages) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer bits, or larger broadcasts."
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        counts = np.zeros((len(languages), num_buckets), np.int64)
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                language_counts = counts[languages.index(language.as_py())]
                # Reuse the sentinel bucket's slot to store the document count.
                language_counts[-1] += len(texts)
                for chunk in slices(texts):
                    for buckets in _hash_ngrams(texts[chunk], longest_gram, bits)[0]:
                        language_counts[:-1] += np.bincount(
                            buckets, minlength=num_buckets
                        )[:-1]
        nonzero_indices = np.flatnonzero(counts)
        yield nonzero_indices, counts.ravel()[nonzero_indices]

    partial_counts_df = map_batches(labelled_df, count_ngrams, "cell int, count long")
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages), num_buckets))
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    doc_counts = counts[:, -1]
    smoothed_counts = counts[:, :-1] + smoothing
    # Zero out buckets unseen in training, which would favour the language with the least text.
    log_probs = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    ) * counts[:, :-1].any(axis=0)
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(
        languages, log_priors, np.pad(log_probs, [(0, 0), (0, 1)]), longest_gram, bits
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and its probability ``score``.

    Ties are broken by language name. A text that is null or has no letters gets ``und`` with score
    0, as does every text if the model has no languages. Predictions depend only on the text.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    longest_gram = model.longest_gram
    bits = model.bits

    def predict(texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), len(log_priors))
        scores = np.zeros(len(texts))
        if len(log_priors):
            buckets_by_length, offsets = _hash_ngrams(texts, longest_gram, bits)
            log_likelihoods = [
                arrays.row_sums(
                    sum(log_probs.take(buckets) for buckets in buckets_by_length),
                    offsets,
                )
                for log_probs in broadcast_log_probs.value
            ]
            # All n-gram lengths cover the same characters, so average their log-likelihoods.
            has_letter = _has_letter(texts)
            log_joint = (np.stack(log_likelihoods, axis=1) / longest_gram + log_priors)[
                has_letter
            ]
            label_indices[has_letter] = log_joint.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return arrays.to_struct_array(
            lang_pred=labels.take(label_indices), score=scores
        )

    predict_udf = sliced_udf(
        lambda: predict, "lang_pred string, score double", _SLICE_BYTES
    )
    return with_struct_fields(docs, predict_udf(sanitize_text(text_col)))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.65,
    text_col: str = "text",
) -> DataFrame:
    """Return, unchanged, the documents classified as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all languages in the model. Texts with no letters are always dropped.
    If the model has no languages, nothing else is dropped unless ``languages`` is specified.
    """
    if not model.languages and languages is None:
        return docs.filter(sanitize_text(text_col).rlike(r"\p{L}"))
    wrapped_df = docs.select(struct("*").alias("row"), column(text_col).alias("text"))
    is_allowed_language = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    predictions_df = identify_language(wrapped_df, model)
    return predictions_df.filter(
        is_allowed_language & (col("score") >= min_score)
    ).select("row.*")
