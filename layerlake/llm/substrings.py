"""Remove repeated passages using content-defined chunking.

A rolling gear hash (Xia et al., "Ddelta", 2014) is computed over each text. A chunk ends after each
word whose final hash is the minimum of some window of ``chunk_words`` consecutive words. Boundaries
depend only on nearby bytes, so an insertion does not affect other chunks. Unlike a bitmask test on
the hash, this rule also bounds the chunk length, and therefore how much is missed at the edges of a
passage. Chunks are deduplicated by digest, and long runs of repeated chunks are removed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    lit,
    rank,
    size,
    sort_array,
    when,
)

from layerlake.functions.expressions import column
from layerlake.llm import arrays
from layerlake.llm.batches import map_batches, sliced_udf, slices
from layerlake.llm.columns import sanitize_text, unique_column_name
from layerlake.llm.grouping import (
    KEY_COLUMNS,
    join_results,
    select_keyed_texts,
    materialize_lookup,
)
from layerlake.llm.words import (
    VERBATIM_ALPHABET,
    TokenizedTexts,
    valid_ngram_mask,
    span_hashes,
)

# A 32-bit hash shifted by 4 bits per byte depends only on the last 8 bytes (at most 5 words).
_GEAR_TABLE = arrays.high_32_bits(arrays.mix64(np.arange(1, 257)))
_GEAR_SHIFT, _GEAR_WORDS = 4, 5
# Digests of shorter chunks include neighbouring words, or a common word would match everywhere.
_DIGEST_WORDS = 6
_COMBINED_BYTES = 2**23


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 4) + GEAR[byte]`` after each byte, using recursive doubling."""
    hashes = _GEAR_TABLE.take(data)
    for stride in (1, 2, 4):
        hashes[stride:] += hashes[:-stride] << (_GEAR_SHIFT * stride)
    return hashes


def chunk_texts(texts: pa.Array, chunk_words: int) -> np.ndarray:
    """Return a (4, n_chunks) array of text index, first word index, word count and digest."""
    words = TokenizedTexts(texts, VERBATIM_ALPHABET)
    rolling_hashes = gear_hashes(words.data)[words.ends - 1]
    is_boundary = np.zeros(len(rolling_hashes) + 1, bool)
    is_boundary[
        arrays.window_min_positions(
            rolling_hashes, chunk_words, valid_ngram_mask(words.offsets, chunk_words)
        )
        + 1
    ] = True
    is_boundary[words.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts, ends = boundaries[:-1], boundaries[1:]
    rows = arrays.positions_to_rows(words.offsets, starts)
    digest_ends = np.minimum(
        np.maximum(ends, starts + _DIGEST_WORDS), words.offsets[rows + 1]
    )
    digest_starts = np.maximum(
        np.minimum(starts, digest_ends - _DIGEST_WORDS), words.offsets[rows]
    )
    hashes = span_hashes(
        words.hashes(), digest_starts, digest_ends - digest_starts
    ).view(np.int64)
    digests = arrays.mix64(
        hashes + ((starts - digest_starts) << 32) + ends - starts
    ).view(np.int64)
    return np.stack([rows, starts - words.offsets[rows], ends - starts, digests])


def _find_repeated_chunks(texts: DataFrame, chunk_words: int) -> DataFrame:
    """Return all but the first occurrence of each chunk digest, ranked by id and position."""

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for batch_slice in slices(batch["text"], _COMBINED_BYTES):
                docs = pa.table(batch[batch_slice]).group_by(
                    [*KEY_COLUMNS, "text"], use_threads=False
                )
                docs = docs.aggregate([]).sort_by(
                    [(name, "ascending") for name in KEY_COLUMNS]
                )
                doc_texts = docs["text"].combine_chunks()
                chunk_arrays = []
                for text_slice in slices(doc_texts):
                    chunk_arrays.append(chunk_texts(doc_texts[text_slice], chunk_words))
                    chunk_arrays[-1][0] += text_slice.start
                rows, starts, sizes, digests = np.concatenate(chunk_arrays, axis=1)
                ids, versions = (docs[name].to_numpy()[rows] for name in KEY_COLUMNS)
                # Flag duplicates within this slice map-side and salt their keys to avoid skew. Even
                # the most frequent chunk sends only one row per 8 MiB of text to its digest's task.
                is_local_duplicate = np.ones(len(digests), bool)
                is_local_duplicate[np.unique(digests, return_index=True)[1]] = False
                salted_keys = arrays.mix64(
                    arrays.mix64(ids).view(np.int64) + versions + starts // 256
                )
                digests = np.where(
                    is_local_duplicate, salted_keys.view(np.int64) | 1, digests & ~1
                )
                yield digests, ids, versions, starts << 32 | sizes

    chunks = map_batches(
        texts, extract_chunks, "digest long, id long, version long, place long"
    )
    is_duplicate = (
        rank().over(Window.partitionBy("digest").orderBy(*KEY_COLUMNS, "place")) > 1
    )
    is_local_duplicate = col("digest").bitwiseAND(1) == 1
    return (
        chunks.withColumn("repeated", is_local_duplicate | is_duplicate)
        .filter("repeated")
        .select(*KEY_COLUMNS, "place")
    )


def _merge_long_runs(positions: pa.Array, min_run_words: int) -> pa.Array:
    """Merge each text's sorted repeated chunks into contiguous runs and drop the short runs."""
    packed = positions.flatten().to_numpy()
    rows = np.repeat(np.arange(len(positions)), positions.value_lengths().to_numpy())
    starts = packed >> 32
    ends = (packed >> 32) + (packed & 0xFFFFFFFF)
    breaks = np.flatnonzero((starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1]))
    first_chunks = np.append(0, breaks + 1)
    last_chunks = np.append(breaks, len(packed) - 1)
    is_long = ends[last_chunks] - starts[first_chunks] >= min_run_words
    runs = arrays.to_struct_array(
        start=starts[first_chunks[is_long]], end=ends[last_chunks[is_long]]
    )
    return arrays.to_list_array(runs, rows[first_chunks[is_long]], len(positions))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given word spans, including their trailing whitespace, from each text."""
    words = TokenizedTexts(texts, VERBATIM_ALPHABET)
    rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    start_words, end_words = (
        words.offsets[rows] + field.to_numpy() for field in spans.flatten().flatten()
    )
    starts = words.starts[start_words]
    ends = np.minimum(
        np.append(words.starts, len(words.raw))[end_words], words.text_ends[rows]
    )
    boundaries = np.sort(
        np.concatenate([[0], words.text_starts, starts, ends, words.text_ends])
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))
    removed_bytes = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    offsets = arrays.sizes_to_offsets(
        words.text_ends - words.text_starts - removed_bytes
    )
    return arrays.pack(
        np.frombuffer(words.raw, np.uint8, len(keep_mask))[keep_mask], offsets
    )


def remove_repeated_passages(
    docs: DataFrame,
    passage_words: int = 50,
    chunk_words: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove passages that occur earlier in the same text or in a document with a smaller id.

    Words are delimited by ASCII whitespace. Every repeated passage of ``passage_words`` words is
    removed, except for the partial chunks at its edges: at most ``2 * chunk_words + 3`` words, and
    usually about ``chunk_words``. Runs of repeated chunks shorter than this guarantee requires (31
    words by default) are kept, as is the first occurrence of every chunk.

    Replaces the text column and adds ``n_removed_words`` and ``removed_spans`` (zero-based,
    end-exclusive word indices into the original text). Texts with nothing to remove, including
    nulls, are unchanged, and a long exact duplicate becomes empty. Null ids sort last, and ties on
    id are broken by text hash. Rows with the same id and text are treated as one document and all
    get the same result.
    """
    min_run_words = passage_words - _GEAR_WORDS - 2 * (chunk_words - 1)
    if chunk_words < _DIGEST_WORDS or min_run_words < chunk_words:
        raise ValueError(
            "Chunks need 6 words or more, and a passage more than three chunks."
        )
    repeated_chunks = _find_repeated_chunks(
        select_keyed_texts(docs, id_col, text_col), chunk_words
    )
    positions = repeated_chunks.groupBy(*KEY_COLUMNS).agg(
        sort_array(collect_set("place")).alias("places")
    )
    spans_type = "array<struct<start: long, end: long>>"
    runs = sliced_udf(
        lambda: lambda batch: _merge_long_runs(batch, min_run_words), spans_type
    )("places")
    candidates = positions.filter(size("places") * chunk_words >= min_run_words)
    spans_lookup = materialize_lookup(
        candidates.select(*KEY_COLUMNS, runs.alias("spans")).filter("size(spans) > 0")
    )

    temp_col = unique_column_name(docs, "cuts")
    spans = col(f"{temp_col}.spans")
    # Only texts with spans to remove are serialized to the Python worker.
    deduplicated_text = sliced_udf(lambda: _remove_spans, "string")(
        when(spans.isNotNull(), sanitize_text(text_col)), spans
    )
    removed_spans = coalesce(spans, array().cast(spans_type))
    n_removed_words = aggregate(
        removed_spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    output_columns = {
        text_col: when(spans.isNotNull(), deduplicated_text).otherwise(
            column(text_col)
        ),
        "n_removed_words": n_removed_words,
        "removed_spans": removed_spans,
    }
    return (
        join_results(docs, spans_lookup, temp_col, id_col, text_col)
        .withColumns(output_columns)
        .drop(temp_col)
    )
