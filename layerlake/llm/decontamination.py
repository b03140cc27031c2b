"""Benchmark contamination detection in training documents, using winnowing.

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each sliding window
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Texts that share ``window`` consecutive words
select the same k-gram at the same offset within those words. Joining on fingerprints and extending
each hit word by word therefore finds every shared span of that length, using about a third of the
k-grams. Words are compared by their 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    sort_array,
    struct,
    xxhash64,
)

from layerlake.functions.expressions import column
from layerlake.llm import arrays
from layerlake.llm.batches import sliced_udf, slices
from layerlake.llm.columns import sanitize_text, unique_column_name, with_struct_fields
from layerlake.llm.grouping import (
    KEY_COLUMNS,
    join_results,
    select_keyed_texts,
    materialize_lookup,
)
from layerlake.llm.words import (
    CASE_FOLDED_ALPHABET,
    TokenizedTexts,
    valid_ngram_mask,
    ngram_hashes,
)
from layerlake.operators.joins import LookupTable

_NGRAM_WORDS = 6
_MAX_HITS_PER_BATCH = 2**18


class _Texts(NamedTuple):
    """A batch of texts stored as a flat array of word hashes with row offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Texts":
        hashes = [np.empty(0, np.uint64)]
        word_counts = [np.empty(0, np.int64)]
        for chunk in slices(texts):
            words = TokenizedTexts(texts[chunk], CASE_FOLDED_ALPHABET)
            hashes.append(words.hashes())
            word_counts.append(words.counts)
        return cls(
            np.concatenate(hashes), arrays.sizes_to_offsets(np.concatenate(word_counts))
        )

    def winnow(self, span_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and values of the fingerprints for ``span_length``-word spans."""
        ngram_size = min(_NGRAM_WORDS, span_length)
        ngrams = ngram_hashes(self.hashes, ngram_size)
        is_valid_span = valid_ngram_mask(self.offsets, span_length)
        positions = arrays.window_min_positions(
            arrays.high_32_bits(ngrams), span_length - ngram_size + 1, is_valid_span
        )
        return positions, (ngrams[positions] + np.uint64(span_length)).view(np.int64)


def _index(item_texts: pa.Array, window: int) -> dict:
    """Build an index of item word hashes and sorted fingerprints, as plain broadcastable arrays.

    An item shorter than ``window`` is winnowed using its own length as the span length.
    """
    items = _Texts.of(item_texts)
    span_lengths = np.minimum(np.diff(items.offsets), window)
    entries = [np.empty((2, 0), np.int64)]
    distinct_lengths = np.unique(span_lengths[span_lengths > 0]).tolist()
    for span_length in distinct_lengths:
        fingerprints = np.stack(items.winnow(span_length))
        entries.append(
            fingerprints[
                :,
                span_lengths[arrays.positions_to_rows(items.offsets, fingerprints[0])]
                == span_length,
            ]
        )
    positions, fingerprints = np.concatenate(entries, axis=1)
    order = np.argsort(fingerprints)
    return {
        "texts": tuple(items),
        "spans": distinct_lengths,
        "positions": positions[order],
        "prints": fingerprints[order],
    }


def _iter_fingerprint_hits(
    docs: _Texts, index: dict, span_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document and item positions of matching fingerprints, in bounded batches."""
    positions, fingerprints = docs.winnow(span_length)
    starts = np.searchsorted(index["prints"], fingerprints)
    in_index = index["prints"].take(starts, mode="clip") == fingerprints
    positions = positions[in_index]
    starts = starts[in_index]
    counts = np.searchsorted(index["prints"], fingerprints[in_index], "right") - starts
    for chunk in arrays.slice_by_size(counts, _MAX_HITS_PER_BATCH):
        entries = arrays.concat_ranges(starts[chunk], counts[chunk])
        yield np.repeat(positions[chunk], counts[chunk]), index["positions"][entries]


def _count_matching_words(
    docs: _Texts,
    doc_pos: np.ndarray,
    items: _Texts,
    item_pos: np.ndarray,
    max_words: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count up to ``max_words`` consecutive matches from each position pair, moving by ``step``."""
    counts = np.zeros(len(doc_pos), np.int64)
    active = np.flatnonzero(max_words)
    while len(active):
        shift = step * counts[active]
        active = active[
            docs.hashes[doc_pos[active] + shift]
            == items.hashes[item_pos[active] + shift]
        ]
        counts[active] += 1
        active = active[counts[active] < max_words[active]]
    return counts


def _match_benchmark(texts: pa.Array, index: dict, item_ids: pa.Array) -> pa.Array:
    docs = _Texts.of(texts)
    items = _Texts(*index["texts"])
    is_hit = np.zeros(len(docs.hashes), bool)
    doc_item_pairs = np.empty(0, np.int64)
    for span_length in index["spans"]:
        for doc_pos, item_pos in _iter_fingerprint_hits(docs, index, span_length):
            # Extending by one span each way is enough: the next window has its own fingerprint.
            doc_idx = arrays.positions_to_rows(docs.offsets, doc_pos)
            item_idx = arrays.positions_to_rows(items.offsets, item_pos)
            words_before = np.minimum(
                doc_pos - docs.offsets[doc_idx], item_pos - items.offsets[item_idx]
            )
            words_after = np.minimum(
                docs.offsets[doc_idx + 1] - doc_pos,
                items.offsets[item_idx + 1] - item_pos,
            )
            words_before = _count_matching_words(
                docs,
                doc_pos - 1,
                items,
                item_pos - 1,
                words_before.clip(max=span_length),
                -1,
            )
            match_lengths = words_before + _count_matching_words(
                docs, doc_pos, items, item_pos, words_after.clip(max=span_length), 1
            )
            is_match = match_lengths >= span_length
            is_hit[
                arrays.concat_ranges(
                    (doc_pos - words_before)[is_match], match_lengths[is_match]
                )
            ] = True
            doc_item_pairs = np.union1d(
                doc_item_pairs, doc_idx[is_match] << 32 | item_idx[is_match]
            )

    hit_positions = np.flatnonzero(is_hit)
    doc_idx = arrays.positions_to_rows(docs.offsets, hit_positions)
    run_starts = np.flatnonzero(np.diff(hit_positions + doc_idx, prepend=-2) != 1)
    span_starts = hit_positions[run_starts] - docs.offsets[doc_idx[run_starts]]
    hit_spans = arrays.to_struct_array(
        start=span_starts,
        end=span_starts + np.diff(run_starts, append=len(hit_positions)),
    )
    return arrays.to_struct_array(
        n_words=np.diff(docs.offsets),
        n_hit=np.bincount(doc_idx, minlength=len(texts)),
        hit_spans=arrays.to_list_array(hit_spans, doc_idx[run_starts], len(texts)),
        item_ids=arrays.to_list_array(
            item_ids.take(doc_item_pairs & 0xFFFFFFFF), doc_item_pairs >> 32, len(texts)
        ),
    )


def _fingerprints_to_lists(
    offsets: np.ndarray, entries: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Array:
    positions, fingerprints = np.concatenate(
        [np.empty((2, 0), np.int64), *entries], axis=1
    )
    order = np.argsort(positions)
    return arrays.to_list_array(
        fingerprints[order],
        arrays.positions_to_rows(offsets, positions[order]),
        len(offsets) - 1,
    )


def _candidates(texts_df: DataFrame, items: LookupTable, window: int) -> LookupTable:
    """Find the items that share a fingerprint with each document, using a shuffle join."""

    def fingerprint_items(item_texts: pa.Array) -> pa.Array:
        index = _index(item_texts, window)
        offsets = _Texts(*index["texts"]).offsets
        fingerprints = _fingerprints_to_lists(
            offsets, [(index["positions"], index["prints"])]
        )
        return arrays.to_struct_array(
            span=np.minimum(np.diff(offsets), window), prints=fingerprints
        )

    def fingerprint_documents(doc_texts: pa.Array) -> pa.Array:
        docs = _Texts.of(doc_texts)
        return _fingerprints_to_lists(docs.offsets, map(docs.winnow, span_lengths))

    item_fingerprints_col = sliced_udf(
        lambda: fingerprint_items, "span int, prints array<long>"
    )("text")
    item_fingerprints = with_struct_fields(
        items.rows, item_fingerprints_col
    ).selectExpr("item", "span", "explode(array_distinct(prints)) AS print")
    item_fingerprints = materialize_lookup(item_fingerprints, spans="collect_set(span)")
    span_lengths = list(item_fingerprints.stats["spans"])
    doc_fingerprints_col = sliced_udf(lambda: fingerprint_documents, "array<long>")(
        "text"
    )
    doc_fingerprints = texts_df.select(
        *KEY_COLUMNS, doc_fingerprints_col.alias("prints")
    ).selectExpr(*KEY_COLUMNS, "explode(array_distinct(prints)) AS print")
    pairs_df = item_fingerprints.join(
        item_fingerprints.prepared(doc_fingerprints), ["print"]
    ).select(*KEY_COLUMNS, "item")
    candidates_df = items.join(items.prepared(pairs_df.distinct()), ["item"])
    items_agg = collect_list(struct("item_id", "text")).alias("items")
    return materialize_lookup(candidates_df.groupBy(*KEY_COLUMNS).agg(items_agg))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Flag document words that match a run of ``window`` consecutive words in a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than ``window`` must match in full, and an item with no words never matches. Adds
    ``n_words``, ``n_hit``, ``hit_spans`` (0-based word indices, end exclusive), the sorted distinct
    ``item_ids`` and ``contaminated``. An item with a null id flags words but is omitted from
    ``item_ids``. A null text has no words. Each row's result depends only on its text, so null ids
    and duplicate rows are allowed.

    A small benchmark is broadcast as a fingerprint index to avoid shuffling the corpus. A larger
    one is joined with the corpus fingerprints. Both strategies return the same results.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select(
        column(item_id_col).alias("item_id"), sanitize_text(item_text_col).alias("text")
    )
    items = materialize_lookup(items.withColumn("item", xxhash64("item_id", "text")))
    result_schema = f"""n_words long, n_hit long, hit_spans array<struct<start: long, end: long>>,
        item_ids array<{items.rows.schema["item_id"].dataType.simpleString()}>"""

    if items.is_small:
        items_table = items.rows.toArrow()
        item_ids, item_texts = (
            items_table[col_name].combine_chunks() for col_name in ("item_id", "text")
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            (_index(item_texts, window), item_ids)
        )

        def match_all_items(doc_texts: pa.Array) -> pa.Array:
            return _match_benchmark(doc_texts, *broadcast_index.value)

        flagged_df = with_struct_fields(
            docs,
            sliced_udf(lambda: match_all_items, result_schema)(sanitize_text(text_col)),
        )
    else:

        def match_candidate_items(
            doc_texts: pa.Array, candidates: pa.Array
        ) -> pa.Array:
            distinct_items = pa.Table.from_struct_array(candidates.flatten())
            distinct_items = distinct_items.group_by(
                ["item_id", "text"], use_threads=False
            ).aggregate([])
            candidate_ids, candidate_texts = (
                values.combine_chunks() for values in distinct_items.columns
            )
            return _match_benchmark(
                doc_texts, _index(candidate_texts, window), candidate_ids
            )

        candidates_col = unique_column_name(docs, "candidates")
        candidates_lookup = _candidates(
            select_keyed_texts(docs, id_col, text_col), items, window
        )
        result = sliced_udf(lambda: match_candidate_items, result_schema)(
            sanitize_text(text_col), f"{candidates_col}.items"
        )
        flagged_df = with_struct_fields(
            join_results(docs, candidates_lookup, candidates_col, id_col, text_col),
            result,
        ).drop(candidates_col)
    sorted_item_ids = sort_array(array_distinct(array_compact("item_ids")))
    return flagged_df.withColumns(
        {"item_ids": sorted_item_ids, "contaminated": col("n_hit") > 0}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop documents flagged by ``find_contamination`` and return the rest unchanged."""
    wrapped_df = docs.select(
        struct("*").alias("row"),
        column(id_col).alias("doc_id"),
        column(text_col).alias("text"),
    )
    return (
        find_contamination(wrapped_df, benchmark, window)
        .filter("NOT contaminated")
        .select("row.*")
    )
