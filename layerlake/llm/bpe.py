"""BPE encoding by tree concatenation, and decoding.

A long text is split recursively at its midpoint, regardless of token boundaries, and the leaves are
encoded in parallel as separate rows. The encodings are then merged bottom-up. Only tokens near a
split can be wrong, so a window around it is re-encoded, doubling until it matches both halves.
This is sufficient because a token sequence is the BPE encoding of its text whenever every pair of
adjacent tokens is (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    octet_length,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
)

from layerlake.functions.expressions import column
from layerlake.llm.arrays import to_struct_array, unpack, unpack_ids
from layerlake.llm.batches import sliced_udf
from layerlake.llm.columns import sanitize_text, with_struct_fields
from layerlake.llm.tokenizer import ID_DTYPE, Decoder, Encoder, broadcast_tokenizer

_INITIAL_WINDOW_CHARS = 64
# One token is enough for BPE merges. The rest provide context for the normalizer and pre-tokenizer.
_MIN_MATCHING_TOKENS = 8
_SLICE_BYTES = 2**20


class EncodedText(NamedTuple):
    """A text and its token ids."""

    text: str
    ids: np.ndarray


def split_into_leaves(text: str, leaf_chars: int) -> Iterator[str]:
    """Recursively split a text in half until no leaf is longer than ``leaf_chars``.

    Combining marks stay with their base character, since normalization can move them any distance.
    """
    middle = len(text) // 2
    candidates = chain(range(middle, len(text)), range(middle - 1, 0, -1))
    split_points = (
        i for i in candidates if not unicodedata.category(text[i]).startswith("M")
    )
    if len(text) > leaf_chars and (split_at := next(split_points, None)):
        yield from split_into_leaves(text[:split_at], leaf_chars)
        yield from split_into_leaves(text[split_at:], leaf_chars)
    else:
        yield text


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:size] != right[:size])
    return int(mismatches[0]) if len(mismatches) else size


def _merge_encodings(
    encoder: Encoder, left: EncodedText, right: EncodedText
) -> EncodedText:
    """Merge the encodings of two adjacent texts into the encoding of their concatenation."""
    width = _INITIAL_WINDOW_CHARS
    while True:
        tail_text = left.text[-width:]
        head_text = right.text[:width]
        tail, head, window = encoder.encode_each(
            [tail_text, head_text, tail_text + head_text]
        )
        # Count the tokens at each end of the window that are unchanged by the concatenation.
        prefix_len = _common_prefix_length(tail, window)
        suffix_len = _common_prefix_length(head[::-1], window[prefix_len:][::-1])
        stale_left = len(tail) - prefix_len
        stale_right = len(head) - suffix_len
        left_margin = _common_prefix_length(left.ids[::-1], tail[::-1]) - stale_left
        right_margin = _common_prefix_length(right.ids, head) - stale_right
        if (width >= len(left.text) or left_margin >= _MIN_MATCHING_TOKENS) and (
            width >= len(right.text) or right_margin >= _MIN_MATCHING_TOKENS
        ):
            left_ids = left.ids[: len(left.ids) - stale_left]
            ids = [
                left_ids,
                window[prefix_len : len(window) - suffix_len],
                right.ids[stale_right:],
            ]
            return EncodedText(left.text + right.text, np.concatenate(ids))
        width *= 2


def merge_leaves(encoder: Encoder, leaves: Sequence[EncodedText]) -> EncodedText:
    """Merge encoded leaves into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    halves = (
        merge_leaves(encoder, half) for half in (leaves[:middle], leaves[middle:])
    )
    return _merge_encodings(encoder, *halves)


def _packed_ids_to_lists(packed: pa.Array) -> pa.Array:
    ids, offsets = unpack(packed, "<i4")
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _merge_trees(encoder: Encoder, trees: pa.Array) -> pa.Array:
    def merge_tree(tree: pa.Scalar) -> bytes:
        leaves = [
            EncodedText(row["text"], np.frombuffer(row["ids"], ID_DTYPE))
            for row in tree.as_py()
        ]
        return merge_leaves(encoder, leaves).ids.tobytes()

    return pa.array(map(merge_tree, trees), pa.large_binary())


def _make_encoding_udf(
    tokenizer: Broadcast,
    encode_func: Callable[[Encoder, pa.Array], pa.Array],
    packed: bool = True,
    decoded: bool = False,
) -> Callable[[str], Column]:
    """Create a UDF returning a struct of ``ids`` from ``encode_func``, plus text if ``decoded``."""

    def init_task() -> Callable[[pa.Array], pa.Array]:
        encoder = Encoder(tokenizer.value)
        decoder = Decoder(tokenizer.value) if decoded else None

        def encode_slice(values: pa.Array) -> pa.Array:
            ids = encode_func(encoder, values)
            extra_fields = (
                {"decoded": decoder.decode(*unpack_ids(ids))} if decoder else {}
            )
            return to_struct_array(
                ids=ids if packed else _packed_ids_to_lists(ids), **extra_fields
            )

        return encode_slice

    result_type = (
        f"ids {'binary' if packed else 'array<int>'}" + ", decoded string" * decoded
    )
    return sliced_udf(init_task, result_type, _SLICE_BYTES)


def _encode_leaves(
    texts: DataFrame, tokenizer: Broadcast, leaf_chars: int
) -> DataFrame:
    """Return each distinct row's ``id``, number of ``copies``, and encoded ``leaves`` in order."""

    def split_texts(values: pa.Array) -> pa.Array:
        return pa.array(
            [list(split_into_leaves(text, leaf_chars)) for text in values.to_pylist()]
        )

    pieces = sliced_udf(lambda: split_texts, "array<string>")("text").alias("pieces")
    leaves = texts.select("id", sha2("text", 256).alias("tree"), pieces)
    leaves = leaves.select("id", "tree", posexplode("pieces").alias("leaf", "text"))
    # This shuffle distributes the leaves across all tasks and deduplicates those of repeated rows.
    deduped = leaves.groupBy("id", "tree", "leaf", "text").agg(
        count("*").alias("copies")
    )
    encoded = with_struct_fields(
        deduped, _make_encoding_udf(tokenizer, Encoder.encode)("text")
    )
    sorted_leaves = sort_array(collect_list(struct("leaf", "text", "ids")))
    return encoded.groupBy("id", "tree", "copies").agg(sorted_leaves.alias("leaves"))


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    leaf_chars: int = 2**15,
    packed: bool = False,
    decoded: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and token ``ids``, matching the ``tokenizers`` library on the full text.

    No special tokens, truncation or padding are applied. ``ids`` is an integer array or, if
    ``packed``, a binary of little-endian 32-bit integers. ``decoded`` adds the output of ``decode``
    without the second Python worker and tokenizer that a separate call would need in each task.

    Null text yields no tokens. Row ids may be null or non-unique, and duplicate rows are preserved.
    Only texts longer than ``leaf_chars`` are shuffled.
    """
    if leaf_chars < 1:
        raise ValueError("A leaf needs at least one character.")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    texts = docs.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    # Check the byte length first: it is O(1), whereas counting characters scans the string.
    is_long = (octet_length("text") > leaf_chars) & (length("text") > leaf_chars)
    direct_result = _make_encoding_udf(tokenizer, Encoder.encode, packed, decoded)(
        "text"
    ).alias("result")
    merged_result = _make_encoding_udf(tokenizer, _merge_trees, packed, decoded)(
        "leaves"
    ).alias("result")
    short_df = texts.filter(~is_long).select("id", direct_result)
    long_df = (
        _encode_leaves(texts.filter(is_long), tokenizer, leaf_chars)
        .select("id", merged_result, "copies")
        .withColumn("copies", explode(sequence(lit(1), "copies")))
        .drop("copies")
    )
    return short_df.union(long_df).select(col("id").alias(id_col), "result.*")


def decode(
    df: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "decoded"
) -> DataFrame:
    """Add a column of decoded text, matching the ``tokenizers`` library with special tokens kept.

    Accepts token ids in either format produced by ``encode``. Null ids decode to an empty string.
    """
    tokenizer = broadcast_tokenizer(df.sparkSession, tokenizer_file)

    def init_task() -> Callable[[pa.Array], pa.Array]:
        decoder = Decoder(tokenizer.value)
        return lambda ids: decoder.decode(*unpack_ids(ids))

    return df.withColumn(
        text_col, sliced_udf(init_task, "string", _SLICE_BYTES)(column(ids_col))
    )
