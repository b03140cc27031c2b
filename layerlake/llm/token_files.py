"""Flat token files: concatenated token ids, with a separator id after each document.

These files have no index, so documents are counted by scanning for the separator.
"""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, zeroifnull

from layerlake.functions.expressions import column
from layerlake.llm import blocks
from layerlake.llm.arrays import unpack
from layerlake.llm.batches import map_batches, slices
from layerlake.llm.columns import sanitize_text
from layerlake.llm.tokenizer import ID_DTYPE, Encoder, broadcast_tokenizer
from layerlake.operators.execution import scratch_table

_SLICE_BYTES = 2**20


def _token_dtype(separator: int, token_bytes: int) -> np.dtype:
    if token_bytes not in (2, 4) or not 0 <= separator < 256**token_bytes:
        raise ValueError(
            "Tokens take 2 or 4 bytes, and the separator must fit into them."
        )
    return np.dtype(f"<u{token_bytes}")


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    separator: int,
    token_bytes: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize full texts into a new folder, one little-endian file per partition, with no shuffle.

    Returns each row's id with its ``file`` and zero-based ``document`` index in that file. A null
    text is written as an empty document, and special tokens in the input are encoded as plain text.
    Null ids and duplicate rows are allowed. Fails if a token id equals the separator or does not
    fit in ``token_bytes``.
    """
    dtype = _token_dtype(separator, token_bytes)
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    output_folder = blocks.create_output_folder(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = Encoder(tokenizer_broadcast.value, parse_special_tokens=False)
        with blocks.part_file(output_folder, ".bin") as (path, stream):
            docs_written = 0
            for batch in chain([first_batch], batches):
                for batch_slice in slices(batch["text"], _SLICE_BYTES):
                    ids, offsets = unpack(
                        encoder.encode(batch["text"][batch_slice]), ID_DTYPE
                    )
                    if (ids == separator).any() or ids.max(initial=0) > np.iinfo(
                        dtype
                    ).max:
                        raise ValueError(
                            "A document holds the separator or too large an id."
                        )
                    stream.write(np.insert(ids.astype(dtype), offsets[1:], separator))
                yield batch["id"], pa.repeat(path, len(batch)), np.arange(
                    len(batch)
                ) + docs_written
                docs_written += len(batch)

    texts = docs.select(
        column(id_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )
    manifest = scratch_table(
        map_batches(texts, write_partition, "id long, file string, document long")
    )
    return manifest.withColumnRenamed("id", id_col)


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    token_bytes: int = 2,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document in the token files under ``path``.

    The columns are ``file``, ``document`` (zero-based index in the file), ``first_token`` (start
    position), ``n_tokens`` (excluding the separator) and ``terminated`` (whether a separator ends
    the document). Tasks scan blocks independently. A prefix scan over per-block summaries then
    gives each block the number of preceding documents and the end position of the last one, so a
    document may span any number of blocks. Consecutive separators produce an empty document, tokens
    after the last separator produce an unterminated one, and an empty file produces no rows. Fails
    if a file is truncated mid-token.
    """
    dtype = _token_dtype(separator, token_bytes)
    block_listing = blocks.list_blocks(
        spark, path, block_bytes + -block_bytes % token_bytes
    )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            file = block["file"]
            start = block["start"]
            end = block["end"]
            if block["file_bytes"] % token_bytes:
                raise ValueError(f"{file} ends inside a token.")
            with blocks.open_file(file) as source:
                ids = np.frombuffer(source.read_at(end - start, start), dtype)
            doc_ends = np.flatnonzero(ids == separator)
            if end == block["file_bytes"] and ids[-1] != separator:
                doc_ends = np.append(doc_ends, len(ids))
            doc_ends += start // token_bytes
            last_end = pa.array([doc_ends[-1] if len(doc_ends) else None], pa.int64())
            yield [file], [block["file_bytes"] // token_bytes], [start], [
                len(doc_ends)
            ], last_end, [doc_ends]

    schema = "file string, file_tokens long, start long, found long, last long, ends array<long>"
    summaries = scratch_table(
        map_batches(
            blocks.repartition_blocks(*block_listing), scan_blocks, schema
        ).filter("found > 0")
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = summaries.select(
        "file",
        "start",
        zeroifnull(F.sum("found").over(preceding_window)).alias("documents_before"),
        coalesce(F.max("last").over(preceding_window), lit(-1)).alias("end_before"),
    )
    spans_expr = """transform(ends, (end, place) ->
        struct(coalesce(get(ends, place - 1), end_before) + 1 AS first, end AS end))"""
    joined = summaries.join(prefix_stats.hint("merge"), ["file", "start"])
    return joined.selectExpr(
        "*", f"posexplode({spans_expr}) AS (place, span)"
    ).selectExpr(
        "file",
        "documents_before + place AS document",
        "span.first AS first_token",
        "span.end - span.first AS n_tokens",
        "span.end < file_tokens AS terminated",
    )
