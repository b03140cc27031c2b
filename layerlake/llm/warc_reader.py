"""Read WARC files in parallel byte ranges by verifying the chain of record boundaries.

Magic bytes alone do not identify a record, since a payload may contain an entire archive. Each task
therefore lists the candidate records that start in its block, along with the offset where each
one's successor would start. Valid records are those reachable through this chain from the start of
the file. They are found by pointer jumping, first within each block and then across blocks using
Spark joins.
"""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from layerlake.llm import blocks
from layerlake.llm.batches import map_batches
from layerlake.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    parse_record,
    find_record_end,
)
from layerlake.operators.execution import materialize_with_metrics, scratch_table
from layerlake.operators.joins import salted_join

# Maps each output column to its source WARC header field.
_HEADER_BY_COLUMN = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "url": "warc-target-uri",
}
_BATCH_BYTES = 2**22


def _find_successors(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the index of each candidate's successor in the block, or its own index if none."""
    next_indices = np.searchsorted(starts, ends)
    return np.where(
        np.append(starts, -1)[next_indices] == ends,
        next_indices,
        np.arange(len(starts)),
    )


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Yield one row per block with each candidate record's start, end and chain exit offset."""
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        start, candidates = block["start"], []
        with blocks.open_file(block["file"]) as source:
            compressed = source.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
            magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
            data, position = (
                source.read_at(block["end"] - start + len(magic) - 1, start),
                -1,
            )
            while (position := data.find(magic, position + 1)) >= 0:
                if end := find_record_end(source, start + position, compressed):
                    candidates.append((start + position, end))
        starts, ends = np.array(candidates, np.int64).reshape(-1, 2).T.copy()
        tails = _find_successors(starts, ends)
        while not np.array_equal(next_tails := tails[tails], tails):
            tails = next_tails
        yield [block["file"]], [block["file_bytes"]], [start], [starts], [ends], [
            ends[tails]
        ]


def _resolve_entry_offsets(candidates: DataFrame, max_blocks: int) -> DataFrame:
    """Return each ``offset`` at which a file's record chain enters a block, breaks or ends."""
    roots = candidates.filter("start = 0").selectExpr(
        "file", "file_bytes", "0L AS offset"
    )
    exits = candidates.selectExpr(
        "file", "file_bytes", "explode(array_distinct(exits)) AS offset"
    )
    jumps = candidates.selectExpr(
        "file", "inline(arrays_zip(starts, exits)) AS (offset, jump)"
    )
    # A chain can enter a block only at an offset where some chain exits another block.
    nodes = roots.union(exits).distinct().join(jumps, ["file", "offset"], "left")
    nodes = scratch_table(
        nodes.selectExpr("*", "jump IS NOT NULL is_record", "offset = 0 reached")
    )
    # After k iterations each jump spans 2^k blocks and the first 2^k nodes of a chain are reached.
    for _ in range(max_blocks.bit_length()):
        next_jumps = nodes.selectExpr("file", "offset AS jump", "jump AS further")
        reached_targets = nodes.filter("reached").selectExpr(
            "file", "jump AS offset", "true AS landed"
        )
        joined = nodes.join(next_jumps, ["file", "jump"], "left")
        joined = joined.join(reached_targets, ["file", "offset"], "left")
        updates = {
            "jump": col("further"),
            "reached": expr("reached OR landed IS NOT NULL"),
        }
        nodes = scratch_table(joined.withColumns(updates).drop("further", "landed"))
    return nodes.filter("reached")


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Read the records in each block that are reachable from its verified entry ``offset``."""

    def to_columns(rows: list[tuple]) -> list:
        *scalar_columns, fields, payloads = map(list, zip(*rows))
        return [
            *scalar_columns,
            pa.array(fields, pa.map_(pa.string(), pa.string())),
            payloads,
        ]

    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        starts = np.array(block["starts"])
        ends = np.array(block["ends"])
        jumps = _find_successors(starts, ends)
        is_reachable = starts == block["offset"]
        for _ in range(len(starts).bit_length()):
            is_reachable[jumps[is_reachable]] = True
            jumps = jumps[jumps]
        rows, buffered_bytes = [], 0
        with blocks.open_file(block["file"]) as source:
            for start, end in zip(
                starts[is_reachable].tolist(), ends[is_reachable].tolist()
            ):
                if buffered_bytes > _BATCH_BYTES:
                    yield to_columns(rows)
                    rows, buffered_bytes = [], 0
                record = parse_record(source.read_at(end - start, start))
                header_values = map(record.fields.get, _HEADER_BY_COLUMN.values())
                rows.append(
                    (
                        block["file"],
                        start,
                        *header_values,
                        record.fields,
                        record.payload(),
                    )
                )
                buffered_bytes += len(record.block) + end - start
        yield to_columns(rows)


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Read the WARC files under ``path``, uncompressed or gzipped per record, one row per record.

    The columns are ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to_record``,
    ``url``, ``fields`` (all header fields, keyed by lowercase name) and ``payload``. Record-like
    bytes nested inside another record are not returned as rows. A corrupt or truncated file raises
    an error if ``strict`` is set; otherwise its records up to that point are returned. Payloads are
    not shuffled.
    """
    block_ranges, n_blocks = blocks.list_blocks(spark, path, block_bytes)
    schema = """file string, file_bytes long, start long,
        starts array<long>, ends array<long>, exits array<long>"""
    scanned_blocks = map_batches(
        blocks.repartition_blocks(block_ranges, n_blocks), _find_candidates, schema
    )
    candidates, metrics = materialize_with_metrics(
        scanned_blocks, scratch_table, last="coalesce(max(start), 0)"
    )
    reachable = _resolve_entry_offsets(candidates, metrics["last"] // block_bytes + 1)
    if strict and (
        corrupt_row := reachable.filter("NOT is_record AND offset < file_bytes").first()
    ):
        raise ValueError(
            f"{corrupt_row.file} has no whole record at byte {corrupt_row.offset}."
        )

    block_start_expr = f"offset - offset % {block_bytes} AS start"
    entry_offsets = reachable.filter("is_record").selectExpr(
        "file", "offset", block_start_expr
    )
    verified_blocks = candidates.join(entry_offsets, ["file", "start"]).select(
        "file", "offset", "starts", "ends"
    )
    header_schema = ", ".join(f"{name} string" for name in _HEADER_BY_COLUMN)
    schema = f"file string, offset long, {header_schema}, fields map<string, string>, payload binary"
    return map_batches(
        blocks.repartition_blocks(verified_blocks, n_blocks), _read_records, schema
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the record each revisit refers to.

    The struct is null for non-revisit records and when the original is missing. If several records
    share an id, the one with the smallest values is used. ``records`` is scanned more than once.
    """
    is_revisit = expr("record_type = 'revisit' AND refers_to_record IS NOT NULL")
    non_revisits = records.filter(~is_revisit)
    originals = non_revisits.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.min(struct(*columns)).alias("original")
    )
    revisits = records.filter(is_revisit).drop("original")
    resolved = salted_join(revisits, originals, ["refers_to_record"], "left")
    return non_revisits.drop("original").unionByName(resolved, allowMissingColumns=True)
