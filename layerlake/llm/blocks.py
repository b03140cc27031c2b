"""Flat binary file I/O: write one part file per task and read in byte ranges of bounded size."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least

from layerlake.operators.execution import materialize_with_metrics, scratch_table
from layerlake.sources.files import StoragePath, resolve_arrow_path

BLOCK_BYTES = 2**23
_BLOCKS_PER_TASK = 16


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access from within a task."""
    filesystem, fs_path = resolve_arrow_path(path)
    return filesystem.open_input_file(fs_path)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its qualified path. Fails rather than overwriting if it exists."""
    location = StoragePath(spark, folder)
    if location.exists():
        raise FileExistsError(f"{folder} exists already.")
    location.create_folder()
    return location.qualified()


@contextmanager
def part_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield the path and output stream of this task's part file, which is hidden until committed.

    A failed task therefore leaves no visible output, and its retry commits to the same path.
    """
    context = TaskContext.get()
    path = f"{folder}/part-{context.partitionId():05}{suffix}"
    filesystem, final_path = resolve_arrow_path(path)
    _, temp_path = resolve_arrow_path(f"{folder}/.attempt-{context.taskAttemptId()}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield path, stream
    filesystem.move(temp_path, final_path)


def repartition_blocks(blocks: DataFrame, count: int) -> DataFrame:
    """Repartition ``count`` blocks according to the data volume they reference."""
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    return blocks.repartition(max(min(count, 2 * cores), count // _BLOCKS_PER_TASK, 1))


def list_blocks(
    spark: SparkSession, path: str, block_bytes: int
) -> tuple[DataFrame, int]:
    """Split all files under ``path`` into byte ranges and return the ranges and their count.

    Columns are ``file``, ``file_bytes``, ``start`` and ``end``. Empty and hidden files are skipped.
    """
    if block_bytes < 1:
        raise ValueError("A block needs at least one byte.")
    files = spark.read.option("recursiveFileLookup", True).load(path, "binaryFile")
    blocks = files.filter("length > 0").selectExpr(
        "path AS file",
        "length AS file_bytes",
        f"explode(sequence(0L, length - 1, {block_bytes}L)) AS start",
    )
    blocks = blocks.withColumn("end", least(col("start") + block_bytes, "file_bytes"))
    blocks, stats = materialize_with_metrics(blocks, scratch_table, blocks="count(*)")
    return blocks, stats["blocks"]
