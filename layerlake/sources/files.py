"""File system operations that Spark's readers and writers do not provide."""

import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros
from pyspark.sql.types import StructType

_BATCH_BYTES = 2**20

# Arrow batches can reach 64 MiB by default, and a Python worker holds several copies in memory.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}


class StoragePath:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the total size of this file or folder in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._system.makeQualified(self._path).toString()

    def absolute(self) -> str:
        """Return the absolute path without scheme and host."""
        return self._system.makeQualified(self._path).toUri().getPath()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or []
        ]

    def create_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path, False).close()

    def names(self) -> set[str]:
        """Return the names of the entries in this folder."""
        return {
            status.getPath().getName() for status in self._system.listStatus(self._path)
        }

    def remove(self, recursive: bool = False) -> None:
        """Delete a file or folder. Use only on paths created by the current job."""
        self._system.delete(self._path, recursive)

    def move_to(self, target: "StoragePath") -> None:
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.qualified()} to {target.qualified()}.")


def read_parquet(
    spark: SparkSession, folders: list[str], schema: StructType | str
) -> DataFrame:
    """Recursively read all Parquet files under zero or more folders.

    Columns missing from older files read as null. Partition discovery is disabled.
    """
    if folders:
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )
    # limit(0) lets Catalyst prune joins and unions with a table that has no files yet.
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_folder(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read one folder with ``read_parquet``, returning an empty DataFrame if it does not exist."""
    return read_parquet(
        spark, [folder] if StoragePath(spark, folder).exists() else [], schema
    )


def resolve_arrow_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a ``StoragePath.qualified`` path to a PyArrow file system and path for executors."""
    scheme, host, uri_path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups()
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), uri_path
    fs, base = pyarrow.fs.FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{host}/"
    )
    return fs, base.rstrip("/") + uri_path


def _below(base: str, names: pa.Array) -> list[str]:
    paths = [posixpath.normpath(f"{base}/{name}") for name in names.to_pylist()]
    if invalid_paths := [
        path for path in paths if not path.startswith(base.rstrip("/") + "/")
    ]:
        raise ValueError(f"{invalid_paths[0]} is not below {base}.")
    return paths


def write_text_files(df: DataFrame, root: str, path: str, text_col: str) -> DataFrame:
    """Write each row's ``text_col`` to its ``path`` under ``root`` on the executors.

    Returns the rows without ``text_col``. Files are written lazily, when the result is evaluated.
    Null text produces an empty file. Each file is written under a temporary name and renamed once
    complete; existing files are skipped. Use the ``SMALL_BATCHES`` settings for many large values.
    """
    root_uri = StoragePath(df.sparkSession, root).qualified()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve_arrow_path(root_uri)
        for batch in batches:
            targets = _below(base, batch[path])
            for parent in set(map(posixpath.dirname, targets)):
                fs.create_dir(parent)
            for target, content in zip(
                fs.get_file_info(targets), batch[text_col].fill_null("")
            ):
                if not target.is_file:
                    temp_path = f"{posixpath.dirname(target.path)}/.{uuid.uuid4().hex}"
                    with fs.open_output_stream(temp_path, compression=None) as stream:
                        stream.write(content.as_buffer())
                    fs.move(temp_path, target.path)
            yield batch.drop_columns([text_col])

    return df.mapInArrow(write_batches, df.drop(text_col).schema)


def with_file_text(df: DataFrame, root: str, path: str, text_col: str) -> DataFrame:
    """Add ``text_col`` with the contents of the file at each row's ``path`` under ``root``.

    Executors open the files directly, which avoids listing folders and shuffling file contents.
    """
    root_uri = StoragePath(df.sparkSession, root).qualified()

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve_arrow_path(root_uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, file_path in enumerate(_below(base, batch[path]), 1):
                with fs.open_input_file(file_path) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or files_read == len(batch):
                    batch_slice = batch[files_read - len(contents) : files_read]
                    yield batch_slice.append_column(
                        text_col, pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    schema = df.withColumn(text_col, lit(None).cast("binary")).schema
    return df.mapInArrow(read_batches, schema).withColumn(
        text_col, col(text_col).cast("string")
    )


def list_files(folders: DataFrame, root: str, folder: str) -> DataFrame:
    """List each row's ``folder`` under ``root`` on the executors.

    Returns one row per file: the input columns plus ``name``, ``size`` and ``modified`` time.
    """
    root_uri = StoragePath(folders.sparkSession, root).qualified()

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve_arrow_path(root_uri)
        for batch in batches:
            for row_index, path in enumerate(_below(base, batch[folder])):
                entries = fs.get_file_info(pyarrow.fs.FileSelector(path))
                if files := [entry for entry in entries if entry.is_file]:
                    listing = batch.take([row_index] * len(files))
                    listing = listing.append_column(
                        "name", [file.base_name for file in files]
                    )
                    listing = listing.append_column(
                        "size", [file.size for file in files]
                    )
                    yield listing.append_column(
                        "modified", [file.mtime_ns // 1000 for file in files]
                    )

    schema = folders.selectExpr(
        "*", "'' AS name", "0L AS size", "0L AS modified"
    ).schema
    files_df = folders.mapInArrow(list_folders, schema)
    return files_df.withColumn("modified", timestamp_micros("modified"))


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-empty files in a folder into ``name`` and ``body`` columns."""
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    return spark.read.load(escaped_path, "binaryFile").selectExpr(
        "substring_index(path, '/', -1) AS name", "string(content) AS body"
    )
