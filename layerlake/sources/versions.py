"""Replace a Parquet table without an in-place overwrite, by versioning or by directory swap."""

import re
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from layerlake.sources.files import StoragePath, read_folder, read_parquet

_COMMITTED = "_COMMITTED"


class Version(NamedTuple):
    """A committed snapshot of a table."""

    position: int
    folder: str


class VersionedTable:
    """A table stored as one subfolder per snapshot. The highest committed position is current.

    A snapshot is committed only once it is fully written, so a failed or interrupted job leaves
    the previous one readable. A version's position tracks the writer's progress, such as a batch
    ID or an extract timestamp. Concurrent writers are not supported. Versions are never deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        markers = StoragePath(self.spark, f"{self.folder}/v*/{_COMMITTED}").matches()
        names = (marker.split("/")[-2] for marker in markers)
        return sorted(
            Version(int(re.match(r"v(-?\d+)", name)[1]), f"{self.folder}/{name}")
            for name in names
        )

    def latest(self) -> Version | None:
        return max(self.versions(), default=None)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if none has been committed."""
        return read_parquet(
            self.spark, [latest.folder for latest in self.versions()[-1:]], schema
        )

    def write(self, df: DataFrame, position: int | None = None) -> Version:
        """Commit ``df`` as a new version at ``position``, which defaults to the next one."""
        return self.commit(df.write.parquet, position)

    def commit(
        self, write_fn: Callable[[str], None], position: int | None = None
    ) -> Version:
        """Call ``write_fn`` with a new version's path and commit it unless the call raises."""
        if position is None:
            position = latest.position + 1 if (latest := self.latest()) else 1
        # The random suffix keeps a retry from colliding with a failed attempt's partial output.
        folder = f"{self.folder}/v{position:06d}_{uuid.uuid4().hex[:8]}"
        write_fn(folder)
        StoragePath(self.spark, f"{folder}/{_COMMITTED}").touch()
        return Version(position, folder)


class ReplacedTable:
    """A plain Parquet folder that holds only the current data, so that any tool can read it.

    New data is written under ``staging_dir`` and swapped in only once it is complete. The previous
    files are archived under ``staging_dir``, unless this instance wrote them. Concurrent writers
    are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, staging_dir: str):
        self.spark = spark
        self.folder = folder
        self.aside = staging_dir
        self._current = StoragePath(spark, folder)
        self._next = StoragePath(spark, f"{staging_dir}/next")
        self._own_names: set[str] = set()

    def has_label(self, label: str) -> bool:
        """Return whether the current data was written with this label."""
        return StoragePath(self.spark, f"{self.folder}/_{label}").exists()

    def write(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents. If the job fails, the existing data is preserved."""
        staged_path = f"{self.aside}/staged_{uuid.uuid4().hex}"
        df.write.parquet(staged_path)
        if label:
            StoragePath(self.spark, f"{staged_path}/_{label}").touch()
        self._finish_swap()
        StoragePath(self.spark, staged_path).move_to(self._next)
        archive_path = self._finish_swap()
        # Spark file names are unique per write, so matching names prove this instance wrote them.
        if archive_path and self._own_names and archive_path.names() == self._own_names:
            archive_path.remove(recursive=True)
        self._own_names = self._current.names()

    def read_for_update(self, schema: StructType) -> DataFrame:
        """Complete any interrupted swap, then read the current data. Intended for the writer."""
        self._finish_swap()
        return read_folder(self.spark, self.folder, schema)

    def _finish_swap(self) -> StoragePath | None:
        """Swap in any pending data and return the path the old data was archived to, if any."""
        archive_path = None
        if self._next.exists():
            if self._current.exists():
                name = (
                    f"until_{datetime.now(UTC):%Y%m%dT%H%M%SZ}_{uuid.uuid4().hex[:8]}"
                )
                self._current.move_to(
                    archive_path := StoragePath(self.spark, f"{self.aside}/{name}")
                )
            self._next.move_to(self._current)
        return archive_path
