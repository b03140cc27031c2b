"""An idempotent upsert sink and a helper for starting streaming queries."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from layerlake.operators.snapshot import greatest_per_key
from layerlake.session import session_settings
from layerlake.sources.files import read_parquet
from layerlake.sources.versions import VersionedTable


class UpsertLog:
    """A merge-on-read table that a stream upserts into by key.

    Each batch writes only its own rows, and readers take the latest row per key. The table is
    compacted every ``fold_every`` batches, which bounds the number of versions a reader must merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        fold_every: int = 20,
    ):
        self.table = VersionedTable(spark, folder)
        self.keys = keys
        self.fold_every = fold_every
        self.schema = f"{schema}, _batch bigint"

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed. It must have at most one row per key."""
        latest_version = self.table.latest()
        if latest_version and latest_version.position >= batch_id:
            # The batch must still be evaluated, or the streaming state would not advance.
            batch_df.write.format("noop").mode("append").save()
            return
        output_df = batch_df.selectExpr("*", f"{batch_id}L AS _batch")
        if latest_version and self._era(latest_version.position) < self._era(batch_id):
            output_df = greatest_per_key(
                output_df.unionByName(self._entries()), self.keys, ["_batch"]
            )
        self.table.write(output_df, batch_id)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to the keys in ``matching``."""
        entries_df = self._entries()
        if matching is not None:
            entries_df = entries_df.join(matching, matching.columns, "semi")
        return greatest_per_key(entries_df, self.keys, ["_batch"]).drop("_batch")

    def _era(self, batch_id: int) -> int:
        """Return the batch's compaction cycle. Each cycle's first version is a full snapshot."""
        return batch_id // self.fold_every

    def _entries(self) -> DataFrame:
        versions = self.table.versions()
        paths = [
            version.folder
            for version in versions
            if self._era(version.position) == self._era(versions[-1].position)
        ]
        return read_parquet(self.table.spark, paths, self.schema)


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
    spark_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that triggers at an interval such as '1 minute'.

    Without an interval, the query processes all available data and stops. ``spark_conf`` applies
    only to this query, which copies the session configuration when it starts.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with session_settings(stream_df.sparkSession, spark_conf or {}):
        return writer.option("checkpointLocation", checkpoint_path).start()
