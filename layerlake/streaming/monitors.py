"""Stateful streaming jobs that monitor edits, file arrivals and status changes.

None of them uses a watermark, because pages can arrive months late and must not be dropped.
Each job stores its checkpoint and result table under a single directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, session_window, to_date
from pyspark.sql.streaming import StreamingQuery

from layerlake.functions.casts import utc_to_local
from layerlake.functions.geojson import extract_points
from layerlake.operators.execution import checkpointed
from layerlake.sources.pages import count_features
from layerlake.sources.versions import VersionedTable
from layerlake.spatial.index import PolygonIndex
from layerlake.spatial.overlay import point_zone_join
from layerlake.streaming.sinks import UpsertLog, start_stream

# Merge sessions before the shuffle to avoid skew from sending all of an extract's files to one task.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


class ZoneEditCounts:
    """Count point feature edits per UTC day, zone code and layer. Unmatched points get a null code."""

    SCHEMA = (
        "edit_day date, code string, layer string, edits bigint, last_edit timestamp"
    )

    def __init__(self, spark: SparkSession, folder: str, zone_index: PolygonIndex):
        self.checkpoint = f"{folder}/checkpoint"
        self.zones = zone_index
        self.log = UpsertLog(
            spark, f"{folder}/counts", self.SCHEMA, ["edit_day", "code", "layer"]
        )

    def start(
        self, features_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        points_df = extract_points(features_df.filter("edited_at IS NOT NULL"))
        counts_df = (
            point_zone_join(
                points_df.select("layer", "edited_at", "x", "y"), self.zones
            )
            .selectExpr(
                "layer",
                "edited_at",
                "explode_outer(array_distinct(zones.code)) AS code",
            )
            .withColumn("edit_day", to_date(utc_to_local(col("edited_at"), "UTC")))
            .groupBy(*self.log.keys)
            .agg(expr("count(*) AS edits"), expr("max(edited_at) AS last_edit"))
        )
        return start_stream(
            counts_df, self.log.upsert, self.checkpoint, trigger_interval, "update"
        )

    def result(self) -> DataFrame:
        return self.log.read()


class LandingSessions:
    """Group each extract's file arrivals into session windows. A late file may merge two sessions."""

    SCHEMA = """layer string, ingest_ts string, first_landed timestamp, last_landed timestamp,
        files bigint, bad_files bigint, features bigint"""

    def __init__(self, spark: SparkSession, folder: str, gap: str = "10 minutes"):
        self.checkpoint = f"{folder}/checkpoint"
        self.gap = gap
        self.table = VersionedTable(spark, f"{folder}/sessions")

    def start(
        self, pages_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        sessions_df = (
            count_features(pages_df)
            .groupBy("layer", "ingest_ts", session_window("landed_at", self.gap))
            .agg(
                expr("min(landed_at) AS first_landed"),
                expr("max(landed_at) AS last_landed"),
                expr("count(*) AS files"),
                expr("count_if(features IS NULL) AS bad_files"),
                expr("coalesce(sum(features), 0) AS features"),
            )
            .drop("session_window")
        )
        return start_stream(
            sessions_df,
            self.table.write,
            self.checkpoint,
            trigger_interval,
            "complete",
            _LOCAL_SESSION_MERGE_CONF,
        )

    def result(self) -> DataFrame:
        return self.table.read(self.SCHEMA)


class StatusChanges:
    """Track each object's status per extract, correcting the history when pages arrive late.

    The streaming state holds the status from the latest file per object and extract. For each
    object in a micro-batch, every entry's previous timestamp and status are recomputed and upserted.
    """

    SCHEMA = """objectid string, ingest_ts string, previous_ts string,
        old_status string, new_status string"""

    def __init__(self, spark: SparkSession, folder: str):
        self.checkpoint = f"{folder}/checkpoint"
        self.log = UpsertLog(
            spark, f"{folder}/log", self.SCHEMA, ["objectid", "ingest_ts"]
        )

    def start(
        self, bronze_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        latest_status_df = (
            bronze_df.filter("ingest_ts IS NOT NULL")
            .groupBy(*self.log.keys)
            .agg(expr("max_by(lower(trim(status)), ingest_file) AS new_status"))
        )
        return start_stream(
            latest_status_df, self._relink, self.checkpoint, trigger_interval, "update"
        )

    def _relink(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpointed(batch_df)
        existing_df = self.log.read(matching=updates_df.select("objectid")).select(
            *updates_df.columns
        )
        history_window = "OVER (PARTITION BY objectid ORDER BY ingest_ts)"
        history_df = (
            existing_df.selectExpr("*", "false AS fresh")
            .union(updates_df.selectExpr("*", "true AS fresh"))
            .repartition("objectid")
            .groupBy(*self.log.keys)
            .agg(expr("max_by(new_status, fresh) AS new_status"))
            .selectExpr(
                *self.log.keys,
                f"lag(ingest_ts) {history_window} AS previous_ts",
                f"lag(new_status) {history_window} AS old_status",
                "new_status",
            )
        )
        self.log.upsert(history_df, batch_id)

    def result(self) -> DataFrame:
        """Return entries whose status differs from the previous one, excluding first appearances."""
        return self.log.read().filter(
            "previous_ts IS NOT NULL AND NOT old_status <=> new_status"
        )
