"""Streaming jobs, each backfilled from a table in several batches with restarts in between."""

from pyspark.sql import DataFrame, SparkSession

from layerlake.operators.columns import lowercase_column_names
from layerlake.plans.publish import read_silver
from layerlake.queries import inputs
from layerlake.session import new_scratch_path
from layerlake.sources.bronze import scan_bronze
from layerlake.spatial.lookups import build_zone_index
from layerlake.streaming.layers import stream_to_bronze, stream_to_silver
from layerlake.streaming.monitors import LandingSessions, StatusChanges, ZoneEditCounts
from layerlake.streaming.replay import replay


def stream_ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append Footpaths pages to bronze as they arrive, adding geometry and lookup columns."""
    spec = inputs.load_layer_spec(spark, data_dir, "Footpaths")
    lake = inputs.create_lake(spark)
    places = inputs.places(spark, data_dir)
    replay(
        inputs.pages(spark, data_dir, [spec.name]),
        lambda pages: stream_to_bronze(
            pages, [spec], lake, places, f"{lake.root}/checkpoint"
        ),
        unit="file_path",
    )
    output_cols = """objectid status ingest_file ingest_ts geomtype length
        censustract2020 censustract2020_dominant geom_park_code geom_park_code_nearest""".split()
    return lowercase_column_names(
        scan_bronze(spark, lake.bronze_folder(spec.name), spec).selectExpr(*output_cols)
    )


def stream_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the Inspections silver table up to date from a stream of bronze rows."""
    spec = inputs.load_layer_spec(spark, data_dir, "Inspections")
    lake = inputs.create_lake(spark)
    replay(
        inputs.read_inspection_history(spark, data_dir).to(spec.bronze_schema),
        lambda bronze: stream_to_silver(bronze, spec, lake, f"{lake.root}/checkpoint"),
        unit="ingest_file",
    )
    output_cols = (
        "objectid rating defect_count repair_cost inspected_date ingest_ts ingest_file"
    )
    return lowercase_column_names(
        read_silver(lake, spec).selectExpr(*output_cols.split())
    )


def stream_zone_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits to point features per council district and day as features stream in."""
    district_index = build_zone_index(inputs.zones(spark, data_dir), ["COUNCIL2021"])
    job = ZoneEditCounts(spark, new_scratch_path(spark, "edit-counts"), district_index)
    replay(inputs.features(spark, data_dir), job.start, unit="feature_id")
    return job.result()


def stream_landing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize file arrivals to show when each extract finished and which files arrived late."""
    job = LandingSessions(spark, new_scratch_path(spark, "landing-sessions"))
    replay(inputs.pages(spark, data_dir), job.start, unit="file_path")
    return job.result()


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log asset status changes from streaming extracts, correcting for late-arriving pages."""
    job = StatusChanges(spark, new_scratch_path(spark, "status-changes"))
    required_cols = ["objectid", "status", "ingest_file", "ingest_ts"]
    replay(
        inputs.read_asset_history(spark, data_dir).select(*required_cols),
        job.start,
        unit="ingest_file",
    )
    return job.result()
