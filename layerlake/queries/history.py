"""Change data capture, data quality and profiling jobs over the park asset history."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from layerlake.functions.projection import IdentityProjection
from layerlake.operators import history, quality
from layerlake.operators.snapshot import snapshots_as_of
from layerlake.plans.maintenance import backfill_lookups
from layerlake.plans.merge import merge_new_extracts
from layerlake.plans.retention import expire_extracts
from layerlake.queries import inputs
from layerlake.session import new_scratch_path
from layerlake.sources.bronze import append_bronze
from layerlake.sources.tables import ASSET_ATTRIBUTES, read_table
from layerlake.sources.versions import VersionedTable

# Columns compared for change detection. Lineage and lookup columns are excluded.
TRACKED_COLUMNS = [*ASSET_ATTRIBUTES, "geomwkt"]

REPORT_DATES = [f"2024-{month}-01T00:00:00Z" for month in ("01", "04", "08", "12")]


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive extracts."""
    return history.build_change_feed(
        inputs.read_asset_history(spark, data_dir), TRACKED_COLUMNS
    ).selectExpr(
        "ingest_ts",
        "objectid",
        "change_type",
        "changed_columns",
        "before.status AS old_status",
        "after.status AS new_status",
    )


def object_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 table with the validity interval of each asset version."""
    versions_df = history.build_scd2_history(
        inputs.read_asset_history(spark, data_dir), TRACKED_COLUMNS
    )
    return inputs.write_and_read_back(versions_df, "versions").select(
        "objectid",
        "version_no",
        "valid_from",
        "valid_to",
        "ended_by",
        "status",
        "size_",
        "geomwkt",
    )


def merge_extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current asset snapshot by incrementally merging extracts into a stored table."""
    table = VersionedTable(spark, new_scratch_path(spark, "merged"))
    output_cols = (
        "objectid status park_code size_ geomwkt inserted_ts changed_ts updates".split()
    )
    return merge_new_extracts(
        inputs.read_asset_history(spark, data_dir), table, TRACKED_COLUMNS
    ).select(*output_cols)


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time asset snapshot for each of the four report dates."""
    output_cols = "as_of objectid status category park_code size_ geomwkt ingest_ts ingest_file".split()
    return snapshots_as_of(
        inputs.read_asset_history(spark, data_dir), REPORT_DATES
    ).select(*output_cols)


def vanished_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets missing from the latest extract, with their last known state."""
    attribute_cols = ["status", "category", "park_code", "gisobjid"]
    return history.find_deleted_objects(
        inputs.read_asset_history(spark, data_dir), attribute_cols
    )


def moved_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets that moved more than 10 ft between extracts."""
    return history.detect_moves(
        inputs.read_asset_history(spark, data_dir), threshold_ft=10
    )


def edit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits per editor and local date, deduplicating edits repeated across extracts."""
    return history.count_daily_edits(inputs.read_asset_history(spark, data_dir))


def objectid_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find renumbered or reused object IDs, which break any history keyed on them."""
    return history.find_id_reassignments(inputs.read_asset_history(spark, data_dir))


def extract_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report extract sizes and churn, flagging extracts a refresh would treat as a mass delete."""
    lineage_cols = ["objectid", "ingest_file", "ingest_ts"]
    layer_dfs = [
        read_table(spark, data_dir, table).selectExpr(
            f"'{layer}' AS layer", *lineage_cols
        )
        for layer, table in inputs.BRONZE_TABLES.items()
    ]
    return quality.check_extract_health(reduce(DataFrame.union, layer_dfs))


def duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets duplicated within an extract and report their conflicting attributes."""
    return quality.find_duplicate_objects(
        inputs.read_asset_history(spark, data_dir), ASSET_ATTRIBUTES
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics per attribute and extract, to detect missing values and drift."""
    return quality.profile_columns(
        inputs.read_asset_history(spark, data_dir), ASSET_ATTRIBUTES
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each attribute's distinct count, per extract and overall, in a single scan."""
    return quality.estimate_distinct_counts(
        inputs.read_asset_history(spark, data_dir), ASSET_ATTRIBUTES
    )


def backfill_zone_lookups(
    spark: SparkSession,
    data_dir: str,
    zone_layers: Sequence[str] = inputs.DISTRICT_LAYERS,
) -> DataFrame:
    """Backfill current district lookups into a copy of the asset history and report the changes."""
    bronze_df = inputs.read_asset_history(spark, data_dir)
    zones_df = inputs.zones(spark, data_dir)
    output_dir = new_scratch_path(spark, "backfill")
    return backfill_lookups(
        bronze_df, zones_df, zone_layers, IdentityProjection(), output_dir
    )


def expire_bronze_history(
    spark: SparkSession, data_dir: str, recent: int = 2
) -> DataFrame:
    """Retain the latest asset extracts and one per quarter in bronze, and archive the rest."""
    spec = inputs.load_layer_spec(spark, data_dir, "ParkAssets")
    lake = inputs.create_lake(spark)
    append_bronze(
        inputs.read_asset_history(spark, data_dir), lake.bronze_folder(spec.name)
    )
    return expire_extracts(lake, spec, recent)
