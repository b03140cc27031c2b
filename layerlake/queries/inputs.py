"""Input readers and output helpers shared across jobs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from layerlake.operators.register import get_current_records
from layerlake.operators.snapshot import get_current_snapshot, greatest_per_key
from layerlake.session import new_scratch_path
from layerlake.sources.descriptors import build_layer_spec
from layerlake.sources.lake import Lake
from layerlake.sources.landing import land_pages
from layerlake.sources.tables import read_for_parsing, read_table
from layerlake.spatial.lookups import PlaceIndex
from layerlake.spec import ZONE_LAYERS, LayerSpec

# Maps layer names to the input tables that hold their bronze history.
BRONZE_TABLES = {"ParkAssets": "bronze_assets", "Inspections": "bronze_inspections"}

# Boundary layers expected to tile the entire mapped area.
DISTRICT_LAYERS = [layer for layer in ZONE_LAYERS if layer != "AGRESERVE"]


def descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored service descriptor of each layer."""
    return read_table(spark, data_dir, "layer_descriptors")


def load_layer_spec(spark: SparkSession, data_dir: str, layer: str) -> LayerSpec:
    """Build a layer's spec from its descriptor."""
    return build_layer_spec(descriptors(spark, data_dir), layer)


def pages(
    spark: SparkSession, data_dir: str, layers: Iterable[str] | None = None
) -> DataFrame:
    """Read the archived response pages, optionally filtered by layer."""
    df = read_for_parsing(spark, data_dir, "extract_files")
    return df if layers is None else df.filter(col("layer").isin(list(layers)))


def features(spark: SparkSession, data_dir: str, *layers: str) -> DataFrame:
    """Read map features with planar GeoJSON geometry, optionally filtered by layer."""
    df = read_for_parsing(spark, data_dir, "map_features")
    return df.filter(col("layer").isin(*layers)) if layers else df


def first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read map features deduplicated by layer and object ID, keeping the lowest feature ID."""
    df = read_table(spark, data_dir, "map_features").selectExpr(
        "*", "~feature_id AS earliness"
    )
    return greatest_per_key(df, ["layer", "objectid"], ["earliness"]).drop("earliness")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the polygons of all boundary layers."""
    return read_for_parsing(spark, data_dir, "zone_boundaries")


def parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the polygons of all park units."""
    return read_for_parsing(spark, data_dir, "park_units")


def places(
    spark: SparkSession, data_dir: str, zone_layers: Sequence[str] = ZONE_LAYERS
) -> PlaceIndex:
    """Build a spatial lookup index over boundary layers and parks."""
    return PlaceIndex(zones(spark, data_dir), parks(spark, data_dir), zone_layers)


def read_asset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all extracts of the spatial ParkAssets layer."""
    return read_table(spark, data_dir, "bronze_assets")


def read_inspection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all extracts of the non-spatial Inspections layer."""
    return read_table(spark, data_dir, "bronze_inspections")


def read_current_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest extract, deduplicated to one bronze row per asset."""
    return get_current_snapshot(read_asset_history(spark, data_dir))


def read_current_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest extract, deduplicated to one bronze row per inspection."""
    return get_current_snapshot(read_inspection_history(spark, data_dir))


def read_register_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current version of each register record."""
    return get_current_records(read_table(spark, data_dir, "asset_register"))


def create_lake(spark: SparkSession) -> Lake:
    """Create an empty lake under the shared scratch directory."""
    return Lake(spark, new_scratch_path(spark, "lake"))


def create_landed_lake(
    spark: SparkSession, data_dir: str, layers: Iterable[str] | None = None
) -> Lake:
    """Create a lake with the archived pages in its landing zone, optionally filtered by layer."""
    lake = create_lake(spark)
    land_pages(pages(spark, data_dir, layers), lake)
    return lake


def write_and_read_back(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new scratch directory and read it back."""
    output_dir = new_scratch_path(df.sparkSession, name)
    df.write.parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)
