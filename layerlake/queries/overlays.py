"""Spatial joins and overlays of map features with boundary layers and parks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from layerlake.functions.encodings import with_wkb
from layerlake.functions.geojson import filter_usable_shapes
from layerlake.functions.measures import with_area, with_bounds, with_length
from layerlake.operators.columns import lowercase_column_names
from layerlake.queries import inputs
from layerlake.sources.tables import read_table
from layerlake.spatial import lookups, overlay, placement
from layerlake.spatial.cutting import clip
from layerlake.spatial.grid import rounded_measure
from layerlake.spec import ZONE_LAYERS

_MATCH_COLUMNS = ["feature_id", "zone_layer", "code"]


def point_zone_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join point features to the zones that cover them, counting the covered positions."""
    index = lookups.build_zone_index(inputs.zones(spark, data_dir))
    features = inputs.features(spark, data_dir)
    position_counts = placement.count_covered_positions(
        features, index, ["feature_id", "layer"]
    )
    return position_counts.select(*_MATCH_COLUMNS, "layer", "positions")


def line_zone_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intersection length of each line feature with each zone."""
    index = lookups.build_zone_index(inputs.zones(spark, data_dir))
    lines = with_length(
        filter_usable_shapes(inputs.features(spark, data_dir), "LineString")
    )
    return overlay.overlay_join(
        lines, index, ["feature_id", "length"], overlay.LINES
    ).selectExpr(
        *_MATCH_COLUMNS,
        "measure AS length_ft",
        f"{rounded_measure('length')} AS feature_length_ft",
    )


def polygon_zone_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intersection area of each polygon feature with each zone."""
    index = lookups.build_zone_index(inputs.zones(spark, data_dir))
    polygons = with_area(
        filter_usable_shapes(inputs.features(spark, data_dir), "Polygon")
    )
    matches = overlay.overlay_join(
        polygons, index, ["feature_id", "area"], overlay.POLYGONS
    )
    return matches.selectExpr(
        *_MATCH_COLUMNS, "measure AS area_sqft", "area AS feature_area_sqft"
    )


def zone_lookups(
    spark: SparkSession, data_dir: str, zone_layers: Sequence[str] | None = None
) -> DataFrame:
    """Return the matched codes, dominant code and measures per feature and boundary layer."""
    index = lookups.build_zone_index(inputs.zones(spark, data_dir), zone_layers)
    shapes = filter_usable_shapes(inputs.features(spark, data_dir))
    return lookups.match_zones(shapes, index, "feature_id")


def enrich_zones(
    spark: SparkSession, data_dir: str, zone_layers: Sequence[str] = ZONE_LAYERS
) -> DataFrame:
    """Enrich each feature with the 30 lookup columns for the eight boundary layers and parks."""
    places = inputs.places(spark, data_dir, zone_layers)
    features = inputs.features(spark, data_dir).select("feature_id", "geometry")
    return lowercase_column_names(
        lookups.enrich_zones(features, places, "feature_id").drop("geometry")
    )


def zone_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and feature layer: its features, feet of line and square feet of polygon."""
    index = lookups.build_zone_index(inputs.zones(spark, data_dir))
    shapes = filter_usable_shapes(inputs.first_deliveries(spark, data_dir))
    return (
        overlay.overlay_join(shapes, index, ["layer", "objectid"])
        .groupBy("zone_layer", "code", "layer")
        .agg(
            expr("count(*) AS features"),
            expr("round(sum(if(dimension = 1, measure, 0d)), 4) AS length_ft"),
            expr("round(sum(if(dimension = 2, measure, 0d)), 4) AS area_sqft"),
        )
    )


def zone_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find features in district coverage gaps or overlaps, which keep totals from reconciling."""
    index = lookups.build_zone_index(
        inputs.zones(spark, data_dir), inputs.DISTRICT_LAYERS
    )
    shapes = filter_usable_shapes(inputs.features(spark, data_dir))
    return placement.find_coverage_violations(shapes, index, inputs.DISTRICT_LAYERS)


def clip_to_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip lines and polygons to council district boundaries, returning per-district geometries."""
    shapes = filter_usable_shapes(
        inputs.features(spark, data_dir), "LineString", "Polygon"
    )
    districts = lookups.parse_zone_shapes(
        inputs.zones(spark, data_dir), ["COUNCIL2021"]
    )
    clipped_df = clip(shapes, "feature_id", districts, ["zone_id", "code"])
    return with_wkb(with_bounds(clipped_df), "piece_wkb").drop("geomtype", "parts")


def nearest_park(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's nearest park and its distance, with no maximum search radius."""
    features = inputs.features(spark, data_dir)
    parks = inputs.parks(spark, data_dir)
    nearest_df = placement.find_nearest_parks(features, parks, k=1).selectExpr(
        "feature_id", "park_code AS nearest_code", "distance AS distance_ft"
    )
    all_feature_ids = read_table(spark, data_dir, "map_features").select("feature_id")
    return all_feature_ids.join(nearest_df, "feature_id", "left")


def nearest_three_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's three nearest parks with their ranks and distances."""
    features = inputs.features(spark, data_dir)
    parks = inputs.parks(spark, data_dir)
    return placement.find_nearest_parks(features, parks, k=3).selectExpr(
        "feature_id", "nearness", "park_code", "distance AS distance_ft"
    )


def park_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feature's manually entered park code against its location."""
    features = inputs.features(spark, data_dir)
    return placement.validate_park_codes(features, inputs.parks(spark, data_dir))
