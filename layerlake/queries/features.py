"""Jobs for map features: duplicate detection, proximity, network analysis and sampling."""

from pyspark.sql import DataFrame, SparkSession

from layerlake.functions.geojson import extract_points, filter_usable_shapes
from layerlake.functions.text import normalize_code
from layerlake.operators.sampling import stratified_sample
from layerlake.queries import inputs
from layerlake.spatial import areas, networks, placement
from layerlake.spatial.proximity import cluster_dbscan


def near_duplicate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate duplicates: pairs of points in the same layer at most 3 ft apart."""
    return placement.find_pairs_within_radius(
        inputs.features(spark, data_dir), radius_ft=3
    )


def overlapping_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping polygons within each layer, which area totals would double-count."""
    return areas.find_overlapping_footprints(inputs.features(spark, data_dir))


def nearest_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest trail within 500 ft, if any, for each seat, signpost and toilet."""
    amenities_df = inputs.features(spark, data_dir, "Seats", "Signposts", "Toilets")
    trails_df = inputs.features(spark, data_dir, "Trails")
    nearest_df = placement.find_nearest_lines(amenities_df, trails_df, limit_ft=500)
    return amenities_df.join(nearest_df, "feature_id", "left").selectExpr(
        "feature_id", "layer", "line_id AS trail_id", "distance AS distance_ft"
    )


def _load_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_shapes(
        inputs.features(spark, data_dir, "Trails"), "LineString"
    )


def trail_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trail with its connected component and that component's trail count and length."""
    networks_df = networks.find_line_networks(
        _load_trails(spark, data_dir), "feature_id"
    )
    return networks_df.toDF("feature_id", "network_id", "trails", "network_ft")


def trailhead_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network distance from the nearest trailhead to each trail's endpoints."""
    trailheads_df = extract_points(inputs.features(spark, data_dir, "Trailheads"))
    distances_df = networks.network_distances_from_points(
        _load_trails(spark, data_dir), "feature_id", trailheads_df, 25
    )
    return distances_df.toDF("feature_id", "near_ft", "far_ft")


def amenity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster seats into picnic and rest areas with DBSCAN (40 ft radius, minimum 4 points)."""
    seats_df = extract_points(inputs.features(spark, data_dir, "Seats"))
    return cluster_dbscan(seats_df, "feature_id", radius_ft=40, core_size=4)


def qaqc_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible 5% sample of features, stratified by park, for field QA/QC."""
    features_df = inputs.first_deliveries(spark, data_dir).select(
        "feature_id", "layer", normalize_code("park_code").alias("stratum")
    )
    return stratified_sample(features_df, "feature_id", "stratum", one_in=20, seed=seed)
