"""Spatial queries on map features: zone coverage, nearest parks and lines, and nearby points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from layerlake.functions.expressions import string_array_sql
from layerlake.functions.geojson import (
    DIMENSION_SQL,
    extract_points,
    filter_usable_shapes,
    with_shape,
)
from layerlake.functions.measures import with_size
from layerlake.functions.text import normalize_code
from layerlake.operators.execution import checkpointed, run_concurrently
from layerlake.operators.joins import LookupTable
from layerlake.spatial.index import PolygonIndex
from layerlake.spatial.lookups import parse_park_shapes
from layerlake.spatial.nearest import (
    nearest_line_join,
    nearest_zone_join,
    nearest_zones_join,
    checkpoint_segments,
)
from layerlake.spatial.overlay import overlay_join, point_zone_join
from layerlake.spatial.proximity import PointIndex
from layerlake.spatial.pyramid import NearestIndex

_LINE_CELL_FT = 512.0


def count_covered_positions(
    features: DataFrame, zone_index: PolygonIndex, keep_cols: Sequence[str]
) -> DataFrame:
    """Count the covered ``positions`` for each point feature and zone, omitting zero counts.

    Only MultiPoints need aggregating, so the far more common Points are never shuffled by feature.
    """

    def join_zones(points: DataFrame) -> DataFrame:
        return point_zone_join(points, zone_index).selectExpr(
            *keep_cols, "inline(zones)"
        )

    single_points = extract_points(features).select(*keep_cols, "x", "y")
    multipoint_members = (
        filter_usable_shapes(features, "MultiPoint")
        .selectExpr(*keep_cols, "explode(parts) AS member")
        .selectExpr(*keep_cols, "member[0][0][0] AS x", "member[0][0][1] AS y")
    )
    multipoint_counts = (
        join_zones(multipoint_members)
        .groupBy(*keep_cols, *zone_index.keys)
        .agg(expr("int(count(*))"))
    )
    return (
        join_zones(single_points)
        .selectExpr("*", "1 AS positions")
        .union(multipoint_counts)
    )


def find_nearest_parks(features: DataFrame, parks: DataFrame, k: int) -> DataFrame:
    """Return the k nearest parks per feature with usable geometry; see ``nearest_zones_join``."""
    park_shapes = parse_park_shapes(parks)
    query_segments, polygon_index, edge_index = run_concurrently(
        features.sparkSession,
        [
            lambda: checkpoint_segments(filter_usable_shapes(features), ["feature_id"]),
            lambda: PolygonIndex(park_shapes, ["park_code"]),
            lambda: NearestIndex(park_shapes, "park_code"),
        ],
    )
    return nearest_zones_join(
        query_segments, ["feature_id"], polygon_index, edge_index, k
    )


def validate_park_codes(features: DataFrame, parks: DataFrame) -> DataFrame:
    """Return each feature's distance to the park in its ``park_code``, with a ``verdict``."""
    normalized_code = normalize_code("park_code")
    park_shapes = parse_park_shapes(parks.withColumn("park_code", normalized_code))
    shapes, known_codes, polygon_index, edge_index = run_concurrently(
        features.sparkSession,
        [
            lambda: checkpointed(
                with_shape(
                    features.select(
                        "feature_id", normalized_code.alias("park_code"), "geometry"
                    )
                )
            ),
            lambda: LookupTable(
                park_shapes.selectExpr("park_code", "true AS known").distinct()
            ),
            lambda: PolygonIndex(park_shapes, ["park_code"]),
            lambda: NearestIndex(park_shapes, "park_code", within=["park_code"]),
        ],
    )
    key_cols = ["feature_id", "park_code"]
    distances = nearest_zone_join(
        checkpoint_segments(shapes, key_cols), key_cols, polygon_index, edge_index
    )
    verdict = """CASE WHEN park_code IS NULL THEN 'not_entered'
        WHEN known IS NULL THEN 'unknown_park' WHEN geomtype IS NULL THEN 'no_geometry'
        WHEN distance = 0 THEN 'inside' ELSE 'outside' END"""
    return (
        known_codes.join(shapes.drop("parts"), ["park_code"], "left")
        .join(distances.drop("park_code"), "feature_id", "left")
        .selectExpr(
            "feature_id",
            "park_code AS entered_code",
            f"{verdict} AS verdict",
            "distance AS distance_ft",
        )
    )


def find_nearest_lines(
    points: DataFrame, lines: DataFrame, limit_ft: float
) -> DataFrame:
    """Return the nearest ``line_id`` and ``distance`` for each Point within range of a line."""
    # Deduplicate lines by geometry, since ties always resolve to the smallest ID.
    unique_lines = lines.groupBy("geometry").agg(expr("min(feature_id) AS line_id"))
    line_shapes = filter_usable_shapes(unique_lines, "LineString")
    point_shapes = filter_usable_shapes(points, "Point").filter("geomtype = 'Point'")
    query_segments, line_index = run_concurrently(
        points.sparkSession,
        [
            lambda: checkpoint_segments(point_shapes, ["feature_id"]),
            lambda: NearestIndex(line_shapes, "line_id", cell_ft=_LINE_CELL_FT),
        ],
    )
    return nearest_line_join(query_segments, ["feature_id"], line_index, limit_ft)


def find_coverage_violations(
    shapes: DataFrame, zone_index: PolygonIndex, zone_layers: Sequence[str]
) -> DataFrame:
    """Return the layers that do not cover each feature exactly once, with their ``coverage``.

    Coverage is the feature's total overlap with a layer's zones, divided by its own point count,
    length or area. It is below 1 across a gap, and above 1 where zones overlap or share a boundary.
    """
    # Split MultiPoints into single points, as the overlay only reports whether any is covered.
    parts_sql = f"if({DIMENSION_SQL} = 0, transform(parts, member -> array(member)), array(parts))"
    exploded_shapes = checkpointed(
        with_size(shapes, "size").selectExpr(
            "feature_id",
            "geomtype",
            f"if({DIMENSION_SQL} = 0, size(parts), size) AS size",
            f"posexplode({parts_sql}) AS (piece, parts)",
        )
    )
    overlaps = overlay_join(
        exploded_shapes, zone_index, ["feature_id", "piece", "size"]
    ).selectExpr(
        "feature_id", "zone_layer", "size", "if(dimension = 0, 1d, measure) AS covered"
    )
    expected_pairs = exploded_shapes.filter("piece = 0").selectExpr(
        "feature_id",
        f"explode({string_array_sql(zone_layers)}) AS zone_layer",
        "size",
        "0d AS covered",
    )
    return (
        overlaps.union(expected_pairs)
        .groupBy("feature_id", "zone_layer", "size")
        .agg(expr("sum(covered) AS covered"))
        .filter("abs(covered - size) > 0.01")
        .selectExpr("feature_id", "zone_layer", "covered / size AS coverage")
    )


def find_pairs_within_radius(features: DataFrame, radius_ft: float) -> DataFrame:
    """Return the unique pairs of Point features in the same layer at most ``radius_ft`` apart."""
    points = extract_points(
        features.select("feature_id", "layer", "objectid", "geometry")
    )
    index = PointIndex(points, radius_ft)
    return (
        index.near(index.rows, on=["layer"])
        .filter("feature_id < other_feature_id")
        .selectExpr(
            "feature_id AS feature_a",
            "other_feature_id AS feature_b",
            "layer",
            "distance AS distance_ft",
            "objectid = other_objectid AS same_objectid",
        )
    )
