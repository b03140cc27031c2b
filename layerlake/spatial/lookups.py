"""Enrich features with lookup columns for intersecting zones and parks, and the nearest parks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from layerlake.functions.expressions import quoted, string_array_sql
from layerlake.functions.geojson import filter_usable_shapes
from layerlake.functions.projection import AGENCY_PROJECTION, Projection
from layerlake.operators.execution import submit_jobs
from layerlake.spatial.index import PolygonIndex
from layerlake.spatial.nearest import (
    DISTANCE,
    find_nearby_polygons,
    checkpoint_segments,
)
from layerlake.spatial.overlay import IS_MATCH, MEASURE, overlay_join
from layerlake.spatial.pyramid import NearestIndex
from layerlake.spec import PARK_LAYER, ZONE_LAYERS

NEAREST_PARKS = 3

# Measures have 4 decimal places, so this is a 0.001 tolerance that allows for floating-point error.
_DOMINANT_MARGIN = "0.00105d"


def parse_zone_shapes(
    zones: DataFrame, zone_layers: Sequence[str] | None = None
) -> DataFrame:
    """Return the zones that have a code and usable geometry, optionally filtered by layer."""
    if zone_layers is not None:
        zones = zones.filter(col("zone_layer").isin(*zone_layers))
    return filter_usable_shapes(zones.filter("code IS NOT NULL"), "Polygon")


def parse_park_shapes(parks: DataFrame) -> DataFrame:
    """Return the park units that have a code and usable geometry."""
    return filter_usable_shapes(parks.filter("park_code IS NOT NULL"), "Polygon")


def build_zone_index(
    zones: DataFrame, zone_layers: Sequence[str] | None = None
) -> PolygonIndex:
    """Build a polygon index of zone boundaries, keyed by ``zone_layer`` and ``code``."""
    return PolygonIndex(parse_zone_shapes(zones, zone_layers), ["zone_layer", "code"])


def zone_list(matches: str) -> str:
    """Return SQL for a comma-separated list of the matched codes.

    ``matches`` is an array of ``code``, ``measure`` structs, sorted by code.
    """
    return f"array_join({matches}.code, ',')"


def zone_dominant(matches: str) -> str:
    """Return SQL for the smallest code whose measure is within 0.001 of the maximum."""
    is_near_max = f"match.measure >= array_max({matches}.measure) - {_DOMINANT_MARGIN}"
    return f"if(size({matches}) = 1, {matches}, filter({matches}, match -> {is_near_max}))[0].code"


def zone_areas(matches: str) -> str:
    """Return SQL for a JSON object that maps each code to its measure.

    Measures are cast to decimal to avoid scientific notation.
    """
    measures = f"try_cast({matches}.measure AS array<decimal(30,4)>)"
    return f"to_json(map_from_arrays({matches}.code, {measures}))"


def match_zones(shapes: DataFrame, index: PolygonIndex, key: str) -> DataFrame:
    """Return the match count and three lookup columns for each shape and matching zone layer."""
    return (
        overlay_join(shapes, index, [key])
        .repartition(key)
        .groupBy(key, "zone_layer")
        .agg(expr("sort_array(collect_list(struct(code, measure))) AS found"))
        .selectExpr(
            key,
            "zone_layer",
            "size(found) AS matches",
            f"{zone_list('found')} AS codes",
            f"{zone_dominant('found')} AS dominant",
            f"{zone_areas('found')} AS areas",
        )
    )


def _pivot_by_layer(
    measures: DataFrame, key: str, names: Sequence[str], *more: str
) -> DataFrame:
    """Pivot rows of ``layer_no``, ``code`` and ``measure`` into three lookup columns per layer.

    All layers share a single shuffle, and each shape's group is no larger than its output row.
    """
    matches_agg = "sort_array(collect_list(if(measure IS NULL, NULL, struct(layer_no, code, measure))))"
    # Repartition first: map-side aggregation does not reduce the shuffle size for collect_list.
    grouped = (
        measures.repartition(key)
        .groupBy(key)
        .agg(*map(expr, [f"{matches_agg} AS found", *more]))
    )
    matches_by_layer = f"""transform(sequence(0, {len(names) - 1}), n ->
        if(array_contains(found.layer_no, n), filter(found, match -> match.layer_no = n), NULL))"""
    builders_by_suffix = {
        "": zone_list,
        "_DOMINANT": zone_dominant,
        "_AREAS": zone_areas,
    }
    return grouped.withColumn("found", expr(matches_by_layer)).selectExpr(
        key,
        *(
            f"{build_sql(f'found[{layer_no}]')} AS {quoted(name + suffix)}"
            for layer_no, name in enumerate(names)
            for suffix, build_sql in builders_by_suffix.items()
        ),
        *grouped.columns[2:],
    )


def _zones_with_layer_no(zones: DataFrame, zone_layers: Sequence[str]) -> DataFrame:
    layers_array = string_array_sql(zone_layers)
    return parse_zone_shapes(zones, zone_layers).selectExpr(
        f"int(array_position({layers_array}, zone_layer)) - 1 AS layer_no",
        "code",
        "geomtype",
        "parts",
    )


def zone_lookup_columns(
    shapes: DataFrame, key: str, zones: DataFrame, zone_layers: Sequence[str]
) -> DataFrame:
    """Return ``key`` and three lookup columns per layer for the shapes that match any zone."""
    index = PolygonIndex(_zones_with_layer_no(zones, zone_layers), ["layer_no", "code"])
    return _pivot_by_layer(overlay_join(shapes, index, [key]), key, zone_layers)


class PlaceIndex:
    """Spatial indexes of zones and parks, built once and reused across feature layers or batches.

    ``projection`` converts degrees to the planar coordinate system of the zones and parks.
    The indexes are built in the background while the caller reads its features.
    """

    def __init__(
        self,
        zones: DataFrame,
        parks: DataFrame,
        zone_layers: Sequence[str] = ZONE_LAYERS,
        projection: Projection = AGENCY_PROJECTION,
    ):
        self.zone_layers = tuple(zone_layers)
        self.projection = projection
        park_shapes = parse_park_shapes(parks).selectExpr(
            "park_code AS code", "geomtype", "parts"
        )
        # Park polygons are identified by a null layer_no.
        polygons = _zones_with_layer_no(zones, zone_layers).unionByName(
            park_shapes, allowMissingColumns=True
        )
        self._indexes = submit_jobs(
            zones.sparkSession,
            [
                lambda: PolygonIndex(polygons, ["layer_no", "code"]),
                lambda: NearestIndex(park_shapes, "code"),
            ],
        )

    def lookups(self, shapes: DataFrame, key: str) -> DataFrame:
        """Return ``key`` and all lookup columns for each planar shape with any lookup result."""
        query_segments = checkpoint_segments(shapes, [key])
        polygon_index, park_edge_index = (future.result() for future in self._indexes)
        measures = find_nearby_polygons(
            query_segments, [key], polygon_index, park_edge_index, NEAREST_PARKS
        ).selectExpr(
            key,
            f"coalesce(layer_no, {len(self.zone_layers)}) AS layer_no",
            "code",
            f"if({IS_MATCH}, {MEASURE}, NULL) AS measure",
            f"if(layer_no IS NULL, {DISTANCE}, NULL) AS distance",
        )
        sorted_by_distance = "sort_array(collect_list(if(distance IS NULL, NULL, struct(distance, code))))"
        nearest_agg = f"slice({sorted_by_distance}, 1, {NEAREST_PARKS}) AS nearest"
        sorted_by_code = (
            "sort_array(transform(nearest, p -> struct(p.code, p.distance AS measure)))"
        )
        return (
            measures.filter("measure IS NOT NULL OR distance IS NOT NULL")
            .transform(
                _pivot_by_layer, key, [*self.zone_layers, PARK_LAYER], nearest_agg
            )
            .selectExpr(
                "*", f"if(size(nearest) > 0, {sorted_by_code}, NULL) AS by_code"
            )
            .selectExpr(
                "*",
                f"get(nearest, 0).code AS {PARK_LAYER}_NEAREST",
                f"get(nearest, 0).distance AS {PARK_LAYER}_NEARESTDISTANCE",
                f"{zone_areas('by_code')} AS {PARK_LAYER}_NEARESTAREAS",
            )
            .drop("nearest", "by_code")
        )


def enrich_zones(features: DataFrame, place_index: PlaceIndex, key: str) -> DataFrame:
    """Add all lookup columns to features with a unique ``key`` and planar GeoJSON ``geometry``."""
    shapes = filter_usable_shapes(features.select(key, "geometry"))
    return features.join(place_index.lookups(shapes, key), key, "left")
