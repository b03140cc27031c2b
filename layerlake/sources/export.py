"""Export silver rows as GeoJSON pages for web maps and open data portals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, to_json

from layerlake.functions.encodings import with_shape_from_wkb
from layerlake.functions.expressions import quoted
from layerlake.functions.geojson import to_geojson, with_standard_winding
from layerlake.functions.projection import Projection, unproject_to_degrees
from layerlake.spec import OBJECT_ID, LayerSpec

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def to_geojson_pages(
    silver: DataFrame, spec: LayerSpec, projection: Projection, page_size: int = 1000
) -> DataFrame:
    """Serialize a spatial layer to FeatureCollections: ``page_no``, ``features`` count, ``body``.

    ``projection`` is the projection of the stored ``GEOMWKB``. Each page covers a fixed range of
    object IDs, so page size is bounded and page assignment is stable across exports.
    """
    attributes = struct(*(quoted(field.silver_name) for field in spec.silver_fields))
    features = silver.select(
        OBJECT_ID, "GEOMWKB", to_json(attributes, _JSON_OPTIONS).alias("json")
    )
    shapes = unproject_to_degrees(
        with_standard_winding(with_shape_from_wkb(features, "GEOMWKB")), projection
    )
    feature_sql = """concat(
        '{"type":"Feature","geometry":', coalesce(geometry, 'null'), ',"properties":', json, '}')"""
    sorted_features_sql = (
        f"sort_array(collect_list(struct({OBJECT_ID}, {feature_sql} AS text))).text"
    )
    body_sql = f"""concat(
        '{{"type":"FeatureCollection","features":[', array_join({sorted_features_sql}, ','), ']}}')"""
    return (
        shapes.withColumn("geometry", to_geojson())
        .groupBy(expr(f"floor({OBJECT_ID} / {page_size}) AS page_no"))
        .agg(expr("count(*) AS features"), expr(f"{body_sql} AS body"))
    )
