"""Jobs that encode, measure, validate and summarize map feature geometries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx

from layerlake.functions import measures
from layerlake.functions.casts import round_coordinate
from layerlake.functions.encodings import with_wkb, with_wkt
from layerlake.functions.expressions import column
from layerlake.functions.geojson import (
    DIMENSION_SQL,
    filter_usable_shapes,
    with_geometry_problem,
    with_shape,
)
from layerlake.functions.projection import with_lonlat
from layerlake.functions.simplify import simplify
from layerlake.queries import inputs

GRID_SIZES_FT = (500, 4000, 32000)
PERCENTILES = (5, 25, 50, 75, 95, 99)


def geometry_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's geometry type, WKB and WKT."""
    shapes_df = with_shape(inputs.features(spark, data_dir))
    return with_wkt(with_wkb(shapes_df)).select(
        "feature_id", "geomtype", "geomwkb", "geomwkt"
    )


def geometry_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's planar centroid, area and length."""
    return (
        with_shape(inputs.features(spark, data_dir))
        .transform(measures.with_xy)
        .transform(measures.with_area)
        .transform(measures.with_length)
        .select("feature_id", "x", "y", "area", "length")
    )


def centroid_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's centroid as longitude and latitude."""
    centroids_df = with_lonlat(
        measures.with_xy(with_shape(inputs.features(spark, data_dir)))
    )
    lonlat_cols = (
        round_coordinate(column(name)).alias(name) for name in ("longitude", "latitude")
    )
    return centroids_df.select("feature_id", *lonlat_cols)


def geometry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features with geometry problems, with the reason and whether they are still usable."""
    audited_df = with_geometry_problem(inputs.features(spark, data_dir))
    return audited_df.filter("problem IS NOT NULL").select(
        "feature_id", "layer", "problem", "usable"
    )


def simplify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each line with a 5 ft tolerance for lightweight map layers."""
    lines_df = filter_usable_shapes(inputs.features(spark, data_dir), "LineString")
    counted_df = lines_df.withColumn("positions_before", measures.position_count())
    return with_wkt(simplify(counted_df, tolerance=5), "simplified_wkt").select(
        "feature_id",
        "positions_before",
        measures.position_count().alias("positions_after"),
        expr("max_error AS max_error_ft"),
        "simplified_wkt",
    )


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count features per layer and square grid cell at three resolutions, for map zoom levels."""
    bounds_df = measures.with_bounds(
        filter_usable_shapes(inputs.features(spark, data_dir))
    )
    cell_exprs = (
        f"floor(({axis}min + {axis}max) / 2 / cell_ft) AS cell_{axis}" for axis in "xy"
    )
    return (
        bounds_df.selectExpr("*", f"explode(array{GRID_SIZES_FT}) AS cell_ft")
        .groupBy("cell_ft", *map(expr, cell_exprs), "layer")
        .agg(
            expr("count(*) AS features"),
            expr("count_if(lower(trim(status)) = 'active') AS active"),
        )
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate length and area quantiles per layer, for setting outlier thresholds."""
    shapes_df = filter_usable_shapes(
        inputs.features(spark, data_dir), "LineString", "Polygon"
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        measures.with_size(shapes_df, "size")
        .groupBy("layer", expr(f"if({DIMENSION_SQL} = 2, 'area', 'length') AS measure"))
        .agg(
            expr("count(*) AS features"),
            percentile_approx("size", probabilities).alias("sizes"),
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip(array{PERCENTILES}, sizes)) AS (percentile, estimate)",
        )
        .select("layer", "measure", "percentile", "features", "estimate")
    )
