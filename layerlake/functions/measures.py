"""Planar measures of shapes. Each aggregates positions within a row, so no shuffle is needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from layerlake.functions.expressions import with_once
from layerlake.functions.geojson import DIMENSION_SQL, twice_signed_area_sql

BOUNDS_COLUMNS = ["xmin", "ymin", "xmax", "ymax"]

_SEGMENT_INDICES_SQL = "sequence(0, size(path) - 2)"
_SEGMENT_LENGTH_SQL = "hypot(path[i + 1][0] - path[i][0], path[i + 1][1] - path[i][1])"
_SUM_ARGS_SQL = "0d, (total, value) -> total + value"

# Total segment length of a column named ``path``.
PATH_LENGTH_SQL = f"aggregate({_SEGMENT_INDICES_SQL}, 0d, (walked, i) -> walked + {_SEGMENT_LENGTH_SQL})"

_LENGTH_SQL = f"""
    CASE WHEN {DIMENSION_SQL} = 0 THEN 0d
         ELSE aggregate(transform(flatten(parts), path -> {PATH_LENGTH_SQL}), {_SUM_ARGS_SQL}) END"""

_AREA_SQL = f"""
    CASE WHEN {DIMENSION_SQL} < 2 THEN 0d
         ELSE aggregate(flatten(transform(parts, member -> transform(member, (ring, n) ->
             if(n = 0, 0.5d, -0.5d) * abs({twice_signed_area_sql("ring")})))), {_SUM_ARGS_SQL}) END"""


def with_length(shapes: DataFrame, name: str = "length") -> DataFrame:
    """Add the total line length, or the total ring perimeter for polygons; 0 for points."""
    return with_once(shapes, name, _LENGTH_SQL)


def with_area(shapes: DataFrame, name: str = "area") -> DataFrame:
    """Add the total polygon area, excluding holes; 0 for points and lines."""
    return with_once(shapes, name, _AREA_SQL)


def with_size(shapes: DataFrame, name: str) -> DataFrame:
    """Add a size column: area for polygons, length for lines, 0 for points."""
    return with_once(
        shapes, name, f"if({DIMENSION_SQL} = 2, {_AREA_SQL}, {_LENGTH_SQL})"
    )


def _relative_ordinate_sql(position: str, axis: int) -> str:
    """Return SQL for an ordinate relative to the shape's first position, to keep products small."""
    return f"({position}[{axis}] - _origin[{axis}])"


def _sum_triples_sql(triples: str) -> str:
    return f"""aggregate({triples}, array(0d, 0d, 0d),
        (sums, next) -> array(sums[0] + next[0], sums[1] + next[1], sums[2] + next[2]))"""


def _moments(weighted_points: str) -> str:
    """Return SQL for the total weight and first moments of an array of ``[weight, x, y]``."""
    return f"""aggregate({weighted_points}, array(0d, 0d, 0d), (sums, piece) -> array(
        sums[0] + piece[0], sums[1] + piece[0] * piece[1], sums[2] + piece[0] * piece[2]))"""


def with_xy(shapes: DataFrame) -> DataFrame:
    """Add the centroid ``x``, ``y``: weighted by area or length, or the mean of the points."""
    x1, y1, x2, y2 = (
        _relative_ordinate_sql(p, axis)
        for p in ("path[i]", "path[i + 1]")
        for axis in (0, 1)
    )
    points = f"transform(parts, m -> array(1d, {_relative_ordinate_sql('m[0][0]', 0)}, {_relative_ordinate_sql('m[0][0]', 1)}))"
    segments = f"transform({_SEGMENT_INDICES_SQL}, i -> array({_SEGMENT_LENGTH_SQL}, ({x1} + {x2}) / 2, ({y1} + {y2}) / 2))"
    triangles = f"""transform({_SEGMENT_INDICES_SQL}, i ->
        array({x1} * {y2} - {x2} * {y1}, ({x1} + {x2}) / 3, ({y1} + {y2}) / 3))"""
    # Add the exterior ring and subtract the holes, regardless of winding order.
    ring_moments = f"""flatten(transform(parts, member -> transform(
        transform(member, path -> {_moments(triangles)}),
        (ring, n) -> transform(ring, moment -> moment * signum(ring[0]) * if(n = 0, 1, -1)))))"""
    line_moments = f"transform(flatten(parts), path -> {_moments(segments)})"
    moments = f"""CASE {DIMENSION_SQL}
        WHEN 0 THEN {_moments(points)} WHEN 1 THEN {_sum_triples_sql(line_moments)} ELSE {_sum_triples_sql(ring_moments)} END"""
    with_origin_df = with_once(shapes, "_origin", "parts[0][0][0]")
    # The centroid of a Point equals its origin, so skip computing moments.
    return (
        with_once(
            with_origin_df, "_moments", f"if(geomtype = 'Point', NULL, {moments})"
        )
        .selectExpr(
            "*",
            "_origin[0] + coalesce(try_divide(_moments[1], _moments[0]), 0d) AS x",
            "_origin[1] + coalesce(try_divide(_moments[2], _moments[0]), 0d) AS y",
        )
        .drop("_origin", "_moments")
    )


def with_bounds(shapes: DataFrame) -> DataFrame:
    """Add the bounding box ``xmin``, ``ymin``, ``xmax``, ``ymax``."""
    axes_sql = "transform(array(0, 1), axis -> transform(flatten(flatten(parts)), p -> p[axis]))"
    return (
        with_once(shapes, "_axes", axes_sql)
        .selectExpr(
            "*",
            "array_min(_axes[0]) AS xmin",
            "array_min(_axes[1]) AS ymin",
            "array_max(_axes[0]) AS xmax",
            "array_max(_axes[1]) AS ymax",
        )
        .drop("_axes")
    )


def position_count() -> Column:
    """Return the number of positions in a shape, including duplicates."""
    return expr("array_size(flatten(flatten(parts)))")


def is_finite_position(x: str = "x", y: str = "y") -> Column:
    """Check whether both coordinate columns are finite: not null, NaN or infinite."""
    return expr(
        f"coalesce(abs({x}) < double('inf') AND abs({y}) < double('inf'), false)"
    )
