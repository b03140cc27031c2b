"""Measure the overlap of shapes with indexed polygons using one equi-join and one aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from layerlake.functions.expressions import double_literal, with_once
from layerlake.spatial.grid import (
    CELL_COLUMNS,
    SEGMENT_ENDPOINTS,
    SEGMENT_LENGTH,
    rounded_measure,
    segments,
    with_cell,
)
from layerlake.spatial.index import EDGE_COLUMNS, PolygonIndex, winding_contribution

# A segment that stays within this distance of an edge is treated as collinear with it.
# Coordinates of a few million feet have a floating-point error of about 1e-9 feet.
COLLINEAR_TOLERANCE_FT = "1e-8"

# Match predicate and overlap measure for a shape and a polygon, given their summed ``share``.
IS_MATCH = f"{rounded_measure('share')} > 0"
MEASURE = f"if(dimension = 0, 0d, {rounded_measure('share')})"

# Sets of geometry dimensions. Passing only those present skips the computation for the others.
POINTS, LINES, POLYGONS = (0,), (1,), (2,)
ALL_GEOMETRY_TYPES = POINTS + LINES + POLYGONS


def _with_heights(pairs: DataFrame, cell_ft: float) -> DataFrame:
    """Add each segment's heights over the x-range (``lo`` to ``hi``) it shares with an edge.

    The edge's trapezoid extends from the bottom of the cell up to the edge; for a vertical edge it
    is the edge itself. ``over_floor_lo`` through ``over_edge_hi`` give the segment's height above
    these two bounds at each end of the range. ``over_floor`` and ``over_edge`` give the fraction
    of the range in which it is at or above each bound.
    """

    def segment_y(x: str, endpoint: int) -> str:
        return f"if({x} = x{endpoint}, y{endpoint} - cell_floor, y1 - cell_floor + ({x} - x1) * slope)"

    def edge_y(x: str) -> str:
        return f"left_y - cell_floor + ({x} - left_x) * edge_slope - overhang"

    def slope(x1: str, y1: str, x2: str, y2: str) -> str:
        return f"coalesce(try_divide({y2} - {y1}, {x2} - {x1}), 0d)"

    height_above_cell = f"greatest(left_y - cell_floor - {double_literal(cell_ft)}, 0d)"
    return (
        pairs.selectExpr(
            "*",
            "greatest(from_x, x1) AS lo",
            "least(to_x, x2) AS hi",
            f"{slope(*SEGMENT_ENDPOINTS)} AS slope",
            f"{slope(*EDGE_COLUMNS[:4])} AS edge_slope",
            f"if(left_x = right_x, {height_above_cell}, 0d) AS overhang",
            "if(left_x = right_x, greatest(right_y - cell_floor, 0d), 0d) AS foot",
        )
        .selectExpr(
            "*", f"{segment_y('lo', 1)} AS y_lo", f"{segment_y('hi', 2)} AS y_hi"
        )
        .selectExpr(
            "*",
            *(f"y_{x} - foot AS over_floor_{x}" for x in ("lo", "hi")),
            *(f"y_{x} - ({edge_y(x)}) AS over_edge_{x}" for x in ("lo", "hi")),
        )
        .selectExpr("*", *map(_nonnegative_fraction_sql, ("over_floor", "over_edge")))
    )


def _nonnegative_fraction_sql(height: str) -> str:
    """Return SQL for the fraction of the x-range in which ``height`` is non-negative."""
    lo, hi = f"{height}_lo", f"{height}_hi"
    return f"""CASE WHEN ({lo} < 0) = ({hi} < 0) THEN if({lo} < 0, 0d, 1d)
        ELSE coalesce(try_divide(greatest({lo}, {hi}), abs({hi} - {lo})), 0d) END AS {height}"""


def _mean_positive_part_sql(height: str) -> str:
    """Return SQL for the mean of ``max(height, 0)`` over the x-range."""
    lo, hi = f"{height}_lo", f"{height}_hi"
    return f"{height} * ({lo} + abs({lo}) + {hi} + abs({hi})) * 0.25d"


# Length of a line segment inside the edge's trapezoid. A segment along the polygon boundary is
# counted once, by the top or east edge.
_LINE_TERM = f"""{SEGMENT_LENGTH}
    * CASE WHEN lo < hi THEN try_divide(hi - lo, x2 - x1)
           WHEN x1 = x2 AND if(left_x = right_x, side > 0, lo = hi AND x1 < to_x) THEN 1d
           ELSE 0d END
    * if(side != 0 AND abs(over_edge_lo) + abs(over_edge_hi) <= {COLLINEAR_TOLERANCE_FT} * (1 + abs(edge_slope)),
         greatest(weight, 0d), weight * (over_floor - over_edge))"""

# Signed intersection area of the trapezoids below a ring segment and below the edge.
_POLYGON_TERM = f"""if(lo < hi,
    facing * weight * (hi - lo) * ({_mean_positive_part_sql("over_floor")} - {_mean_positive_part_sql("over_edge")}), 0d)"""


def compute_overlap_terms(
    query_segments: DataFrame,
    index: PolygonIndex,
    dimensions: Sequence[int] = ALL_GEOMETRY_TYPES,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join segments to polygon edges and add each pair's contribution to the overlap as ``share``.

    The terms sum to an area for polygons, a length for lines, and a positive number for points if
    any is covered. ``dimensions`` lists the geometry dimensions present in the segments.
    ``on`` lists additional join keys, matched to the index keys of the same name.
    """
    terms = (winding_contribution("x1", "y1"), _LINE_TERM, _POLYGON_TERM)
    when_clauses = " ".join(
        f"WHEN {dimension} THEN {terms[dimension]}" for dimension in dimensions
    )
    pairs = _with_heights(index.pair_with(query_segments, on), index.cell_ft)
    return pairs.selectExpr("*", f"CASE dimension {when_clauses} END AS share")


def compute_overlap_measures(
    shapes: DataFrame,
    index: PolygonIndex,
    keep_cols: Sequence[str],
    dimensions: Sequence[int] = ALL_GEOMETRY_TYPES,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return the unrounded overlap (``share``, possibly 0) per shape and nearby polygon key.

    ``keep_cols`` lists the columns that identify a shape or are passed through to the output.
    """
    terms = compute_overlap_terms(
        index.edges.prepared(segments(shapes, keep_cols)), index, dimensions, on
    )
    group_cols = dict.fromkeys([*keep_cols, *index.keys, "dimension"])
    return terms.groupBy(*group_cols).agg(expr("sum(share) AS share"))


def overlay_join(
    shapes: DataFrame,
    index: PolygonIndex,
    keep_cols: Sequence[str],
    dimensions: Sequence[int] = ALL_GEOMETRY_TYPES,
) -> DataFrame:
    """Join shapes to the keys of the polygons they overlap, with the ``measure`` of each overlap.

    Point geometries match polygons that cover any of their points, boundary included, with measure
    0. Lines are measured by their length inside or on the boundary, and polygons by intersection
    area; both match only if the measure is positive when rounded to 4 decimal places.
    """
    overlaps = compute_overlap_measures(shapes, index, keep_cols, dimensions)
    return (
        overlaps.filter(IS_MATCH).selectExpr("*", f"{MEASURE} AS measure").drop("share")
    )


def point_zone_join(points: DataFrame, index: PolygonIndex) -> DataFrame:
    """Add ``zones``, the sorted keys of the polygons that cover each point (``x``, ``y``).

    Each point joins to a single row holding all edges of its cell, so the point-in-polygon test
    needs no aggregation across rows. ``points`` can therefore be a streaming DataFrame.
    """
    winding_number = f"aggregate(tile.edges, 0d, (votes, edge) -> votes + {winding_contribution('x', 'y', 'edge.')})"
    covering_zones = (
        f"coalesce(filter(tiles, tile -> {winding_number} > 0).zone, array())"
    )
    joined = index.tiles.join(with_cell(points, index.cell_ft), CELL_COLUMNS, "left")
    return with_once(joined, "zones", covering_zones).drop("tiles", *CELL_COLUMNS)
