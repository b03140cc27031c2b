"""Overlay operations that return geometry: clipping shapes to zones and dissolving polygons.

Both compute the result's boundary as rows. Each segment is split where it intersects the other
polygons, and the sub-segments on the required side are kept. Only the sub-segments that form one
output geometry are collected into a single row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from layerlake.functions.expressions import double_literal
from layerlake.functions.measures import with_size
from layerlake.functions.rings import SNAP_TOLERANCE_FT, polygonize_edges
from layerlake.operators.execution import checkpointed, run_concurrently
from layerlake.operators.joins import LookupTable
from layerlake.spatial.grid import (
    SEGMENT_ENDPOINTS,
    SEGMENT_LENGTH,
    SEGMENT_ORDER_COLUMNS,
    segments,
)
from layerlake.spatial.index import PolygonIndex, height_above_edge
from layerlake.spatial.overlay import (
    COLLINEAR_TOLERANCE_FT,
    LINES,
    MEASURE,
    POLYGONS,
    compute_overlap_measures,
)

# An edge's weight for an interval. CLOSED counts the polygon boundary as inside, OPEN as outside.
# INNER and OUTER test the region immediately on the interval's inner or outer side.
_CLOSED_WEIGHT = "if(along, greatest(weight, 0d), weight)"
_OPEN_WEIGHT = "if(along, least(weight, 0d), weight)"
_INNER_WEIGHT = "if(along AND facing < 0, 0d, weight)"
_OUTER_WEIGHT = "if(along AND facing > 0, 0d, weight)"

# Measure differences below _EPSILON and intervals below _MIN_INTERVAL_FT are rounding error.
_EPSILON = "1e-7"
_MIN_INTERVAL_FT = double_literal(SNAP_TOLERANCE_FT / 4)

_FEATURE_CELL_FT = 256.0


def _with_edge_interval(pairs: DataFrame, cell_ft: float) -> DataFrame:
    """For each segment-edge pair, add the interval below or collinear with (``along``) the edge.

    ``t_from`` and ``t_to`` are fractions of the segment. The interval is empty unless
    ``t_from < t_to``.
    """

    def t_at(coordinate: str, axis: str) -> str:
        return f"coalesce(({coordinate} - {axis}1) / ({axis}2 - {axis}1), 0d)"

    cell_top = f"cell_floor + {double_literal(cell_ft)}"
    # Compare the segment and edge over their shared x-range, so the collinearity test is symmetric.
    vertical_gaps = " + ".join(
        f"abs(h1 + (h2 - h1) * {t_at(x, 'x')})"
        for x in ("greatest(x1, left_x)", "least(x2, right_x)")
    )
    is_collinear = f"""side != 0 AND if(x1 = x2, left_x = right_x,
        left_x < right_x AND {vertical_gaps} < {COLLINEAR_TOLERANCE_FT} * (right_x - left_x + abs(right_y - left_y)))"""
    t_crossing = "coalesce(h1 / (h1 - h2), 0d)"
    # The interval is the intersection of four ranges: the segment itself, the cell's row,
    # the edge's extent, and the part of the segment below the edge's line.
    t_from = f"""greatest(0d,
        if(y1 = y2, 0d, {t_at(f"if(y1 < y2, cell_floor, {cell_top})", "y")}),
        CASE WHEN x1 < x2 THEN {t_at("from_x", "x")} WHEN along THEN {t_at("left_y", "y")}
             WHEN x1 >= from_x AND x1 < to_x THEN 0d ELSE 1d END,
        CASE WHEN along OR h1 < 0 THEN 0d WHEN h2 < 0 THEN {t_crossing} ELSE 1d END)"""
    t_to = f"""least(1d,
        if(y1 = y2, 1d, {t_at(f"if(y1 < y2, {cell_top}, cell_floor)", "y")}),
        CASE WHEN x1 < x2 THEN {t_at("to_x", "x")} WHEN along THEN {t_at("right_y", "y")}
             ELSE 1d END,
        if(NOT along AND h1 < 0 AND h2 >= 0, {t_crossing}, 1d))"""
    return (
        pairs.selectExpr(
            "*",
            f"{height_above_edge('x1', 'y1')} AS h1",
            f"{height_above_edge('x2', 'y2')} AS h2",
        )
        .selectExpr("*", f"{is_collinear} AS along")
        .selectExpr("*", f"{t_from} AS t_from", f"{t_to} AS t_to")
    )


def _find_coverage_intervals(
    probes: DataFrame,
    index: PolygonIndex,
    keys: Sequence[str],
    weight_expr: str,
    covered: bool = True,
    on: Sequence[str] = (),
) -> DataFrame:
    """Find the maximal segment intervals that the indexed polygons cover, or leave uncovered.

    An interval is covered where the running sum of ``weight_expr`` along the segment is positive.
    Returns ``keys``, the segment's order columns, and the interval as ``edge``, [x1, y1, x2, y2].
    """
    segment_keys = [*keys, *SEGMENT_ORDER_COLUMNS]
    events_expr = f"""inline(CASE WHEN t_from < t_to THEN array(
        struct(t_from AS t, {weight_expr} AS step), struct(t_to AS t, -({weight_expr}) AS step)) END)"""
    pairs = index.pair_with(probes.withColumn("dimension", lit(1)), on)
    # Restore each segment's original direction, with rings oriented so the interior is on the left.
    reversed_exprs = {
        "x1": "x2",
        "y1": "y2",
        "x2": "x1",
        "y2": "y1",
        "t": "1 - t",
        "step": "-step",
    }
    oriented_exprs = (
        f"if(facing > 0, {expr}, {name}) AS {name}"
        for name, expr in reversed_exprs.items()
    )
    events = (
        _with_edge_interval(pairs, index.cell_ft)
        .selectExpr(*segment_keys, *SEGMENT_ENDPOINTS, "facing", events_expr)
        .selectExpr(*segment_keys, *oriented_exprs)
    )
    window = f"OVER (PARTITION BY {', '.join(segment_keys)} ORDER BY t)"
    keep_condition = (
        f"(sum(step) {window} > 0) = {covered} AND lead(t) {window} IS NOT NULL"
    )
    endpoint_exprs = (
        f"if({t} > 1 - 1e-12, {axis}2, {axis}1 + {t} * ({axis}2 - {axis}1))"
        for t in ("t", "t_end")
        for axis in "xy"
    )
    return (
        events.selectExpr(
            "*", f"{keep_condition} AS wanted", f"lead(t) {window} - t AS span"
        )
        .filter(f"span IS NULL OR span * {SEGMENT_LENGTH} > {_MIN_INTERVAL_FT}")
        .selectExpr("*", f"lag(wanted, 1, false) {window} AS wanted_before")
        .filter("wanted != wanted_before")
        .selectExpr("*", f"lead(t) {window} AS t_end")
        .filter("wanted")
        .selectExpr(*segment_keys, "t", f"array({', '.join(endpoint_exprs)}) AS edge")
    )


def _assemble_polygons(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        edges.groupBy(*keys)
        .agg(F.expr("collect_list(edge) AS edges"))
        .withColumn("parts", polygonize_edges("edges"))
        .selectExpr(
            *keys, "if(size(parts) = 1, 'Polygon', 'MultiPolygon') AS geomtype", "parts"
        )
    )


def _assemble_lines(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ordered edges into linestrings wherever an edge starts at the previous one's end."""
    sorted_edges = f"sort_array(collect_list(struct({', '.join(SEGMENT_ORDER_COLUMNS)}, t, edge))).edge"
    breaks_expr = """filter(sequence(0, size(edges)), i ->
        i IN (0, size(edges)) OR slice(edges[i], 1, 2) != slice(edges[i - 1], 3, 2))"""
    parts_expr = """transform(slice(breaks, 2, size(breaks)), (stop, n) -> array(concat(
        array(slice(edges[breaks[n]], 1, 2)),
        transform(slice(edges, breaks[n] + 1, stop - breaks[n]), edge -> slice(edge, 3, 2)))))"""
    return (
        edges.groupBy(*keys)
        .agg(F.expr(f"{sorted_edges} AS edges"))
        .selectExpr("*", f"{breaks_expr} AS breaks")
        .selectExpr(
            *keys,
            "if(size(breaks) = 2, 'LineString', 'MultiLineString') AS geomtype",
            f"{parts_expr} AS parts",
        )
    )


def clip(
    shapes: DataFrame,
    key: str,
    zones: DataFrame,
    zone_keys: Sequence[str],
    min_measure: float = 1,
) -> DataFrame:
    """Intersect each line or polygon with each zone, returning the geometry and its ``measure``.

    ``key`` and ``zone_keys`` uniquely identify the rows of each input. Results with a length or
    area below ``min_measure`` are dropped. Most shapes lie entirely within one zone and pass
    through unchanged.
    """
    shapes, zones = run_concurrently(
        shapes.sparkSession,
        [
            lambda: checkpointed(
                with_size(shapes.select(key, "geomtype", "parts"), "size")
            ),
            lambda: checkpointed(zones.select(*zone_keys, "geomtype", "parts")),
        ],
    )
    zone_index = PolygonIndex(zones, zone_keys)
    pair_keys = [key, *zone_keys]
    is_contained = f"abs(size - share) < {_EPSILON}"
    matches = checkpointed(
        compute_overlap_measures(shapes, zone_index, [key, "size"], LINES + POLYGONS)
        .selectExpr(
            *pair_keys,
            "dimension = 1 AS is_line",
            f"{MEASURE} AS measure",
            f"{is_contained} AS whole",
        )
        .filter(f"measure > 0 AND measure >= {min_measure}")
        .join(shapes.drop("size").hint("merge"), key)
    )
    partial_matches = matches.filter("NOT whole")
    result_keys = [*pair_keys, "measure"]

    # An intersection is bounded by the shape's boundary inside or on the zone,
    # plus the zone's boundary strictly inside the shape.
    def clip_shape_boundary() -> DataFrame:
        keys = [*result_keys, "is_line"]
        weight_expr = f"if(is_line, {_CLOSED_WEIGHT}, {_INNER_WEIGHT})"
        return checkpointed(
            _find_coverage_intervals(
                segments(partial_matches, keys),
                zone_index,
                keys,
                weight_expr,
                on=zone_keys,
            )
        )

    def clip_zone_boundary() -> DataFrame:
        shape_index = PolygonIndex(
            partial_matches.filter("NOT is_line"), result_keys, _FEATURE_CELL_FT
        )
        return _find_coverage_intervals(
            segments(zones, zone_keys),
            shape_index,
            result_keys,
            _OPEN_WEIGHT,
            on=zone_keys,
        )

    shape_edges, zone_edges = run_concurrently(
        shapes.sparkSession, [clip_shape_boundary, clip_zone_boundary]
    )
    polygon_edges = (
        shape_edges.filter("NOT is_line").drop("is_line").unionByName(zone_edges)
    )
    return (
        matches.filter("whole")
        .select(*result_keys, "geomtype", "parts")
        .unionByName(_assemble_lines(shape_edges.filter("is_line"), result_keys))
        .unionByName(_assemble_polygons(polygon_edges, result_keys))
    )


def dissolve(polygons: DataFrame, key: str, by: str) -> DataFrame:
    """Union each group of polygons into one geometry, with the input row count as ``units``.

    ``key`` identifies a polygon and ``by`` its group. Identical geometries are deduplicated first,
    and a group with a single remaining polygon passes through unchanged.
    """
    deduplicated = checkpointed(
        polygons.groupBy(by, "geomtype", "parts").agg(
            F.expr(f"min({key}) AS unit"), F.expr("count(*) AS copies")
        )
    )
    multi_shape_groups = LookupTable(
        deduplicated.groupBy(by)
        .agg(F.expr("int(sum(copies)) AS units"), F.expr("count(*) AS shapes"))
        .filter("shapes > 1")
        .drop("shapes")
    )
    singletons = multi_shape_groups.join(deduplicated, [by], "anti").selectExpr(
        by, "int(copies) AS units", "geomtype", "parts"
    )
    to_merge = multi_shape_groups.join(deduplicated, [by])
    index = PolygonIndex(to_merge.withColumnRenamed("unit", "other"), [by, "other"])
    # An interval is on the dissolved boundary if no polygon covers its outer side.
    # Where two units have the same boundary interval, only the one with the lower key emits it.
    weight_expr = f"if(other < unit, {_CLOSED_WEIGHT}, {_OUTER_WEIGHT})"
    unit_keys = [by, "units", "unit"]
    boundary_edges = _find_coverage_intervals(
        segments(to_merge, unit_keys),
        index,
        unit_keys,
        weight_expr,
        covered=False,
        on=[by],
    )
    return singletons.unionByName(_assemble_polygons(boundary_edges, [by, "units"]))
