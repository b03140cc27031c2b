"""Estimate the fraction of an area covered by buffered polygons, using horizontal scan lines.

The result is exact along each line: the area and each target edge's buffer become intervals, and
a single sweep sums their overlap. The only approximation comes from the line spacing.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from layerlake.functions.expressions import double_literal
from layerlake.functions.measures import BOUNDS_COLUMNS, with_area, with_bounds
from layerlake.operators.execution import checkpointed, run_concurrently, spread
from layerlake.operators.joins import LookupTable
from layerlake.spatial.distance import segment_bbox
from layerlake.spatial.grid import (
    CELL_COLUMNS,
    SEGMENT_ENDPOINTS,
    SEGMENT_LENGTH,
    clamp_sql,
    explode_bbox_to_cells,
    segments,
)
from layerlake.spatial.index import PolygonIndex

# Minimum number of scan lines across a typically shaped area, and across the buffer distance.
_LINES_PER_AREA = 64
_LINES_PER_DISTANCE = 24

_LINE_Y = "((line + 0.5d) * spacing)"


def coverage_within_distance(
    areas: DataFrame, key: str, targets: DataFrame, distance_ft: float
) -> DataFrame:
    """Return the ``share`` of each ``key``'s area inside or within ``distance_ft`` of a target.

    Overlapping rows and overlapping buffers are not double counted. The result is deterministic.
    """
    members, segment_index = run_concurrently(
        areas.sparkSession,
        [
            lambda: _members_with_spacing(areas, key, distance_ft),
            lambda: _index_buffer_segments(targets, distance_ft),
        ],
    )
    pairs = _join_members_to_segments(members, key, segment_index, distance_ft)
    events = _polygon_sweep_events(members, key).unionByName(
        _buffer_sweep_events(pairs, key, distance_ft)
    )
    window = f"OVER (PARTITION BY {key}, line ORDER BY x)"
    return (
        events.selectExpr(
            key,
            f"lead(x) {window} - x AS width",
            f"sum(ground) {window} > 0 AS on_ground",
            f"sum(reach) {window} > 0 AS reached",
        )
        .filter("on_ground")
        .groupBy(key)
        .agg(
            expr(
                "round(try_divide(sum(if(reached, width, 0d)), sum(width)), 6) AS share"
            )
        )
    )


def _explode_scan_lines(low: str, high: str) -> str:
    """Return SQL that generates one row per scan ``line`` with ``low <= y < high``."""
    first = f"ceil(({low}) / spacing - 0.5d)"
    last = f"ceil(({high}) / spacing - 0.5d) - 1"
    return f"explode(if({first} <= {last}, sequence({first}, {last}), NULL)) AS line"


def _members_with_spacing(areas: DataFrame, key: str, distance_ft: float) -> DataFrame:
    """Explode areas into single polygons, with bounds and a line spacing based on mean height."""
    polygons = areas.selectExpr(key, "explode(parts) AS member").distinct()
    shapes = polygons.selectExpr(key, "'Polygon' AS geomtype", "array(member) AS parts")
    members = checkpointed(with_bounds(with_area(shapes)).filter("area > 0"))
    raw_spacing = f"""least(sum(area) / sum(xmax - xmin) / {_LINES_PER_AREA},
        {double_literal(distance_ft / _LINES_PER_DISTANCE)})"""
    # Floating-point sums depend on row order. Quantize the spacing to keep the lines deterministic.
    spacing = expr(f"pow(2, floor(4 * log2({raw_spacing}) + 0.1) / 4) AS spacing")
    return LookupTable(members.groupBy(key).agg(spacing)).join(members, [key])


def _polygon_sweep_events(members: DataFrame, key: str) -> DataFrame:
    """Emit an event where each scan line enters (+1) or exits (-1) a polygon."""
    return (
        segments(members, [key, "spacing"])
        .selectExpr("*", _explode_scan_lines("least(y1, y2)", "greatest(y1, y2)"))
        .selectExpr(
            key,
            "line",
            f"x1 + ({_LINE_Y} - y1) * (x2 - x1) / (y2 - y1) AS x",
            "if(y2 > y1, facing, -facing) AS ground",
            "0 AS reach",
        )
    )


def _index_buffer_segments(targets: DataFrame, distance_ft: float) -> LookupTable:
    """Index the segments whose buffers form the covered region, by the cells those buffers touch.

    These are the targets' boundary edges plus, to cover interiors, the grid corners they contain.
    """
    corner_cell_ft = distance_ft / 2
    edges = PolygonIndex(targets, [], corner_cell_ft).edges.rows
    boundary_edges = edges.filter("side != 0").select(
        "left_x", "left_y", "right_x", "right_y"
    )
    covers_corner = f"side = 0 AND weight > 0 AND from_x = cell_x * {double_literal(corner_cell_ft)}"
    corners = edges.filter(covers_corner).select("left_x", "left_y", "left_x", "left_y")
    buffer_segments = boundary_edges.union(corners).toDF(*SEGMENT_ENDPOINTS).distinct()
    return LookupTable(
        explode_bbox_to_cells(
            buffer_segments,
            segment_bbox(SEGMENT_ENDPOINTS),
            distance_ft,
            2 * distance_ft,
        )
    )


def _join_members_to_segments(
    members: DataFrame, key: str, segment_index: LookupTable, distance_ft: float
) -> DataFrame:
    """Join each polygon once to each segment near its bounding box, adding the buffer's y-range."""
    radius = double_literal(distance_ft)
    cell_ft = 2 * distance_ft
    boxes = explode_bbox_to_cells(
        members.select(key, "spacing", *BOUNDS_COLUMNS), BOUNDS_COLUMNS, 0, cell_ft
    )
    pairs = segment_index.join(spread(boxes), CELL_COLUMNS)
    for axis in "xy":
        low = f"greatest({axis}min, least({axis}1, {axis}2) - {radius})"
        high = f"least({axis}max, greatest({axis}1, {axis}2) + {radius})"
        # A pair can match in several cells. Deduplicate by keeping only the first cell.
        is_first_cell = f"floor({axis}_low / {double_literal(cell_ft)}) = cell_{axis}"
        pairs = pairs.selectExpr(
            "*", f"{low} AS {axis}_low", f"{high} AS {axis}_high"
        ).filter(f"{axis}_low <= {axis}_high AND {is_first_cell}")
    return pairs


def _buffer_sweep_events(pairs: DataFrame, key: str, distance_ft: float) -> DataFrame:
    """Emit an event where each scan line enters (+1) or exits (-1) a segment's buffer."""
    radius = double_literal(distance_ft)
    # Offset above the scan line of the segment point whose buffer extends farthest east along it.
    y_offset = f"try_divide({radius} * signum(y2 - y1) * (x2 - x1), {SEGMENT_LENGTH})"
    intervals = pairs.selectExpr(
        "*", f"{y_offset} AS lift", _explode_scan_lines("y_low", "y_high")
    )
    for end, sign, t_horizontal in (("west", "-", "0d"), ("east", "+", "1d")):
        t_extreme = clamp_sql(f"({_LINE_Y} {sign} lift - y1) / (y2 - y1)", "0d", "1d")
        dy = f"(y1 + t_{end} * (y2 - y1) - {_LINE_Y})"
        half_chord = f"sqrt(greatest({radius} * {radius} - {dy} * {dy}, 0d))"
        intervals = intervals.selectExpr(
            "*", f"if(y1 = y2, {t_horizontal}, {t_extreme}) AS t_{end}"
        )
        intervals = intervals.selectExpr(
            "*", f"x1 + t_{end} * (x2 - x1) {sign} {half_chord} {end}"
        )
    # Intervals that contain the same grid x-coordinate overlap, so merge them before the shuffle.
    grid_step = double_literal(distance_ft / 2)
    return (
        intervals.groupBy(
            key, "line", expr(f"least(ceil(west / {grid_step}) * {grid_step}, east)")
        )
        .agg(expr("min(west) AS west"), expr("max(east) AS east"))
        .selectExpr(
            key,
            "line",
            "0 AS ground",
            "inline(array(struct(west AS x, 1 AS reach), struct(east AS x, -1 AS reach)))",
        )
    )
