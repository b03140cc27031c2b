"""Split geometries into line segments and assign the segments to the cells of a square grid.

With one row per segment and cell, a spatial join becomes an equi-join on the cell, all arithmetic
runs in Spark's generated code, and a large geometry is distributed over up to one task per cell.

Cells include their left and bottom boundaries. Prefer powers of two for the cell size, so that
coordinates fall on cell boundaries without floating-point error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from layerlake.functions.expressions import double_literal
from layerlake.functions.geojson import DIMENSION_SQL, twice_signed_area_sql

CELL_FT = 2048.0
CELL_COLUMNS = ["cell_x", "cell_y"]
SEGMENT_ORDER_COLUMNS = ["member_no", "ring_no", "step_no"]
SEGMENT_ENDPOINTS = ["x1", "y1", "x2", "y2"]
SEGMENT_LENGTH = "sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))"


def segments(shapes: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode shapes into one row per segment, with their ``keep_cols`` and ``dimension``.

    Segments run left to right from ``x1``, ``y1`` to ``x2``, ``y2``, or top to bottom if vertical.
    For rings, ``facing`` is 1 if the interior is below or west of the segment and -1 otherwise, and
    ``ring_floor`` is the ring's minimum y. For lines, ``facing`` is 1 if the segment was reversed.
    Points become zero-length segments; repeated vertices in lines and rings produce no segment.
    """
    passthrough_cols = [*keep_cols, "dimension", "member_no"]
    members = shapes.selectExpr(
        *keep_cols,
        f"coalesce({DIMENSION_SQL}, 0) AS dimension",
        "posexplode(parts) AS (member_no, member)",
    )
    paths = members.selectExpr(
        *passthrough_cols, "posexplode(member) AS (ring_no, path)"
    ).selectExpr(
        "*",
        f"dimension = 2 AND ({twice_signed_area_sql('path')} > 0) != (ring_no = 0) AS miswound",
        "if(dimension = 2, array_min(transform(path, p -> p[1])), 0d) AS lowest",
    )
    # Coalescing marks the values as non-nullable, which halves the generated arithmetic code.
    x, y, next_x, next_y = (
        f"coalesce(get(get(path, {vertex_index}), {axis}), 0d)"
        for vertex_index in ("step_no", "step_no + least(dimension, 1)")
        for axis in (0, 1)
    )

    def segment_sql(*coords: str, facing: int) -> str:
        fields = ", ".join(
            f"{value} AS {name}" for value, name in zip(coords, SEGMENT_ENDPOINTS)
        )
        return f"""array(struct({fields},
            if(miswound, {-facing}, {facing}) AS facing, coalesce(lowest, 0d) AS ring_floor))"""

    oriented_segment = f"""inline(CASE
        WHEN next_x < x OR (next_x = x AND next_y > y)
            THEN {segment_sql("next_x", "next_y", "x", "y", facing=1)}
        WHEN next_x > x OR next_y < y OR dimension = 0
            THEN {segment_sql("x", "y", "next_x", "next_y", facing=-1)} END)"""
    return (
        paths.selectExpr(
            "*", "explode(sequence(0, greatest(size(path) - 2, 0))) AS step_no"
        )
        .selectExpr(
            "*", f"{x} AS x", f"{y} AS y", f"{next_x} AS next_x", f"{next_y} AS next_y"
        )
        .selectExpr(*passthrough_cols, "ring_no", "step_no", oriented_segment)
    )


def clamp_sql(value: str, low: str, high: str) -> str:
    """Return SQL that clamps ``value`` to the range from ``low`` to ``high``."""
    return f"least(greatest({value}, {low}), {high})"


def explode_cell_range(low: str, high: str, cell_ft: float) -> str:
    """Return SQL that generates one row per cell index between two coordinates on one axis."""
    cell_size = double_literal(cell_ft)
    return f"explode(sequence(floor(({low}) / {cell_size}), floor(({high}) / {cell_size})))"


def explode_to_grid_columns(
    df: DataFrame, cell_ft: float, min_x: str = "x1", max_x: str = "x2"
) -> DataFrame:
    """Explode segments into one row per grid column (``cell_x``) from ``min_x`` to ``max_x``.

    The segment enters the column at ``xa``, ``ya`` and leaves it at ``xb``, ``yb``.
    """
    cell_size = double_literal(cell_ft)

    def interpolate_y(x: str, endpoint: int) -> str:
        return f"if({x} = x{endpoint}, y{endpoint}, coalesce(y1 + ({x} - x1) * (y2 - y1) / (x2 - x1), 0d))"

    return (
        df.selectExpr("*", f"{explode_cell_range(min_x, max_x, cell_ft)} AS cell_x")
        .selectExpr(
            "*",
            f"greatest(x1, cell_x * {cell_size}) AS xa",
            f"least(x2, cell_x * {cell_size} + {cell_size}) AS xb",
        )
        .selectExpr(
            "*", f"{interpolate_y('xa', 1)} AS ya", f"{interpolate_y('xb', 2)} AS yb"
        )
    )


def explode_to_cells(df: DataFrame, cell_ft: float) -> DataFrame:
    """Explode segments into one row per grid cell they intersect."""
    cell_y = explode_cell_range("least(ya, yb)", "greatest(ya, yb)", cell_ft)
    return explode_to_grid_columns(df, cell_ft).selectExpr("*", f"{cell_y} AS cell_y")


def explode_bbox_to_cells(
    df: DataFrame, bbox: Sequence[str], margin_ft: float, cell_ft: float
) -> DataFrame:
    """Explode each row into one row per grid cell within ``margin_ft`` of its bounding box.

    ``bbox`` holds SQL expressions for the west, south, east and north bounds.
    """
    margin = double_literal(margin_ft)
    for cell_col, low, high in zip(CELL_COLUMNS, bbox[:2], bbox[2:]):
        cell_range = explode_cell_range(
            f"{low} - {margin}", f"{high} + {margin}", cell_ft
        )
        df = df.selectExpr("*", f"{cell_range} AS {cell_col}")
    return df


def with_cell(points: DataFrame, cell_ft: float) -> DataFrame:
    """Add ``cell_x`` and ``cell_y``, the grid cell that contains ``x`` and ``y``."""
    cell_size = double_literal(cell_ft)
    return points.selectExpr(
        "*", f"floor(x / {cell_size}) AS cell_x", f"floor(y / {cell_size}) AS cell_y"
    )


def z_order(x: str, y: str, cell_ft: float = 64.0) -> Column:
    """Return a Z-order (Morton code) sort key that keeps most nearby points together."""
    bits = [
        f"shiftleft(shiftright(floor({coord} / {double_literal(cell_ft)}), {bit}) & 1,"
        f" {2 * bit + axis})"
        for axis, coord in enumerate((x, y))
        for bit in range(24)
    ]
    return expr(" | ".join(bits))


def rounded_measure(value: str) -> str:
    """Return SQL that rounds a length, area or distance half up to 4 decimal places.

    Values up to 1e-8 below a midpoint also round up, to allow for floating-point error.
    """
    return f"(rint(({value}) * 1e4 + 1e-4) / 1e4)"
