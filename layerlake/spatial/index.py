"""Grid index of polygon edges in which each cell can be queried independently.

A point is inside a polygon if more top edges than bottom edges lie above it (the winding number).
A polygon is therefore a signed sum of the trapezoids below its edges, and any measure inside it
(point count, length or area) is a plain SUM over edges. Spark can compute that sum in any order,
with map-side aggregation, without ever holding a whole polygon in memory.

To keep the sum local to a cell, all edges above it are replaced by *cap edges*: horizontal edges
along the top of the cell. Caps of adjacent edges cancel out, so an interior cell has one row, an
exterior cell has none, and a boundary cell has only its few *boundary edges* and caps::

    +======+======+      ====  cap edge, weight 1: everything below it counts as inside
    |######|###/  |      /     boundary edge, weight -1: subtracts the region below it
    |######|##/   |      ##    polygon interior: the weights above a point sum to 1
    +------+------+
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from layerlake.functions.expressions import double_literal
from layerlake.operators.joins import LookupTable
from layerlake.spatial.grid import (
    CELL_COLUMNS,
    CELL_FT,
    SEGMENT_ENDPOINTS,
    explode_cell_range,
    clamp_sql,
    explode_to_grid_columns,
    segments,
)

# Each index row holds an unclipped edge's left and right endpoints and the x-range it covers in
# this cell. ``side`` is the ``facing`` of a boundary edge, or 0 for a cap edge. An additional
# ``weight`` column holds the edge's sign in the sum, multiplied by its number of occurrences.
EDGE_COLUMNS = ["left_x", "left_y", "right_x", "right_y", "from_x", "to_x", "side"]


def height_above_edge(x: str, y: str, prefix: str = "") -> str:
    """Return SQL for a point's height above an edge's line, multiplied by the edge's x-extent."""
    left_x, left_y, right_x, right_y = (prefix + name for name in EDGE_COLUMNS[:4])
    return f"""(({right_x} - {left_x}) * ({y} - {left_y})
        - ({right_y} - {left_y}) * ({x} - {left_x}))"""


def winding_contribution(x: str, y: str, prefix: str = "") -> str:
    """Return SQL for an edge's contribution to a point's winding number.

    The contributions sum to a positive value for points inside the polygon or on its boundary.
    """
    left_x, left_y, right_x, right_y, from_x, to_x, side = (
        prefix + name for name in EDGE_COLUMNS
    )
    height = height_above_edge(x, y, prefix)
    weight = prefix + "weight"
    return f"""
        CASE WHEN {x} < {left_x} OR {x} > {right_x} THEN 0d
             WHEN {height} < 0 THEN if({x} >= {from_x} AND {x} < {to_x}, {weight}, 0d)
             WHEN {height} = 0 AND {side} != 0
                  AND {y} >= least({left_y}, {right_y}) AND {y} <= greatest({left_y}, {right_y})
             THEN abs({weight}) ELSE 0d END"""


class PolygonIndex:
    """Polygon edges indexed by grid cell and ``keys``. Polygons with the same keys are summed.

    Set ``piled`` if arbitrarily many polygons may overlap at one location. Joins then handle skew
    by splitting dense cells according to the number of pairs they produce.
    """

    def __init__(
        self,
        polygons: DataFrame,
        keys: Sequence[str],
        cell_ft: float = CELL_FT,
        piled: bool = False,
    ):
        self.keys = list(keys)
        self.cell_ft = cell_ft
        self.piled = piled
        self.edges = LookupTable(
            _edges_by_cell(segments(polygons, keys), self.keys, cell_ft),
            west="min(left_x)",
            east="max(right_x)",
            south="min(least(left_y, right_y))",
            north="max(greatest(left_y, right_y))",
        )

    @cached_property
    def tiles(self) -> LookupTable:
        """The index as one row per cell, with a ``tiles`` array of ``zone`` keys and edges."""
        edges_agg = f"collect_list(struct({', '.join(EDGE_COLUMNS)}, weight)) AS edges"
        tile_struct = f"struct(struct({', '.join(self.keys)}) AS zone, edges)"
        return LookupTable(
            self.edges.rows.repartition(*CELL_COLUMNS)
            .groupBy(*CELL_COLUMNS, *self.keys)
            .agg(expr(edges_agg))
            .groupBy(*CELL_COLUMNS)
            .agg(expr(f"sort_array(collect_list({tile_struct})) AS tiles"))
        )

    def pair_with(self, query_segments: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Join segments to the indexed edges on grid cell and the ``on`` columns.

        Points and lines are assigned to the cells they intersect. A ring segment represents the
        trapezoid below it, so it is also assigned to the cells down to its ring's minimum y.
        Cells far outside the index's bounding box are never generated.
        """
        west, south, east, north = (
            double_literal((self.edges.stats[side] or 0) + sign * self.cell_ft)
            for side, sign in {"west": -1, "south": -1, "east": 1, "north": 1}.items()
        )
        min_x = f"greatest(x1, {west})"
        max_x = f"least(x2, {east})"
        min_y = clamp_sql("if(dimension = 2, ring_floor, least(ya, yb))", south, north)
        max_y = clamp_sql("greatest(ya, yb)", south, north)
        segment_cells = (
            explode_to_grid_columns(
                query_segments.filter(f"x1 <= {east} AND x2 >= {west}"),
                self.cell_ft,
                min_x,
                max_x,
            )
            .selectExpr(
                "*", f"{explode_cell_range(min_y, max_y, self.cell_ft)} AS cell_y"
            )
            .drop("xa", "ya", "xb", "yb", "ring_floor")
        )
        join_fn = self.edges.pair_with if self.piled else self.edges.join
        return (
            join_fn(segment_cells, [*on, *CELL_COLUMNS])
            .filter("left_x <= x2 AND right_x >= x1")
            .filter("dimension = 2 OR least(y1, y2) < greatest(left_y, right_y) + 1")
            .selectExpr("*", f"cell_y * {double_literal(self.cell_ft)} AS cell_floor")
        )


def _edges_by_cell(
    ring_segments: DataFrame, keys: list[str], cell_ft: float
) -> DataFrame:
    cell_size = double_literal(cell_ft)
    west = f"cell_x * {cell_size}"
    east = f"cell_x * {cell_size} + {cell_size}"
    bottom = f"cell_y * {cell_size}"
    top = f"cell_y * {cell_size} + {cell_size}"

    def clip_x_to_cell(x: str, y: str) -> str:
        """Return SQL for the x at which a segment enters or exits the cell.

        ``x`` and ``y`` give the point at which it enters or exits the grid column.
        """
        crossing_x = f"coalesce(xa + ({clamp_sql(y, bottom, top)} - ya) * (xb - xa) / (yb - ya), 0d)"
        clamped_x = clamp_sql(crossing_x, "xa", "xb")
        return f"if(ya = yb OR ({y} >= {bottom} AND {y} <= {top}), {x}, {clamped_x})"

    def edge_sql(*values: str) -> str:
        fields = (
            f"'{name}', {value}"
            for name, value in zip([*EDGE_COLUMNS, "weight"], values)
        )
        return f"named_struct({', '.join(fields)})"

    def cap_edge_sql(start_x: str, weight: str) -> str:
        return edge_sql(start_x, top, east, top, start_x, east, "0", weight)

    boundary_edge = edge_sql(
        *SEGMENT_ENDPOINTS,
        "x_in",
        "x_out",
        "facing",
        f"if(least(ya, yb) < {top}, facing, 0)",
    )
    # A chain of edges above the cell covers the x-range between its endpoints. It ends where it
    # crosses the top of the cell or leaves the grid column, so only those points need a cap edge.
    top_cap = cap_edge_sql(
        "if(ya < yb, x_out, x_in)", f"facing * (int(yb >= {top}) - int(ya >= {top}))"
    )
    west_cap = cap_edge_sql(west, f"if(x1 < {west} AND ya >= {top}, facing, 0)")

    min_y = f"if(x1 < {west}, least(ring_floor, ya, yb), least(ya, yb))"
    return (
        explode_to_grid_columns(ring_segments, cell_ft)
        .selectExpr(
            "*", f"{explode_cell_range(min_y, 'greatest(ya, yb)', cell_ft)} AS cell_y"
        )
        .selectExpr(
            "*",
            f"{clip_x_to_cell('xa', 'ya')} AS x_in",
            f"{clip_x_to_cell('xb', 'yb')} AS x_out",
        )
        .selectExpr(
            *keys,
            *CELL_COLUMNS,
            f"inline(array({boundary_edge}, {top_cap}, {west_cap}))",
        )
        .filter("weight != 0")
        .groupBy(*keys, *CELL_COLUMNS, *EDGE_COLUMNS)
        .agg(expr("coalesce(sum(double(weight)), 0d) AS weight"))
        .filter("weight != 0")
    )
