"""Measure shared borders between the zones of a layer and snap adjacent zones together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from layerlake.functions.expressions import double_literal
from layerlake.functions.geojson import twice_signed_area_sql
from layerlake.operators.execution import checkpointed
from layerlake.operators.joins import LookupTable
from layerlake.spatial.distance import (
    dot_along_segment,
    side_of_segment,
    squared_length,
)
from layerlake.spatial.grid import (
    CELL_COLUMNS,
    SEGMENT_ENDPOINTS,
    clamp_sql,
    explode_to_cells,
    explode_bbox_to_cells,
    segments,
    with_cell,
)

_CELL_FT = 512.0
_OTHER_ENDPOINT_COLS = ["u1", "v1", "u2", "v2"]
_RING_KEYS = ["zone_id", "member_no", "ring_no"]
_NODE_KEYS = ["zone_layer", "x", "y"]


def compute_shared_borders(zones_df: DataFrame) -> DataFrame:
    """Return the shared ``border`` length per ``zone_layer`` and pair ``code_a`` < ``code_b``.

    No snapping is applied. The two boundaries do not need to have the same vertices.
    """
    segment_counts_df = (
        segments(zones_df, ["zone_layer", "code"])
        .groupBy("zone_layer", "code", *SEGMENT_ENDPOINTS)
        .agg(expr("count(*) AS copies"))
    )
    join_keys = ["zone_layer", *CELL_COLUMNS]
    cell_segments_df = explode_to_cells(segment_counts_df, _CELL_FT)
    edge_lookup = LookupTable(
        cell_segments_df.select(*join_keys, "code", "copies", *SEGMENT_ENDPOINTS)
    )
    pairs_df = edge_lookup.join(
        edge_lookup.rows,
        join_keys,
        view=lambda df: df.toDF(
            *join_keys, "code_b", "copies_b", *_OTHER_ENDPOINT_COLS
        ),
    )
    cell_size_sql = double_literal(_CELL_FT)
    is_collinear_sql = f"{side_of_segment('u1', 'v1', SEGMENT_ENDPOINTS)} = 0 AND {side_of_segment('u2', 'v2', SEGMENT_ENDPOINTS)} = 0"
    start_1, stop_1, start_2, stop_2 = (
        f"struct({x} AS x, -{y} AS down)"
        for x, y in (("x1", "y1"), ("x2", "y2"), ("u1", "v1"), ("u2", "v2"))
    )
    # Two edges can match in several cells. Count them only in the cell where their overlap starts.
    starts_in_cell_sql = f"floor(start.x / {cell_size_sql}) = cell_x AND floor(-start.down / {cell_size_sql}) = cell_y"
    overlap_length_sql = "hypot(stop.x - start.x, stop.down - start.down)"
    return (
        pairs_df.filter(f"code < code_b AND {is_collinear_sql}")
        .selectExpr(
            "*",
            f"greatest({start_1}, {start_2}) AS start",
            f"least({stop_1}, {stop_2}) AS stop",
        )
        .filter(f"start < stop AND {starts_in_cell_sql}")
        .groupBy("zone_layer", expr("code AS code_a"), "code_b")
        .agg(expr(f"sum(copies * copies_b * {overlap_length_sql}) AS border"))
    )


def snap_neighbours(zones_df: DataFrame, tolerance_ft: float) -> DataFrame:
    """Close gaps and overlaps up to ``tolerance_ft`` wide between the zones of each layer.

    Zones that share a larger fraction of their vertices with neighbours have higher priority.
    First, vertices snap to the boundary of a nearby higher-priority zone, preferring one of its
    vertices if within tolerance. Then nearby vertices of neighbours are inserted into every
    unshared edge, so both sides of a border pass through the same coordinates. Borders that already
    match are unchanged, and a vertex on a layer's outer boundary stays on that boundary.

    Returns ``zone_id``, the new ``parts``, the ``moved`` and ``added`` vertex counts, and
    ``max_shift``. A ring that would collapse keeps its original coordinates.
    """
    edges_df = checkpointed(_with_snap_priority(_extract_ring_edges(zones_df)))
    edges_df = checkpointed(_with_outer_boundary_flags(edges_df, tolerance_ft))
    snapped_edges_df = checkpointed(_snap_edge_endpoints(edges_df, tolerance_ft))
    snapped_vertices_df = snapped_edges_df.selectExpr(
        *_RING_KEYS,
        "step_no",
        "0d AS t",
        "x1 AS x",
        "y1 AS y",
        "array(old_x, old_y) AS old",
        "shift",
    )
    vertices_df = snapped_vertices_df.unionByName(
        _find_vertices_to_insert(snapped_edges_df, tolerance_ft),
        allowMissingColumns=True,
    )
    return _assemble_zones(_assemble_rings(vertices_df))


def _assemble_rings(vertices_df: DataFrame) -> DataFrame:
    """Build each ring's ``path``, removing consecutive duplicates and spikes left by snapping."""

    def get_adjacent_vertex(ring: str, offset: int) -> str:
        return f"{ring}[pmod(n + {offset}, size({ring}))].new"

    def remove_consecutive_duplicates(ring: str) -> str:
        return f"filter({ring}, (v, n) -> v.new != {get_adjacent_vertex(ring, -1)})"

    def remove_spikes(ring: str) -> str:
        segment_to_prev = [
            "v.new[0]",
            "v.new[1]",
            f"{get_adjacent_vertex(ring, -1)}[0]",
            f"{get_adjacent_vertex(ring, -1)}[1]",
        ]
        next_x = f"{get_adjacent_vertex(ring, 1)}[0]"
        next_y = f"{get_adjacent_vertex(ring, 1)}[1]"
        not_spike_sql = f"{dot_along_segment(next_x, next_y, segment_to_prev)} <= 0 OR abs({side_of_segment(next_x, next_y, segment_to_prev)}) > 1e-4"
        return f"filter({ring}, (v, n) -> {not_spike_sql})"

    sorted_vertices_sql = (
        "sort_array(collect_list(struct(step_no, t, array(x, y) AS new, old, shift)))"
    )
    original_ring_sql = """transform(filter(drawn, v -> v.old IS NOT NULL),
        v -> struct(v.step_no, v.t, v.old AS new, v.old, 0d AS shift))"""
    return (
        vertices_df.groupBy(*_RING_KEYS)
        .agg(expr(f"{sorted_vertices_sql} AS drawn"))
        .selectExpr("*", f"{remove_consecutive_duplicates('drawn')} AS apart")
        .selectExpr("*", f"{remove_spikes('apart')} AS onward")
        .selectExpr("*", f"{remove_consecutive_duplicates('onward')} AS tidy")
        .selectExpr(
            *_RING_KEYS, f"if(size(tidy) >= 3, tidy, {original_ring_sql}) AS ring"
        )
        .selectExpr(
            *_RING_KEYS,
            "array_append(ring.new, ring[0].new) AS path",
            "size(filter(ring, v -> v.old IS NOT NULL AND v.shift > 0)) AS moved",
            "size(filter(ring, v -> v.old IS NULL)) AS added",
            "array_max(ring.shift) AS max_shift",
        )
    )


def _assemble_zones(rings_df: DataFrame) -> DataFrame:
    parts_sql = """transform(array_distinct(rings.member_no),
        member -> filter(rings, ring -> ring.member_no = member).path)"""
    return (
        rings_df.groupBy("zone_id")
        .agg(
            expr("sort_array(collect_list(struct(member_no, ring_no, path))) AS rings"),
            expr("int(sum(moved)) AS moved"),
            expr("int(sum(added)) AS added"),
            expr("max(max_shift) AS max_shift"),
        )
        .selectExpr("zone_id", f"{parts_sql} AS parts", "moved", "added", "max_shift")
    )


def _extract_ring_edges(zones_df: DataFrame) -> DataFrame:
    """Return directed edges in ring order. ``x`` and ``y`` copy the start vertex as a join key.

    ``sense`` is 1 if the zone's interior is to the left of the edge, otherwise -1.
    """
    zone_cols = ["zone_id", "zone_layer"]
    return (
        zones_df.selectExpr(*zone_cols, "posexplode(parts) AS (member_no, member)")
        .selectExpr(*zone_cols, "member_no", "posexplode(member) AS (ring_no, path)")
        .selectExpr(
            "*",
            f"if(({twice_signed_area_sql('path')} > 0) = (ring_no = 0), 1, -1) AS sense",
        )
        .selectExpr("*", "posexplode(slice(path, 2, size(path))) AS (step_no, next)")
        .selectExpr(
            *_RING_KEYS,
            "zone_layer",
            "step_no",
            "sense",
            "path[step_no][0] AS x1",
            "path[step_no][1] AS y1",
            "next[0] AS x2",
            "next[1] AS y2",
        )
        .filter("x1 != x2 OR y1 != y2")
        .selectExpr("*", "x1 AS x", "y1 AS y")
    )


def _with_snap_priority(edges_df: DataFrame) -> DataFrame:
    """Add ``shared`` (another zone has the start vertex) and ``trust`` (the zone's priority)."""
    nodes_df = edges_df.groupBy(*_NODE_KEYS).agg(
        expr("min(zone_id) != max(zone_id) AS shared")
    )
    shared_ratio_sql = "avg(int(shared)) OVER (PARTITION BY zone_id)"
    return edges_df.join(nodes_df, _NODE_KEYS).selectExpr(
        "*", f"struct({shared_ratio_sql} AS agreement, ~zone_id AS seniority) AS trust"
    )


def _join_nearby_edges(
    nodes_df: DataFrame, edges_df: DataFrame, tolerance_ft: float
) -> DataFrame:
    """Join nodes to same-layer edges within tolerance. ``t`` locates the edge's closest point."""
    bbox = ["least(x1, x2)", "least(y1, y2)", "greatest(x1, x2)", "greatest(y1, y2)"]
    dot_product_sql = dot_along_segment("x", "y", SEGMENT_ENDPOINTS)
    sq_length_sql = squared_length("x2 - x1", "y2 - y1")
    return (
        LookupTable(with_cell(nodes_df, _CELL_FT))
        .join(
            explode_bbox_to_cells(edges_df, bbox, tolerance_ft, _CELL_FT),
            ["zone_layer", *CELL_COLUMNS],
        )
        .selectExpr(
            "*",
            f"{clamp_sql(f'try_divide({dot_product_sql}, {sq_length_sql})', '0d', '1d')} AS t",
        )
        .selectExpr("*", "x1 + t * (x2 - x1) AS foot_x", "y1 + t * (y2 - y1) AS foot_y")
        .selectExpr("*", "hypot(x - foot_x, y - foot_y) AS gap")
        .filter(f"gap <= {double_literal(tolerance_ft)}")
    )


def _with_outer_boundary_flags(edges_df: DataFrame, tolerance_ft: float) -> DataFrame:
    """Flag edges (``outer``) and start vertices (``outer_start``) on the layer's outer boundary.

    An edge is interior if another zone has an edge within tolerance in the opposite direction.
    """
    edge_keys = [*_RING_KEYS, "step_no"]
    midpoints_df = edges_df.selectExpr(
        "zone_layer",
        f"struct({', '.join(edge_keys)}) AS own",
        *(f"({axis}1 + {axis}2) / 2 AS {axis}" for axis in "xy"),
        *(f"sense * ({axis}2 - {axis}1) AS d{axis}" for axis in "xy"),
    )
    cosine_sql = "sense * (dx * (x2 - x1) + dy * (y2 - y1)) / hypot(dx, dy) / hypot(x2 - x1, y2 - y1)"
    nearby_edges_df = _join_nearby_edges(
        midpoints_df, edges_df.drop("x", "y", "trust", "shared"), tolerance_ft
    )
    interior_edges_df = (
        nearby_edges_df.filter(f"own.zone_id != zone_id AND {cosine_sql} < -0.5")
        .select("own.*")
        .distinct()
    )
    reverse_ring_window = (
        f"OVER (PARTITION BY {', '.join(_RING_KEYS)} ORDER BY step_no DESC)"
    )
    prev_is_outer_sql = f"coalesce(lead(outer) {reverse_ring_window}, first(outer) {reverse_ring_window})"
    return (
        edges_df.join(
            interior_edges_df.withColumn("outer", lit(False)), edge_keys, "left"
        )
        .fillna({"outer": True})
        .selectExpr("*", f"outer OR {prev_is_outer_sql} AS outer_start")
    )


def _snap_edge_endpoints(edges_df: DataFrame, tolerance_ft: float) -> DataFrame:
    """Return edges with snapped endpoints, the original start vertex and its ``shift`` distance."""
    # A shared vertex of a zone with a shared ratio >= 0.5 is on a valid border and does not move.
    movable_nodes_df = (
        edges_df.groupBy(*_NODE_KEYS, "shared")
        .agg(expr("max(trust) AS own_trust"), expr("max(outer_start) AS on_rim"))
        .filter("NOT shared OR own_trust.agreement < 0.5")
    )
    target_edges_df = edges_df.groupBy("zone_layer", *SEGMENT_ENDPOINTS).agg(
        expr("max(trust) AS trust"), expr("max(outer_start) AS outer_start")
    )
    # Nor does a vertex already on a neighbour's edge, if its zone's shared ratio is >= 0.25.
    is_fixed_sql = "gap < 1e-9 AND own_trust.agreement >= 0.25"
    snaps_to_vertex_sql = f"hypot(x - x1, y - y1) <= {double_literal(tolerance_ft)}"
    snaps_to_vertex_sql += " AND (outer_start OR NOT on_rim)"
    ranking_sql = "stays, trust, to_corner, -hypot(x - to_x, y - to_y), to_x, to_y"
    best_snaps_df = (
        _join_nearby_edges(movable_nodes_df, target_edges_df, tolerance_ft)
        .filter("trust > own_trust")
        .selectExpr(
            "*", f"{is_fixed_sql} AS stays", f"{snaps_to_vertex_sql} AS to_corner"
        )
        .selectExpr(
            "*",
            "CASE WHEN stays THEN x WHEN to_corner THEN x1 ELSE foot_x END AS to_x",
            "CASE WHEN stays THEN y WHEN to_corner THEN y1 ELSE foot_y END AS to_y",
        )
        .groupBy(*_NODE_KEYS)
        .agg(expr(f"max(struct({ranking_sql})) AS best"))
    )
    ring_window = f"OVER (PARTITION BY {', '.join(_RING_KEYS)} ORDER BY step_no)"
    return (
        edges_df.join(best_snaps_df, _NODE_KEYS, "left")
        .selectExpr(
            *_RING_KEYS,
            "zone_layer",
            "step_no",
            "outer",
            "x AS old_x",
            "y AS old_y",
            "coalesce(best.to_x, x) AS x1",
            "coalesce(best.to_y, y) AS y1",
        )
        .selectExpr(
            "*",
            "hypot(x1 - old_x, y1 - old_y) AS shift",
            f"coalesce(lead(x1) {ring_window}, first(x1) {ring_window}) AS x2",
            f"coalesce(lead(y1) {ring_window}, first(y1) {ring_window}) AS y2",
        )
    )


def _find_vertices_to_insert(edges_df: DataFrame, tolerance_ft: float) -> DataFrame:
    """Find other zones' vertices near a zone's unshared edges and assign each to the nearest edge.

    A vertex just inside a corner is assigned to both edges, which cuts the corner off. An edge on
    the outer boundary is used only if no other edge qualifies.
    """
    sorted_endpoints_sql = (
        "sort_array(array(struct(x1 AS x, y1 AS y), struct(x2 AS x, y2 AS y)))"
    )
    unshared_edges_df = (
        edges_df.groupBy("zone_layer", expr(sorted_endpoints_sql))
        .agg(
            expr("count(*) AS zones"),
            F.min(struct(*_RING_KEYS, "step_no", "outer", *SEGMENT_ENDPOINTS)).alias(
                "edge"
            ),
        )
        .filter("zones = 1")
        .select("zone_layer", "edge.*")
    )
    vertices_df = edges_df.selectExpr("zone_id", "zone_layer", "x1 AS x", "y1 AS y")
    endpoint_distance_sql = "least(hypot(x - x1, y - y1), hypot(x - x2, y - y2))"
    nearest_edge_window = (
        "PARTITION BY zone_id, x, y ORDER BY outer, gap, member_no, ring_no, step_no"
    )
    return (
        _join_nearby_edges(
            vertices_df.select(*_NODE_KEYS).distinct(), unshared_edges_df, tolerance_ft
        )
        .filter("t > 0 AND t < 1")
        .join(vertices_df, ["zone_id", *_NODE_KEYS], "anti")
        .selectExpr("*", f"row_number() OVER ({nearest_edge_window}) = 1 AS nearest")
        .filter(
            f"nearest OR NOT outer AND {endpoint_distance_sql} <= {double_literal(tolerance_ft)}"
        )
        .selectExpr(*_RING_KEYS, "step_no", "t", "x", "y", "gap AS shift")
    )
