"""Exact k-nearest-neighbour joins between full geometries, with an unbounded search radius."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from layerlake.operators.execution import checkpointed
from layerlake.spatial.grid import SEGMENT_ORDER_COLUMNS, rounded_measure, segments
from layerlake.spatial.index import PolygonIndex
from layerlake.spatial.overlay import compute_overlap_terms
from layerlake.spatial.pyramid import NearestIndex

# Distance from a shape to a polygon, given their total overlap (``share``) and minimum edge
# distance (``gap``).
DISTANCE = f"if(share > 1e-7, 0d, {rounded_measure('gap')})"


def checkpoint_segments(shapes: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Split shapes into segments and checkpoint them for operators that read them repeatedly."""
    return checkpointed(segments(shapes, keep_cols).drop(*SEGMENT_ORDER_COLUMNS))


def find_nearby_polygons(
    query_segments: DataFrame,
    keep_cols: Sequence[str],
    polygon_index: PolygonIndex,
    edge_index: NearestIndex,
    k: int,
) -> DataFrame:
    """Return the total overlap and minimum edge distance for each shape and nearby polygon key.

    The overlap is in ``share`` and the distance in ``gap``; either may be null. Key columns found
    only in ``polygon_index`` are null for the targets of ``edge_index``.
    """
    overlaps = compute_overlap_terms(
        query_segments, polygon_index, on=edge_index.within
    ).selectExpr(
        *dict.fromkeys([*keep_cols, *polygon_index.keys]), "dimension", "share"
    )
    edge_distances = edge_index.gaps(query_segments, k).selectExpr(
        *dict.fromkeys([*keep_cols, *edge_index.keys]), "dimension", "gap"
    )
    return (
        overlaps.unionByName(edge_distances, allowMissingColumns=True)
        .groupBy(*overlaps.columns[:-1])
        .agg(expr("sum(share) AS share"), expr("min(gap) AS gap"))
    )


def nearest_zones_join(
    query_segments: DataFrame,
    keep_cols: Sequence[str],
    polygon_index: PolygonIndex,
    edge_index: NearestIndex,
    k: int = 3,
) -> DataFrame:
    """Return each shape's k nearest zone codes, with ``distance`` and 1-based rank ``nearness``.

    ``query_segments`` holds the shapes' checkpointed segments, and both indexes must contain the
    same polygons. The distance is rounded to 4 decimal places and is 0 on contact or containment.
    Ties are broken by the smaller code.
    """
    distances = find_nearby_polygons(
        query_segments, keep_cols, polygon_index, edge_index, k
    ).selectExpr(
        *dict.fromkeys([*keep_cols, edge_index.code]), f"{DISTANCE} AS distance"
    )
    rank_window = Window.partitionBy(*keep_cols).orderBy("distance", edge_index.code)
    return (
        distances.filter("distance IS NOT NULL")
        .withColumn("nearness", row_number().over(rank_window))
        .filter(f"nearness <= {k}")
    )


def nearest_zone_join(
    query_segments: DataFrame,
    keep_cols: Sequence[str],
    polygon_index: PolygonIndex,
    edge_index: NearestIndex,
) -> DataFrame:
    """Return each shape's nearest zone code and its ``distance``; see ``nearest_zones_join``."""
    return nearest_zones_join(
        query_segments, keep_cols, polygon_index, edge_index, k=1
    ).drop("nearness")


def nearest_line_join(
    query_segments: DataFrame,
    keep_cols: Sequence[str],
    line_index: NearestIndex,
    limit_ft: float,
) -> DataFrame:
    """Return the nearest line's code and ``distance`` per point or line, up to ``limit_ft``."""
    return (
        line_index.gaps(query_segments, 1, limit_ft)
        .groupBy(*keep_cols, line_index.code)
        .agg(expr(f"{rounded_measure('min(gap)')} AS distance"))
        .filter(col("distance") <= limit_ft)
        .groupBy(*keep_cols)
        .agg(expr(f"min(struct(distance, {line_index.code})) AS nearest"))
        .select(*keep_cols, "nearest.*")
    )
