"""Fixed-radius distance joins and DBSCAN clustering of points."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from layerlake.functions.expressions import double_literal
from layerlake.operators.execution import checkpointed, run_concurrently, spread
from layerlake.operators.graph import connected_components
from layerlake.operators.joins import LookupTable
from layerlake.spatial.distance import (
    min_bbox_distance,
    max_distance_to_bbox,
    squared_length,
)
from layerlake.spatial.grid import (
    CELL_COLUMNS,
    explode_bbox_to_cells,
    with_cell,
    z_order,
)

_POINT_BBOX_COLS = ["x", "y", "x", "y"]
_DISTANCE_SQL = f"sqrt({squared_length('x - other_x', 'y - other_y')})"


def _add_other_prefix(rows: DataFrame, keys: Sequence[str] = CELL_COLUMNS) -> DataFrame:
    return rows.toDF(
        *(name if name in keys else f"other_{name}" for name in rows.columns)
    )


class PointIndex:
    """Grid index of rows with ``x`` and ``y``, for neighbour searches within ``radius_ft``."""

    def __init__(self, points: DataFrame, radius_ft: float):
        self.radius_ft = radius_ft
        self.cell_ft = max(2 * radius_ft, 1.0)
        self.points = LookupTable(with_cell(points, self.cell_ft))

    @property
    def rows(self) -> DataFrame:
        """The materialized rows of the index, without the cell columns."""
        return self.points.rows.drop(*CELL_COLUMNS)

    def near(self, points: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Join points to the indexed points within the radius that match on the ``on`` columns.

        Non-key columns from the index are prefixed with ``other_``, and ``distance`` is added.
        """
        search_cells = explode_bbox_to_cells(
            points, _POINT_BBOX_COLS, self.radius_ft, self.cell_ft
        )
        join_keys = [*on, *CELL_COLUMNS]
        return (
            self.points.pair_with(
                search_cells, join_keys, partial(_add_other_prefix, keys=join_keys)
            )
            .selectExpr("*", f"{_DISTANCE_SQL} AS distance")
            .filter(f"distance <= {double_literal(self.radius_ft)}")
            .drop(*CELL_COLUMNS)
        )


def _join_weights_within_radius(
    points: DataFrame, sites: DataFrame, radius_ft: float
) -> DataFrame:
    """Join points to partial sums (``in_reach``) of the ``weight`` of the sites within the radius.

    Cells are small enough that all sites in a cell are within the radius of each other; ``clique``
    identifies a cell by its smallest ``site``. Cells entirely within the radius contribute their
    pre-aggregated total, which avoids pairwise comparisons in dense clusters. Only cells partially
    within the radius are joined to their individual sites.
    """
    radius = double_literal(radius_ft)
    cell_ft = 0.7 * radius_ft
    sites_with_cell = with_cell(sites.select("x", "y", "weight", "site"), cell_ft)
    cell_aggs = """min(x) AS west, min(y) AS south, max(x) AS east, max(y) AS north,
        sum(weight) AS total, min(site) AS clique"""
    cell_lookup, site_lookup = run_concurrently(
        points.sparkSession,
        [
            lambda: LookupTable(
                sites_with_cell.groupBy(*CELL_COLUMNS).agg(
                    *map(expr, cell_aggs.split(","))
                )
            ),
            lambda: LookupTable(sites_with_cell.selectExpr("*", "true AS cut")),
        ],
    )
    bbox = ["west", "south", "east", "north"]
    join_keys = [*CELL_COLUMNS, "cut"]
    candidate_cells = (
        cell_lookup.join(
            explode_bbox_to_cells(points, _POINT_BBOX_COLS, radius_ft, cell_ft),
            CELL_COLUMNS,
        )
        .filter(f"{min_bbox_distance(_POINT_BBOX_COLS, bbox)} <= {radius}")
        .selectExpr("*", f"{max_distance_to_bbox('x', 'y', bbox)} > {radius} AS cut")
    )
    return (
        site_lookup.join(
            site_lookup.prepared(candidate_cells),
            join_keys,
            "left",
            partial(_add_other_prefix, keys=join_keys),
        )
        .filter(f"NOT cut OR {_DISTANCE_SQL} <= {radius}")
        .selectExpr(
            *points.columns, "clique", "if(cut, other_weight, total) AS in_reach"
        )
    )


def cluster_dbscan(
    points: DataFrame, key: str, radius_ft: float, core_size: int
) -> DataFrame:
    """Run DBSCAN and return each point's ``neighbours`` count, ``role`` and ``cluster_id``.

    The role is core, border or noise. A cluster's ID is the smallest ``key`` of its core points,
    and a border point takes the smallest cluster ID within the radius. Points with identical
    coordinates are merged into one weighted site, so duplicates are never compared pairwise.
    """
    points = checkpointed(points.select(key, "x", "y"))
    is_core = f"neighbours >= {core_size}"
    sites = checkpointed(
        points.groupBy("x", "y")
        .agg(expr("count(*) AS weight"), expr(f"min({key}) AS site"))
        .transform(spread)
    )
    neighbour_counts = checkpointed(
        _join_weights_within_radius(sites, sites, radius_ft)
        .groupBy(*sites.columns)
        .agg(expr("int(sum(in_reach)) AS neighbours"))
    )

    # At most 16 cliques of core sites are within a site's radius. A core site connects them all.
    nearby_cliques = checkpointed(
        _join_weights_within_radius(
            spread(neighbour_counts), neighbour_counts.filter(is_core), radius_ft
        )
        .groupBy("x", "y", "neighbours")
        .agg(expr("collect_set(clique) AS cliques"))
        .selectExpr(
            "* EXCEPT (cliques)",
            "array_min(cliques) AS other",
            "explode(cliques) AS node",
        )
    )
    edges = nearby_cliques.filter(is_core).withColumn("place", z_order("x", "y"))
    clusters = (
        LookupTable(connected_components(edges))
        .join(nearby_cliques, ["node"])
        .groupBy("x", "y")
        .agg(expr("min(component) AS cluster_id"))
    )
    role = f"CASE WHEN {is_core} THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END"
    return (
        LookupTable(
            neighbour_counts.select("x", "y", "neighbours").join(
                clusters, ["x", "y"], "left"
            )
        )
        .join(points, ["x", "y"])
        .selectExpr(key, "neighbours", f"{role} AS role", "cluster_id")
    )
