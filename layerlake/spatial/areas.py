"""Polygon intersection areas: overlaps within a layer, and areal weights between two layers."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct

from layerlake.functions.expressions import double_literal
from layerlake.functions.geojson import filter_usable_shapes
from layerlake.functions.measures import with_area
from layerlake.operators.execution import (
    run_concurrently,
    materialize_with_metrics,
    spread,
)
from layerlake.operators.joins import LookupTable
from layerlake.spatial.grid import CELL_COLUMNS, CELL_FT, segments
from layerlake.spatial.index import PolygonIndex
from layerlake.spatial.overlay import (
    POLYGONS,
    compute_overlap_terms,
    compute_overlap_measures,
)

_FOOTPRINT_CELL_FT = 128.0
_BBOX_COLUMNS = ["west", "south", "east", "north"]

# A level-n polygon spans at most 2^n cells. Levels are grouped into tiers, each with cells 16 times
# as wide as the previous tier's, so that no polygon spans more than 32 cells of its tier's grid.
_TIER = "greatest(level - 2, 0) DIV 4"


def meets_min_area(area: str, min_area: float) -> str:
    """Return a SQL predicate for ``area >= min_area`` that tolerates summation rounding error."""
    return f"{area} >= {min_area - 1e-7!r}d"


def _with_bounding_boxes(polygons: DataFrame, cell_ft: float) -> DataFrame:
    """Add each polygon's bounding box, grid ``level``, and a unique ``rank`` ordered by level."""
    bbox_exprs = [
        f"array_{agg}(transform(flatten(flatten(parts)), p -> p[{i % 2}])) AS {column}"
        for i, (column, agg) in enumerate(
            zip(_BBOX_COLUMNS, ("min", "min", "max", "max"))
        )
    ]
    cell_size = double_literal(cell_ft)
    level_expr = f"ceil(log2(greatest(east - west, north - south, {cell_size}) / {cell_size})) AS level"
    rank_expr = (
        "shiftleft(least(level, 127), 56) + monotonically_increasing_id() AS rank"
    )
    return (
        polygons.selectExpr("*", *bbox_exprs)
        .selectExpr("*", level_expr)
        .selectExpr("*", rank_expr)
    )


def _find_overlap_candidates(
    polygons: DataFrame, layer: str, key: str, levels: Sequence[int], cell_ft: float
) -> DataFrame:
    """Find polygons whose bounding box intersects that of a polygon with a different key.

    Returns each candidate's ``rank``, whether it is the ``larger`` of its pair, and the ``tier``.
    Boxes are compared on the grid of the larger one's level, where each covers at most four cells.
    """

    def explode_to_cells(boxes: DataFrame) -> DataFrame:
        cell_size = f"({double_literal(cell_ft)} * pow(2, level))"
        for cell_col, low, high in zip(
            CELL_COLUMNS, _BBOX_COLUMNS[:2], _BBOX_COLUMNS[2:]
        ):
            cells = f"sequence(floor(box.{low} / {cell_size}), floor(box.{high} / {cell_size}))"
            boxes = boxes.selectExpr("*", f"explode({cells}) AS {cell_col}")
        return boxes

    boxes = polygons.select(
        layer, "level", struct("rank", key, *_BBOX_COLUMNS).alias("box")
    )
    probe_levels = F.filter(
        lit(list(levels)).cast("array<bigint>"), lambda n: n >= col("level")
    )
    larger_boxes = LookupTable(
        explode_to_cells(boxes).withColumnRenamed("box", "other")
    )
    smaller_boxes = explode_to_cells(boxes.withColumn("level", explode(probe_levels)))
    intersects = """box.west < other.east AND other.west < box.east
        AND box.south < other.north AND other.south < box.north"""
    unpivot_expr = "stack(2, box.rank, false, other.rank, true) AS (rank, larger)"
    return (
        larger_boxes.pair_with(smaller_boxes, [layer, "level", *CELL_COLUMNS])
        .filter(f"box.rank < other.rank AND box.{key} != other.{key} AND {intersects}")
        .selectExpr(unpivot_expr, f"{_TIER} AS tier")
        .distinct()
    )


def find_overlaps_within_layer(
    polygons: DataFrame,
    layer: str,
    key: str,
    *extra_cols: str,
    cell_ft: float = CELL_FT,
) -> DataFrame:
    """Compute the intersection ``area_sqft`` for each pair of nearby keys in the same layer.

    The lower key and its ``extra_cols`` get the suffix ``_a``, and those of the higher key ``_b``.
    A bounding-box prefilter drops isolated polygons before any further work. In each candidate
    pair, the larger polygon is indexed on a grid suited to its size and probed with the smaller.
    """
    attr_cols = [key, *extra_cols]
    with_bbox = _with_bounding_boxes(
        polygons.select(layer, *attr_cols, "geomtype", "parts"), cell_ft
    )
    with_bbox, metrics = materialize_with_metrics(
        with_bbox, levels="collect_set(level)"
    )
    candidate_ranks = _find_overlap_candidates(
        with_bbox, layer, key, metrics["levels"], cell_ft
    )
    candidates, metrics = materialize_with_metrics(
        with_bbox.join(candidate_ranks, "rank"), tiers="collect_set(tier)"
    )
    cols_a, cols_b = ([f"{name}_{suffix}" for name in attr_cols] for suffix in "ab")

    def compute_tier_terms(tier: int) -> DataFrame:
        def select_side(condition: str, *aliases: str) -> DataFrame:
            df = candidates.filter(f"tier = {tier} AND {condition}")
            geometry_cols = ["geomtype", "parts"]
            return df.select(layer, *attr_cols, "rank", *geometry_cols).toDF(
                layer, *aliases, *geometry_cols
            )

        smaller = select_side("NOT larger", *cols_a, "lower")
        larger = select_side("larger", *cols_b, "higher")
        index = PolygonIndex(
            larger, larger.columns[:-2], cell_ft * 16**tier, piled=True
        )
        # Distribute the segments, since one detailed polygon can be enough work for many tasks.
        probes = spread(segments(smaller, smaller.columns[:-2]))
        key_ordered_exprs = (
            f"if({cols_a[0]} < {cols_b[0]}, {name}, {other}) AS {name}"
            for name, other in zip(cols_a + cols_b, cols_b + cols_a)
        )
        return (
            compute_overlap_terms(probes, index, POLYGONS, on=[layer])
            .filter(f"lower < higher AND {cols_a[0]} != {cols_b[0]}")
            .selectExpr(layer, *key_ordered_exprs, "share")
        )

    tier_jobs = [partial(compute_tier_terms, tier) for tier in metrics["tiers"] or [0]]
    area_terms = reduce(
        DataFrame.union, run_concurrently(polygons.sparkSession, tier_jobs)
    )
    return area_terms.groupBy(layer, *cols_a, *cols_b).agg(
        expr("sum(share) AS area_sqft")
    )


def find_overlapping_footprints(features: DataFrame, min_area: float = 1) -> DataFrame:
    """Find overlapping polygon pairs in each layer, and the fraction of the smaller one covered."""
    polygons = with_area(filter_usable_shapes(features, "Polygon"))
    pairs = find_overlaps_within_layer(
        polygons, "layer", "feature_id", "area", cell_ft=_FOOTPRINT_CELL_FT
    )
    return pairs.filter(meets_min_area("area_sqft", min_area)).selectExpr(
        "feature_id_a AS feature_a",
        "feature_id_b AS feature_b",
        "layer",
        "area_sqft",
        "least(area_sqft / least(area_a, area_b), 1d) AS share_of_smaller",
    )


def build_crosswalk(
    sources: DataFrame, targets: DataFrame, min_area: float = 1
) -> DataFrame:
    """Compute the intersection area per ``source`` and ``target`` code, and its share of each."""

    def build_area_lookup(polygons: DataFrame, side: str) -> LookupTable:
        grouped = with_area(polygons).groupBy(expr(f"code AS {side}"))
        return LookupTable(grouped.agg(expr(f"sum(area) AS {side}_area")))

    index, source_areas, target_areas = run_concurrently(
        sources.sparkSession,
        [
            lambda: PolygonIndex(
                targets.withColumnRenamed("code", "target"), ["target"]
            ),
            lambda: build_area_lookup(sources, "source"),
            lambda: build_area_lookup(targets, "target"),
        ],
    )
    probes = sources.withColumnRenamed("code", "source")
    pairs = compute_overlap_measures(probes, index, ["source"], POLYGONS).filter(
        meets_min_area("share", min_area)
    )
    with_source_area = source_areas.join(source_areas.prepared(pairs), ["source"])
    return target_areas.join(with_source_area, ["target"]).selectExpr(
        "source",
        "target",
        "share AS area_sqft",
        "share / source_area AS share_of_source",
        "share / target_area AS share_of_target",
    )


def apportion(sources: DataFrame, amount_col: str, targets: DataFrame) -> DataFrame:
    """Return the area and area-weighted ``total`` for each target ``zone_layer`` and ``code``.

    Assumes that ``amount_col`` is uniformly distributed over each source polygon.
    """
    with_density = with_area(sources).selectExpr(
        "*", f"try_divide({amount_col}, area) AS density"
    )
    zone_keys = ["zone_layer", "code"]
    index = PolygonIndex(with_density.filter("density != 0"), ["density"])
    allocations = compute_overlap_measures(
        targets, index, zone_keys, POLYGONS
    ).selectExpr(*zone_keys, "0d AS area", "greatest(share, 0d) * density AS amount")
    return (
        with_area(targets)
        .selectExpr(*zone_keys, "area", "0d AS amount")
        .union(allocations)
        .groupBy(*zone_keys)
        .agg(expr("sum(area) AS area_sqft"), expr("sum(amount) AS total"))
    )
