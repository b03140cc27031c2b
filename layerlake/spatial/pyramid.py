"""Hierarchical grid index for finding the k-nearest-neighbour candidate edges of each segment.

Both sides are aggregated on a pyramid of grids, each with cells four times as wide as the level
below. Working top down, every occupied probe-side *cell* keeps only the target-side *nodes* that
can still contain one of its k nearest codes. Each cell ends up with a few dozen *leaves* (groups
of edges), regardless of how far away the targets are. Only cells that are dense on both sides are
subdivided further.

Adjacent cells share most of their candidate leaves, so edges are sent once per *block* (the 16
cells of one parent). Segments are matched to them in a single join whose output pairs are never
materialized or shuffled.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from layerlake.functions.expressions import double_literal, with_once
from layerlake.operators.execution import checkpointed, materialize_with_metrics, spread
from layerlake.operators.joins import LookupTable
from layerlake.spatial.distance import (
    segment_bbox,
    min_bbox_distance,
    max_distance_to_bbox,
    point_to_segment_squared,
    segments_cross,
    squared_length,
)
from layerlake.spatial.grid import (
    CELL_COLUMNS,
    SEGMENT_ENDPOINTS,
    clamp_sql,
    explode_to_cells,
    segments,
)

LEAF_CELL_FT = 1024.0

# The top level is the lowest level at which the targets span at most this many nodes per axis.
_MAX_TOP_LEVEL_NODES = 18

# A cell is dense, and gets subdivided, if both its leaf count and its leaf-segment pair count
# exceed these thresholds. Subdivision stops at the minimum cell size, where only ties remain.
_DENSE_LEAF_THRESHOLD = 100
_DENSE_PAIR_THRESHOLD = 100_000
_MIN_CELL_FT = 1.0

# Each cell ranks a few dozen nodes, so the pairs for this many cells can be sorted in memory.
_CELLS_PER_TASK = 5_000

# Tolerance for floating-point error and for codes that tie only after rounding to 4 decimals.
_EPSILON_FT = "1e-3"

_CELL_BBOX_COLS = ["cell_west", "cell_south", "cell_east", "cell_north"]
_NODE_BBOX_COLS = ["west", "south", "east", "north"]
_NODE_KEYS = ["node_x", "node_y"]
_PARENT_CELL_KEYS = ["parent_cell_x", "parent_cell_y"]
_CHILD_CELL_INDEX_SQL = "int((cell_x & 3) * 4 + (cell_y & 3))"
_TARGET_ENDPOINT_COLS = ["u1", "v1", "u2", "v2"]
_BBOX_DISTANCE_SQL = min_bbox_distance(_CELL_BBOX_COLS, _NODE_BBOX_COLS)


class NearestIndex:
    """Spatial index of target geometries, with edges grouped into leaves by cell and ``code``.

    A probe geometry is only matched to targets with the same values in the ``within`` columns.
    """

    def __init__(
        self,
        targets_df: DataFrame,
        code: str,
        within: Sequence[str] = (),
        cell_ft: float = LEAF_CELL_FT,
    ):
        self.code = code
        self.within = list(within)
        self.cell_ft = cell_ft
        self.keys = list(dict.fromkeys([*within, code]))
        divisor_sql = double_literal(2 * cell_ft)
        segments_df = segments(targets_df, self.keys).selectExpr(
            "*",
            f"floor((x1 + x2) / {divisor_sql}) AS node_x",
            f"floor((y1 + y2) / {divisor_sql}) AS node_y",
        )
        edges_sql = "sort_array(collect_set(struct(x1 AS u1, y1 AS v1, x2 AS u2, y2 AS v2))) AS edges"
        middle_edge_sql = "edges[int(size(edges) / 2)]"
        leaves_df = _aggregate_bboxes(
            segments_df,
            [*self.keys, *_NODE_KEYS],
            segment_bbox(SEGMENT_ENDPOINTS),
            _NODE_BBOX_COLS,
            edges_sql,
        )
        self.leaves = LookupTable(
            leaves_df.selectExpr(
                "*",
                f"struct({middle_edge_sql}.u1 AS x, {middle_edge_sql}.v1 AS y) AS sample",
            ),
            min_x="min(node_x)",
            max_x="max(node_x)",
            min_y="min(node_y)",
            max_y="max(node_y)",
        )

    def gaps(
        self, probes_df: DataFrame, k: int, limit_ft: float | None = None
    ) -> DataFrame:
        """Return the probe columns, target code and distance (``gap``) per segment-edge pair.

        The minimum distance is exact for the k codes nearest to each probe geometry.
        For other codes, or beyond ``limit_ft``, it may be missing or overestimated.
        """
        return _NearestSearch(self, k, limit_ft).gaps(probes_df)

    def node_range(self, axis: str, level: int) -> tuple[int, int]:
        stats = self.leaves.stats
        return (stats[f"min_{axis}"] or 0) >> 2 * level, (
            stats[f"max_{axis}"] or 0
        ) >> 2 * level

    def top_level(self) -> int:
        def is_within_node_limit(level: int) -> bool:
            ranges = (self.node_range(axis, level) for axis in "xy")
            return all(last - first < _MAX_TOP_LEVEL_NODES for first, last in ranges)

        return next(level for level in range(32) if is_within_node_limit(level))

    def nodes(self, level: int) -> DataFrame:
        """Return the nodes at a level, each with its bounding box and a summary of its codes.

        ``code_bits`` hashes each code to one of 64 bits, so its bit count is a lower bound on the
        number of distinct codes. ``sole_code`` is set if the node has exactly one code. Leaves
        also have a ``sample`` vertex.
        """
        leaves_df = self.leaves.rows.selectExpr(
            "* EXCEPT (edges)",
            f"shiftleft(1L, int(xxhash64({self.code}) & 63)) AS code_bits",
            f"{self.code} AS sole_code",
        )
        if level == 0:
            return leaves_df
        return _aggregate_bboxes(
            _coarsen_to_level(leaves_df, _NODE_KEYS, level),
            [*self.within, *_NODE_KEYS],
            _NODE_BBOX_COLS,
            _NODE_BBOX_COLS,
            "bit_or(code_bits) AS code_bits",
            "if(min(sole_code) = max(sole_code), min(sole_code), NULL) AS sole_code",
        )


class _NearestSearch:
    """A single k-nearest-neighbour query. Probe segments are exploded to one row per cell."""

    def __init__(self, index: NearestIndex, k: int, limit_ft: float | None):
        self.index = index
        self.k = k
        self.place = [*index.within, *CELL_COLUMNS]
        self.block = [*index.within, *_PARENT_CELL_KEYS]
        self.per_cell = f"PARTITION BY {', '.join([*CELL_COLUMNS, *self.block])}"
        self.limit = "double('inf')" if limit_ft is None else double_literal(limit_ft)

    def gaps(self, probes_df: DataFrame) -> DataFrame:
        cell_ft, result_dfs = self.index.cell_ft, []
        segments_df = explode_to_cells(probes_df, cell_ft)
        cells_df, stats = materialize_with_metrics(
            self._cells(segments_df, cell_ft), cells="count(*)"
        )
        pairs_df = self._descend(cells_df, stats["cells"])
        while True:
            candidates = self._candidates(pairs_df, may_split=cell_ft > _MIN_CELL_FT)
            distances_df = self._measured(segments_df, candidates)
            result_dfs.append(
                distances_df.select(
                    *dict.fromkeys([*probes_df.columns, self.index.code, "gap"])
                )
            )
            if not candidates.stats["crowded"]:
                return reduce(DataFrame.union, result_dfs)
            cell_ft /= 4
            segments_df, pairs_df = self._split(
                segments_df.select(*probes_df.columns, *CELL_COLUMNS),
                candidates,
                cell_ft,
            )

    def _cells(self, segments_df: DataFrame, cell_ft: float) -> DataFrame:
        """Return each occupied cell with its segments' count (``pieces``) and bounding box."""
        cell_size_sql = double_literal(cell_ft)
        ya, yb = (
            clamp_sql(
                y,
                f"cell_y * {cell_size_sql}",
                f"cell_y * {cell_size_sql} + {cell_size_sql}",
            )
            for y in ("ya", "yb")
        )
        bbox = segment_bbox(["xa", ya, "xb", yb])
        return _aggregate_bboxes(
            segments_df, self.place, bbox, _CELL_BBOX_COLS, "count(*) AS pieces"
        )

    def _descend(self, cells_df: DataFrame, cell_count: int) -> DataFrame:
        """Traverse the pyramid top down and pair each cell with its candidate leaves."""
        index = self.index

        def get_cells_at_level(level: int) -> DataFrame:
            coarse_df = _coarsen_to_level(cells_df, CELL_COLUMNS, level)
            return (
                _aggregate_bboxes(
                    coarse_df, self.place, _CELL_BBOX_COLS, _CELL_BBOX_COLS
                )
                if level
                else cells_df
            )

        top_level = index.top_level()
        pairs_df = self._with_top_nodes(
            _with_parent_coords(get_cells_at_level(top_level), CELL_COLUMNS), top_level
        )
        for level in reversed(range(top_level)):
            pruned_df = self._pruned(
                pairs_df, max_distance_to_bbox("centre_x", "centre_y", _NODE_BBOX_COLS)
            )
            inherited_cols = [
                *CELL_COLUMNS,
                *_NODE_KEYS,
                *_CELL_BBOX_COLS,
                "centre_x",
                "centre_y",
                "radius",
                "sure_reach",
            ]
            parents_df = pruned_df.selectExpr(
                *index.within, *(f"{c} AS parent_{c}" for c in inherited_cols)
            )
            pairs_df = self._child_nodes(spread(parents_df), index.nodes(level))
            # Drop nodes out of range of the whole parent cell before shuffling to its children.
            parent_distance_sql = min_bbox_distance(
                [f"parent_{side}" for side in _CELL_BBOX_COLS], _NODE_BBOX_COLS
            )
            pairs_df = pairs_df.filter(
                self._within(parent_distance_sql, "parent_sure_reach + parent_radius")
            )
            pairs_df = self._child_cells(
                pairs_df, get_cells_at_level(level), cell_count >> 2 * level
            )
            # The parent cell's upper bound filters out most pairs before the sort.
            centre_offset_sql = max_distance_to_bbox(
                "parent_centre_x", "parent_centre_y", _CELL_BBOX_COLS
            )
            pairs_df = pairs_df.filter(
                self._within(
                    _BBOX_DISTANCE_SQL, f"parent_sure_reach + {centre_offset_sql}"
                )
            )
        sample_distance_sql = (
            f"sqrt({squared_length('centre_x - sample.x', 'centre_y - sample.y')})"
        )
        return self._pruned(pairs_df, sample_distance_sql)

    def _with_edges(self, df: DataFrame) -> DataFrame:
        """Join each row to its leaf's bounding box and ``edges``."""
        leaves = self.index.leaves
        join_keys = [*self.index.keys, *_NODE_KEYS]
        return leaves.join(
            leaves.prepared(df),
            join_keys,
            view=lambda leaves_df: leaves_df.drop("sample"),
        )

    def _with_top_nodes(self, cells_df: DataFrame, top_level: int) -> DataFrame:
        """Pair each top-level cell with every top-level node (a few hundred at most)."""
        if self.index.within:
            return cells_df.join(self.index.nodes(top_level), self.index.within)
        for axis in "xy":
            first, last = self.index.node_range(axis, top_level)
            cells_df = cells_df.selectExpr(
                "*", f"explode(sequence({first}L, {last}L)) AS node_{axis}"
            )
        return cells_df.join(self.index.nodes(top_level), _NODE_KEYS)

    def _child_nodes(self, parents_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
        children_df = _with_parent_coords(nodes_df, _NODE_KEYS)
        return parents_df.join(
            children_df,
            [*self.index.within, *(f"parent_{axis}" for axis in _NODE_KEYS)],
        )

    def _child_cells(
        self, parents_df: DataFrame, cells_df: DataFrame, cell_count: int
    ) -> DataFrame:
        """Join roughly ``cell_count`` cells to the candidate nodes of their parents.

        Both sides are repartitioned by block before the join fans out, so the pairs can be ranked
        without another shuffle.
        """
        parallelism = cells_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, cell_count // _CELLS_PER_TASK)
        children_df = (
            _with_parent_coords(cells_df, CELL_COLUMNS)
            .repartition(num_partitions, *self.block)
            .hint("shuffle_hash")
        )
        return parents_df.repartition(num_partitions, *self.block).join(
            children_df, self.block
        )

    def _pruned(
        self, pairs_df: DataFrame, upper_bound_sql: str, gap: str = _BBOX_DISTANCE_SQL
    ) -> DataFrame:
        """Keep the nodes that may contain a nearest edge for some point in the cell.

        ``upper_bound_sql`` is an upper bound on the distance from the cell's centre to each of a
        node's codes, and ``gap`` is SQL for a lower bound on the distance from the cell to any of
        them. A node is pruned if k codes are guaranteed to be closer, or if its only code is
        guaranteed to be closer in another node.
        """
        partition_clause = self.per_cell
        cumulative_bits_sql = f"bit_or(code_bits) OVER ({partition_clause} ORDER BY reach ROWS UNBOUNDED PRECEDING)"
        kth_bound_sql = f"min(if(bit_count(reached) >= {self.k}, reach, NULL)) OVER ({partition_clause})"
        same_code_bound_sql = f"if(sole_code IS NULL, NULL, min(reach) OVER ({partition_clause}, sole_code))"
        return (
            pairs_df.selectExpr(
                "*",
                "(cell_west + cell_east) * 0.5d AS centre_x",
                "(cell_south + cell_north) * 0.5d AS centre_y",
                f"sqrt({squared_length('cell_east - cell_west', 'cell_north - cell_south')}) / 2 radius",
            )
            .selectExpr("*", f"{upper_bound_sql} AS reach")
            .selectExpr("*", f"{cumulative_bits_sql} AS reached")
            .selectExpr("*", f"{kth_bound_sql} AS kth_reach")
            .selectExpr("*", f"least(kth_reach, {same_code_bound_sql}) AS sure_reach")
            .filter(self._within(gap, "sure_reach + radius"))
            .transform(self._with_anchor)
        )

    def _with_anchor(self, pairs_df: DataFrame) -> DataFrame:
        """At leaf level, add each code's nearest sample (``anchor``) and the cell's leaf count."""
        if "sample" not in pairs_df.columns:
            return pairs_df
        partition_clause = self.per_cell
        anchor_sql = (
            f"min_by(sample, reach) OVER ({partition_clause}, sole_code) AS anchor"
        )
        return pairs_df.selectExpr(
            "*", anchor_sql, f"count(*) OVER ({partition_clause}) AS leaves"
        )

    def _within(self, gap: str, upper_bound_sql: str) -> str:
        """Build a predicate that ``gap`` is within the limit and the upper bound, if not null."""
        return f"{gap} <= least({upper_bound_sql}, {self.limit}) + {_EPSILON_FT}"

    def _candidates(self, pairs_df: DataFrame, may_split: bool) -> LookupTable:
        """Return one row per block and leaf, with its edges. Dense cells get separate rows.

        Those rows are flagged ``crowded``. ``cell_bits`` is a bitmask of the cells for which the
        leaf is a candidate, and ``bounds`` has one entry per set bit.
        """
        is_dense_sql = f"leaves > {_DENSE_LEAF_THRESHOLD} AND leaves * pieces > {_DENSE_PAIR_THRESHOLD}"
        bounds_sql = "struct(cell_no, centre_x, centre_y, kth_reach, anchor.x AS x, anchor.y AS y)"
        # The pairs are still partitioned by block, so this aggregation needs no shuffle.
        block_leaves_df = (
            pairs_df.selectExpr(
                "*",
                f"{_CHILD_CELL_INDEX_SQL} AS cell_no",
                f"{may_split} AND {is_dense_sql} AS crowded",
            )
            .groupBy(
                *_PARENT_CELL_KEYS,
                *self.index.keys,
                *_NODE_KEYS,
                "code_bits",
                "crowded",
            )
            .agg(
                expr("bit_or(shiftleft(1, cell_no)) AS cell_bits"),
                expr(f"sort_array(collect_list({bounds_sql})) AS bounds"),
            )
        )
        return LookupTable(
            self._with_edges(block_leaves_df), crowded="count_if(crowded)"
        )

    def _split(
        self, segments_df: DataFrame, candidates: LookupTable, cell_ft: float
    ) -> tuple[DataFrame, DataFrame]:
        """Subdivide dense cells and return the segments and candidate leaves of each subcell."""
        dense_df = (
            candidates.rows.filter("crowded")
            .selectExpr("*", "inline(bounds)")
            .selectExpr(
                *(
                    *self.index.keys,
                    *_NODE_KEYS,
                    *_NODE_BBOX_COLS,
                    "code_bits",
                    "edges",
                ),
                "parent_cell_x * 4 + shiftright(cell_no, 2) AS cell_x",
                "parent_cell_y * 4 + (cell_no & 3) AS cell_y",
                "struct(x, y) AS sample",
                f"{self.index.code} AS sole_code",
            )
        )
        parent_renames = {axis: f"parent_{axis}" for axis in CELL_COLUMNS}
        dense_segments_df = LookupTable(dense_df.select(*self.place).distinct()).join(
            segments_df, self.place, "semi"
        )
        in_parent_sql = " AND ".join(
            f"shiftright({axis}, 2) = parent_{axis}" for axis in CELL_COLUMNS
        )
        subcell_segments_df = checkpointed(
            explode_to_cells(
                dense_segments_df.withColumnsRenamed(parent_renames), cell_ft
            ).filter(in_parent_sql)
        )
        parents_df = dense_df.withColumnsRenamed(parent_renames)
        # Leaves are now larger than cells, so bounding boxes prune poorly. Use exact distances.
        squared_distance_sql = point_to_segment_squared(
            "centre_x", "centre_y", [f"e.{c}" for c in _TARGET_ENDPOINT_COLS]
        )
        exact_distance_sql = (
            f"sqrt(array_min(transform(edges, e -> {squared_distance_sql})))"
        )
        pairs_df = self._child_cells(
            parents_df,
            self._cells(subcell_segments_df, cell_ft),
            candidates.stats["crowded"],
        )
        return subcell_segments_df, self._pruned(
            pairs_df, exact_distance_sql, gap="reach - radius"
        )

    def _measured(self, segments_df: DataFrame, candidates: LookupTable) -> DataFrame:
        """Compute distances from each segment in a non-dense cell to edges in its search radius."""
        search_radius_sql = f"""least(
            own.kth_reach + sqrt({squared_length("x1 - own.centre_x", "y1 - own.centre_y")}),
            sqrt({squared_length("x1 - own.x", "y1 - own.y")}),
            {self.limit}) + {_EPSILON_FT}"""
        start_sq_distance_sql = point_to_segment_squared(
            "x1", "y1", _TARGET_ENDPOINT_COLS
        )
        other_sq_distance_sql = f"""CASE WHEN dimension = 0 THEN double('inf')
            WHEN {segments_cross(SEGMENT_ENDPOINTS, _TARGET_ENDPOINT_COLS)} THEN 0d
            ELSE least({point_to_segment_squared("x2", "y2", _TARGET_ENDPOINT_COLS)},
                       {point_to_segment_squared("u1", "v1", SEGMENT_ENDPOINTS)},
                       {point_to_segment_squared("u2", "v2", SEGMENT_ENDPOINTS)}) END"""
        probe_bbox = segment_bbox(SEGMENT_ENDPOINTS)
        block_segments_df = _with_parent_coords(segments_df, CELL_COLUMNS).selectExpr(
            "*", f"shiftleft(1, {_CHILD_CELL_INDEX_SQL}) AS cell_bit"
        )
        return (
            candidates.join(
                block_segments_df, self.block, view=lambda df: df.filter("NOT crowded")
            )
            .filter("(cell_bits & cell_bit) != 0")
            .selectExpr(
                "*", "get(bounds, bit_count(cell_bits & (cell_bit - 1))) AS own"
            )
            .transform(with_once, "reach", search_radius_sql)
            .filter(f"{min_bbox_distance(probe_bbox, _NODE_BBOX_COLS)} <= reach")
            .select(
                *dict.fromkeys([*segments_df.columns, *self.index.keys]),
                "edges",
                "reach",
            )
            .selectExpr("*", "inline(edges)")
            .filter(
                f"{min_bbox_distance(probe_bbox, segment_bbox(_TARGET_ENDPOINT_COLS))} <= reach"
            )
            .selectExpr(
                "*",
                f"sqrt(least({start_sq_distance_sql}, {other_sq_distance_sql})) AS gap",
            )
        )


def _with_parent_coords(df: DataFrame, axes: list[str]) -> DataFrame:
    return df.withColumns(
        {f"parent_{axis}": expr(f"shiftright({axis}, 2)") for axis in axes}
    )


def _coarsen_to_level(df: DataFrame, axes: list[str], level: int) -> DataFrame:
    return df.withColumns(
        {axis: expr(f"shiftright({axis}, {2 * level})") for axis in axes}
    )


def _aggregate_bboxes(
    df: DataFrame,
    keys: list[str],
    bbox: Sequence[str],
    output_cols: list[str],
    *extra_aggs: str,
) -> DataFrame:
    """Compute the extent of ``bbox`` per key as ``output_cols``, plus any extra aggregates."""
    bbox_aggs = [
        f"coalesce({agg_func}({side}), 0d) AS {name}"
        for agg_func, side, name in zip(("min", "min", "max", "max"), bbox, output_cols)
    ]
    return df.groupBy(*keys).agg(*map(expr, [*bbox_aggs, *extra_aggs]))
