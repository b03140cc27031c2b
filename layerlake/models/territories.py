"""Cluster assets into compact maintenance territories with k-means.

k-means is sensitive to initialization, and many restarts over all assets would be expensive. Spark
therefore first aggregates the assets into about a thousand weighted grid cells. The restarts run on
that summary, and only the best result is refined over the full table.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, expr, floor, xxhash64

from layerlake.functions.expressions import double_literal
from layerlake.operators.execution import materialize_with_metrics
from layerlake.spatial.distance import squared_length

_MAX_SUMMARY_CELLS = 1024
# Candidate resolutions in cells across the extent, finest first. The last always fits the summary.
_GRID_RESOLUTIONS = [2.0**power for power in (*range(60, 24, -4), *range(24, 3, -1))]
_NUM_RESTARTS = 12

# Stop refining once a centroid update would reduce the cost by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.002


def fit_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """Return sorted centroids for points with ``x`` and ``y`` columns. No cluster is empty.

    There are ``k`` centroids, or one per distinct position if there are fewer than ``k`` positions.
    """
    extent = "greatest(max(x) - min(x), max(y) - min(y))"
    points, bbox = materialize_with_metrics(
        points.select("x", "y"), x="min(x)", y="min(y)", extent=extent
    )
    if bbox["extent"] is None:
        return np.empty((0, 2))

    def grid_cell(resolution: float) -> list[Column]:
        return [
            floor((col(axis) - bbox[axis]) / (bbox["extent"] or 1) * resolution)
            for axis in "xy"
        ]

    count_exprs = (
        approx_count_distinct(xxhash64(*grid_cell(res)), 0.1)
        for res in _GRID_RESOLUTIONS
    )
    cell_counts = zip(_GRID_RESOLUTIONS, points.agg(*count_exprs).first())
    finest_resolution = next(
        res for res, num_cells in cell_counts if num_cells <= _MAX_SUMMARY_CELLS
    )
    summary = (
        points.groupBy(*grid_cell(finest_resolution))
        .agg(*_centroid_aggregates())
        .select("x", "y", "members")
    )
    summary = np.array(sorted(summary.collect()))
    rng = np.random.default_rng(seed)
    runs = (
        _run_kmeans(summary[:, :2], summary[:, 2], k, rng) for _ in range(_NUM_RESTARTS)
    )
    return _refine_centroids(points, min(runs, key=lambda run: run[0])[1], k)


def _centroid_aggregates() -> list[Column]:
    """Return mean position and count aggregates. Exact decimal sums make them order-independent."""

    def mean_expr(axis: str) -> str:
        total = f"double(sum(CAST({axis} AS decimal(38, 9))))"
        return (
            f"if(min({axis}) = max({axis}), min({axis}), {total} / count(*)) AS {axis}"
        )

    return [
        expr(aggregate)
        for aggregate in (mean_expr("x"), mean_expr("y"), "count(*) AS members")
    ]


def _run_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means++ once on the weighted summary and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (points[:, :1] - centroids[:, 0]) ** 2 + (
            points[:, 1:] - centroids[:, 1]
        ) ** 2

    centroids, sampling_weights = np.empty((0, 2)), weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    cost = np.inf
    while (
        new_cost := weights @ (sq_dists := squared_distances(centroids)).min(axis=1)
    ) < cost * 0.9999:
        cost, labels = new_cost, sq_dists.argmin(axis=1)
        cluster_weights = np.bincount(labels, weights, len(centroids))
        for axis in (0, 1):
            weighted_sums = np.bincount(
                labels, weights * points[:, axis], len(centroids)
            )
            np.divide(
                weighted_sums,
                cluster_weights,
                out=centroids[:, axis],
                where=cluster_weights > 0,
            )
    return new_cost, centroids


def _refine_centroids(points: DataFrame, centroids: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm over all points, with one aggregation per iteration.

    A missing or empty cluster is reseeded at the point farthest from any centroid.
    """
    cost_expr = expr("sum(distance_ft * distance_ft) AS cost")
    outlier_expr = expr("max(array(distance_ft, x, y)) AS outlier")
    best_centroids, best_cost = centroids, np.inf
    while True:
        centroids = np.array(sorted(centroids.tolist()))
        assigned_df = assign_territories(points, centroids)
        clusters = sorted(
            assigned_df.groupBy("territory")
            .agg(*_centroid_aggregates(), cost_expr, outlier_expr)
            .collect()
        )
        centroids = centroids[[cluster.territory - 1 for cluster in clusters]]
        max_distance, *farthest_point = max(cluster.outlier for cluster in clusters)
        if len(centroids) < k and max_distance > 0:
            centroids = np.vstack([centroids, farthest_point])
            continue
        stats = np.array([cluster[1:-1] for cluster in clusters])
        if (total_cost := stats[:, 3].sum()) >= best_cost:
            return best_centroids
        best_centroids, best_cost = centroids, total_cost
        if (
            stats[:, 2] @ ((stats[:, :2] - centroids) ** 2).sum(axis=1)
            <= _CONVERGENCE_TOLERANCE * total_cost
        ):
            return best_centroids
        centroids = stats[:, :2]


def assign_territories(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each point's nearest centroid, its 1-based ``territory`` number and ``distance_ft``."""
    xs, ys = ([double_literal(value) for value in axis] for axis in centroids.T)

    def double_array_expr(values: list[str]) -> str:
        return f"CAST(array({', '.join(values)}) AS array<double>)"

    squared_distances = double_array_expr(
        [squared_length(f"x - {x}", f"y - {y}") for x, y in zip(xs, ys)]
    )
    return (
        points.selectExpr("*", f"{squared_distances} AS _squared")
        .selectExpr(
            "*", "int(array_position(_squared, array_min(_squared))) AS territory"
        )
        .selectExpr(
            "* EXCEPT (_squared)",
            f"element_at({double_array_expr(xs)}, territory) AS centre_x",
            f"element_at({double_array_expr(ys)}, territory) AS centre_y",
            "sqrt(element_at(_squared, territory)) AS distance_ft",
        )
    )


def save_centroids(spark: SparkSession, centroids: np.ndarray, folder: str) -> None:
    """Write the centroids as Parquet to a new folder."""
    rows = ", ".join(
        f"({n}, {x!r}d, {y!r}d)" for n, (x, y) in enumerate(centroids.tolist(), 1)
    )
    row_type = "struct<territory: int, centre_x: double, centre_y: double>"
    spark.sql(f"SELECT inline(CAST(array({rows}) AS array<{row_type}>))").write.parquet(
        folder
    )


def load_centres(spark: SparkSession, folder: str) -> np.ndarray:
    """Load saved centroids, for assigning new assets to the same territories."""
    return np.array(sorted(spark.read.parquet(folder).collect())).reshape(-1, 3)[:, 1:]
