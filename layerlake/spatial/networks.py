"""Network analysis of lines, which are connected where their endpoints match exactly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from layerlake.functions.measures import PATH_LENGTH_SQL
from layerlake.operators.execution import checkpointed, run_concurrently
from layerlake.operators.graph import (
    connected_components,
    explode_path_endpoints,
    shortest_path_distances,
)
from layerlake.operators.joins import LookupTable
from layerlake.spatial.grid import z_order
from layerlake.spatial.proximity import PointIndex


def _lines_to_paths(lines: DataFrame, key: str) -> DataFrame:
    """Return one checkpointed row per member LineString, with its endpoints and length."""
    return checkpointed(
        lines.selectExpr(key, "explode(flatten(parts)) AS path").selectExpr(
            key,
            "path[0][0] AS x1",
            "path[0][1] AS y1",
            "element_at(path, -1)[0] AS x2",
            "element_at(path, -1)[1] AS y2",
            f"{PATH_LENGTH_SQL} AS length",
        )
    )


def find_line_networks(lines: DataFrame, key: str) -> DataFrame:
    """Assign each line to its network (connected component).

    Each row has the network's smallest key as ``network_id``, its number of ``lines`` and its
    total ``length``.
    """
    paths = _lines_to_paths(lines, key)
    endpoints = explode_path_endpoints(paths, f"{key} AS node")
    # Link each line only to the line with the smallest key at a junction, rather than to all lines.
    junctions = LookupTable(endpoints.groupBy("x", "y").agg(expr("min(node) AS other")))
    edges = junctions.join(endpoints, ["x", "y"]).withColumn("place", z_order("x", "y"))
    lengths = paths.groupBy(key).agg(expr("sum(length) AS length"))
    network_lines = checkpointed(
        connected_components(edges).toDF(key, "network_id").join(lengths, key)
    )
    network_stats = network_lines.groupBy("network_id").agg(
        expr("count(*) AS lines"), expr("sum(length) AS length")
    )
    joined = LookupTable(network_stats).join(
        network_lines.drop("length"), ["network_id"]
    )
    return joined.select(key, "network_id", "lines", "length")


def network_distances_from_points(
    lines: DataFrame, key: str, points: DataFrame, radius_ft: float
) -> DataFrame:
    """Return shortest-path distances from any source node to each line's ``near`` and ``far`` end.

    A source node is a line endpoint within ``radius_ft`` of any of the ``points`` (``x``, ``y``).
    The distances are null for unreachable lines.
    """
    paths, point_index = run_concurrently(
        lines.sparkSession,
        [
            lambda: _lines_to_paths(lines, key),
            lambda: PointIndex(points.select("x", "y").distinct(), radius_ft),
        ],
    )
    source_nodes = (
        point_index.near(explode_path_endpoints(paths).distinct())
        .select("x", "y")
        .distinct()
    )
    return (
        shortest_path_distances(
            paths.withColumn("place", z_order("x1", "y1")), source_nodes
        )
        .groupBy(key)
        .agg(
            expr("min(least(walk1, walk2)) AS near"),
            expr("max(greatest(walk1, walk2)) AS far"),
        )
    )
