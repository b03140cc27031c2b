"""Connected components and shortest paths on spatial graphs.

Propagating labels one hop per Spark job would take as many jobs as the graph's diameter. Instead,
edges are range-partitioned by ``place`` into blocks of bounded size. Each task solves its block
locally, and Spark exchanges results only for the few boundary nodes that blocks share.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from layerlake.operators.execution import (
    checkpointed,
    materialize_with_metrics,
    scratch_table,
)
from layerlake.operators.joins import LookupTable
from layerlake.session import BLOCK_EDGES, get_tuning_value
from layerlake.sources.files import resolve_arrow_path

_NodeDistances = dict[tuple[float, float], float]


def _partition_edges(
    edges: DataFrame, tie_cols: list[str], min_blocks: int
) -> tuple[DataFrame, int]:
    """Range-partition edges into balanced spatial blocks and return them with the block count.

    ``tie_cols`` break ties on ``place``, so dense areas and high-degree nodes are split too.
    The count satisfies the block size limit and is at least ``min_blocks``, given enough edges.
    """
    edges_df, stats = materialize_with_metrics(edges, edges="count(*)")
    required_blocks = math.ceil(
        stats["edges"] / get_tuning_value(edges.sparkSession, BLOCK_EDGES)
    )
    num_blocks = max(required_blocks, min(min_blocks, stats["edges"]), 1)
    return edges_df.repartitionByRange(num_blocks, "place", *tie_cols), num_blocks


def _label_block_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label each node with the smallest node ID reachable from it within its block."""
    frames = list(batches)
    if not frames:
        return
    edges = pd.concat(frames)
    nodes, first_index, endpoints = np.unique(
        edges[["node", "other"]].to_numpy().ravel(),
        return_index=True,
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(-1, 2)
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    spatial_keys = edges["place"].to_numpy()[first_index // 2]
    yield pd.DataFrame(
        {"node": nodes, "component": nodes[roots], "place": spatial_keys}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node ID connected to it.

    ``edges`` has bigint columns ``node`` and ``other``, and a spatial sort key ``place``.
    Each block is contracted to its local components. The much smaller graph of those components
    is then contracted recursively, until no node is shared between blocks.
    """
    return _contract_components(
        edges, edges.sparkSession.sparkContext.defaultParallelism
    )


def _contract_components(edges: DataFrame, least_blocks: int) -> DataFrame:
    node_cols = ["node", "other"]
    blocks_df, num_blocks = _partition_edges(
        edges.select(*node_cols, "place"), node_cols, least_blocks
    )
    labels_df = checkpointed(
        blocks_df.mapInPandas(
            _label_block_components, "node long, component long, place long"
        )
    )
    if num_blocks == 1:
        return labels_df.drop("place")
    nodes_df = labels_df.groupBy("node").agg(
        expr("collect_set(component) AS labels"), expr("min(place) AS place")
    )
    cross_edges_df = nodes_df.selectExpr(
        "explode(labels) AS node", "array_min(labels) AS other", "place"
    )
    cross_edges_df = (
        cross_edges_df.where("node != other")
        .groupBy(*node_cols)
        .agg(expr("min(place) AS place"))
    )
    merged_df = _contract_components(cross_edges_df, least_blocks=1)
    return (
        LookupTable(merged_df.withColumnRenamed("node", "label"))
        .join(
            nodes_df.selectExpr("node", "array_min(labels) AS label"), ["label"], "left"
        )
        .selectExpr("node", "coalesce(component, label) AS component")
    )


def explode_path_endpoints(paths: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per path endpoint, with ``keep_cols`` and the coordinates ``x``, ``y``."""
    endpoints_sql = "inline(array(struct(x1 AS x, y1 AS y), struct(x2 AS x, y2 AS y)))"
    return paths.selectExpr(*keep_cols, endpoints_sql)


def _run_block_dijkstra(
    borders: pa.Table,
) -> tuple[pa.Table, list, list, _NodeDistances]:
    """Run Dijkstra's algorithm within one block, seeded with its known boundary distances.

    A block is identified by its Parquet file, which the task reads directly. Returns the block's
    paths, their start and end nodes, and the distance to each reachable node.
    """
    filesystem, file_path = resolve_arrow_path(unquote(borders["block"][0].as_py()))
    with filesystem.open_input_file(file_path) as file:
        paths = pq.ParquetFile(file).read()
    x1, y1, x2, y2, lengths = (
        paths.select(["x1", "y1", "x2", "y2", "length"]).to_pydict().values()
    )
    starts = list(zip(x1, y1))
    ends = list(zip(x2, y2))
    adjacency = defaultdict(list)
    for start, end, length in zip(starts, ends, lengths):
        adjacency[start].append((end, length))
        adjacency[end].append((start, length))
    seeds = borders.select(["walk", "x", "y"]).drop_null().to_pydict()
    queue = sorted(zip(seeds["walk"], zip(seeds["x"], seeds["y"])))
    distances = {}
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for neighbor, length in adjacency[node]:
                if neighbor not in distances:
                    heapq.heappush(queue, (distance + length, neighbor))
    return paths, starts, ends, distances


def _relax_border(borders: pa.Table) -> pa.Table:
    *_, distances = _run_block_dijkstra(borders)
    nodes = zip(borders["x"].to_pylist(), borders["y"].to_pylist())
    border_distances = pa.array(map(distances.get, nodes), pa.float64())
    return borders.select(["block", "x", "y"]).append_column("known", border_distances)


def _compute_path_distances(borders: pa.Table) -> pa.Table:
    paths, starts, ends, distances = _run_block_dijkstra(borders)
    for name, nodes in {"walk1": starts, "walk2": ends}.items():
        paths = paths.append_column(
            name, pa.array(map(distances.get, nodes), pa.float64())
        )
    return paths


def shortest_path_distances(paths: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``walk1`` and ``walk2``, each endpoint's shortest distance from any source.

    ``paths`` are undirected edges from ``x1``, ``y1`` to ``x2``, ``y2``, with ``length`` and
    ``place``. They connect where their endpoints are equal. ``sources`` are endpoints, given as
    ``x`` and ``y``. The distance is null for unreachable endpoints.

    The paths are written once, one file per block. Each iteration solves only the blocks that
    received a shorter distance, and shuffles and writes only boundary nodes: the sources and the
    endpoints shared between blocks.
    """
    parallelism = paths.sparkSession.sparkContext.defaultParallelism
    tie_cols = [name for name in paths.columns if name != "place"]
    stored_df = scratch_table(
        _partition_edges(paths, tie_cols, parallelism)[0].drop("place")
    )
    block_paths_df = stored_df.selectExpr("*", "_metadata.file_path AS block")
    seeds_df = sources.select("x", "y").distinct().selectExpr("*", "0d AS walk")
    borders = (
        explode_path_endpoints(block_paths_df, "block")
        .distinct()
        .join(seeds_df, ["x", "y"], "left")
        .selectExpr("*", "count(*) OVER (PARTITION BY x, y) > 1 AS shared")
        .where("shared OR walk IS NOT NULL")
        .selectExpr("block", "x", "y", "walk", "walk IS NOT NULL AS shorter")
    )
    while True:
        borders, metrics = materialize_with_metrics(
            borders, scratch_table, blocks="collect_set(if(shorter, block, NULL))"
        )
        if not metrics["blocks"]:
            break
        is_active = col("block").isin(metrics["blocks"])
        schema = "block string, x double, y double, known double"
        partitioned_df = borders.where(is_active).repartition(
            len(metrics["blocks"]), "block"
        )
        relaxed_df = partitioned_df.groupBy("block").applyInArrow(_relax_border, schema)
        borders = (
            relaxed_df.union(borders.where(~is_active).drop("shorter"))
            .selectExpr("*", "min(known) OVER (PARTITION BY x, y) AS walk")
            .selectExpr("block", "x", "y", "walk", "NOT walk <=> known AS shorter")
        )
    all_blocks_df = borders.unionByName(
        block_paths_df.select("block").distinct(), allowMissingColumns=True
    )
    schema = stored_df.selectExpr(
        "*", "double(NULL) AS walk1", "double(NULL) AS walk2"
    ).schema
    partitioned_df = all_blocks_df.repartition(
        max(len(stored_df.inputFiles()), 1), "block"
    )
    return partitioned_df.groupBy("block").applyInArrow(_compute_path_distances, schema)
