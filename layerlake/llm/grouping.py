"""Skew-tolerant helpers for joining results back to documents and to group members."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from layerlake.functions.expressions import column
from layerlake.llm.arrays import union_components
from layerlake.llm.batches import map_batches
from layerlake.llm.columns import sanitize_text
from layerlake.operators.execution import scratch_table
from layerlake.operators.joins import LookupTable

# Documents are keyed by id and text hash, so ids may be null or duplicated.
KEY_COLUMNS = ["id", "version"]
NULL_ID_SENTINEL = 2**63 - 1

_NUM_SALTS = 2048
# Python workers share executor memory, so the broadcast threshold is lower than in other jobs.
_BROADCAST_THRESHOLD_BYTES = 32 * 2**20


def _key(id_col: str, text_col: str) -> list[Column]:
    return [
        coalesce(column(id_col).cast("long"), lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64(column(text_col)).alias("version"),
    ]


def select_keyed_texts(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select each document's ``KEY_COLUMNS``, ``text`` and any extra columns. Null ids sort last."""
    return docs.select(
        *_key(id_col, text_col), sanitize_text(text_col).alias("text"), *extra_cols
    )


def materialize_lookup(df: DataFrame, **aggregates: str) -> LookupTable:
    """Materialize a lookup table and compute its statistics.

    Joins broadcast the table up to 32 MiB and use a salted shuffle above that.
    """
    return LookupTable(
        df, scratch_table, most_bytes=_BROADCAST_THRESHOLD_BYTES, **aggregates
    )


def join_results(
    docs: DataFrame, results: LookupTable, output_col: str, id_col: str, text_col: str
) -> DataFrame:
    """Left join ``results`` on ``KEY_COLUMNS`` as struct ``output_col``, with null fields if unmatched."""
    wrapped_df = docs.select(struct("*").alias("document"), *_key(id_col, text_col))
    result_struct = struct(
        *(field for field in results.rows.columns if field not in KEY_COLUMNS)
    )
    return results.join(wrapped_df, KEY_COLUMNS, "left").select(
        "document.*", result_struct.alias(output_col)
    )


def with_group_aggregates(
    df: DataFrame, group_col: str, member_col: str, **aggregates: str
) -> DataFrame:
    """Add group-level SQL aggregates to each row.

    A window function would send a whole group to one task. To avoid that skew, the aggregates are
    computed map-side and replicated to each of the group's salts, so its rows stay spread across
    partitions. ``df`` is read twice.
    """
    salted_df = df.withColumn("salt", pmod(F.hash(member_col), lit(_NUM_SALTS)))
    aggregated_df = salted_df.groupBy(group_col).agg(
        *(expr(aggregate).alias(name) for name, aggregate in aggregates.items()),
        collect_set("salt").alias("salt"),
    )
    replicated_df = aggregated_df.withColumn("salt", explode("salt"))
    return salted_df.join(replicated_df.hint("merge"), [group_col, "salt"]).drop("salt")


def _contract_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Contract each connected component within an edge batch to a star rooted at its smallest node."""
    for batch in batches:
        nodes, endpoints = np.unique([batch["a"], batch["b"]], return_inverse=True)
        roots = nodes[
            union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        ]
        yield nodes[roots < nodes], roots[roots < nodes]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with ``root``, the smallest node in its component.

    A node's parent is its smallest neighbour. Each iteration points nodes at their grandparents and
    moves their other edges to their parents (Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components", 2019). The edge count never grows, and only nodes that
    are not yet part of a star are looked up. Self-loops are ignored.
    """
    while True:
        edges_df = scratch_table(
            map_batches(edges_df, _contract_local_components, "node long, root long")
        )
        endpoints_df = edges_df.selectExpr(
            "stack(2, node, root, root, NULL) AS (node, root)"
        )
        nodes_df = endpoints_df.groupBy("node").agg(
            expr("min(root) AS parent"),
            expr(
                "min(root) < max(root) OR count(root) BETWEEN 1 AND count(*) - 1 AS unsettled"
            ),
        )
        parent_lookup = materialize_lookup(
            nodes_df.filter("unsettled").select("node", "parent")
        )
        if not parent_lookup.stats["row_count"]:
            return nodes_df.selectExpr("node", "coalesce(parent, node) AS root")
        edges_df = parent_lookup.join(
            edges_df, ["root"], "left", lambda df: df.toDF("root", "above")
        )
        edges_df = parent_lookup.join(
            parent_lookup.prepared(edges_df), ["node"], "left"
        ).selectExpr(
            "if(parent < root, parent, node) AS a", "coalesce(above, root) AS b"
        )
