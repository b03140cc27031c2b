"""Test group aggregates, connected components and grouped map operations on skewed data."""

import random

import numpy as np
from pyspark.sql.functions import spark_partition_id

from layerlake.llm.batches import map_groups
from layerlake.llm.grouping import connected_components, with_group_aggregates
from layerlake.session import session_settings
from tests.comparing import create_df, collect_sorted


def test_group_aggregates_spread_hot_key_across_partitions(spark):
    df = spark.range(6000).selectExpr("id", "if(id % 2 = 0, -1, id) AS key")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        aggregated_df = with_group_aggregates(df, "key", "id", size="count(*)").filter(
            "size > 1"
        )
        partition_counts = collect_sorted(
            aggregated_df.groupBy(spark_partition_id(), "size").count()
        )
    assert {size for _, size, _ in partition_counts} == {3000} and sum(
        row[2] for row in partition_counts
    ) == 3000
    assert max(count for _, _, count in partition_counts) < 3000 / 4


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = random.Random(0).sample(range(1000, 1200), 200)
    edges = [*zip(path, path[1:]), *((99, node) for node in range(99)), (500, 500)]
    edges += [(301, 302), (302, 300), (300, 301), (301, 300)]
    expected = dict.fromkeys(path, 1000) | dict.fromkeys(range(100), 0)
    expected |= dict.fromkeys(range(300, 303), 300)
    components_df = connected_components(create_df(spark, edges, "a long, b long"))
    assert collect_sorted(components_df) == sorted(expected.items())


def test_map_groups_does_not_split_groups_across_arrow_batches(spark):
    def compute_group_sizes(batch, offsets):
        yield batch["key"].take(offsets[:-1]), np.diff(offsets)

    df = spark.range(400).selectExpr("bigint(sqrt(id)) AS key")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_sorted(
            map_groups(df, ["key"], compute_group_sizes, "key long, size long")
        )
    assert actual == [(key, 2 * key + 1) for key in range(20)]
