"""Skew-tolerant ROW_NUMBER for groups that may be too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number, spark_partition_id, xxhash64

from layerlake.functions.expressions import quoted
from layerlake.operators.execution import checkpointed
from layerlake.operators.joins import LookupTable, find_hot_keys

_MAX_RANGES = 20_000


def with_row_number(df: DataFrame, key: str, order_by: Sequence[Column]) -> DataFrame:
    """Add a 1-based ``row_num`` and a ``group_size`` per key. Null keys form their own group.

    Non-skewed keys use a regular window. Hot keys are range-partitioned by ``order_by``. Each range
    is numbered in parallel, then offset by the number of rows in the preceding ranges.
    """
    key = quoted(key)
    hot_keys = find_hot_keys(df, [key])
    is_hot = xxhash64(key).isin(list(hot_keys))
    non_skewed_df = df.filter(~is_hot).withColumns(
        {
            "row_num": row_number()
            .over(Window.partitionBy(key).orderBy(*order_by))
            .cast("bigint"),
            "group_size": expr(f"count(*) OVER (PARTITION BY {key})"),
        }
    )
    if not hot_keys:
        return non_skewed_df

    # The source partition ID breaks ties between identical rows.
    ranged_df = checkpointed(
        df.filter(is_hot)
        .withColumn("_range", spark_partition_id())
        .repartitionByRange(
            min(sum(hot_keys.values()), _MAX_RANGES), key, *order_by, "_range"
        )
        .withColumn(
            "_range", expr(f"struct({key} AS key, spark_partition_id() AS number)")
        )
    )
    partition_clause = "PARTITION BY _range.key"
    offsets = LookupTable(
        ranged_df.groupBy("_range")
        .count()
        .selectExpr(
            "_range",
            f"sum(count) OVER ({partition_clause} ORDER BY _range.number) - count AS _before",
            f"sum(count) OVER ({partition_clause}) AS group_size",
        )
    )
    local_row_num = row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    skewed_df = offsets.join(ranged_df, ["_range"]).withColumn(
        "row_num", col("_before") + local_row_num
    )
    return non_skewed_df.unionByName(skewed_df.drop("_range", "_before"))
