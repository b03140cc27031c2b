"""Exact-size stratified sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from layerlake.operators.execution import checkpointed
from layerlake.operators.numbering import with_row_number


def stratified_sample(
    df: DataFrame, key: str, stratum: str, one_in: int, seed: int
) -> DataFrame:
    """Sample ceil(n / ``one_in``) of each stratum's n rows and add n as ``stratum_size``.

    Rows are ordered by a seeded hash of their unique ``key``, so the sample is independent
    of input order and partitioning. Null is treated as its own stratum.
    """
    hashed = checkpointed(df.selectExpr("*", f"xxhash64({seed}L, {key}) AS _draw"))
    return (
        with_row_number(hashed, stratum, [col("_draw"), col(key)])
        .filter(f"(row_num - 1) * {one_in} < group_size")
        .select(*df.columns, expr("group_size AS stratum_size"))
    )
