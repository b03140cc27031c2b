"""Backfill a streaming job from a stored table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from layerlake.session import new_scratch_path
from layerlake.sources.files import StoragePath


def replay(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    unit: str,
    num_batches: int = 3,
) -> None:
    """Replay all rows through a streaming job in batches, hash-partitioned by the ``unit`` column.

    The job processes each batch, stops, and restarts from its checkpoint, as it would on a
    schedule. ``unit`` values arrive in arbitrary order, so the job must handle late data.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    batched_df = df.withColumn("delivery", pmod(xxhash64(unit), lit(num_batches)))
    batched_df.write.partitionBy("delivery").parquet(f"{scratch_dir}/waiting")
    for batch_index, path in enumerate(
        StoragePath(spark, f"{scratch_dir}/waiting/delivery=*").matches()
    ):
        StoragePath(spark, path).move_to(
            StoragePath(spark, f"{scratch_dir}/arrived/{batch_index}")
        )
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        start_query(reader.parquet(f"{scratch_dir}/arrived")).awaitTermination()
