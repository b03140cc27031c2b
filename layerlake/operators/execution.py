"""Helpers to materialize intermediate results to reliable storage and run jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from layerlake.session import new_scratch_path, get_shared_folder
from layerlake.sources.files import StoragePath

CONCURRENT_JOBS = 8


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, so it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(
    rows: DataFrame, partition_by: Sequence[str] = (), folder: str | None = None
) -> DataFrame:
    """Write the DataFrame as Parquet under the shared folder and read it back.

    Unlike a checkpoint, the table supports pruning and has accurate size statistics. A
    checkpoint's size estimate would compound with every iteration of a long loop.
    """
    folder = folder or new_scratch_path(rows.sparkSession, "table")
    rows.write.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new path under the shared folder and delete it recursively on exit."""
    folder = new_scratch_path(spark, purpose)
    try:
        yield folder
    finally:
        StoragePath(spark, folder).remove(recursive=True)


def materialize_with_metrics(
    rows: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = checkpointed,
    **aggregates: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and compute named SQL aggregates over it in the same pass."""
    observation = Observation()
    metrics = [expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metrics)), observation.get


def spread(rows: DataFrame) -> DataFrame:
    """Repartition across all cores, for data that is small but expensive to process."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def submit_jobs(spark: SparkSession, jobs: Iterable[Callable[[], Any]]) -> list[Future]:
    """Submit independent Spark jobs to a thread pool and return their futures without blocking."""
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    futures = [pool.submit(_inherit_local_properties(spark, job)) for job in jobs]
    pool.shutdown(wait=False)
    return futures


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark jobs concurrently and wait for all of them, even if one fails."""
    futures = submit_jobs(spark, jobs)
    wait(futures)
    return [future.result() for future in futures]


def _inherit_local_properties(
    spark: SparkSession, job: Callable[[], Any]
) -> Callable[[], Any]:
    """Wrap ``job`` so that its thread inherits the caller's job group and scheduler pool."""
    decorator = inheritable_thread_target(spark)
    return decorator(job) if callable(decorator) else job
