"""Run NumPy code in Spark tasks on row slices small enough to fit in the CPU cache."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from layerlake.llm.arrays import slice_by_size

SLICE_BYTES = 2**19
_ROW_OVERHEAD_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**23


def slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string, binary or list column into slices of about ``limit`` bytes or items."""
    sizes = (
        pc.list_value_length(values)
        if values.type.num_fields
        else pc.binary_length(values)
    )
    return slice_by_size(sizes.fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, limit)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is explicitly configured.

    By default text batches reach 64 MiB, and the JVM and the worker each hold several copies.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _release_memory() -> None:
    """Return unused memory to the OS. Reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sliced_udf(
    start: Callable[[], Callable[..., pa.Array]],
    result_type: str,
    limit: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that processes batches in slices sized by its first argument.

    Each task calls ``start`` once to load its resources and get the per-slice function.
    """
    _limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or start()
            args = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slices(args[0], limit):
                yield func(*(arg[row_slice] for arg in args)).cast(arrow_type)
        func = batch = args = None
        _release_memory()

    # Nondeterministic, so that Catalyst does not duplicate the call in every filter on its result.
    return arrow_udf(apply_to_slices, spark_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain sequences of columns."""
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), arrow_schema.names).cast(arrow_schema)
        _release_memory()

    return df.mapInArrow(apply_and_cast, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing each batch and its group offsets.

    Unlike ``applyInArrow``, this has no per-group overhead. Keys must be non-null integers, and
    the caller must bound the group size.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        pending = None
        for batch in batches:
            batch = batch if pending is None else pa.concat_batches([pending, batch])
            key_changed = np.any(
                [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
            )
            offsets = np.append(0, np.flatnonzero(key_changed) + 1)
            if len(offsets) > 1:
                yield from func(batch[: offsets[-1]], offsets)
            pending = batch[offsets[-1] :]
        if pending is not None:
            yield from func(pending, np.array([0, len(pending)]))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), apply_to_groups, schema
    )
