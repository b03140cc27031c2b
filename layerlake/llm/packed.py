"""Aggregations and lookups on 64-bit hash keys, packed many per row for the shuffle.

Spark's per-row overhead far exceeds the cost of one addition or lookup. Hashes are therefore
bucketed by their high bits, and each row packs all of one batch's entries for one bucket. A task
processes its buckets in order, holding only one batch and one bucket's distinct hashes in memory.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, shiftright

from layerlake.llm import arrays
from layerlake.llm.batches import map_batches
from layerlake.session import HOT_KEY_ROWS, get_tuning_value

# Parallel arrays of hash keys and 64-bit values.
Entries = tuple[np.ndarray, np.ndarray]
EntryProducer = Callable[[Iterator[pa.RecordBatch]], Iterable[Entries]]

_LOW_BITS = 54
_NUM_BUCKETS = 2 ** (64 - _LOW_BITS)
_NUMBER_TYPES = {"long": np.int64, "double": np.float64}


def _run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _sort_entries(keys: np.ndarray, values: np.ndarray) -> Entries:
    if (keys[1:] >= keys[:-1]).all():
        return keys, values
    order = keys.argsort()
    return keys.take(order), values.take(order)


def _sum_entries(keys: np.ndarray, values: np.ndarray) -> Entries:
    keys, values = _sort_entries(keys, values)
    starts = _run_offsets(keys)[:-1]
    return keys.take(starts), np.add.reduceat(values, starts)


def _pack_entries(df: DataFrame, producer: EntryProducer) -> DataFrame:
    """Pack each set of entries yielded by ``producer`` into one row per bucket."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for entries in producer(batches):
            keys, values = _sort_entries(*entries)
            if len(keys):
                offsets = _run_offsets(buckets := keys >> _LOW_BITS)
                columns = (arrays.pack(array, offsets) for array in (keys, values))
                yield buckets.take(offsets[:-1]), *columns

    return map_batches(df, pack_partition, "bucket long, keys binary, values binary")


def _append_entries(buffered: Entries, batch: pa.RecordBatch) -> Entries:
    """Return the buffered entries followed by the entries unpacked from ``batch``."""
    keys, values = (
        np.append(array, arrays.unpack(batch[name], array.dtype)[0])
        for name, array in zip(("keys", "values"), buffered)
    )
    return keys, values


def _last_bucket_start(keys: np.ndarray, batch: pa.RecordBatch) -> int:
    """Return the index in sorted ``keys`` of the last bucket, which may continue in the next batch."""
    return keys.searchsorted(batch["bucket"][-1].as_py() << _LOW_BITS)


def sum_by_key(df: DataFrame, producer: EntryProducer, value_type: str) -> DataFrame:
    """Return each ``key`` yielded by ``producer`` with the ``total`` of its long or double values."""

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        buffered = np.empty(0, np.int64), np.empty(0, _NUMBER_TYPES[value_type])
        for batch in batches:
            keys, totals = _sum_entries(*_append_entries(buffered, batch))
            split_idx = _last_bucket_start(keys, batch)
            yield keys[:split_idx], totals[:split_idx]
            buffered = keys[split_idx:], totals[split_idx:]
        yield buffered

    partial_sums_df = _pack_entries(
        df, lambda batches: (_sum_entries(*entries) for entries in producer(batches))
    )
    partial_sums_df = partial_sums_df.repartition("bucket").sortWithinPartitions(
        "bucket"
    )
    return map_batches(
        partial_sums_df, merge_partial_sums, f"key long, total {value_type}"
    )


def _salts(key_lists_df: DataFrame) -> str:
    """Build SQL for each bucket's salt count, which exceeds one if a hot key skews the bucket."""
    bucket = pmod(shiftright("key", _LOW_BITS), lit(_NUM_BUCKETS))
    bucket_sizes = dict(
        key_lists_df.select(explode("keys").alias("key"))
        .groupBy(bucket)
        .count()
        .collect()
    )
    skew_threshold = max(
        get_tuning_value(key_lists_df.sparkSession, HOT_KEY_ROWS),
        2 * sum(bucket_sizes.values()) // _NUM_BUCKETS,
    )
    salt_counts = ", ".join(
        str(bucket_sizes.get(bucket_id, 0) // skew_threshold + 1)
        for bucket_id in range(_NUM_BUCKETS)
    )
    return f"array({salt_counts})[pmod(bucket, {_NUM_BUCKETS})]"


def sum_lookup_values(key_lists_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Look up each owner's hash keys in ``lookup_df`` and sum the matching values per owner.

    ``key_lists_df`` has a hash ``owner`` and an array of ``keys``, and is read twice. ``lookup_df``
    has a unique ``key`` and a double ``value``. Neither may contain nulls. The result has the owner
    as ``key`` and its ``total`` across all its lists. Owners with no matching keys are omitted.
    """

    def iter_probe_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        for batch in batches:
            owners = (
                batch["owner"]
                .to_numpy()
                .repeat(batch["keys"].value_lengths().to_numpy())
            )
            yield batch["keys"].flatten().to_numpy(), owners

    def iter_build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        for batch in batches:
            yield batch["key"].to_numpy(), batch["value"].to_numpy()

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        buffered = np.empty(0, np.int64), np.empty(0, np.float64)
        for batch in batches:
            keys, values = _sort_entries(
                *_append_entries(buffered, batch.filter(pc.invert(batch["asks"])))
            )
            if len(keys) and len(probe_rows := batch.filter(batch["asks"])):
                probe_keys, _ = arrays.unpack(probe_rows["keys"], np.int64)
                owners, _ = arrays.unpack(probe_rows["values"], np.int64)
                indices = keys[:-1].searchsorted(probe_keys)
                is_match = keys.take(indices) == probe_keys
                yield owners[is_match], values.take(indices[is_match])
            split_idx = _last_bucket_start(keys, batch)
            buffered = keys[split_idx:], values[split_idx:]

    num_salts_sql = _salts(key_lists_df)
    probe_df = _pack_entries(key_lists_df, iter_probe_entries).selectExpr(
        "*",
        "true AS asks",
        f"pmod(hash(spark_partition_id(), `values`), {num_salts_sql}) AS salt",
    )
    build_df = _pack_entries(lookup_df, iter_build_entries).selectExpr(
        "*", "false AS asks", f"explode(sequence(0, {num_salts_sql} - 1)) AS salt"
    )
    combined_df = (
        probe_df.union(build_df)
        .repartition("bucket", "salt")
        .sortWithinPartitions("bucket", "asks")
    )
    return sum_by_key(combined_df, join_partition, "double")
