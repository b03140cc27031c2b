"""Equi-joins that handle data skew by broadcasting small tables or salting hot keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from layerlake.functions.expressions import quoted
from layerlake.operators.execution import checkpointed, materialize_with_metrics
from layerlake.session import BROADCAST_BYTES, HOT_KEY_ROWS, get_tuning_value

# Per-shuffle-task cap on both the salted keys and the salts per key. Any key beyond the cap has
# under a quarter of an average task's rows, and additional salts would not add parallelism.
_SALTS_PER_TASK, _LEAST_TASKS = 4, 256

# Multiplier on the hot-key row threshold that gives the maximum join pairs per key and task.
_PAIRS_PER_ROW = 20

# Types that are safe to derive a salt from. A floating-point sum may differ on a task retry.
_EXACT_KEY_TYPES = (IntegralType, StringType)


class LookupTable:
    """A materialized lookup table that picks a join strategy from its measured size.

    A small table is broadcast. Otherwise the join shuffles and salts the hot keys of the probe
    side: their rows are distributed across tasks, and the matching lookup rows are replicated.

    ``aggregates`` are extra SQL aggregates computed during materialization. ``stats`` holds their
    values along with ``row_count`` and ``bytes``. ``most_bytes`` can lower the session's broadcast
    threshold.
    """

    def __init__(
        self,
        df: DataFrame,
        materialize: Callable[[DataFrame], DataFrame] = checkpointed,
        most_bytes: float = math.inf,
        **aggregates: str,
    ):
        row_bytes = " + ".join(
            _estimate_bytes_sql(quoted(field.name), field.dataType)
            for field in df.schema
        )
        self.rows, self.stats = materialize_with_metrics(
            df,
            materialize,
            row_count="count(*)",
            bytes=f"coalesce(sum({row_bytes}), 0)",
            **aggregates,
        )
        broadcast_threshold = min(
            most_bytes, get_tuning_value(df.sparkSession, BROADCAST_BYTES)
        )
        self.is_small = self.stats["bytes"] <= broadcast_threshold

    def prepared(self, probe: DataFrame) -> DataFrame:
        """Checkpoint a costly ``probe`` if ``join`` would scan it twice (key count, then join)."""
        return probe if self.is_small else checkpointed(probe)

    def join(
        self,
        probe: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        view: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Join ``probe`` (the left side) to this table with an inner, left, semi or anti join.

        ``view`` transforms this table before the join. It may rename or drop columns and filter
        rows, but must not increase the table's size.
        """
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"A lookup cannot be joined as {how!r}.")
        table = view(self.rows) if view else self.rows
        keys = list(on)
        probe_types, table_types = (
            {name.lower(): dtype for name, dtype in df.dtypes} for df in (probe, table)
        )
        # Equal keys of different types hash differently, so they would not get the same salts.
        if any(probe_types[key.lower()] != table_types[key.lower()] for key in keys):
            raise ValueError(f"The keys {keys} must have the same types on both sides.")
        if self.is_small:
            return probe.join(broadcast(table), keys, how)
        return salted_join(probe, table, keys, how)

    def pair_with(
        self,
        probe: DataFrame,
        on: Sequence[str],
        view: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Perform a many-to-many inner ``join``.

        The cost of a key is the product of its row counts on the two sides. Keys that produce too
        many pairs are salted on both sides, forming a grid of tiles that is distributed across
        tasks even if the table is small enough to broadcast.
        """
        table = view(self.rows) if view else self.rows
        keys = list(on)
        salt_grid = LookupTable(
            _plan_salt_grid(probe, table, keys), tiles="sum(_bands * _stripes)"
        )
        if not salt_grid.stats["row_count"]:
            return self.join(probe, keys, view=view)

        def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
            salt_exprs = [
                f"{_salt(df, f'{salt_col}s')} AS {salt_col}",
                f"{_explode_salts_sql(f'{replica_col}s')} AS {replica_col}",
            ]
            tiled_df = salt_grid.join(df, keys).selectExpr(
                "* EXCEPT (_bands, _stripes)", *salt_exprs
            )
            # Tiles are small but expensive to join, so AQE must not coalesce their partitions.
            return tiled_df.repartition(num_partitions, *keys, "_band", "_stripe")

        parallelism = probe.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(salt_grid.stats["tiles"], 4 * parallelism)
        skewed_df = assign_tiles(probe, "_band", "_stripe").join(
            assign_tiles(table, "_stripe", "_band").hint("merge"),
            [*keys, "_band", "_stripe"],
        )
        non_skewed_df = self.join(salt_grid.join(probe, keys, "anti"), keys, view=view)
        return non_skewed_df.unionByName(skewed_df.drop("_band", "_stripe"))


def _plan_salt_grid(probe: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys with too many join pairs for one task, with a salt count for each side."""
    max_pairs = _PAIRS_PER_ROW * get_tuning_value(probe.sparkSession, HOT_KEY_ROWS)
    all_keys_df = probe.select(*keys, lit(1).alias("_probe")).union(
        table.select(*keys, lit(0))
    )
    return (
        all_keys_df.groupBy(*keys)
        .agg(
            expr("double(sum(_probe)) AS _left"),
            expr("double(sum(1 - _probe)) AS _right"),
        )
        .filter(f"_left * _right > {max_pairs}")
        .selectExpr(
            "*",
            f"ceil(_right / greatest(sqrt({max_pairs}), {max_pairs} / _left)) AS _stripes",
        )
        .selectExpr(
            "* EXCEPT (_left, _right)",
            f"ceil(_left * _right / _stripes / {max_pairs}) _bands",
        )
    )


def _salt(df: DataFrame, num_salts_col: str) -> str:
    """Return SQL that assigns each row a salt in the range [0, ``num_salts_col``).

    Hashing the partition ID separates identical rows. Unlike a random salt, the result is stable
    across task retries.
    """
    hash_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, _EXACT_KEY_TYPES)
    ]
    return f"int(pmod(xxhash64({', '.join(['spark_partition_id()', *hash_cols])}), {num_salts_col}))"


def _explode_salts_sql(num_salts_col: str) -> str:
    return f"explode(sequence(0, int({num_salts_col}) - 1))"


def _estimate_bytes_sql(value: str, kind: DataType) -> str:
    """Return SQL that estimates a value's size in bytes, as a constant for fixed-width types."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"12 + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        sizes = [
            _estimate_bytes_sql(f"{value}.{quoted(field.name)}", field.dataType)
            for field in kind
        ]
        fixed_bytes = 16 + sum(int(size) for size in sizes if size.isdigit())
        return " + ".join(
            [str(fixed_bytes), *(size for size in sizes if not size.isdigit())]
        )
    if isinstance(kind, ArrayType):
        item_size = _estimate_bytes_sql("item", kind.elementType)
        if item_size.isdigit():
            return f"24 + {item_size}L * coalesce(array_size({value}), 0)"
        return f"24 + coalesce(aggregate({value}, 0L, (total, item) -> total + {item_size}), 0)"
    return "8"


def _max_salts(df: DataFrame) -> int:
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _SALTS_PER_TASK * max(shuffle_partitions, _LEAST_TASKS)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the keys with too many rows for one task, mapped to their salt counts.

    Keys are identified by their ``xxhash64``, so null counts as a key. The number collected to
    the driver is capped based on the shuffle partition count, regardless of the data.
    """
    threshold = get_tuning_value(df.sparkSession, HOT_KEY_ROWS)
    max_salts = _max_salts(df)
    counts_df = df.groupBy(xxhash64(*keys)).count().filter(f"count > {threshold}")
    top_keys = counts_df.orderBy(desc("count")).limit(max_salts).collect()
    return {
        key_hash: min(math.ceil(count / threshold), max_salts)
        for key_hash, count in top_keys
    }


def salted_join(
    probe: DataFrame, table: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Perform a sort-merge join, first counting the keys of ``probe`` and salting the hot ones."""
    if probe.isStreaming:
        # A stream can't be counted in advance, so all keys get the same salt count. The square
        # root balances a hot key's rows per task against the cost of replicating the whole table.
        num_salts = math.isqrt(_max_salts(probe)) // _SALTS_PER_TASK
        probe, table = (
            df.withColumn("_salts", lit(num_salts)) for df in (probe, table)
        )
    elif hot_keys := find_hot_keys(probe, keys):
        values_sql = ", ".join(
            f"({key_hash}L, {num_salts})" for key_hash, num_salts in hot_keys.items()
        )
        salt_counts_df = probe.sparkSession.sql(
            f"VALUES {values_sql} AS salts(_key_hash, _salts)"
        )
        probe, table = (
            df.withColumn("_key_hash", xxhash64(*keys))
            .join(broadcast(salt_counts_df), "_key_hash", "left")
            .drop("_key_hash")
            .fillna({"_salts": 1})
            for df in (probe, table)
        )
    else:
        return probe.join(table.hint("merge"), keys, how)

    salted_df = probe.selectExpr(
        "* EXCEPT (_salts)", f"{_salt(probe, '_salts')} AS _salt"
    )
    replicated_df = table.selectExpr(
        "* EXCEPT (_salts)", f"{_explode_salts_sql('_salts')} AS _salt"
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
