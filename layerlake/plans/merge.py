"""Incrementally merge new extracts and exports into a versioned table."""

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from layerlake.functions.expressions import quoted, text_literal
from layerlake.operators.register import VERSION_ORDER
from layerlake.operators.snapshot import greatest_per_key
from layerlake.sources.files import read_parquet
from layerlake.sources.versions import VersionedTable


def _apply_in_order(
    table: VersionedTable,
    schema: StructType,
    batches: Iterable[tuple[int, str]],
    merge_batch: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Apply ``(position, SQL filter)`` batches in order, committing a table version after each.

    The position is committed with the rows as a high-water mark; batches up to it are skipped.
    """
    latest_version = table.latest()
    target = table.read(schema)
    for position, condition in sorted(batches):
        if latest_version is None or position > latest_version.position:
            latest_version = table.write(merge_batch(target, condition), position)
            target = read_parquet(table.spark, [latest_version.folder], schema)
    return target


def merge_extract(
    target: DataFrame, extract: DataFrame, compare_cols: Sequence[str]
) -> DataFrame:
    """Merge one full extract into the target, applying its inserts, updates and deletes.

    The result has ``compare_cols``, which must include ``objectid``, followed by ``inserted_ts``,
    ``changed_ts`` and a count of ``updates``.
    """
    columns = list(map(quoted, compare_cols))
    row_struct = f"struct({', '.join(columns)})"
    audit_cols = ["inserted_ts", "changed_ts", "updates"]
    # The left join applies deletes by dropping objects that are missing from the extract.
    return (
        greatest_per_key(extract, ["objectid"], ["ingest_file"])
        .join(
            target.selectExpr("objectid", f"{row_struct} AS _stored", *audit_cols),
            "objectid",
            "left",
        )
        .selectExpr(
            *columns,
            "coalesce(inserted_ts, ingest_ts) AS inserted_ts",
            f"if(_stored <=> {row_struct}, changed_ts, ingest_ts) AS changed_ts",
            f"coalesce(updates + int(NOT _stored <=> {row_struct}), 0) AS updates",
        )
    )


def merge_new_extracts(
    bronze: DataFrame, table: VersionedTable, compare_cols: Sequence[str]
) -> DataFrame:
    """Merge the extracts that are newer than the last merged one, oldest first."""
    audit_exprs = [
        "ingest_ts AS inserted_ts",
        "ingest_ts AS changed_ts",
        "0 AS updates",
    ]
    extract_times = bronze.selectExpr("collect_set(ingest_ts)").first()[0]
    return _apply_in_order(
        table,
        bronze.selectExpr(*map(quoted, compare_cols), *audit_exprs).schema,
        [
            (int(re.sub(r"\D", "", ts)), f"ingest_ts = {text_literal(ts)}")
            for ts in extract_times
        ],
        lambda target, condition: merge_extract(
            target, bronze.filter(condition), compare_cols
        ),
    )


def upsert_load(target: DataFrame, load: DataFrame) -> DataFrame:
    """Upsert one export, keeping each code's most recently saved record and ``first_loaded`` time.

    The upsert is idempotent, and loads may be applied in any order.
    """
    value_cols = [name for name in load.columns if name not in ("code", *VERSION_ORDER)]
    latest_record = f"max(struct({', '.join(map(quoted, [*VERSION_ORDER, *value_cols]))})) AS record"
    return (
        target.unionByName(load.selectExpr("*", "last_update_ts AS first_loaded"))
        .groupBy("code")
        .agg(expr(latest_record), expr("min(first_loaded) AS first_loaded"))
        .select("code", "record.*", "first_loaded")
    )


def upsert_new_loads(register: DataFrame, table: VersionedTable) -> DataFrame:
    """Upsert the exports loaded after the last applied one, oldest first."""
    load_times = register.selectExpr(
        "collect_set(unix_micros(last_update_ts))"
    ).first()[0]
    return _apply_in_order(
        table,
        register.selectExpr("*", "last_update_ts AS first_loaded").schema,
        [
            (micros, f"last_update_ts = timestamp_micros({micros})")
            for micros in load_times
        ],
        lambda target, condition: upsert_load(target, register.filter(condition)),
    )
