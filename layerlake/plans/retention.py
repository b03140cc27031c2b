"""Bronze retention: limit table size by archiving old extracts.

Each extract is one subdirectory and is moved with a single rename. No rows are rewritten or
deleted, and an interrupted run leaves every extract intact in either bronze or the archive.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from layerlake.functions.expressions import quoted
from layerlake.operators.execution import checkpointed
from layerlake.sources.bronze import get_extract_folders, scan_bronze
from layerlake.sources.files import StoragePath, read_parquet
from layerlake.sources.lake import Lake
from layerlake.spec import INGEST_TS, LayerSpec


def classify_extract_retention(
    timestamps: Iterable[str | None], recent: int
) -> dict[str | None, str]:
    """Classify each extract as 'recent', 'quarterly' (latest in its UTC quarter) or 'archived'.

    Rows with a null timestamp are treated as the oldest extract and belong to no quarter.
    """
    outcomes, seen_quarters = {}, {None}
    for rank, ts in enumerate(
        sorted(timestamps, key=lambda ts: ts or "", reverse=True)
    ):
        quarter = ts and (ts[:4], (int(ts[5:7]) - 1) // 3)
        outcome_if_old = "archived" if quarter in seen_quarters else "quarterly"
        outcomes[ts] = "recent" if rank < recent else outcome_if_old
        seen_quarters.add(quarter)
    return outcomes


def _count_rows_by_extract(df: DataFrame) -> dict[str | None, int]:
    return dict(df.groupBy(INGEST_TS).count().collect())


def expire_extracts(lake: Lake, spec: LayerSpec, recent: int = 2) -> DataFrame:
    """Archive a layer's extracts, retaining the latest ``recent`` and the latest of each quarter.

    Idempotent, and does not affect the current snapshot. Must not run concurrently with a load.
    Returns one row per extract with its ``outcome``, its resulting bronze and archive row counts,
    and the number of its objects that exist only in the archive.
    """
    if recent < 1:
        raise ValueError("The newest extract is the current state, so it has to stay.")
    spark = lake.spark
    table_name = lake.bronze_table(spec.table_name)
    bronze_dir = lake.bronze_folder(spec.name)
    archive_dir = lake.archive_folder(spec.name)
    row_counts = _count_rows_by_extract(scan_bronze(spark, bronze_dir, spec))
    outcomes = classify_extract_retention(row_counts, recent)
    expired_counts = {
        ts: count for ts, count in row_counts.items() if outcomes[ts] == "archived"
    }
    expired_dirs = get_extract_folders(spark, bronze_dir, expired_counts)
    if (
        _count_rows_by_extract(read_parquet(spark, expired_dirs, spec.bronze_schema))
        != expired_counts
    ):
        raise ValueError(
            f"{spec.name} is not stored one subfolder per extract. Compact it first."
        )
    # A late-arriving page can recreate an archived extract, so use a unique directory per run.
    target_dir = f"{archive_dir}/{uuid.uuid4().hex}"
    for extract_dir in expired_dirs:
        dir_name = extract_dir.rpartition("/")[2]
        StoragePath(spark, extract_dir).move_to(
            StoragePath(spark, f"{target_dir}/{dir_name}")
        )
    if spark.catalog.tableExists(table_name):
        spark.catalog.refreshTable(table_name)
    retained_df = scan_bronze(spark, bronze_dir, spec)
    archived_df = scan_bronze(spark, archive_dir, spec)
    return checkpointed(
        _build_retention_report(retained_df, archived_df, spec.key, outcomes)
    )


def _build_retention_report(
    retained_df: DataFrame, archived_df: DataFrame, key: str, outcomes: dict
) -> DataFrame:
    key_exprs = [f"{INGEST_TS} AS ingest_ts", f"{quoted(key)} AS object"]
    combined_df = retained_df.selectExpr(*key_exprs, "true AS kept").union(
        archived_df.selectExpr(*key_exprs, "false")
    )
    is_recent, is_quarterly = (
        expr("coalesce(ingest_ts, '')").isin(
            [ts or "" for ts in outcomes if outcomes[ts] == tier]
        )
        for tier in ("recent", "quarterly")
    )
    outcome_col = (
        when(is_recent, "recent").when(is_quarterly, "quarterly").otherwise("archived")
    )
    return (
        combined_df.groupBy("object", "ingest_ts")
        .agg(
            expr("count_if(kept) AS in_bronze"),
            expr("count_if(NOT kept) AS in_archive"),
        )
        .selectExpr("*", "max(in_bronze) OVER (PARTITION BY object) = 0 AS gone")
        .groupBy("ingest_ts", outcome_col.alias("outcome"))
        .agg(
            expr("sum(in_bronze) AS bronze_rows"),
            expr("sum(in_archive) AS archive_rows"),
            expr("count_if(gone) AS archive_only_objects"),
        )
    )
