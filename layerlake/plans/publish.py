"""Publish the current snapshot of a layer as a typed silver table."""

import hashlib
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from layerlake.functions.expressions import quoted, text_literal
from layerlake.operators.execution import checkpointed, run_concurrently
from layerlake.operators.silver import CastOptions, typed_projection, with_bad_values
from layerlake.operators.snapshot import get_current_snapshot
from layerlake.sources.files import StoragePath, read_parquet
from layerlake.sources.lake import Lake, encode_folder_name
from layerlake.sources.versions import ReplacedTable, VersionedTable
from layerlake.spec import INGEST_TS, LayerSpec


def _current(bronze_df: DataFrame, spec: LayerSpec) -> DataFrame:
    # Null object IDs share one key and can repeat within a page, so break ties on field values.
    return get_current_snapshot(
        bronze_df, spec.key, then_by=[field.name for field in spec.fields]
    )


def publish_silver(
    df: DataFrame, spec: LayerSpec, lake: Lake, target: ReplacedTable | None = None
) -> DataFrame:
    """Overwrite ``silver.S_GIS_<LAYER>`` with ``df`` and return the refreshed table.

    The directory is replaced only after the write completes, so a failed job keeps the old data.
    Jobs that publish repeatedly should pass their own ``target`` to avoid leaving stale copies.
    """
    target = target or lake.silver_files(spec.table_name)
    target.write(df)
    return lake.refresh_table(
        lake.silver_table(spec.table_name), target.folder, df.schema
    )


def read_silver(
    lake: Lake, spec: LayerSpec, options: CastOptions = CastOptions()
) -> DataFrame:
    """Read a layer's silver table directly from its Parquet files.

    If the layer was never published, return an empty DataFrame with the schema for ``options``.
    """
    silver_dir = lake.silver_folder(spec.table_name)
    if StoragePath(lake.spark, silver_dir).exists():
        return lake.spark.read.parquet(silver_dir)
    return typed_projection(
        read_parquet(lake.spark, [], spec.bronze_schema), spec, options
    )


def rebuild_silver(
    bronze_df: DataFrame,
    spec: LayerSpec,
    lake: Lake,
    options: CastOptions = CastOptions(),
) -> DataFrame:
    """Rebuild the silver table from the current snapshot of the full bronze history.

    Only current rows are cast, so superseded values cannot fail the run, even in strict mode.
    """
    return publish_silver(
        typed_projection(_current(bronze_df, spec), spec, options), spec, lake
    )


def update_silver(
    bronze_df: DataFrame,
    spec: LayerSpec,
    lake: Lake,
    options: CastOptions = CastOptions(),
) -> DataFrame:
    """Rebuild silver from a stored bronze table, skipping the write if the inputs are unchanged.

    The input fingerprint covers the bronze file paths, the layer spec and the cast options. Custom
    converters cannot be compared, so they always trigger a rebuild.
    """
    typed_df = typed_projection(_current(bronze_df, spec), spec, options)
    fingerprint = hashlib.sha256(
        repr((sorted(bronze_df.inputFiles()), spec, options)).encode()
    )
    target = lake.silver_files(spec.table_name)
    label = f"SOURCES_{fingerprint.hexdigest()}"
    if options.converters or not target.has_label(label):
        target.write(typed_df, label)
    return lake.refresh_table(
        lake.silver_table(spec.table_name), target.folder, typed_df.schema
    )


def publish_or_quarantine(
    bronze_df: DataFrame, spec: LayerSpec, lake: Lake
) -> DataFrame:
    """Publish the current rows that cast successfully and quarantine the rest unchanged.

    Returns the quarantine table, where ``bad_values`` lists the cast failures of each row.
    """
    checked_df = checkpointed(with_bad_values(_current(bronze_df, spec), spec))
    valid_df = typed_projection(checked_df.filter("size(bad_values) = 0"), spec)
    quarantine_dir = lake.quarantine_folder(f"rows/{encode_folder_name(spec.name)}")
    quarantine_table = VersionedTable(lake.spark, quarantine_dir)
    run_concurrently(
        lake.spark,
        [
            lambda: quarantine_table.write(checked_df.filter("size(bad_values) > 0")),
            lambda: publish_silver(valid_df, spec, lake),
        ],
    )
    return quarantine_table.read(checked_df.schema)


def union_layers(
    bronze_dfs: Mapping[LayerSpec, DataFrame], columns: Mapping[str, str]
) -> DataFrame:
    """Union the current snapshots of several layers, including ``LAYER`` and ``INGEST_TS``.

    ``columns`` maps silver column names to their common type. Each layer is first cast using its
    own descriptor, and missing columns are filled with nulls.
    """
    layer_dfs = []
    for spec, bronze_df in bronze_dfs.items():
        fields = tuple(field for field in spec.fields if field.silver_name in columns)
        pruned_spec = replace(spec, spatial=False, fields=fields)
        current_df = get_current_snapshot(
            bronze_df, spec.key, [field.name for field in fields]
        )
        typed_df = typed_projection(current_df, pruned_spec)
        exprs = {
            name: quoted(name) if name in typed_df.columns else "NULL"
            for name in columns
        }
        casts = (
            f"try_cast({exprs[name]} AS {columns[name]}) {quoted(name)}"
            for name in columns
        )
        layer_dfs.append(
            typed_df.selectExpr(
                f"{text_literal(spec.name)} AS LAYER", *casts, INGEST_TS
            )
        )
    return reduce(DataFrame.union, layer_dfs)
