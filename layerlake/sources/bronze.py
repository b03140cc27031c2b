"""Bronze tables: a layer's raw extracts as string columns in Parquet, partitioned by extract.

``INGEST_TS`` is stored in the data files as well as in the partition folder name,
so that a table can be read with recursive file lookup.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from layerlake.functions.expressions import quoted
from layerlake.sources.files import StoragePath, read_folder, read_parquet
from layerlake.sources.lake import (
    BRONZE_PREFIX,
    REWRITE_PREFIX,
    Lake,
    encode_folder_name,
)
from layerlake.spec import INGEST_FILE, INGEST_TS, LayerSpec

# Partition column name. Map service field names never contain hyphens, so it cannot collide.
_EXTRACT_FOLDER = "extract-time"
_PUNCTUATION = "[^0-9A-Za-z]"
_UNDATED_EXTRACT = "unknown"


def append_bronze(df: DataFrame, folder: str, mode: str = "append") -> None:
    """Append rows partitioned by extract, writing one file per task and extract."""
    partition_sql = f"coalesce(regexp_replace({INGEST_TS}, '{_PUNCTUATION}', ''), '{_UNDATED_EXTRACT}')"
    (
        df.selectExpr("*", f"{partition_sql} AS {quoted(_EXTRACT_FOLDER)}")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(_EXTRACT_FOLDER)
        .parquet(folder, mode=mode)
    )


def filter_loaded_layers(lake: Lake, specs: Iterable[LayerSpec]) -> list[LayerSpec]:
    """Return the specs of the layers that have a bronze folder."""
    folder_names = {
        folder.rpartition("/")[2]
        for prefix in (BRONZE_PREFIX, REWRITE_PREFIX)
        for folder in StoragePath(lake.spark, f"{lake.root}/{prefix}*").matches()
    }
    return [spec for spec in specs if encode_folder_name(spec.name) in folder_names]


def scan_bronze(spark: SparkSession, folder: str, spec: LayerSpec) -> DataFrame:
    """Read all extracts under a folder using the layer's bronze schema."""
    return read_folder(spark, folder, spec.bronze_schema)


def get_extract_folders(
    spark: SparkSession, folder: str, extracts: Iterable[str | None]
) -> list[str]:
    """Return the existing bronze partition paths for the given extract timestamps."""
    partition_values = {
        re.sub(_PUNCTUATION, "", ingest_ts or _UNDATED_EXTRACT)
        for ingest_ts in extracts
    }
    partition_paths = StoragePath(spark, f"{folder}/{_EXTRACT_FOLDER}=*").matches()
    return [
        path for path in partition_paths if path.rpartition("=")[2] in partition_values
    ]


def read_stored_page_paths(
    spark: SparkSession, folder: str, extracts: Iterable[str]
) -> DataFrame:
    """Return distinct page ``file_path`` values, listing only the given extracts' partitions."""
    partition_paths = get_extract_folders(spark, folder, extracts)
    return (
        read_parquet(spark, partition_paths, f"{INGEST_FILE} string")
        .toDF("file_path")
        .distinct()
    )


def register_bronze(
    lake: Lake, spec: LayerSpec, folder: str | None = None
) -> DataFrame:
    """Register a layer's extracts as ``bronze.B_GIS_<LAYER>``, replacing any existing definition.

    Call this again after adding a field. The new column reads as null in older files.
    """
    folder = folder or lake.bronze_folder(spec.name)
    return lake.recreate_table(
        lake.bronze_table(spec.table_name), folder, spec.bronze_schema
    )
