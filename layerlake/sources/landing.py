"""Landing zone: raw page files under ``gis-raw/<layer>/<extract>/`` and their ingestion log.

The log records each file's extract and arrival time, so a load does not have to list the entire
landing zone.
"""

import math

from pyspark.sql import DataFrame

from layerlake.functions.expressions import digest, string_array_sql
from layerlake.operators.execution import materialize_with_metrics, spread
from layerlake.session import session_settings
from layerlake.sources.files import (
    SMALL_BATCHES,
    StoragePath,
    list_files,
    read_folder,
    with_file_text,
    write_text_files,
)
from layerlake.sources.lake import RAW_PREFIX, Lake

LANDED_SCHEMA = """file_path string, layer string, ingest_ts string, landed_at timestamp,
    size bigint, stored_as string"""

# File systems and tools hide names that start with a dot or underscore, and reject some others.
# Such pages are stored under a hashed path; the original file_path is retained for lineage.
_STORED_AS = f"""if(file_path RLIKE '(^|/)(_|[.](?![.]/)|/|$)|:',
    '{RAW_PREFIX}renamed/' || {digest("file_path")}, file_path) AS stored_as"""

# Maximum bytes per read task, and the minimum that justifies the overhead of a task.
_BYTES_PER_TASK = 32 * 2**20
_LEAST_BYTES_PER_TASK = 2**17
_FILES_PER_TASK = 2000


def read_landed_files(lake: Lake) -> DataFrame:
    """Read the landing log, which has one row per landed file."""
    return read_folder(lake.spark, lake.log_folder("landed"), LANDED_SCHEMA)


def land_pages(pages: DataFrame, lake: Lake) -> None:
    """Write each new page's ``body`` to its ``file_path`` and append it to the landing log."""
    size_expr = "bigint(coalesce(octet_length(body), 0)) AS size"
    lineage_cols = ["file_path", "layer", "ingest_ts", "landed_at"]
    pages_with_size = pages.selectExpr(*lineage_cols, size_expr, _STORED_AS, "body")
    written_files = write_text_files(pages_with_size, lake.root, "stored_as", "body")
    new_files = written_files.join(read_landed_files(lake), "file_path", "anti")
    with session_settings(lake.spark, SMALL_BATCHES):
        new_files.write.parquet(lake.log_folder("landed"), mode="append")


def discover_files(lake: Lake) -> None:
    """Append GeoJSON files delivered by external writers to the landing log.

    Each extract folder must be named with its UTC timestamp, e.g. ``20241216T063000Z``,
    and a file must get its ``.geojson`` extension only once it is fully written.
    """
    extract_glob = StoragePath(
        lake.spark, f"{lake.root}/{RAW_PREFIX}*/{'[0-9]' * 8}T{'[0-9]' * 6}Z"
    )
    extract_dirs = ("/".join(path.split("/")[-2:]) for path in extract_glob.matches())
    folders = spread(
        lake.spark.sql(f"SELECT explode({string_array_sql(extract_dirs)}) AS folder")
    )
    files = list_files(folders, f"{lake.root}/{RAW_PREFIX}", "folder")
    path_expr = f"'{RAW_PREFIX}' || folder || '/' || name"
    iso_regex_args = "'(....)(..)(..T..)(..)(..Z)', '$1-$2-$3:$4:$5'"
    discovered = files.filter(
        "endswith(name, '.geojson') AND NOT startswith(name, '.')"
    ).selectExpr(
        f"{path_expr} AS file_path",
        "split_part(folder, '/', 1) AS layer",
        f"regexp_replace(split_part(folder, '/', 2), {iso_regex_args}) AS ingest_ts",
        "modified AS landed_at",
        "size",
        f"{path_expr} AS stored_as",
    )
    new_files = discovered.join(read_landed_files(lake), "file_path", "anti")
    new_files.hint("rebalance").write.parquet(lake.log_folder("landed"), mode="append")


def read_pages(lake: Lake, files: DataFrame) -> DataFrame:
    """Add ``body`` to the given rows of ``read_landed_files``, opening only those files."""
    files_df, metrics = materialize_with_metrics(
        files, files="count(*)", size="coalesce(sum(size), 0)"
    )
    min_tasks = max(
        metrics["size"] / _BYTES_PER_TASK, metrics["files"] / _FILES_PER_TASK, 1
    )
    num_cores = lake.spark.sparkContext.defaultParallelism
    num_tasks = max(
        math.ceil(min_tasks), min(num_cores, metrics["size"] // _LEAST_BYTES_PER_TASK)
    )
    return with_file_text(
        files_df.repartition(num_tasks), lake.root, "stored_as", "body"
    )
