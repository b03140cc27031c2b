"""Schemas and readers for the agency's input tables, each a Parquet file or directory."""

import math

from pyspark.sql import DataFrame, SparkSession

from layerlake.functions.expressions import quoted
from layerlake.sources.files import StoragePath
from layerlake.spec import spatial_columns

ASSET_ATTRIBUTES = """
    objectid status class category subcategory park_name park_code location_name location_code
    trail_name gisobjid material size_ mgmt_area mgmt_region withdraw globalid description owner
    manager ada_compliant ada_accessible historic cluster_id commiss created_date updated_date
    created_user updated_user parent latest_qaqc asset""".split()

# Each table's columns in order, as name or name:type. The type defaults to string.
_COLUMNS = {
    "layer_descriptors": "layer url descriptor_json".split(),
    "extract_files": "file_path layer ingest_ts landed_at:timestamp body".split(),
    "map_features": """feature_id:bigint layer objectid:bigint park_code category status
        edited_at:timestamp geometry""".split(),
    "zone_boundaries": "zone_id:bigint zone_layer code population:int geometry".split(),
    "park_units": "unit_id:bigint park_code park_name park_type geometry".split(),
    "bronze_assets": [
        *ASSET_ATTRIBUTES,
        "ingest_file",
        "ingest_ts",
        *(
            f"{column.name.lower()}:{column.type.simpleString()}"
            for column in spatial_columns()
        ),
    ],
    "bronze_inspections": """objectid globalid asset_guid park_code rating defect_count
        minutes_spent tag_serial repair_cost size_ tilt inspected_date last_updated_date
        created_user notes signature shape ingest_file ingest_ts""".split(),
    "asset_register": """code lastsaved:timestamp obtype obtypedesc obrtype descr class classdesc
        category categorydesc location_code parent manufact mrc mrcdesc owner ownerdesc serialno
        status statusdesc rstatus commiss:timestamp withdraw:timestamp record_no asset_group
        asset_user production primaryuom acd notused manufactmodel asset_value:decimal(14,2) rstate
        updated:timestamp updatedby person updatecount:int gisobjid gislayer xlocation:double
        ylocation:double georef fixed_assetid subcategory location_name ada_compliant asset_tag
        asset_coordinator asset_type physical_location access_location ada_accessible ada_candidate
        historic historic_permit historic_archeasement potential_archsite region yearbuilt:int
        laststatusupdate:timestamp xcoordinate:double ycoordinate:double created:timestamp
        latestinstalldate:timestamp latestreceiptdate:timestamp parkcounted pesticidefree
        servicearea2040 accountunitcip activityaccountcip accountcodeparts accountcodeservice
        ecap_pk councilmanicdistrict legislativedistrict fielddimensions rectordiam overlaytype
        input_file last_update_ts:timestamp""".split(),
}
TABLES = tuple(_COLUMNS)

# A scan below _SCAN_BYTES_PER_CORE may leave cores idle. _PARSE_BYTES_PER_TASK is enough input
# to justify a separate parsing task.
_SCAN_BYTES_PER_CORE = 32 * 2**20
_PARSE_BYTES_PER_TASK = 48 * 2**10


def table_schema(name: str) -> str:
    """Return a table's schema as a DDL string."""
    columns = (entry.partition(":") for entry in _COLUMNS[name])
    return ", ".join(
        f"{quoted(column)} {data_type or 'string'}" for column, _, data_type in columns
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(table_schema(name)).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table like ``read_table``, partitioned for downstream JSON parsing.

    Parsing costs far more than scanning, so a table too small to give every core an input split
    is repartitioned first. Large tables are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = StoragePath(spark, f"{data_dir}/{name}.parquet").size()
    num_tasks = min(num_cores, math.ceil(size_bytes / _PARSE_BYTES_PER_TASK))
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_cores * _SCAN_BYTES_PER_CORE
        else df
    )
