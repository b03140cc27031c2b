"""Bronze maintenance jobs: file compaction and lookup backfills.

Both write a new copy and leave the existing files unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from layerlake.functions.encodings import with_shape_from_wkb
from layerlake.functions.expressions import digest, quoted, string_array_sql
from layerlake.functions.projection import Projection, project_to_plane
from layerlake.operators.execution import materialize_with_metrics
from layerlake.operators.joins import LookupTable
from layerlake.sources.bronze import append_bronze, register_bronze, scan_bronze
from layerlake.sources.files import read_folder
from layerlake.sources.lake import Lake
from layerlake.spatial.lookups import zone_lookup_columns
from layerlake.spec import INGEST_FILE, INGEST_TS, LayerSpec, zone_columns


def compact_bronze(lake: Lake, spec: LayerSpec) -> DataFrame:
    """Compact a layer's bronze files into a few large ones, dropping exact duplicate rows.

    The layer's table switches to the new files only after their row counts are validated, and
    later loads append there. Must not run concurrently with a load. Returns the counts per extract.
    """
    original = scan_bronze(lake.spark, lake.bronze_folder(spec.name), spec)
    if original.inputFiles():
        reader = lake.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        extra_cols = (
            reader.parquet(lake.bronze_folder(spec.name))
            .drop(*original.columns)
            .columns
        )
        if extra_cols:
            raise ValueError(
                f"Compacting {spec.name} would lose its columns {', '.join(extra_cols)}."
            )
    report = None

    def write_and_validate(folder: str) -> None:
        nonlocal report
        # Rebalancing splits a large extract into evenly sized files and keeps a small one in one file.
        append_bronze(original.distinct().hint("rebalance", INGEST_TS), folder)
        counts = _compaction_report(
            original, scan_bronze(lake.spark, folder, spec), spec.key
        )
        report, metrics = materialize_with_metrics(counts, wrong="sum(miscopied)")
        if metrics["wrong"]:
            raise RuntimeError(
                f"The copy of {spec.name} is wrong, so its old files stay in use."
            )

    lake.bronze_rewrites(spec.name).commit(write_and_validate)
    register_bronze(lake, spec)
    return report.drop("miscopied")


def _compaction_report(
    original: DataFrame, compacted: DataFrame, key: str
) -> DataFrame:
    """Compare row counts before and after compaction, matching on object, page and row hash."""
    hash_args = ", ".join(
        f"isnull({name}), {name}" for name in map(quoted, original.columns)
    )
    row_key = [
        f"{INGEST_TS} AS ingest_ts",
        f"{INGEST_FILE} AS page",
        f"{quoted(key)} AS object",
        f"xxhash64({hash_args}) AS hash",
    ]
    combined = original.selectExpr(*row_key, "0 AS copy").union(
        compacted.selectExpr(*row_key, "1 AS copy")
    )
    return (
        combined.groupBy(*combined.columns[:-1])
        .agg(expr("sum(1 - copy) AS before"), expr("sum(copy) AS after"))
        .groupBy("ingest_ts")
        .agg(
            expr("sum(before) AS rows_before"),
            expr("sum(after) AS rows_after"),
            expr("count(DISTINCT if(after > 0, object, NULL)) AS objects"),
            expr("count(DISTINCT if(after > 0, page, NULL)) AS source_files"),
            expr("count_if(before = 0 OR after != 1) AS miscopied"),
        )
    )


def recompute_zone_lookups(
    bronze: DataFrame,
    zones: DataFrame,
    zone_layers: Sequence[str],
    projection: Projection,
) -> DataFrame:
    """Recompute the lookup columns of the given zone layers from each row's ``GEOMWKB``.

    ``projection`` maps the stored coordinates to the zones' planar coordinate system. Missing
    lookup columns are added. Geometries are deduplicated across extracts and measured only once.
    """
    keyed = bronze.selectExpr("*", f"{digest('GEOMWKB')} AS geometry_key")
    geometries = (
        keyed.filter("GEOMWKB IS NOT NULL").select("geometry_key", "GEOMWKB").distinct()
    )
    shapes = project_to_plane(with_shape_from_wkb(geometries, "GEOMWKB"), projection)
    lookups = LookupTable(
        zone_lookup_columns(shapes, "geometry_key", zones, zone_layers)
    )

    lookup_cols = [column.name for column in zone_columns(zone_layers)]
    added_cols = [
        name
        for name in lookup_cols
        if name.upper() not in map(str.upper, bronze.columns)
    ]
    joined = lookups.join(keyed.drop(*lookup_cols), ["geometry_key"], "left")
    return joined.selectExpr(
        *(f"{name} AS {name}" for name in map(quoted, bronze.columns + added_cols))
    )


def backfill_lookups(
    bronze: DataFrame,
    zones: DataFrame,
    zone_layers: Sequence[str],
    projection: Projection,
    folder: str,
) -> DataFrame:
    """Copy a bronze history to a new folder, recomputing the given boundary layers' lookups.

    Returns the backfilled ``codes`` and ``dominant`` for each source row and layer, and
    whether ``dominant`` has ``changed``.
    """
    refreshed = recompute_zone_lookups(bronze, zones, zone_layers, projection)
    append_bronze(refreshed, folder, mode="errorifexists")
    backfilled = read_folder(bronze.sparkSession, folder, refreshed.schema)

    def select_lookups(df: DataFrame, alias: str, **suffixes: str) -> DataFrame:
        def column_or_null(name: str) -> str:
            return (
                quoted(name) if name.upper() in map(str.upper, df.columns) else "NULL"
            )

        layer_fields = (
            ", ".join(
                f"string({column_or_null(layer + suffix)}) AS {field}"
                for field, suffix in suffixes.items()
            )
            for layer in zone_layers
        )
        structs = ", ".join(f"struct({fields})" for fields in layer_fields)
        return df.selectExpr("objectid", "ingest_file", f"array({structs}) AS {alias}")

    new_lookups = select_lookups(backfilled, "new", codes="", dominant="_DOMINANT")
    old_lookups = select_lookups(bronze, "old", dominant="_DOMINANT")
    diff_sql = f"""transform({string_array_sql(zone_layers)}, (layer, n) -> struct(layer AS zone_layer,
        new[n].codes, new[n].dominant, NOT new[n].dominant <=> old[n].dominant AS changed))"""
    return (
        new_lookups.unionByName(old_lookups, allowMissingColumns=True)
        .groupBy("objectid", "ingest_file")
        .agg(expr("max(new) AS new"), expr("max(old) AS old"))
        .selectExpr("objectid", "ingest_file", f"inline({diff_sql})")
    )
