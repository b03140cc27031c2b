"""Exactly-once ingestion of landed pages into bronze.

All rows of a page are written to one Parquet file, so each page is loaded atomically.
Loads are idempotent: pages already in bronze are skipped, so rerunning completes an interrupted
load and nothing ever has to be deleted.
"""

import math
from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, expr, monotonically_increasing_id

from layerlake.functions.encodings import with_wkb, with_wkt
from layerlake.functions.expressions import digest, quoted
from layerlake.functions.geojson import filter_usable_shapes
from layerlake.functions.measures import with_area, with_length, with_xy
from layerlake.functions.projection import project_to_plane, with_lonlat
from layerlake.operators.columns import (
    to_bronze_strings,
    drop_ignored,
    add_lineage_columns,
)
from layerlake.operators.execution import (
    checkpointed,
    run_concurrently,
    materialize_with_metrics,
    scratch_table,
    temporary_folder,
)
from layerlake.operators.joins import LookupTable
from layerlake.sources.bronze import (
    append_bronze,
    filter_loaded_layers,
    read_stored_page_paths,
)
from layerlake.sources.files import read_folder, read_parquet
from layerlake.sources.lake import Lake
from layerlake.sources.landing import read_landed_files, read_pages
from layerlake.sources.pages import (
    field_text_exprs,
    filter_features,
    explode_page_features,
    parse_pages,
)
from layerlake.spatial.lookups import PlaceIndex
from layerlake.spec import INGEST_FILE, INGEST_TS, LayerSpec

_PAGE_SCHEMA = "file_path string, layer string, ingest_ts string"
FINISHED_SCHEMA = f"{_PAGE_SCHEMA}, outcome string"
QUARANTINE_SCHEMAS = {
    "files": f"{_PAGE_SCHEMA}, verdict string",
    "geometries": f"{_PAGE_SCHEMA}, feature_no int, geometry string",
}

# Optional per-layer predicates that a feature must satisfy to be loaded. See ``filter_features``.
RowFilters = Mapping[str, Column | str]

_FEATURES_PER_WRITER = 20_000

# Most geometries repeat across extracts, so each distinct one is measured once, keyed by its hash.
_GEOMETRY_KEY = f"{digest('geometry')} AS geometry_key"


def compute_geometry_columns(
    geometries: DataFrame, place_index: PlaceIndex, key: str, *extra_cols: str
) -> DataFrame:
    """Compute the geometry and lookup columns for each usable GeoJSON ``geometry``.

    ``key`` and ``extra_cols`` are passed through. WKB and WKT keep the source coordinates;
    everything else is computed in the planar projection of ``place_index``.
    """
    encoded = with_wkt(
        with_wkb(filter_usable_shapes(geometries.select(key, *extra_cols, "geometry")))
    )
    # Every segment and match of a shape carries its key, so use a compact numeric surrogate key.
    numbered = encoded.withColumn("_shape_no", monotonically_increasing_id())
    planar = checkpointed(project_to_plane(numbered, place_index.projection))
    measures = with_lonlat(
        with_length(with_area(with_xy(planar))), place_index.projection
    )
    lookups = place_index.lookups(planar, "_shape_no")
    return measures.drop("parts").join(lookups, "_shape_no", "left").drop("_shape_no")


def ingest_table(features: DataFrame, spec: LayerSpec, *extra_cols: str) -> DataFrame:
    """Convert page features to bronze rows: fields as strings, lineage, then ``extra_cols``."""
    lineage = [f"file_path AS {INGEST_FILE}", f"ingest_ts AS {INGEST_TS}"]
    return features.selectExpr(*field_text_exprs(spec), *lineage, *extra_cols)


def ingest_features(
    features: DataFrame, spec: LayerSpec, geometry_lookup: LookupTable
) -> DataFrame:
    """Convert features as ``ingest_table`` does and join their geometry columns by geometry hash.

    ``geometry_lookup`` holds the output of ``compute_geometry_columns``. If it has a ``_layers``
    column, a shuffle join moves only this layer's geometries.
    """

    def filter_to_layer(df: DataFrame) -> DataFrame:
        if geometry_lookup.is_small or "_layers" not in df.columns:
            return df
        return df.filter(array_contains("_layers", spec.name))

    keyed = ingest_table(features, spec, _GEOMETRY_KEY)
    joined = geometry_lookup.join(
        keyed, ["geometry_key"], "left", lambda df: filter_to_layer(df).drop("_layers")
    )
    column_names = map(quoted, spec.bronze_schema.names)
    bronze = joined.selectExpr(*(f"{name} AS {name}" for name in column_names))
    # A shuffle join spreads a page's rows across partitions, so repartition by source file.
    return bronze if geometry_lookup.is_small else bronze.repartition(INGEST_FILE)


def ingest_export(
    export: DataFrame,
    layer: str,
    lake: Lake,
    ingest_ts: Column | str,
    ingest_file: str = "_metadata.file_path",
) -> DataFrame:
    """Append typed rows to a layer's bronze history and return the full history.

    For sources that deliver tables rather than pages; ``add_lineage_columns`` adds the lineage.
    Source files already loaded for the same extract are skipped, so rerunning completes an extract
    that arrived in parts.
    """
    column_names = [*drop_ignored(export).columns, INGEST_FILE, INGEST_TS]
    bronze = to_bronze_strings(
        add_lineage_columns(export, ingest_ts, ingest_file), column_names
    )
    folder = lake.bronze_folder(layer)
    source_key = f"struct({INGEST_FILE}, {INGEST_TS}) AS _source"
    loaded_files = LookupTable(
        read_folder(lake.spark, folder, bronze.schema).selectExpr(source_key).distinct()
    )
    new_rows = loaded_files.join(
        bronze.selectExpr("*", source_key), ["_source"], "anti"
    )
    append_bronze(new_rows.drop("_source"), folder)
    return read_folder(lake.spark, folder, bronze.schema)


def append_pages(
    pages: DataFrame,
    specs: Iterable[LayerSpec],
    lake: Lake,
    place_index: PlaceIndex | None = None,
    filters: RowFilters | None = None,
) -> DataFrame:
    """Append page features to their layers' bronze folders, skipping pages already loaded.

    Unreadable pages and unusable geometries are quarantined. Without ``place_index``, spatial
    layers get only attributes and lineage. A layer without a filter keeps all its features.
    Returns the finished pages with their ``outcome``. A readable page of a layer that has no spec
    stays pending, so it can still be loaded once the layer's descriptor is fixed.
    """
    with temporary_folder(lake.spark, "pages") as folder:
        return _PageBatch(pages, folder, lake, filters or {}).load(
            list(specs), place_index
        )


class _PageBatch:
    """A batch of pages, parsed once and staged in a scratch table partitioned by layer."""

    def __init__(self, pages: DataFrame, folder: str, lake: Lake, filters: RowFilters):
        self.lake, self.filters = lake, filters
        self.pages, self.stats = materialize_with_metrics(
            parse_pages(pages).select(
                "file_path", "ingest_ts", "verdict", "features", "layer"
            ),
            partial(scratch_table, partition_by=["layer"], folder=folder),
            filled="collect_set(if(size(features) > 0, layer, NULL))",
            extracts="collect_set(ingest_ts)",
            unreadable="count_if(verdict != 'ok')",
            features="sum(array_size(features))",
        )

    def load(self, specs: list[LayerSpec], place_index: PlaceIndex | None) -> DataFrame:
        nonempty_specs = [spec for spec in specs if spec.name in self.stats["filled"]]
        spatial_specs = [spec for spec in nonempty_specs if spec.spatial]
        geometry_lookup = (
            self.locate(spatial_specs, place_index)
            if spatial_specs and place_index
            else None
        )

        has_spec = col("layer").isin([spec.name for spec in specs])
        outcomes = self.pages.filter(has_spec | expr("verdict != 'ok'")).selectExpr(
            "file_path",
            "layer",
            "ingest_ts",
            "if(verdict = 'ok', 'loaded', 'quarantined') outcome",
        )
        jobs = [
            partial(self.append, spec, geometry_lookup if spec.spatial else None)
            for spec in nonempty_specs
        ]
        if self.stats["unreadable"]:
            jobs.append(
                partial(self.set_aside, self.pages.filter("verdict != 'ok'"), "files")
            )
        if geometry_lookup:
            unusable = geometry_lookup.join(
                self.geometries(spatial_specs), ["geometry_key"], "anti"
            )
            jobs.append(partial(self.set_aside, unusable, "geometries"))
        return run_concurrently(
            self.lake.spark, [*jobs, partial(checkpointed, outcomes)]
        )[-1]

    def features(self, pages: DataFrame, spec: LayerSpec) -> DataFrame:
        features = explode_page_features(pages)
        condition = self.filters.get(spec.name)
        return (
            features
            if condition is None
            else filter_features(features, spec, condition)
        )

    def geometries(self, specs: list[LayerSpec]) -> DataFrame:
        unfiltered_layers = [
            spec.name for spec in specs if spec.name not in self.filters
        ]
        feature_dfs = [
            explode_page_features(
                self.pages.filter(col("layer").isin(unfiltered_layers))
            )
        ] + [
            self.features(self.pages.filter(col("layer") == spec.name), spec)
            for spec in specs
            if spec.name in self.filters
        ]
        return (
            reduce(DataFrame.union, feature_dfs)
            .drop("properties")
            .selectExpr("*", _GEOMETRY_KEY)
        )

    def locate(self, specs: list[LayerSpec], place_index: PlaceIndex) -> LookupTable:
        grouped = self.geometries(specs).groupBy("geometry")
        distinct = grouped.agg(expr("collect_set(layer) AS _layers")).selectExpr(
            "*", _GEOMETRY_KEY
        )
        return LookupTable(
            compute_geometry_columns(distinct, place_index, "geometry_key", "_layers")
        )

    def append(self, spec: LayerSpec, geometry_lookup: LookupTable | None) -> None:
        folder = self.lake.bronze_folder(spec.name)
        loaded_paths = read_stored_page_paths(
            self.lake.spark, folder, self.stats["extracts"]
        )
        new_pages = self.pages.filter(col("layer") == spec.name).join(
            loaded_paths, "file_path", "anti"
        )
        # Scale the partition count to the load size to avoid writing many small files.
        num_partitions = math.ceil(self.stats["features"] / _FEATURES_PER_WRITER)
        features = self.features(new_pages.coalesce(num_partitions), spec)
        bronze = (
            ingest_features(features, spec, geometry_lookup)
            if geometry_lookup
            else ingest_table(features, spec)
        )
        append_bronze(bronze, folder)

    def set_aside(self, df: DataFrame, kind: str) -> None:
        existing = quarantined(self.lake, kind).filter(
            col("ingest_ts").isin(self.stats["extracts"])
        )
        new_rows = df.join(existing, "file_path", "anti").select(*existing.columns)
        new_rows.repartition("file_path").write.parquet(
            self.lake.quarantine_folder(kind), "append"
        )


def quarantined(lake: Lake, kind: str) -> DataFrame:
    """Read the quarantined unreadable 'files' or unusable 'geometries', each recorded once."""
    return read_folder(
        lake.spark, lake.quarantine_folder(kind), QUARANTINE_SCHEMAS[kind]
    )


def read_finished_files(lake: Lake) -> DataFrame:
    """Read the persistent log of files that need no reprocessing, each with its ``outcome``."""
    return read_folder(lake.spark, lake.log_folder("finished"), FINISHED_SCHEMA)


def read_pending_pages(lake: Lake, layers: Iterable[str] | None = None) -> DataFrame:
    """Read the landed files not yet logged as finished, with their body, for all or some layers."""
    files = read_landed_files(lake)
    if layers is not None:
        files = files.filter(col("layer").isin(list(layers)))
    return read_pages(lake, files.join(read_finished_files(lake), "file_path", "anti"))


def record_finished(outcomes: DataFrame, lake: Lake) -> None:
    """Log the outcomes returned by ``append_pages`` so that later runs skip those files."""
    outcomes.hint("rebalance").write.parquet(lake.log_folder("finished"), mode="append")


def ingest_landed(
    lake: Lake,
    specs: Iterable[LayerSpec],
    place_index: PlaceIndex | None = None,
    filters: RowFilters | None = None,
) -> None:
    """Incrementally load the given layers' files that have landed since the last completed run."""
    specs = list(specs)
    pages = read_pending_pages(lake, [spec.name for spec in specs])
    record_finished(append_pages(pages, specs, lake, place_index, filters), lake)


def build_load_report(lake: Lake, specs: Iterable[LayerSpec]) -> DataFrame:
    """Return every finished file with ``bronze_rows``, its actual row count in bronze."""
    folders = [
        lake.bronze_folder(spec.name) for spec in filter_loaded_layers(lake, specs)
    ]
    lineage = read_parquet(lake.spark, folders, f"{INGEST_FILE} string")
    row_counts = lineage.groupBy(INGEST_FILE).count().toDF("file_path", "bronze_rows")
    return (
        read_finished_files(lake)
        .join(row_counts, "file_path", "left")
        .fillna({"bronze_rows": 0})
    )
