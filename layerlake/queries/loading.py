"""Jobs that load layer descriptors and landed pages into the bronze and silver tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from layerlake.functions import casts
from layerlake.functions.expressions import (
    column,
    matching_names_sql,
    quoted,
    text_literal,
)
from layerlake.functions.json_text import parse_json_sql
from layerlake.operators import page_checks
from layerlake.operators.columns import lowercase_column_names
from layerlake.operators.silver import CastOptions
from layerlake.plans.ingest import RowFilters, ingest_export, ingest_landed
from layerlake.plans.publish import read_silver
from layerlake.plans.refresh import refresh_layers
from layerlake.queries import inputs
from layerlake.session import new_scratch_path
from layerlake.sources import descriptors
from layerlake.sources.bronze import filter_loaded_layers, scan_bronze
from layerlake.sources.lake import Lake
from layerlake.sources.landing import land_pages, read_landed_files, read_pages
from layerlake.sources.pages import explode_page_features, parse_pages, stage_extract
from layerlake.sources.tables import read_table
from layerlake.spec import ZONE_LAYERS


def field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of all parseable descriptor files with bronze and silver names and types."""
    folder = new_scratch_path(spark, "descriptors")
    descriptors.save_descriptor_files(inputs.descriptors(spark, data_dir), folder)
    return descriptors.build_field_catalog(
        descriptors.read_descriptor_files(spark, folder)
    )


def plan_layer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's extract settings, folders and tables, and any validation error."""
    return descriptors.plan_refresh(inputs.descriptors(spark, data_dir))


def stage_extracts(spark: SparkSession, data_dir: str, where: str = "1=1") -> DataFrame:
    """Stage the landed features that match a row filter, with each layer's retained fields."""
    specs = descriptors.build_layer_specs(
        inputs.descriptors(spark, data_dir), readable_suffices=True
    )
    lake = inputs.create_landed_lake(spark, data_dir, specs)
    features = explode_page_features(
        parse_pages(read_pages(lake, read_landed_files(lake)))
    )
    return stage_extract(features, specs.values(), where).selectExpr(
        "file_path",
        "feature_no",
        "layer",
        "ingest_ts",
        "field_values",
        f"{parse_json_sql('geometry', 'type string')}.type AS geometry_type",
    )


def infer_extract_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each layer's property names and types from its landed files."""
    lake = inputs.create_landed_lake(spark, data_dir)
    return page_checks.infer_geojson_schema(read_pages(lake, read_landed_files(lake)))


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed file as valid or malformed, and flag late arrivals and duplicates."""
    return page_checks.audit_pages(inputs.pages(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between landed properties and the layer descriptor, per extract."""
    pages = inputs.pages(spark, data_dir)
    return page_checks.detect_schema_drift(pages, inputs.descriptors(spark, data_dir))


def ingest_table_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the non-spatial PondCounts layer into bronze and return it with SQL-safe column names."""
    spec = inputs.load_layer_spec(spark, data_dir, "PondCounts")
    lake = inputs.create_landed_lake(spark, data_dir, [spec.name])
    ingest_landed(lake, [spec])
    bronze = lowercase_column_names(
        scan_bronze(spark, lake.bronze_folder(spec.name), spec)
    )
    unsafe_names = ["desc", "group", "user", "2040servicearea"]
    return bronze.withColumnsRenamed({name: f"f_{name}" for name in unsafe_names})


def ingest_register_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed asset register into bronze as strings, one extract per monthly export."""
    register_df = read_table(spark, data_dir, "asset_register")
    lake = inputs.create_lake(spark)
    loaded_at = casts.extract_time(column("last_update_ts"))
    return lowercase_column_names(
        ingest_export(register_df, "AssetRegister", lake, loaded_at, "input_file")
    )


def ingest_spatial_layers(
    spark: SparkSession, data_dir: str, zone_layers: Sequence[str] = ZONE_LAYERS
) -> DataFrame:
    """Load all spatial layers into bronze and return their lineage, geometry and lookup columns."""
    places = inputs.places(spark, data_dir, zone_layers)
    conventions = descriptors.Conventions(zone_layers=places.zone_layers)
    specs = descriptors.build_layer_specs(
        inputs.descriptors(spark, data_dir), conventions=conventions
    )
    spatial_specs = {name: spec for name, spec in specs.items() if spec.spatial}
    lake = inputs.create_landed_lake(spark, data_dir, spatial_specs)
    ingest_landed(lake, spatial_specs.values(), places)
    loaded_specs = (
        filter_loaded_layers(lake, spatial_specs.values())
        or list(spatial_specs.values())[:1]
    )
    layer_dfs = [
        scan_bronze(spark, lake.bronze_folder(spec.name), spec).selectExpr(
            f"{text_literal(spec.name)} AS layer",
            f"{quoted(spec.key)} AS objectid",
            *spec.bronze_schema.names[len(spec.fields) :],
        )
        for spec in loaded_specs
    ]
    return lowercase_column_names(reduce(DataFrame.union, layer_dfs))


def refresh_all_layers(
    spark: SparkSession,
    data_dir: str,
    layers: Sequence[str] | None = None,
    root: str | None = None,
    filters: RowFilters | None = None,
    zone_layers: Sequence[str] = ZONE_LAYERS,
    options: CastOptions = CastOptions(),
) -> DataFrame:
    """Refresh bronze and silver for all or selected layers and return a per-layer report.

    If ``root`` is given, update the lake at that path instead of creating a new one.
    """
    places = inputs.places(spark, data_dir, zone_layers)
    lake = Lake(spark, root) if root else inputs.create_lake(spark)
    land_pages(inputs.pages(spark, data_dir, layers), lake)
    descriptors_df = inputs.descriptors(spark, data_dir)
    return refresh_layers(
        lake, descriptors_df, places, layers, options, filters=filters
    )


def refresh_spatial_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the Lawns polygon layer from landed files and return its main silver columns."""
    spec = inputs.load_layer_spec(spark, data_dir, "Lawns")
    lake = inputs.create_lake(spark)
    refresh_all_layers(spark, data_dir, [spec.name], lake.root)
    output_cols = """objectid status park_code gisobjid size globalid description editdate mow_height
        ingest_ts ingest_file x y longitude latitude length area geomtype
        council2021 council2021_dominant censustract2020 censustract2020_dominant geom_park_code
        geom_park_code_dominant geom_park_code_nearest geom_park_code_nearestdistance""".split()
    return lowercase_column_names(read_silver(lake, spec).selectExpr(*output_cols))


def refresh_configured_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh active fountains, larger lawns and all footpaths, keeping UTC offsets.

    Zone lookups use the district layers only. Returns each silver row's dates, selected lookup
    columns, its matched boundary layers, and the row count of its layer's bronze table.
    """
    filters = {
        "Fountains": "STATUS = 'Active'",
        "Lawns": casts.cast_decimal_wide(column("SIZE_")) >= 10,
    }
    layers = [*filters, "Footpaths"]
    districts = tuple(inputs.DISTRICT_LAYERS)
    lake = inputs.create_lake(spark)
    options = CastOptions(keep_offset=True)
    report = refresh_all_layers(
        spark, data_dir, layers, lake.root, filters, districts, options
    )
    bronze_row_counts = dict(report.select("layer", "bronze_rows").collect())

    output_cols = """objectid creationdate creationdate_utc_offset editdate editdate_utc_offset ingest_ts
        ingest_file council2021_dominant censustract2020 geom_park_code_nearest""".split()
    matched_layers_sql = matching_names_sql(
        {name: f"{name} IS NOT NULL" for name in sorted(districts)}
    )
    conventions = descriptors.Conventions(zone_layers=districts)
    specs = descriptors.build_layer_specs(
        inputs.descriptors(spark, data_dir), layers, conventions
    )
    layer_dfs = [
        read_silver(lake, spec, options).selectExpr(
            f"{text_literal(name)} AS layer",
            *output_cols,
            f"nullif({matched_layers_sql}, '') AS matched_layers",
            f"{bronze_row_counts[name]}L AS bronze_rows",
        )
        for name, spec in specs.items()
    ]
    return lowercase_column_names(reduce(DataFrame.union, layer_dfs))
