"""Jobs for current assets, their inspections and the maintenance system's asset register."""

from pyspark.sql import DataFrame, SparkSession

from layerlake.operators import assets, hierarchy, register
from layerlake.operators.columns import lowercase_column_names
from layerlake.operators.silver import typed_projection
from layerlake.plans.merge import upsert_new_loads
from layerlake.queries import inputs
from layerlake.session import new_scratch_path
from layerlake.sources.tables import read_table
from layerlake.sources.versions import VersionedTable
from layerlake.spatial.lookups import build_zone_index

# Maps each boundary layer to the register column holding its manually entered district code.
ENTERED_DISTRICTS = {
    "COUNCIL2021": "councilmanicdistrict",
    "LEGISLATIVE2022": "legislativedistrict",
}


def asset_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current assets by management region, area and park, with subtotals."""
    return assets.rollup_by_management_area(inputs.read_current_assets(spark, data_dir))


def latest_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current asset's latest inspection, flagging assets not inspected after 2023."""
    assets_df = inputs.read_current_assets(spark, data_dir).select(
        "objectid", "globalid"
    )
    visits_df = assets.inspections_to_visits(
        inputs.read_current_inspections(spark, data_dir)
    )
    return assets.with_last_inspection(
        assets_df, visits_df, "2024-01-01T00:00:00Z"
    ).drop("globalid")


def inspection_asset_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current inspection to its asset's state as of the inspection time."""
    visits_df = assets.inspections_to_visits(
        inputs.read_current_inspections(spark, data_dir)
    )
    history_df = inputs.read_asset_history(spark, data_dir)
    return assets.with_asset_as_of(visits_df, history_df, "status", "size_").selectExpr(
        "inspection_id",
        "inspected_at",
        "asset.objectid AS asset_objectid",
        "asset.ingest_ts AS asset_ts",
        "asset.status AS asset_status",
        "asset.size_ AS asset_size",
    )


def upsert_asset_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current register by upserting its monthly exports into a stored table."""
    table = VersionedTable(spark, new_scratch_path(spark, "register"))
    register_df = upsert_new_loads(read_table(spark, data_dir, "asset_register"), table)
    output_cols = "code lastsaved updatecount status parent gisobjid asset_value input_file first_loaded"
    return register_df.select(*output_cols.split())


def register_gis_join(
    spark: SparkSession, data_dir: str, prefixes: tuple[str, str] = ("EAM", "GIS")
) -> DataFrame:
    """Join register records to GIS features, write the wide table and return its main columns."""
    spec = inputs.load_layer_spec(spark, data_dir, "ParkAssets")
    silver_df = typed_projection(inputs.read_current_assets(spark, data_dir), spec)
    register_df = inputs.read_register_records(spark, data_dir)
    joined_df = register.join_register_to_map(register_df, silver_df, prefixes)
    common_cols = "category location_name owner parent status subcategory commiss withdraw".split()
    source_cols = (
        ["code", "gisobjid", "descr", *common_cols, "asset_value"],
        ["objectid", "gisobjid", *common_cols, "geomwkt"],
    )
    output_cols = [
        f"{prefix}_{name}"
        for prefix, names in zip(prefixes, source_cols)
        for name in names
    ]
    return lowercase_column_names(
        inputs.write_and_read_back(joined_df, "register-map").selectExpr(*output_cols)
    )


def reconcile_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each register-to-GIS link as unmatched, duplicated, conflicting or consistent."""
    return register.reconcile_links(
        inputs.read_register_records(spark, data_dir),
        inputs.read_current_assets(spark, data_dir),
        compared=["category", "status", "subcategory"],
    )


def link_register_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unlinked register assets to unlinked GIS features of the same type within 50 ft."""
    register_df = inputs.read_register_records(spark, data_dir)
    return register.suggest_links(
        register_df, inputs.read_current_assets(spark, data_dir), radius_ft=50
    )


def register_district_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the register's manually entered districts against the current boundaries."""
    district_index = build_zone_index(
        inputs.zones(spark, data_dir), list(ENTERED_DISTRICTS)
    )
    register_df = inputs.read_register_records(spark, data_dir)
    return register.check_districts(register_df, district_index, ENTERED_DISTRICTS)


def asset_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the root of each register record, flagging missing parents and cycles."""
    return hierarchy.resolve_roots(inputs.read_register_records(spark, data_dir))


def hierarchy_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the value of each site or asset and all of its descendants."""
    nodes_df = inputs.read_register_records(spark, data_dir).selectExpr(
        "code",
        "parent",
        "1L AS members",
        "coalesce(asset_value, 0) AS total_value",
        "bigint(asset_value IS NULL) AS unvalued",
    )
    return hierarchy.compute_subtree_totals(
        nodes_df, ["members", "total_value", "unvalued"]
    ).selectExpr(
        "code",
        "members - 1 AS descendants",
        "CAST(total_value AS decimal(24,2)) AS total_value",
        "unvalued",
    )
