"""Overlay and topology jobs for boundary layers and parks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from layerlake.functions.encodings import with_wkb
from layerlake.functions.geojson import to_geojson, filter_usable_shapes
from layerlake.functions.measures import with_area, with_length
from layerlake.operators.execution import checkpointed
from layerlake.queries import inputs
from layerlake.spatial import areas, topology
from layerlake.spatial.coverage import coverage_within_distance
from layerlake.spatial.cutting import dissolve
from layerlake.spatial.grid import rounded_measure
from layerlake.spatial.lookups import parse_park_shapes, parse_zone_shapes

TRACTS = "CENSUSTRACT2020"
QUARTER_MILE_FT = 1320

# Chosen to cover the slivers seen in the agency's boundaries, which are up to 35 feet wide.
# For other boundaries, pass the positional error of their source as the tolerance.
SLIVER_WIDTH_FT = 40


def tract_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an area-weighted crosswalk between the 2010 and 2020 census tracts."""
    zones_df = inputs.zones(spark, data_dir)
    tracts_2010_df = parse_zone_shapes(zones_df, ["CENSUSTRACT2010"])
    tracts_2020_df = parse_zone_shapes(zones_df, [TRACTS])
    return areas.build_crosswalk(tracts_2010_df, tracts_2020_df).toDF(
        "code_2010", "code_2020", "area_sqft", "share_of_2010", "share_of_2020"
    )


def apportion_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate district, beat and reserve populations by areal interpolation from tracts."""
    zones_df = parse_zone_shapes(inputs.zones(spark, data_dir))
    is_tract = col("zone_layer") == TRACTS
    totals_df = areas.apportion(
        zones_df.filter(is_tract), "population", zones_df.filter(~is_tract)
    )
    return totals_df.selectExpr(
        "* EXCEPT (total)", f"{rounded_measure('total')} AS residents"
    )


def park_access_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each census tract's area share and population within a quarter mile of a park."""
    tracts_df = parse_zone_shapes(inputs.zones(spark, data_dir), [TRACTS])
    parks_df = parse_park_shapes(inputs.parks(spark, data_dir))
    return (
        tracts_df.groupBy("code")
        .agg(expr("coalesce(sum(population), 0) AS population"))
        .join(
            coverage_within_distance(tracts_df, "code", parks_df, QUARTER_MILE_FT),
            "code",
            "left",
        )
        .selectExpr(
            "code", "population", "least(coalesce(share, 0d), 1d) AS served_share"
        )
        .selectExpr("*", "population * served_share AS served_residents")
    )


def zone_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjacent zones within each layer and the length of their shared border."""
    borders_df = topology.compute_shared_borders(
        parse_zone_shapes(inputs.zones(spark, data_dir))
    )
    rounded_df = borders_df.selectExpr(
        "* EXCEPT (border)", f"{rounded_measure('border')} AS border_ft"
    )
    return rounded_df.filter("border_ft > 0")


def zone_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping zones within each layer, which would give a feature multiple matches."""
    zones_df = parse_zone_shapes(inputs.zones(spark, data_dir))
    overlaps_df = areas.find_overlaps_within_layer(zones_df, "zone_layer", "code")
    return overlaps_df.filter(areas.meets_min_area("area_sqft", 1))


def repair_zone_topology(
    spark: SparkSession, data_dir: str, tolerance_ft: float = SLIVER_WIDTH_FT
) -> DataFrame:
    """Snap adjacent zones to remove slivers and gaps, and return them with change metrics.

    The first five columns match the boundary table schema, so the result can be used for lookups.
    Rows without usable geometry pass through unchanged.
    """
    zones_df = inputs.zones(spark, data_dir)
    shapes_df = checkpointed(
        with_area(filter_usable_shapes(zones_df, "Polygon"), "area_before")
    )
    repaired_df = (
        topology.snap_neighbours(shapes_df, tolerance_ft)
        .join(shapes_df.select("zone_id", "geomtype", "area_before"), "zone_id")
        .transform(with_area)
        .withColumn("repaired", when(expr("moved + added > 0"), to_geojson()))
    )
    return zones_df.join(repaired_df, "zone_id", "left").selectExpr(
        "zone_id",
        "zone_layer",
        "code",
        "population",
        "coalesce(repaired, geometry) AS geometry",
        "moved AS moved_positions",
        "added AS added_positions",
        "max_shift AS max_shift_ft",
        "area_before AS area_before_sqft",
        "area AS area_after_sqft",
    )


def dissolve_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve each park's units into one geometry and compute its area and perimeter."""
    dissolved_df = dissolve(
        parse_park_shapes(inputs.parks(spark, data_dir)), "unit_id", by="park_code"
    )
    measured_df = with_length(with_area(dissolved_df, "area_sqft"), "perimeter_ft")
    return with_wkb(measured_df, "outline_wkb").drop("geomtype", "parts")
