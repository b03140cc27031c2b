"""Operators that reconcile the maintenance system's asset register with GIS map data."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit

from layerlake.functions.expressions import matching_names_sql, text_literal
from layerlake.functions.measures import is_finite_position
from layerlake.functions.text import folded, parse_link_number
from layerlake.operators.columns import prefix_columns
from layerlake.operators.execution import checkpointed, run_concurrently
from layerlake.operators.joins import LookupTable
from layerlake.operators.snapshot import greatest_per_key
from layerlake.spatial.index import PolygonIndex
from layerlake.spatial.overlay import point_zone_join
from layerlake.spatial.proximity import PointIndex

# Order by save time rather than load time, because a later export may repeat an old version.
VERSION_ORDER = ["lastsaved", "input_file"]


def get_current_records(register: DataFrame) -> DataFrame:
    """Return the most recently saved record for each code."""
    return greatest_per_key(register, ["code"], VERSION_ORDER)


def prefixed_join(
    left: DataFrame,
    right: DataFrame,
    on: tuple[Column, Column],
    prefixes: tuple[str, str],
    how: str = "full",
) -> DataFrame:
    """Inner, left or full join two tables on one key each, naming columns ``<prefix>_<column>``.

    A full join is built as a left join plus the unmatched right rows. Unlike Spark's native
    full outer join, both parts can spread a skewed or null key over many tasks.
    """

    def prepare_side(df: DataFrame, key: Column, prefix: str) -> DataFrame:
        prefixed = prefix_columns(df.withColumn("_key", key), prefix)
        return prefixed.withColumnRenamed(f"{prefix}__key", "_key")

    left_df, right_df = map(prepare_side, (left, right), on, prefixes)
    if how != "full":
        right_lookup = LookupTable(right_df)
        return right_lookup.join(right_lookup.prepared(left_df), ["_key"], how).drop(
            "_key"
        )
    materialize_jobs = [partial(checkpointed, left_df), partial(LookupTable, right_df)]
    left_df, right_lookup = run_concurrently(left.sparkSession, materialize_jobs)
    unmatched = LookupTable(left_df.select("_key").distinct()).join(
        right_lookup.rows, ["_key"], "anti"
    )
    left_joined = right_lookup.join(left_df, ["_key"], "left")
    return left_joined.unionByName(unmatched, allowMissingColumns=True).drop("_key")


def join_register_to_map(
    records: DataFrame, silver: DataFrame, prefixes: tuple[str, str]
) -> DataFrame:
    """Full outer join register records to silver map objects on ``gisobjid``."""
    join_key = expr(r"try_cast(regexp_substr(gisobjid, '^[0-9]+\\z') AS int)")
    return prefixed_join(records, silver, (join_key, col("gisobjid")), prefixes)


def reconcile_links(
    records: DataFrame, assets: DataFrame, compared: Sequence[str]
) -> DataFrame:
    """Return each link's row count on both sides, its ``verdict`` and its ``differing`` columns.

    The sides are unioned and aggregated rather than joined, so a link shared by many rows
    doesn't cause a many-to-many fan-out.
    """

    def normalize_side(df: DataFrame, in_register: bool) -> DataFrame:
        values = array(*map(folded, compared))
        normalized = df.select(parse_link_number("gisobjid"), lit(in_register), values)
        return normalized.toDF("gisobjid", "in_register", "texts").filter(
            "gisobjid IS NOT NULL"
        )

    verdict = """CASE WHEN register_rows = 0 THEN 'map_only' WHEN map_rows = 0 THEN 'register_only'
        WHEN register_rows > 1 OR map_rows > 1 THEN 'ambiguous'
        WHEN low != high THEN 'differs' ELSE 'agrees' END"""
    diff_sql = matching_names_sql(
        {name: f"NOT low[{i}] <=> high[{i}]" for i, name in enumerate(compared)}
    )
    return (
        normalize_side(records, True)
        .union(normalize_side(assets, False))
        .groupBy("gisobjid")
        .agg(
            expr("int(count_if(in_register)) AS register_rows"),
            expr("int(count_if(NOT in_register)) AS map_rows"),
            expr("min(texts) AS low"),
            expr("max(texts) AS high"),
        )
        .selectExpr("*", f"{verdict} AS verdict")
        .selectExpr(
            "* EXCEPT (low, high)",
            f"if(verdict = 'differs', {diff_sql}, NULL) AS differing",
        )
    )


def suggest_links(records: DataFrame, assets: DataFrame, radius_ft: float) -> DataFrame:
    """Return the candidate count and nearest candidate for each unlinked register asset.

    A candidate is an unlinked map object of the same category within the radius. Both sides are
    deduplicated by position first, so a default position shared by many rows is searched once.
    """
    position_keys = ["category", "x", "y"]
    normalized_cols = {
        "link": parse_link_number("gisobjid"),
        "category": folded("category"),
    }
    records = checkpointed(
        records.withColumns(normalized_cols).selectExpr(
            "code", "obtype", "link", "category", "xcoordinate AS x", "ycoordinate AS y"
        )
    )
    map_objects = assets.withColumns(normalized_cols).filter(is_finite_position())
    unlinked_objects = (
        LookupTable(records.select("link").distinct())
        .join(map_objects.select("link", "objectid", *position_keys), ["link"], "anti")
        .groupBy(*position_keys)
        .agg(expr("count(*) AS objects"), expr("min(bigint(objectid)) AS objectid"))
    )
    unlinked_records = records.filter("obtype = 'A' AND link IS NULL")
    candidates = LookupTable(
        PointIndex(unlinked_objects, radius_ft)
        .near(
            unlinked_records.filter(is_finite_position())
            .select(*position_keys)
            .distinct(),
            on=["category"],
        )
        .groupBy(*position_keys)
        .agg(
            expr("sum(other_objects) AS objects"),
            expr("min(struct(distance, other_objectid)) AS nearest"),
        )
    )
    return candidates.join(unlinked_records, position_keys, "left").selectExpr(
        "code",
        "int(coalesce(objects, 0)) AS candidates",
        "string(nearest.other_objectid) AS objectid",
        "nearest.distance AS distance_ft",
    )


def check_districts(
    records: DataFrame, zones: PolygonIndex, layer_columns: Mapping[str, str]
) -> DataFrame:
    """Validate manually entered district codes against the zones that contain each record.

    ``layer_columns`` maps each zone layer to the column that holds its entered code.
    """
    points = records.filter(
        "xcoordinate IS NOT NULL AND ycoordinate IS NOT NULL"
    ).selectExpr(
        "code", "xcoordinate AS x", "ycoordinate AS y", *layer_columns.values()
    )
    stack_args = ", ".join(
        f"{text_literal(layer)}, {name}" for layer, name in layer_columns.items()
    )
    verdict = """CASE WHEN size(codes) = 0 THEN 'no_zone'
        WHEN coalesce(trim(entered), '') = '' THEN 'not_entered'
        WHEN exists(codes, found -> lower(trim(found)) = lower(trim(entered))) THEN 'right'
        ELSE 'wrong' END"""
    return (
        point_zone_join(points, zones)
        .selectExpr(
            "code",
            "zones",
            f"stack({len(layer_columns)}, {stack_args}) AS (zone_layer, entered)",
        )
        .selectExpr(
            "*", "filter(zones, zone -> zone.zone_layer = zone_layer).code AS codes"
        )
        .selectExpr(
            "code",
            "zone_layer",
            "entered",
            "if(size(codes) > 0, array_join(codes, ','), NULL) AS located",
            f"{verdict} AS verdict",
        )
    )
