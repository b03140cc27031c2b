"""Reports on map assets, and joins between assets and their inspections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from layerlake.functions.casts import cast_decimal_wide, epoch_ms_to_timestamp
from layerlake.functions.expressions import column, text_literal
from layerlake.functions.text import normalize_code, normalize_guid
from layerlake.operators.joins import LookupTable
from layerlake.operators.snapshot import greatest_per_key


def rollup_by_management_area(assets: DataFrame) -> DataFrame:
    """Roll up counts and total size by region, area and park. ``depth`` 0 is the grand total."""
    levels = ["mgmt_region", "mgmt_area", "park_code"]
    measures = {
        "assets": "count(*)",
        "active": "count_if(lower(trim(status)) = 'active')",
        "ada_compliant": "count_if(lower(trim(ada_compliant)) = 'yes')",
        "total_size": "sum(size)",
    }
    # Pre-aggregate by park, because ROLLUP duplicates its input for every level.
    park_totals_df = (
        assets.withColumns(
            {
                "park_code": normalize_code("park_code"),
                "size": cast_decimal_wide(column("size_")),
            }
        )
        .groupBy(*levels)
        .agg(*(expr(f"{measure} AS {name}") for name, measure in measures.items()))
    )
    return (
        park_totals_df.rollup(*levels)
        .agg(
            expr(f"{len(levels)} - bit_count(grouping_id()) AS depth"),
            *(expr(f"sum({name}) AS {name}") for name in measures),
        )
        .select("depth", *levels, *measures)
    )


def inspections_to_visits(inspections: DataFrame) -> DataFrame:
    """Project inspections to ``inspection_id``, asset ``guid``, ``inspected_at`` and ``rating``."""
    inspected_at = epoch_ms_to_timestamp(column("inspected_date"))
    visits = inspections.select(
        "objectid", normalize_guid("asset_guid"), inspected_at, "rating"
    )
    return visits.toDF("inspection_id", "guid", "inspected_at", "rating")


def with_last_inspection(
    assets: DataFrame, visits: DataFrame, due_since: str
) -> DataFrame:
    """Add each asset's ``inspections`` count, its latest inspection and an ``overdue`` flag."""
    latest_expr = "max(struct(inspected_at, bigint(inspection_id), inspection_id, rating)) AS latest"
    visit_summary = LookupTable(
        visits.filter("guid IS NOT NULL AND inspected_at IS NOT NULL")
        .groupBy("guid")
        .agg(expr("count(*) AS visits"), expr(latest_expr))
    )
    joined_df = visit_summary.join(
        assets.withColumn("guid", normalize_guid("globalid")), ["guid"], "left"
    )
    return joined_df.selectExpr(
        "* EXCEPT (guid, visits, latest)",
        "int(coalesce(visits, 0)) AS inspections",
        "latest.inspection_id AS last_inspection_id",
        "latest.inspected_at AS last_inspected_at",
        "latest.rating AS last_rating",
        f"coalesce(latest.inspected_at < timestamp({text_literal(due_since)}), true) AS overdue",
    )


def with_asset_as_of(
    visits: DataFrame,
    bronze_assets: DataFrame,
    *asset_columns: str,
    or_earliest: bool = False,
) -> DataFrame:
    """As-of join: add ``asset``, the asset's row from its latest extract at or before the visit.

    With ``or_earliest``, a visit before all extracts gets the asset's earliest row instead of null.
    Each GUID's versions, one per extract, are collected into one row to avoid join fan-out.
    """
    candidates_df = bronze_assets.withColumns(
        {"guid": normalize_guid("globalid"), "object_no": expr("bigint(objectid)")}
    ).filter("guid IS NOT NULL AND ingest_ts IS NOT NULL")
    state_expr = f"struct(timestamp(ingest_ts) AS since, ingest_ts, objectid, {', '.join(asset_columns)})"
    asset_history = LookupTable(
        greatest_per_key(
            candidates_df, ["guid", "ingest_ts"], ["ingest_file", "object_no"]
        )
        .groupBy("guid")
        .agg(expr(f"collect_list({state_expr}) AS states"))
    )
    asset_expr = "array_max(filter(states, state -> state.since <= inspected_at))"
    if or_earliest:
        asset_expr = f"coalesce({asset_expr}, array_min(states))"
    joined_df = asset_history.join(visits, ["guid"], "left")
    return joined_df.selectExpr("* EXCEPT (states)", f"{asset_expr} AS asset")
