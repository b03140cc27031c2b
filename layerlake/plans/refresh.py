"""End-to-end refresh of any set of layers, from the landing zone through bronze to silver."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from layerlake.functions.expressions import string_array_sql, text_literal
from layerlake.operators.execution import run_concurrently
from layerlake.operators.silver import CastOptions
from layerlake.plans.ingest import (
    RowFilters,
    append_pages,
    read_finished_files,
    read_pending_pages,
    record_finished,
)
from layerlake.plans.publish import update_silver
from layerlake.sources.bronze import filter_loaded_layers, register_bronze
from layerlake.sources.descriptors import Conventions, build_layer_specs
from layerlake.sources.lake import Lake
from layerlake.sources.landing import read_landed_files
from layerlake.spatial.lookups import PlaceIndex
from layerlake.spec import INGEST_TS, LayerSpec


def refresh_layers(
    lake: Lake,
    descriptors_df: DataFrame,
    place_index: PlaceIndex | None,
    layers: Sequence[str] | None = None,
    options: CastOptions = CastOptions(),
    conventions: Conventions = Conventions(),
    filters: RowFilters | None = None,
) -> DataFrame:
    """Ingest new files for the given layers (default: all), then rebuild stale silver tables.

    ``place_index`` determines which boundary layers get lookup columns, ``options`` controls how
    strings are cast, and ``filters`` selects the features to load from each layer's new files.

    Descriptors are validated before any data is read, and a rejected layer doesn't stop the others.
    The refresh is idempotent when there are no new files. Returns one report row per layer, whose
    ``outcome`` is 'unknown_layer', 'rejected', 'no_data' or 'published'.
    """
    if place_index:
        conventions = replace(conventions, zone_layers=place_index.zone_layers)
    specs = build_layer_specs(descriptors_df, layers, conventions)
    outcomes = append_pages(
        read_pending_pages(lake, layers), specs.values(), lake, place_index, filters
    )

    def publish_layer(spec: LayerSpec) -> DataFrame:
        bronze_df = register_bronze(lake, spec)
        silver_df = update_silver(bronze_df, spec, lake, options)
        layer_expr = f"{text_literal(spec.name)} AS layer"
        return bronze_df.selectExpr(
            layer_expr, "'bronze' AS fact", "string(NULL) AS ts"
        ).union(silver_df.selectExpr(layer_expr, "'silver'", INGEST_TS))

    loaded_specs = filter_loaded_layers(lake, specs.values())
    jobs = [
        partial(record_finished, outcomes, lake),
        *(partial(publish_layer, spec) for spec in loaded_specs),
    ]
    _, *table_fact_dfs = run_concurrently(lake.spark, jobs)
    return _build_refresh_report(
        lake, descriptors_df, layers, list(specs), table_fact_dfs
    )


def _build_refresh_report(
    lake: Lake,
    descriptors_df: DataFrame,
    layers: Sequence[str] | None,
    accepted_layers: list[str],
    table_fact_dfs: list[DataFrame],
) -> DataFrame:
    """Compute each layer's outcome, file counts and row counts in a single aggregation."""
    metadata_dfs = {
        "descriptor": descriptors_df,
        "file": read_landed_files(lake),
        "bad_file": read_finished_files(lake).filter("outcome = 'quarantined'"),
    }
    metadata_fact_dfs = [
        df.selectExpr("layer", f"'{fact}' AS fact", "string(NULL) AS ts")
        for fact, df in metadata_dfs.items()
    ]
    facts_df = reduce(DataFrame.union, metadata_fact_dfs + table_fact_dfs)
    if layers is not None:
        facts_df = facts_df.filter(col("layer").isin(*layers))
    outcome_expr = f"""CASE WHEN count_if(fact = 'descriptor') = 0 THEN 'unknown_layer'
        WHEN NOT array_contains({string_array_sql(accepted_layers)}, layer) THEN 'rejected'
        WHEN count_if(fact = 'bronze') = 0 THEN 'no_data' ELSE 'published' END"""
    return facts_df.groupBy("layer").agg(
        expr(f"{outcome_expr} AS outcome"),
        expr("count_if(fact = 'file') AS files"),
        expr("count_if(fact = 'bad_file') AS bad_files"),
        expr("count_if(fact = 'bronze') AS bronze_rows"),
        expr("count_if(fact = 'silver') AS silver_rows"),
        expr("max(ts) AS silver_ts"),
    )
