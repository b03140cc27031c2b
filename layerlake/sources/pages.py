"""Parse response pages, where each ``body`` is the text of a landed GeoJSON FeatureCollection."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from layerlake.functions.expressions import (
    quoted,
    string_array_sql,
    text_literal,
    with_once,
)
from layerlake.functions.json_text import (
    is_valid_json_sql,
    parse_json_sql,
    escape_member_name,
    escape_numbers_sql,
    unescape_numbers_sql,
)
from layerlake.spec import LayerSpec

_PROPERTY_TEXTS = (
    f"transform_values(properties, (name, text) -> {unescape_numbers_sql('text')})"
)


def _parse(pages: DataFrame, feature_type: str, body_expr: str = "body") -> DataFrame:
    collection_expr = parse_json_sql(body_expr, f"features array<{feature_type}>")
    verdict_expr = r"""
        CASE WHEN _page.features IS NOT NULL THEN 'ok'
             WHEN body IS NULL OR body RLIKE '(?U)^\\s*+\\z' THEN 'blank'
             WHEN NOT _is_json THEN 'not_json'
             WHEN array_contains(json_object_keys(body), 'error') THEN 'service_error'
             ELSE 'not_collection' END"""
    return (
        with_once(pages, "_is_json", is_valid_json_sql("body"))
        .transform(with_once, "_page", f"if(_is_json, {collection_expr}, NULL)")
        .selectExpr("*", f"{verdict_expr} AS verdict", "_page.features AS features")
        .drop("_is_json", "_page")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add each page's parse status (``verdict``) and, when it is 'ok', its ``features``.

    Each feature has ``geometry`` as JSON text and ``properties`` as a map of strings, to be read
    with ``property_text_sql``. A truncated page yields no features, even if some are complete.
    """
    feature_type = "struct<geometry: string, properties: map<string, string>>"
    return _parse(pages, feature_type, escape_numbers_sql("body"))


def count_features(pages: DataFrame) -> DataFrame:
    """Add each page's ``verdict`` and ``features`` count, without fully parsing the features."""
    parsed = _parse(pages, "struct<type: string>")
    return parsed.selectExpr("* EXCEPT (features)", "array_size(features) AS features")


def parse_variant_properties(pages: DataFrame) -> DataFrame:
    """Return ``layer``, ``ingest_ts`` and ``properties`` (a map of variants) for each feature."""
    parsed = _parse(pages, "struct<properties: map<string, variant>>")
    return parsed.selectExpr("layer", "ingest_ts", "inline(features)")


def explode_page_features(parsed_pages: DataFrame) -> DataFrame:
    """Explode pages to one row per feature, with lineage columns and a 1-based ``feature_no``."""
    lineage_cols = ["file_path", "layer", "ingest_ts"]
    features = parsed_pages.selectExpr(
        *lineage_cols, "posexplode(features) AS (position, feature)"
    )
    return features.selectExpr(*lineage_cols, "position + 1 AS feature_no", "feature.*")


def property_text_sql(name: str) -> str:
    """Return SQL that reads a property by exact name: strings unescaped, other values verbatim."""
    return unescape_numbers_sql(f"properties[{escape_member_name(text_literal(name))}]")


def field_text_exprs(spec: LayerSpec) -> list[str]:
    """Return SQL that selects each layer field as a string, aliased to its bronze column name."""
    return [
        f"{property_text_sql(field.source_name)} AS {quoted(field.name)}"
        for field in spec.fields
    ]


def filter_features(
    features: DataFrame, spec: LayerSpec, condition: Column | str
) -> DataFrame:
    """Filter one layer's page features by a condition such as ``STATUS = 'Active'``.

    The condition can reference the layer's fields as bronze string columns, and any other field
    through ``properties``.
    """
    exprs = [
        "struct(*) AS _feature",
        f"{_PROPERTY_TEXTS} AS properties",
        *field_text_exprs(spec),
    ]
    return features.selectExpr(*exprs).filter(condition).select("_feature.*")


def stage_extract(
    features: DataFrame, specs: Iterable[LayerSpec], where: str = "1=1"
) -> DataFrame:
    """Apply the row filter, field list and geometry flag of the given layers to their features.

    ``where`` is a SQL condition such as ``properties['STATUS'] = 'Active'``. ``field_values``
    replaces ``properties`` and holds one string per selected field. ``geometry`` is set to null
    for non-spatial layers.
    """
    specs = list(specs)
    layer_names = string_array_sql(spec.name for spec in specs)
    spatial_layers = string_array_sql(spec.name for spec in specs if spec.spatial)
    field_arrays = ", ".join(
        string_array_sql(field.source_name for field in spec.fields) for spec in specs
    )
    fields_expr = f"map_from_arrays({layer_names}, CAST(array({field_arrays}) AS array<array<string>>))[layer]"
    value_expr = unescape_numbers_sql(f"_properties[{escape_member_name('name')}]")
    return (
        features.filter(f"array_contains({layer_names}, layer)")
        .withColumns(
            {"_properties": col("properties"), "properties": expr(_PROPERTY_TEXTS)}
        )
        .filter(where)
        .selectExpr(
            "* EXCEPT (geometry, properties, _properties)",
            f"transform({fields_expr}, name -> {value_expr}) AS field_values",
            f"if(array_contains({spatial_layers}, layer), geometry, NULL) AS geometry",
        )
    )
