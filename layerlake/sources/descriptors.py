"""Read, write and validate layer descriptors, and build field catalogs and layer specs."""

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, count

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from layerlake.functions.expressions import string_array_sql, text_literal, with_once
from layerlake.functions.json_text import is_valid_json_sql, parse_json_sql
from layerlake.sources import lake
from layerlake.sources.files import read_text_files, write_text_files
from layerlake.spec import (
    IGNORED_FIELDS,
    INGEST_FILE,
    INGEST_TS,
    OBJECT_ID,
    FIELD_RENAMES,
    SILVER_TYPES,
    ZONE_LAYERS,
    FieldSpec,
    LayerSpec,
    spatial_columns,
)

logger = logging.getLogger(__name__)

DESCRIPTOR_SCHEMA = (
    "type string, fields array<struct<name: string, type: string, length: int>>"
)
SPATIAL_LAYER_TYPE = "Feature Layer"
FIELD_TYPE_PREFIX = "esriFieldType"


@dataclass(frozen=True)
class Conventions:
    """Site-specific configuration that determines a layer's columns."""

    ignored_fields: tuple[str, ...] = IGNORED_FIELDS
    renames: tuple[tuple[str, str], ...] = FIELD_RENAMES
    zone_layers: tuple[str, ...] = ZONE_LAYERS


def save_descriptor_files(descriptors: DataFrame, folder: str) -> None:
    """Write each descriptor to a new file ``<folder>/<layer>.json``.

    The name is percent-encoded, including a leading ``_`` or ``.`` that would hide it from Spark.
    """
    encoded_name = (
        "replace(replace(url_encode(layer), '+', '%20'), '*', '%2A') || '.json'"
    )
    file_name = (
        f"regexp_replace(regexp_replace({encoded_name}, '^_', '%5F'), '^[.]', '%2E')"
    )
    files_df = descriptors.selectExpr(
        f"{file_name} AS path", r"descriptor_json || '\n' AS text"
    )
    write_text_files(files_df, folder, "path", "text").write.format("noop").mode(
        "append"
    ).save()


def read_descriptor_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each single-line or multiline ``<layer>.json`` as ``layer`` and ``descriptor_json``.

    The files do not contain the service URL, so ``url`` is null.
    """
    return (
        read_text_files(spark, folder)
        .withColumn(
            "name", expr("coalesce(try_url_decode(replace(name, '+', '%2B')), name)")
        )
        .filter("endswith(name, '.json')")
        .selectExpr(
            "left(name, length(name) - 5) AS layer",
            "string(NULL) AS url",
            "body AS descriptor_json",
        )
    )


def describe_layers(
    descriptors: DataFrame, conventions: Conventions = Conventions()
) -> DataFrame:
    """Add ``spatial`` and ``fields`` (bronze and silver mappings), both null if parsing fails."""
    renamed = "field.name"
    for old, new in conventions.renames:
        renamed = f"replace({renamed}, {text_literal(old)}, {text_literal(new)})"
    in_bronze = f"NOT array_contains({string_array_sql(conventions.ignored_fields)}, field.name)"
    field_type = f"regexp_replace(field.type, '^{FIELD_TYPE_PREFIX}', '')"
    in_silver = f"{in_bronze} AND {field_type} != 'Geometry'"
    type_map = f"map_from_arrays({string_array_sql(SILVER_TYPES)}, {string_array_sql(SILVER_TYPES.values())})"
    fields = f"""transform(descriptor.fields, (field, n) -> named_struct(
        'field_no', n + 1,
        'field_name', field.name,
        'field_type', {field_type},
        'field_length', field.length,
        'in_bronze', {in_bronze},
        'silver_name', if({in_silver}, upper({renamed}), NULL),
        'silver_type', if({in_silver}, try_element_at({type_map}, {field_type}), NULL)))"""
    parsed = parse_json_sql("descriptor_json", DESCRIPTOR_SCHEMA)
    return (
        with_once(
            descriptors,
            "descriptor",
            f"if({is_valid_json_sql('descriptor_json')}, {parsed}, NULL)",
        )
        .transform(with_once, "fields", fields)
        .selectExpr(
            "*",
            f"if(fields IS NULL, NULL, descriptor.type <=> '{SPATIAL_LAYER_TYPE}') AS spatial",
        )
        .drop("descriptor", "descriptor_json")
    )


def build_field_catalog(
    descriptors: DataFrame, conventions: Conventions = Conventions()
) -> DataFrame:
    """Return one row per descriptor field, logging a warning for each unparseable descriptor."""
    layers = describe_layers(descriptors, conventions)
    for row in layers.filter("fields IS NULL").select("layer").collect():
        logger.warning("The descriptor of layer %s is unreadable.", row.layer)
    fields = layers.selectExpr("layer", "spatial", "inline(fields)")
    return fields.select("layer", "field_no", "spatial", *fields.columns[3:])


def validate_layers(
    descriptors: DataFrame, conventions: Conventions = Conventions()
) -> DataFrame:
    """Extend ``describe_layers`` with the first validation error as ``problem`` and ``message``."""
    lineage_cols = [INGEST_TS, INGEST_FILE]
    derived_cols = [
        column.name.upper() for column in spatial_columns(conventions.zone_layers)
    ]
    reserved_names = f"if(spatial, {string_array_sql(lineage_cols + derived_cols)}, {string_array_sql(lineage_cols)})"
    checks_df = (
        describe_layers(descriptors, conventions)
        .selectExpr("*", "filter(fields, f -> f.silver_name IS NOT NULL) AS kept")
        .selectExpr(
            "*",
            """filter(kept, f -> f.silver_type IS NULL
                OR (f.field_type = 'String' AND f.field_length IS NULL)) AS untyped""",
            f"""filter(kept, f -> array_contains({reserved_names}, f.silver_name)
                OR size(filter(kept, g -> g.silver_name = f.silver_name)) > 1) AS clashing""",
            f"array_contains(kept.silver_name, '{OBJECT_ID}') AS has_key",
        )
    )
    # Rules in order of precedence: (error code, failure condition, reason, fields to report).
    rules = [
        ("unreadable", "fields IS NULL", "its descriptor is unreadable", "fields"),
        ("no_fields", "size(kept) = 0", "none of its fields reaches silver", "fields"),
        (
            "bad_type",
            "size(untyped) > 0",
            "fields lack a known type or a length",
            "untyped",
        ),
        (
            "name_clash",
            "size(clashing) > 0",
            "fields take another column's name",
            "clashing",
        ),
        ("no_key", "NOT has_key", f"none of its fields is {OBJECT_ID}", "kept"),
    ]
    when_clauses = " ".join(
        f"""WHEN {condition} THEN named_struct('problem', '{error_code}', 'message', concat_ws(': ',
            'Layer ' || layer || ' is rejected because ' || {text_literal(reason)},
            array_join({fields_col}.field_name, ', ')))"""
        for error_code, condition, reason, fields_col in rules
    )
    validated_df = checks_df.selectExpr("*", f"inline(array(CASE {when_clauses} END))")
    return validated_df.drop("kept", "untyped", "clashing", "has_key")


def plan_refresh(
    descriptors: DataFrame, conventions: Conventions = Conventions()
) -> DataFrame:
    """Return each layer's extract settings, folders, table names and any validation ``problem``.

    Logs a warning for each rejected layer, listing the offending fields.
    """
    layers = validate_layers(descriptors, conventions)
    for row in layers.filter("problem IS NOT NULL").select("message").collect():
        logger.warning(row.message)
    url_pattern = "'^(.*?://[^/]*)/(.*)'"
    return layers.selectExpr(
        "layer",
        f"regexp_extract(url, {url_pattern}, 1) AS base_url",
        f"regexp_extract(url, {url_pattern}, 2) AS service_path",
        f"'{lake.RAW_PREFIX}' || layer AS raw_folder",
        f"'{lake.BRONZE_TABLE_PREFIX}' || upper(layer) AS bronze_table",
        f"'{lake.SILVER_TABLE_PREFIX}' || upper(layer) AS silver_table",
        f"'{lake.SILVER_PREFIX}' || lower(layer) AS silver_folder",
        "array_join(filter(fields, f -> f.in_bronze).field_name, ', ') AS out_fields",
        "spatial AS return_geometry",
        "problem",
    )


def build_layer_specs(
    descriptors: DataFrame,
    layers: Sequence[str] | None = None,
    conventions: Conventions = Conventions(),
    readable_suffices: bool = False,
) -> dict[str, LayerSpec]:
    """Build specs for all or selected layers, skipping invalid ones with a warning.

    If ``readable_suffices`` is true, include layers that can be staged but not published.
    Descriptors are configuration with one row per layer, so they are safe to collect to the driver.
    """
    specs, canonical_names = {}, {}
    for row in sorted(
        validate_layers(descriptors, conventions).collect(), key=lambda r: r.layer
    ):
        has_case_collision = (
            canonical_names.setdefault(row.layer.upper(), row.layer) != row.layer
        )
        if layers is not None and row.layer not in layers:
            continue
        if row.fields is None or (row.problem and not readable_suffices):
            logger.warning(row.message)
            continue
        base_spec = LayerSpec(
            row.layer, row.spatial, (), conventions.zone_layers, has_case_collision
        )
        fields = _build_field_specs(row.fields, taken=base_spec.bronze_schema.names)
        specs[row.layer] = replace(base_spec, fields=tuple(fields))
    return specs


def _build_field_specs(
    fields: Iterable[Row], taken: Iterable[str]
) -> Iterator[FieldSpec]:
    """Yield bronze field specs, resolving case-insensitive name collisions with a numeric suffix."""
    taken = {name.lower() for name in taken}
    for field in fields:
        if field.in_bronze:
            source_name = field.field_name
            candidates = chain(
                [source_name], (f"{source_name}_{suffix}" for suffix in count(2))
            )
            name = next(name for name in candidates if name.lower() not in taken)
            taken.add(name.lower())
            renamed_from = source_name if name != source_name else None
            yield FieldSpec(
                name,
                field.field_type,
                field.field_length,
                field.silver_name,
                renamed_from,
            )


def build_layer_spec(
    descriptors: DataFrame, layer: str, conventions: Conventions = Conventions()
) -> LayerSpec:
    """Build the spec for one layer, raising ``ValueError`` if it has no valid descriptor."""
    specs = build_layer_specs(descriptors, [layer], conventions)
    if not specs:
        raise ValueError(f"Layer {layer} has no sound descriptor.")
    return specs[layer]
