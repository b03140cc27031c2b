"""Schema inference, schema drift detection and auditing of landed pages before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from layerlake.functions.expressions import string_array_sql
from layerlake.operators.execution import checkpointed
from layerlake.operators.joins import LookupTable
from layerlake.sources.descriptors import describe_layers
from layerlake.sources.pages import count_features, parse_variant_properties
from layerlake.spec import SILVER_TYPES

# JSON type of the variant column ``value``. ``type`` holds the prefix of its SQL type name.
_VALUE_KIND_SQL = """
    CASE type
        WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean'
        WHEN 'ARRA' THEN 'array' WHEN 'OBJE' THEN 'object' WHEN 'BIGI' THEN 'integer'
        WHEN 'DECI' THEN if(contains(to_json(value), '.'), 'double', 'integer')
        WHEN 'DOUB' THEN if(double(value) = rint(double(value)), 'integer', 'double')
        ELSE 'null' END"""


def count_properties(pages_df: DataFrame) -> DataFrame:
    """Count ``features`` by ``layer``, ``ingest_ts``, ``property`` and JSON type (``kind``).

    The row with a null property holds the extract's total feature count.
    """
    entries_sql = (
        "inline(concat(array(NULL), coalesce(map_entries(properties), array())))"
    )
    return (
        parse_variant_properties(pages_df)
        .selectExpr("layer", "ingest_ts", entries_sql)
        .selectExpr("*", "left(schema_of_variant(value), 4) AS type")
        .groupBy(
            "layer",
            "ingest_ts",
            expr("key AS property"),
            expr(f"{_VALUE_KIND_SQL} AS kind"),
        )
        .agg(expr("count(*) AS features"))
    )


def infer_geojson_schema(pages_df: DataFrame) -> DataFrame:
    """Infer each property's type per layer, with occurrence counts and first and last extract."""
    inferred_type_sql = """CASE WHEN size(kinds) = 0 THEN 'null' WHEN size(kinds) = 1 THEN kinds[0]
        WHEN kinds = array('double', 'integer') THEN 'double' ELSE 'string' END"""
    return (
        count_properties(pages_df)
        .filter("property IS NOT NULL")
        .groupBy("layer", "property")
        .agg(
            expr("sort_array(collect_set(nullif(kind, 'null'))) AS kinds"),
            expr("sum(features) AS present"),
            expr("sum(if(kind = 'null', features, 0)) AS null_values"),
            expr("min(ingest_ts) AS first_ts"),
            expr("max(ingest_ts) AS last_ts"),
        )
        .withColumn("kinds", expr(inferred_type_sql))
        .withColumnRenamed("kinds", "inferred_type")
    )


def detect_schema_drift(pages_df: DataFrame, descriptors_df: DataFrame) -> DataFrame:
    """Count the features per extract in which a field is missing, undeclared or of the wrong type.

    Features are pre-aggregated by property, so only the counts are joined to the descriptors.
    """
    text_types = [
        name
        for name, silver_type in SILVER_TYPES.items()
        if silver_type in ("string", "binary")
    ]
    numeric_types = [name for name in SILVER_TYPES if name not in text_types]
    is_wrong_type = f"""kind != 'null' AND CASE
        WHEN array_contains({string_array_sql(text_types)}, declared) THEN kind != 'string'
        WHEN array_contains({string_array_sql(numeric_types)}, declared) THEN kind NOT IN ('integer', 'double')
        END"""

    def finding_sql(field_name: str, finding_type: str, feature_count: str) -> str:
        return f"struct({field_name} AS field_name, {finding_type} AS finding, {feature_count} AS features)"

    # A field's missing count is the total feature count minus the features that have the property.
    missing = "'missing'"
    undeclared = "'undeclared'"
    wrong_type = "'wrong_type'"
    findings_sql = f"""inline(CASE
        WHEN property IS NULL THEN array_append(
            transform(fields, field -> {finding_sql("field.field_name", missing, "features")}),
            {finding_sql("property", "string(NULL)", "features")})
        WHEN declared IS NULL THEN array({finding_sql("property", undeclared, "features")})
        ELSE array({finding_sql("property", missing, "-features")},
                   {finding_sql("property", wrong_type, f"if({is_wrong_type}, features, 0)")}) END)"""
    declared_type_sql = (
        "get(filter(fields, field -> field.field_name = property), 0).field_type"
    )
    total_sql = (
        "sum(if(finding IS NULL, features, 0)) OVER (PARTITION BY layer, ingest_ts)"
    )
    return (
        count_properties(pages_df)
        .join(describe_layers(descriptors_df).filter("fields IS NOT NULL"), "layer")
        .selectExpr("*", f"{declared_type_sql} AS declared")
        .selectExpr("layer", "ingest_ts", findings_sql)
        .groupBy("layer", "ingest_ts", "field_name", "finding")
        .agg(expr("sum(features) AS features"))
        .selectExpr("*", f"{total_sql} AS extract_features")
        .filter("finding IS NOT NULL AND features > 0")
    )


def audit_pages(pages_df: DataFrame, late_after: str = "1 hour") -> DataFrame:
    """Return each page's verdict, feature count, size, late flag and the page it duplicates.

    Bodies are compared by SHA-256 digest, so they are read once and never shuffled.
    """
    audit_df = checkpointed(
        count_features(pages_df).selectExpr(
            "file_path",
            "verdict",
            "features",
            "bigint(coalesce(octet_length(body), 0)) AS body_bytes",
            f"landed_at > timestamp(ingest_ts) + INTERVAL {late_after} AS late",
            "layer",
            "ingest_ts",
            "if(verdict = 'ok', sha2(body, 256), NULL) AS digest",
        )
    )
    dedup_keys = ["layer", "ingest_ts", "digest"]
    originals = LookupTable(
        audit_df.filter("digest IS NOT NULL")
        .groupBy(*dedup_keys)
        .agg(expr("min(file_path) AS original"), expr("count(*) AS pages"))
        .filter("pages > 1")
    )
    return originals.join(audit_df, dedup_keys, "left").selectExpr(
        *audit_df.columns[:5], "nullif(original, file_path) AS copy_of"
    )
