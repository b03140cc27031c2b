"""Data quality checks and column profiling for bronze extract history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from layerlake.functions.expressions import matching_names_sql, quoted, text_literal
from layerlake.operators.joins import LookupTable
from layerlake.operators.snapshot import deduplicate_extracts

# 2**14 registers give a standard error of 0.8% in a sketch of a few kilobytes.
_SKETCH_BITS = 14


def check_extract_health(bronze_df: DataFrame, min_percent: int = 80) -> DataFrame:
    """Return each extract's size and objects gained and lost since the previous one, per ``layer``.

    An extract is ``suspect`` if its object count is below ``min_percent`` of the previous one's.
    """
    extracts_df = bronze_df.filter("ingest_ts IS NOT NULL")
    sizes_df = extracts_df.groupBy("layer", "ingest_ts").agg(
        expr("count(*) AS row_count"), expr("count(DISTINCT ingest_file) AS files")
    )
    # Count objects by the extract they were last seen in to avoid an object-level join.
    object_counts_df = (
        extracts_df.groupBy("layer", "objectid")
        .agg(expr("sort_array(collect_set(ingest_ts)) AS seen_in"))
        .selectExpr("layer", "seen_in", "posexplode(seen_in) AS (n, ingest_ts)")
        .groupBy("layer", "ingest_ts", expr("get(seen_in, n - 1) AS last_seen"))
        .count()
    )
    layer_window = "OVER (PARTITION BY layer ORDER BY ingest_ts)"
    previous_count = f"lag(objects) {layer_window}"
    return (
        sizes_df.selectExpr("*", f"lag(ingest_ts) {layer_window} AS previous_ts")
        .join(object_counts_df, ["layer", "ingest_ts"])
        .groupBy(*sizes_df.columns)
        .agg(
            expr("sum(count) AS objects"),
            expr("sum(if(last_seen = previous_ts, count, 0)) AS kept"),
        )
        .selectExpr(
            *sizes_df.columns,
            "objects",
            f"if({previous_count} IS NULL, NULL, objects - kept) AS gained",
            f"{previous_count} - kept AS lost",
            f"coalesce(100 * objects < {min_percent} * {previous_count}, false) AS suspect",
        )
    )


def find_duplicate_objects(
    bronze_df: DataFrame, compare_cols: Sequence[str]
) -> DataFrame:
    """Return objects duplicated within an extract, and the ``compare_cols`` in which they differ.

    The few duplicate keys are found first, so that only their rows are compared in full.
    """
    keys = ["ingest_ts", "objectid"]
    counts_df = bronze_df.filter("ingest_ts IS NOT NULL").groupBy(*keys).count()
    duplicates_df = LookupTable(counts_df.filter("count > 1")).join(
        bronze_df, keys, "semi"
    )
    # Wrap values in a struct so that min and max do not ignore nulls.
    diff_conditions = {
        name: f"min(struct({quoted(name)})) != max(struct({quoted(name)}))"
        for name in sorted(set(compare_cols) - set(keys))
    }
    return (
        duplicates_df.groupBy(*keys, "ingest_file", *map(quoted, diff_conditions))
        .agg(expr("count(*) AS _copies"))
        .groupBy(*keys)
        .agg(
            expr("int(sum(_copies)) AS copies"),
            expr("int(count(*)) AS files"),
            expr("max(ingest_file) AS kept_file"),
            expr(f"{matching_names_sql(diff_conditions)} AS differing"),
        )
    )


def profile_columns(bronze_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column per extract: null, blank and distinct counts, max length and mode."""
    return (
        deduplicate_extracts(bronze_df)
        .unpivot("ingest_ts", list(map(quoted, columns)), "column_name", "value")
        .groupBy("ingest_ts", "column_name", "value")
        .count()
        .groupBy("ingest_ts", "column_name")
        .agg(
            expr("sum(if(value IS NULL, count, 0)) AS null_values"),
            expr("sum(if(trim(value) = '', count, 0)) AS blank_values"),
            expr("count(value) AS distinct_values"),
            expr("max(length(value)) AS longest"),
            expr(
                "min(if(value IS NULL, NULL, struct(-count, value))).value AS top_value"
            ),
            expr("max(if(value IS NULL, 0, count)) AS top_count"),
        )
    )


def estimate_distinct_counts(bronze_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return non-null and approximate distinct counts per column and ``scope`` (extract or 'all').

    A single scan builds a HyperLogLog sketch per extract and column; 'all' is their union.
    """

    def summary_sql(name: str) -> str:
        # Hash values first because the sketch would skip empty strings.
        hash_sql = f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        return f"""struct({text_literal(name)} AS column_name, count({quoted(name)}) AS filled,
            hll_sketch_agg({hash_sql}, {_SKETCH_BITS}) AS sketch)"""

    return (
        bronze_df.groupBy("ingest_ts")
        .agg(expr(f"array({', '.join(map(summary_sql, columns))}) AS summaries"))
        .selectExpr(
            "explode(array_compact(array(ingest_ts, 'all'))) AS scope", "summaries"
        )
        .selectExpr("scope", "inline(summaries)")
        .groupBy("scope", "column_name")
        .agg(
            expr("sum(filled) AS filled"),
            expr(
                "hll_sketch_estimate(hll_union_agg(sketch, true)) AS distinct_estimate"
            ),
        )
    )
