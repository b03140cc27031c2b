"""Change data capture across the full extracts of a layer.

Each operator first deduplicates to one row per object and extract. Per-object windows are then
bounded by the number of extracts, no matter how many times a page was loaded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_date

from layerlake.functions.casts import epoch_ms_to_timestamp, utc_to_local
from layerlake.functions.expressions import column, matching_names_sql, quoted
from layerlake.functions.measures import is_finite_position
from layerlake.functions.text import normalize_guid
from layerlake.operators.execution import checkpointed
from layerlake.operators.joins import LookupTable
from layerlake.operators.snapshot import build_extract_calendar, deduplicate_extracts

_OBJECT_HISTORY_WINDOW = "OVER (PARTITION BY objectid ORDER BY ingest_ts)"


def detect_change_events(
    bronze_df: DataFrame, compare_cols: Sequence[str]
) -> DataFrame:
    """Return one row per insert, update or delete, keyed by ``objectid`` and ``ingest_ts``.

    ``before`` and ``after`` are structs of ``compare_cols``, or null where the object is absent.
    """
    state_sql = f"struct({', '.join(map(quoted, compare_cols))}) AS state"
    states_df = deduplicate_extracts(bronze_df).selectExpr(
        "objectid", "ingest_ts", state_sql
    )
    was_in_previous = f"lag(ingest_ts) {_OBJECT_HISTORY_WINDOW} = previous_ts"
    events_sql = """inline(array(
        struct(ingest_ts, true AS present,
            CASE WHEN before IS NULL THEN 'insert' WHEN before != state THEN 'update' END AS type),
        struct(next_ts AS ingest_ts, false AS present, if(vanishes, 'delete', NULL) AS type)))"""
    return (
        build_extract_calendar(bronze_df)
        .join(states_df, ["ingest_ts"])
        .selectExpr(
            "*",
            f"if({was_in_previous}, lag(state) {_OBJECT_HISTORY_WINDOW}, NULL) AS before",
            f"NOT lead(ingest_ts) {_OBJECT_HISTORY_WINDOW} <=> next_ts AS vanishes",
        )
        .selectExpr("objectid", "before", "state", events_sql)
        .filter("type IS NOT NULL")
        .selectExpr(
            "objectid",
            "ingest_ts",
            "type AS change_type",
            "if(present, before, state) AS before",
            "if(present, state, NULL) AS after",
        )
    )


def build_change_feed(bronze_df: DataFrame, compare_cols: Sequence[str]) -> DataFrame:
    """Return the change events, with a sorted ``changed_columns`` array for each update."""
    changed_cols_sql = matching_names_sql(
        {
            name: f"NOT before.{quoted(name)} <=> after.{quoted(name)}"
            for name in sorted(compare_cols)
        }
    )
    return detect_change_events(bronze_df, compare_cols).selectExpr(
        "*", f"if(change_type = 'update', {changed_cols_sql}, NULL) AS changed_columns"
    )


def build_scd2_history(bronze_df: DataFrame, compare_cols: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history with one row per object version and its validity interval."""
    value_cols = [
        f"after.{quoted(name)}" for name in compare_cols if name.lower() != "objectid"
    ]
    return (
        detect_change_events(bronze_df, compare_cols)
        .selectExpr(
            "objectid",
            f"int(count(after) {_OBJECT_HISTORY_WINDOW}) AS version_no",
            "ingest_ts AS valid_from",
            f"lead(ingest_ts) {_OBJECT_HISTORY_WINDOW} AS valid_to",
            f"lead(change_type) {_OBJECT_HISTORY_WINDOW} AS ended_by",
            "after",
        )
        .filter("after IS NOT NULL")
        .selectExpr("* EXCEPT (after)", *value_cols)
    )


def find_deleted_objects(bronze_df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
    """Return objects missing from the latest extract, when they were seen and their last values."""
    latest_row_sql = f"max(struct(ingest_ts, ingest_file, {', '.join(map(quoted, output_cols))})) AS latest"
    last_seen_df = (
        bronze_df.filter("ingest_ts IS NOT NULL")
        .groupBy("objectid")
        .agg(expr("collect_set(ingest_ts) AS seen_in"), expr(latest_row_sql))
        .select("objectid", "seen_in", "latest.*")
    )
    return (
        build_extract_calendar(bronze_df)
        .join(last_seen_df, ["ingest_ts"])
        .filter("next_ts IS NOT NULL")
        .selectExpr(
            "objectid",
            "array_min(seen_in) AS first_ts",
            "ingest_ts AS last_ts",
            "next_ts AS missing_since",
            "size(seen_in) AS extracts",
            *map(quoted, output_cols),
        )
    )


def detect_moves(bronze_df: DataFrame, threshold_ft: float) -> DataFrame:
    """Return rows where an object moved more than ``threshold_ft`` from its last known position."""
    park_col = "geom_park_code_dominant"
    dx, dy = (f"({axis} - lag({axis}) {_OBJECT_HISTORY_WINDOW})" for axis in "xy")
    return (
        deduplicate_extracts(bronze_df)
        .filter(is_finite_position())
        .selectExpr(
            "objectid",
            "ingest_ts",
            f"lag(ingest_ts) {_OBJECT_HISTORY_WINDOW} AS previous_ts",
            f"hypot({dx}, {dy}) AS moved_ft",
            f"NOT lag({park_col}) {_OBJECT_HISTORY_WINDOW} <=> {park_col} AS park_changed",
        )
        .filter(col("moved_ft") > threshold_ft)
    )


def count_daily_edits(bronze_df: DataFrame) -> DataFrame:
    """Count edits and edited objects per local day and editor, deduplicated across extracts."""
    edit_ts = epoch_ms_to_timestamp(column("updated_date"))
    editor_sql = "coalesce(nullif(lower(trim(updated_user)), ''), 'unknown') AS editor"
    return (
        bronze_df.select("objectid", edit_ts.alias("instant"), expr(editor_sql))
        .distinct()
        .groupBy(to_date(utc_to_local(column("instant"))).alias("edit_day"), "editor")
        .agg(
            expr("count(instant) AS edits"), expr("count(DISTINCT objectid) AS objects")
        )
        .filter("edits > 0")
    )


def find_id_reassignments(bronze_df: DataFrame) -> DataFrame:
    """Return (object ID, GUID) pairs whose GUID was ``renumbered`` or whose ID was ``reused``."""
    pairs_df = checkpointed(
        bronze_df.withColumn("guid", normalize_guid("globalid"))
        .filter("guid IS NOT NULL AND ingest_ts IS NOT NULL")
        .groupBy("objectid", "guid")
        .agg(expr("collect_set(ingest_ts) AS seen_in"))
        .selectExpr(
            "objectid",
            "guid",
            "array_min(seen_in) AS first_ts",
            "array_max(seen_in) AS last_ts",
            "size(seen_in) AS extracts",
        )
    )
    # Unpivot so one aggregation covers both ID columns. Only the few duplicates are joined back.
    ids_df = pairs_df.selectExpr(
        "stack(2, 'guid', guid, 'objectid', objectid) AS (kind, value)"
    )
    duplicate_ids = LookupTable(
        ids_df.groupBy("kind", "value").count().filter("count > 1")
    )

    def flag_duplicates(df: DataFrame, id_col: str, flag_col: str) -> DataFrame:
        def select_ids(lookup_df: DataFrame) -> DataFrame:
            return lookup_df.filter(f"kind = '{id_col}'").selectExpr(
                f"value AS {id_col}", f"true AS {flag_col}"
            )

        return duplicate_ids.join(df, [id_col], "left", select_ids).fillna(
            {flag_col: False}
        )

    return (
        flag_duplicates(
            flag_duplicates(pairs_df, "guid", "renumbered"), "objectid", "reused"
        )
        .filter("renumbered OR reused")
        .select(
            "objectid",
            "guid",
            "renumbered",
            "reused",
            "first_ts",
            "last_ts",
            "extracts",
        )
    )
