"""Snapshot selection and deduplication over a history of full extracts.

The current state of a layer is its latest extract, not the latest row of each object:
an object missing from the latest extract has been deleted at the source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, equal_null, row_number

from layerlake.functions.expressions import column, quoted, text_literal
from layerlake.operators.joins import LookupTable
from layerlake.operators.numbering import with_row_number
from layerlake.spec import INGEST_FILE, INGEST_TS, OBJECT_ID

_IS_CURRENT = "row_num = 1 AND ingest_num = 1"


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values (nulls lowest).

    Spark keeps only each task's top row per key before the shuffle, so hot keys cause no skew.
    """
    window = (
        f"PARTITION BY {', '.join(map(quoted, keys))}"
        f" ORDER BY {', '.join(f'{quoted(name)} DESC' for name in order_by)}"
    )
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS _place")
    return ranked.filter("_place = 1").drop("_place")


def get_latest_extract(bronze: DataFrame) -> DataFrame:
    """Return the rows with the maximum ``INGEST_TS``, or all rows if it is null throughout.

    The maximum is pushed down to the Parquet scan as a filter, so older extracts are skipped.
    """
    latest_ts = bronze.selectExpr(f"max({INGEST_TS})").scalar()
    return bronze.filter(equal_null(column(INGEST_TS), latest_ts))


def get_current_snapshot(
    bronze: DataFrame, key: str = OBJECT_ID, then_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate the latest extract by key, keeping the row with the greatest ``INGEST_FILE``.

    If a file has different rows for the same key, a hash of the ``then_by`` columns breaks the tie.
    """
    tie_breaker = f"xxhash64({', '.join([INGEST_FILE, *map(quoted, then_by)])}) AS _tie"
    latest_extract = get_latest_extract(bronze).selectExpr("*", tie_breaker)
    return greatest_per_key(latest_extract, [key], [INGEST_FILE, "_tie"]).drop("_tie")


def deduplicate_extracts(bronze: DataFrame, key: str = OBJECT_ID) -> DataFrame:
    """Return one row per object and extract, dropping rows with a null ``INGEST_TS``."""
    timestamped = bronze.filter(f"{INGEST_TS} IS NOT NULL")
    return greatest_per_key(timestamped, [key, INGEST_TS], [INGEST_FILE])


def snapshots_as_of(
    bronze: DataFrame, timestamps: Sequence[str], key: str = OBJECT_ID
) -> DataFrame:
    """Return the latest extract at or before each timestamp, labeled with it in ``as_of``."""
    latest_exprs = (
        f"max(if({INGEST_TS} <= {text_literal(ts)}, {INGEST_TS}, NULL))"
        for ts in timestamps
    )
    matches = [
        pair
        for pair in zip(timestamps, bronze.selectExpr(*latest_exprs).first())
        if pair[1]
    ]
    as_of_sql = ", ".join(
        f"if({INGEST_TS} = {text_literal(extract_ts)}, {text_literal(ts)}, NULL)"
        for ts, extract_ts in matches
    )
    extracts = bronze.filter(
        column(INGEST_TS).isin([extract_ts for _, extract_ts in matches])
    )
    return deduplicate_extracts(extracts, key).selectExpr(
        f"explode(array_compact(CAST(array({as_of_sql}) AS array<string>))) AS as_of",
        "*",
    )


def build_extract_calendar(bronze: DataFrame) -> LookupTable:
    """Build a lookup of each extract's ``ingest_ts``, ``previous_ts`` and ``next_ts``."""
    return LookupTable(
        bronze.selectExpr(f"sort_array(collect_set({INGEST_TS})) AS extracts")
        .selectExpr("extracts", "posexplode(extracts) AS (n, ingest_ts)")
        .selectExpr(
            "ingest_ts",
            "get(extracts, n - 1) AS previous_ts",
            "get(extracts, n + 1) AS next_ts",
        )
    )


def with_ingest_rank(bronze: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Add ``ingest_num``: 1 plus the number of rows in newer extracts.

    A global RANK would sort the whole history in one task; counting per extract avoids that sort.
    ``counted`` is an optional cheaper DataFrame to count, with the same row count per extract.
    """
    extract_key = f"struct({INGEST_TS} AS ts) AS _extract"
    row_counts = (bronze if counted is None else counted).groupBy(INGEST_TS).count()
    ranks = LookupTable(
        row_counts.selectExpr(
            f"sort_array(collect_list(struct({extract_key}, count)), false) AS sizes"
        )
        .selectExpr("sizes", "posexplode(sizes._extract) AS (n, _extract)")
        .selectExpr(
            "_extract",
            "aggregate(slice(sizes.count, 1, n), 1L, (rank, size) -> rank + size) AS ingest_num",
        )
    )
    return ranks.join(bronze.selectExpr("*", extract_key), ["_extract"]).drop(
        "_extract"
    )


def with_version_number(bronze: DataFrame, key: str = OBJECT_ID) -> DataFrame:
    """Add ``row_num``, which numbers each object's rows by extract and file, newest first."""
    versions = with_row_number(bronze, key, [desc(INGEST_TS), desc(INGEST_FILE)])
    return versions.selectExpr(
        "* EXCEPT (row_num, group_size)", "int(row_num) AS row_num"
    )


def rank_versions(bronze: DataFrame, key: str = OBJECT_ID) -> DataFrame:
    """Add ``row_num``, ``ingest_num`` and ``is_current`` to every row of a history."""
    ranked = with_ingest_rank(with_version_number(bronze, key), counted=bronze)
    return ranked.selectExpr("*", f"{_IS_CURRENT} AS is_current")


def filter_current_rows(ranked: DataFrame) -> DataFrame:
    """Return the current rows of a ranked history. ``get_current_snapshot`` is a cheaper way."""
    return ranked.filter(_IS_CURRENT)


def preview(df: DataFrame, n: int, order_by: Sequence[Column | str] = ()) -> DataFrame:
    """Return any n rows or, if ordered, the top n numbered by ``row_no``, without a full sort."""
    if not order_by:
        return df.limit(n)
    row_no = row_number().over(Window.orderBy(*order_by)).alias("row_no")
    return df.orderBy(*order_by).limit(n).select(row_no, "*")
