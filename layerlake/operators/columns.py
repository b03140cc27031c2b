"""Column selection and renaming."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from layerlake.functions.expressions import quoted
from layerlake.spec import (
    IGNORED_FIELDS,
    INGEST_FILE,
    INGEST_TS,
    FIELD_RENAMES,
    FieldSpec,
)


def drop_ignored(df: DataFrame, ignored: Sequence[str] = IGNORED_FIELDS) -> DataFrame:
    """Drop columns case-sensitively. ``DataFrame.drop`` would also drop ``Area`` for ``AREA``."""
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    select_exprs = (
        f"_{i} AS {quoted(name)}"
        for i, name in enumerate(df.columns)
        if name not in ignored
    )
    return positional_df.selectExpr(*select_exprs)


def drop_geometry_fields(df: DataFrame, fields: Iterable[FieldSpec]) -> DataFrame:
    """Drop fields of type Geometry, which are kept in bronze but not in silver."""
    return df.drop(*(field.name for field in fields if field.type == "Geometry"))


def to_bronze_strings(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` as bronze strings, null if missing. Timestamps become epoch ms."""
    dtypes = dict(df.dtypes)

    def value_expr(name: str) -> str:
        if name not in dtypes:
            return "NULL"
        return (
            f"unix_millis({quoted(name)})"
            if dtypes[name] == "timestamp"
            else quoted(name)
        )

    return df.selectExpr(
        *(f"string({value_expr(name)}) AS {quoted(name)}" for name in columns)
    )


def add_lineage_columns(
    df: DataFrame, ingest_ts: Column | str, ingest_file: str = "_metadata.file_path"
) -> DataFrame:
    """Add each row's source file and extract timestamp, given as a string literal or a column.

    The source is the file that the row was read from, unless ``ingest_file`` names another column.
    """
    lineage_columns = [
        col(ingest_file).alias(INGEST_FILE),
        lit(ingest_ts).alias(INGEST_TS),
    ]
    return df.select("*", *lineage_columns)


def normalize_names(
    df: DataFrame, renames: Sequence[tuple[str, str]] = FIELD_RENAMES
) -> DataFrame:
    """Rename columns to their silver names. Not idempotent, so apply it only once."""
    names = df.columns
    for old, new in renames:
        names = [name.replace(old, new) for name in names]
    return df.toDF(*(name.upper() for name in names))


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def prefix_columns(
    df: DataFrame, prefix: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select ``columns`` (all by default), renamed to ``<prefix>_<column>``."""
    return df.selectExpr(
        *(
            f"{quoted(name)} AS {quoted(f'{prefix}_{name}')}"
            for name in columns or df.columns
        )
    )
