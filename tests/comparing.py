"""Helpers for comparing job output with expected rows, ignoring row order."""

import json
import math
from datetime import UTC, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from layerlake.sources.tables import TABLES
from tests.brute_force import shapes

# Values rounded to 4 decimal places may differ in the last digit when close to a rounding tie.
_DEFAULT_TOLERANCE = 1.1e-4
_COLUMN_TOLERANCES = {"longitude": 1e-8, "latitude": 1e-8, "x": 1e-6, "y": 1e-6}


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def _values_match(actual, expected, tolerance: float) -> bool:
    if actual is None or expected is None:
        return actual is expected
    if isinstance(expected, shapes.Shape):
        return shapes.from_wkt(actual).wkb == expected.wkb
    if isinstance(expected, dict):
        parsed = json.loads(
            actual, parse_float=lambda text: float(text.replace("E", "?"))
        )
        same_key_order = list(parsed) == list(expected)
        return same_key_order and all(
            _values_match(parsed[key], expected[key], tolerance) for key in parsed
        )
    if isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-12, abs_tol=tolerance
        )
    return expected == actual


def assert_same_rows(actual: pa.Table, expected) -> None:
    """Assert that the rows match, ignoring order.

    An expected value may be a Shape for WKT, a dict for JSON, or any object that compares equal.
    """
    sort_indices = [
        i
        for i, field in enumerate(actual.schema)
        if not (
            pa.types.is_floating(field.type)
            or field.name.endswith(("wkb", "wkt", "areas"))
        )
    ]

    def to_sort_key(value):
        if isinstance(value, datetime) and value.tzinfo:
            return str(value.astimezone(UTC))
        return (
            str(float(value) + 0.0 if isinstance(value, Decimal) else value),
            value is None,
        )

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: [str(to_sort_key(row[i])) for i in sort_indices]
        )

    actual_rows = sort_rows(arrow_to_tuples(actual))
    expected_rows = sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for name, value, expected_value in zip(
            actual.column_names, actual_row, expected_row, strict=True
        ):
            is_match = _values_match(
                value, expected_value, _COLUMN_TOLERANCES.get(name, _DEFAULT_TOLERANCE)
            )
            assert (
                is_match
            ), f"{name}: {value!r} is not {expected_value!r} in {actual_row} and {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def create_df(spark, rows, schema: str):
    """Create a DataFrame from tuples via Arrow, which avoids starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_sorted(df) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls last."""
    return sorted(
        arrow_to_tuples(df.toArrow()), key=lambda row: [(v is None, v) for v in row]
    )


def get_final_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
