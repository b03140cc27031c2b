from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from layerlake.functions import casts
from layerlake.operators.silver import cast_field
from layerlake.session import session_settings
from layerlake.spec import FieldSpec
from tests.brute_force import layer_jobs
from tests.comparing import create_df

BRACED_GUID = "{12345678-1234-1234-1234-123456789ABC}"


def apply_cast(spark, cast_fn, inputs, data_type="string"):
    df = create_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", cast_fn(F.col("value"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            casts.cast_int,
            {"12.9": 12, "-12.9": -12, "1e3": 1000, "3000000000": None, "nan": None},
        ),
        (
            casts.cast_oid,
            {" 7 ": 7, "12.0": None, "1e1": None, "2147483648": None, None: None},
        ),
        (
            casts.cast_bigint,
            {"9007199254740993": 2**53, f"{2**63 - 1}": None, f"-{2**63}": -(2**63)},
        ),
        (
            lambda col: casts.cast_bigint(col, exact=True),
            {
                "9007199254740993": 2**53 + 1,
                f"{2**63 - 1}.9": 2**63 - 1,
                f"{2**63}": None,
                "0.99999999999999999999999": 0,
                " -9.007199254740993e15 ": -(2**53) - 1,
                "1250e-2": 12,
                ".5E1": 5,
                "0e999999999999": 0,
            },
        ),
        (
            casts.cast_decimal_wide,
            {
                "1.123456785": Decimal("1.12345679"),
                "-1.123456785": Decimal("-1.12345679"),
                "1e-05": Decimal("0.00001"),
                "1e-999999999": 0,
                "0e99": 0,
                "1e30": None,
            },
        ),
        (casts.cast_decimal_narrow, {"1000000": None, "999999.9999995": None, "5.": 5}),
        (casts.cast_guid, {BRACED_GUID: BRACED_GUID[:36], "😀": "😀" + " " * 35}),
        (
            lambda col: casts.cast_guid(col, strip_braces=True),
            {BRACED_GUID: BRACED_GUID[1:-1]},
        ),
        (
            casts.cast_blob,
            {"ab": b"ab" + bytes(28), "x" + "é" * 20: ("x" + "é" * 15).encode()[:30]},
        ),
        (lambda col: casts.cast_blob(col, width=None), {"x" * 40: b"x" * 40}),
        (lambda col: casts.cast_string(col, 2), {"😀é!": "😀é", "": ""}),
        (lambda col: casts.cast_string(col, 8000), {"x" * 9000: "x" * 9000}),
    ],
)
def test_cast_returns_expected_values(spark, function, expected, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_cast(spark, function, expected) == expected


def test_dates_follow_daylight_saving_and_truncate_toward_zero(spark):
    cases = {
        "0": ("1969-12-31 19:00:00", -300),
        "-1500": ("1969-12-31 18:59:59", -300),
        "1704067200999": ("2023-12-31 19:00:00", -300),
        "1710053999000": ("2024-03-10 01:59:59", -300),
        "1710054000000": ("2024-03-10 03:00:00", -240),
        "1730611800000": ("2024-11-03 01:30:00", -240),
        "1730615400000.0": ("2024-11-03 01:30:00", -300),
        "-6847804800999": ("1752-12-31 19:03:58", -296),
        "253402300799999": ("9999-12-31 18:59:59", -300),
    }

    def to_local_with_offset(col):
        utc_ts = casts.epoch_ms_to_timestamp(col)
        return struct(casts.utc_to_local(utc_ts), casts.utc_offset_minutes(utc_ts))

    expected = {
        text: (datetime.fromisoformat(t), offset) for text, (t, offset) in cases.items()
    }
    assert apply_cast(spark, to_local_with_offset, cases) == expected


def test_rounds_half_away_from_zero(spark):
    measures = {0.03125: 0.0313, -0.03125: -0.0313}
    coordinates = {0.001953125: 0.00195313}
    assert apply_cast(spark, casts.round_measure, measures, "double") == measures
    assert (
        apply_cast(spark, casts.round_coordinate, coordinates, "double") == coordinates
    )


NUMBER_LIKE_STRINGS = st.from_regex(
    r" ?[+-]?[0-9]{0,20}\.?[0-9]{0,12}([eE][+-]?[0-9])?[ d]?", fullmatch=True
)


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(NUMBER_LIKE_STRINGS, min_size=60, max_size=60))
def test_numeric_casts_match_exact_arithmetic(spark, values):
    types = list(layer_jobs.NUMBER_TYPES)
    all_casts = struct(*(cast_field(FieldSpec("value", t, None, "V")) for t in types))
    expected = {
        value: tuple(layer_jobs.cast_value(value, {"kind": t}) for t in types)
        for value in values
    }
    assert apply_cast(spark, lambda _: all_casts, values) == expected
