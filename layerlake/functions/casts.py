"""Casts from bronze strings to silver types.

Each function takes and returns a Column. Null or invalid input returns null, regardless of the
session's ANSI mode and time zone. Wrap a cast in ``fail_on_cast_error`` to fail the job instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    convert_timezone,
    expr,
    isnotnull,
    lit,
    raise_error,
    regexp_extract,
    regexp_like,
    regexp_substr,
    rpad,
    substr,
    substring,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_micros,
    when,
)

from layerlake.spec import (
    BLOB_WIDTH,
    COORDINATE_PLACES,
    GUID_WIDTH,
    MEASURE_PLACES,
    UNLIMITED_LENGTH,
)

LOCAL_TIME_ZONE = "America/New_York"

# Decimal notation only. Spark's casts also accept "nan", "Infinity", "1d" and hexadecimal floats.
_NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"

# Silver dates are limited to the years 1753 to 9999 (UTC).
_MIN_EPOCH_SECONDS = -6_847_804_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number with optional sign, point, exponent and spaces."""
    return regexp_like(text, lit(_NUMBER_PATTERN))


def _cast_double(text: Column) -> Column:
    return when(is_number(text), text).try_cast("double")


def cast_string(text: Column, length: int | None) -> Column:
    """Truncate to ``length`` characters. A length of None, or 8000 or more, means no limit."""
    if length is None or length >= UNLIMITED_LENGTH:
        return text
    return substring(text, 1, length)


def cast_guid(text: Column, strip_braces: bool = False) -> Column:
    """Truncate or space-pad to 36 characters. Without ``strip_braces``, braced GUIDs get truncated."""
    return rpad(translate(text, "{}", "") if strip_braces else text, GUID_WIDTH, " ")


def cast_blob(text: Column, width: int | None = BLOB_WIDTH) -> Column:
    """Encode as UTF-8 bytes, truncated or zero-padded to ``width``. None keeps all bytes."""
    data = text.cast("binary")
    return data if width is None else call_function("rpad", data, lit(width))


def cast_oid(text: Column) -> Column:
    """Cast to a 32-bit object id. Unlike other integer casts, rejects a decimal point or exponent."""
    return when(regexp_like(text, lit(_INTEGER_PATTERN)), text).try_cast("int")


def cast_int(text: Column) -> Column:
    """Cast to a 32-bit int via double, truncating toward zero, so ``12.0`` and ``1e3`` are valid."""
    return _cast_double(text).try_cast("int")


def cast_bigint(text: Column, exact: bool = False) -> Column:
    """Like ``cast_int``, but 64-bit. Loses precision beyond 2**53 unless ``exact`` is set."""
    value = _cast_double(text)
    if exact:
        magnitude = F.abs(value)
        return when(magnitude < 0.5, 0).when(
            magnitude < 1e19, _integer_part(text).try_cast("bigint")
        )
    # Exclude 2**63, which Spark would clamp to the maximum bigint.
    return when(value < 2.0**63, value).try_cast("bigint")


def _parse_digits(number: Column) -> tuple[Column, Column]:
    """Return a number's digits and the position of its decimal point after applying the exponent."""
    integer_digits = regexp_extract(number, r"^[ +-]*([0-9]*)", 1)
    fraction_digits = regexp_extract(number, r"\.([0-9]*)", 1)
    exponent = regexp_substr(number, lit(r"(?<=[eE])[+-]?[0-9]+")).try_cast("int")
    return concat(integer_digits, fraction_digits), F.length(integer_digits) + coalesce(
        exponent, lit(0)
    )


def _integer_part(number: Column) -> Column:
    """Return the signed integer part as a string, without rounding."""
    digits, point_position = _parse_digits(number)
    sign = regexp_extract(number, r"^ *(-?)", 1)
    return concat(sign, lit("0"), rpad(digits, point_position, "0"))


def fractional_part(number: Column) -> Column:
    """Return the fractional part as a string starting with ``0.``. Requires ``abs(number) >= 1``."""
    digits, point_position = _parse_digits(number)
    return concat(lit("0."), substr(digits, point_position + 1))


def _cast_decimal(text: Column, decimal_type: str) -> Column:
    # Avoid expanding zero or near-zero values with extreme exponents, such as 0e99 or 1e-999999999.
    is_near_zero = F.abs(text.try_cast("double")) < 1e-20
    return when(is_number(text), when(is_near_zero, "0").otherwise(text)).try_cast(
        decimal_type
    )


def cast_decimal_wide(text: Column) -> Column:
    """Cast to ``decimal(38,8)``, rounding the exact value half away from zero."""
    return _cast_decimal(text, "decimal(38,8)")


def cast_decimal_narrow(text: Column) -> Column:
    """Cast to ``decimal(12,6)``. The magnitude must be below one million after rounding."""
    return _cast_decimal(text, "decimal(12,6)")


def epoch_ms_to_timestamp(text: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, truncated toward zero to whole seconds."""
    seconds = (_cast_double(text) / 1000).try_cast("bigint")
    return timestamp_seconds(
        when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)
    )


def _to_utc_ntz(timestamp: Column) -> Column:
    epoch = expr("timestamp_ntz'1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def extract_time(timestamp: Column) -> Column:
    """Format a timestamp as an ISO 8601 extract identifier, such as ``2024-12-16T06:30:00Z``."""
    utc_string = substring(_to_utc_ntz(timestamp).cast("string"), 1, 19)
    return concat(translate(utc_string, " ", "T"), lit("Z"))


def utc_to_local(timestamp: Column, time_zone: str = LOCAL_TIME_ZONE) -> Column:
    """Convert a timestamp to wall-clock time in ``time_zone``, accounting for daylight saving."""
    return convert_timezone(lit("UTC"), lit(time_zone), _to_utc_ntz(timestamp))


def utc_offset_minutes(timestamp: Column, time_zone: str = LOCAL_TIME_ZONE) -> Column:
    """Return local time minus UTC in minutes. Disambiguates the repeated hour when DST ends."""
    offset_seconds = (utc_to_local(timestamp, time_zone) - _to_utc_ntz(timestamp)).cast(
        "bigint"
    )
    return (offset_seconds / 60).cast("int")


def round_coordinate(value: Column) -> Column:
    """Round a coordinate to 8 decimal places, half away from zero."""
    return F.round(value, COORDINATE_PLACES)


def round_measure(value: Column) -> Column:
    """Round a length, area or distance to 4 decimal places, half away from zero."""
    return F.round(value, MEASURE_PLACES)


def fail_on_cast_error(converted: Column, text: Column, field_name: str) -> Column:
    """Return the converted value, failing the job if non-null text could not be cast."""
    message = concat(lit(f"Cannot convert {field_name}: "), text)
    return coalesce(converted, when(isnotnull(text), raise_error(message)))
