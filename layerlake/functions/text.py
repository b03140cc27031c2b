"""Normalize manually entered or inconsistently formatted values into comparison keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    translate,
    trim,
    upper,
)


def folded(text: Column | str) -> Column:
    """Trim and lowercase the text."""
    return lower(trim(text))


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase a code, returning null if the result is empty."""
    return nullif(upper(trim(text)), lit(""))


def normalize_guid(text: Column | str) -> Column:
    """Strip braces from a GUID, then trim and uppercase it. Return null if the result is empty."""
    return normalize_code(translate(text, "{}", ""))


def parse_link_number(text: Column | str) -> Column:
    """Parse a register link such as ``12`` or ``12.0`` as an integer, or return null if invalid."""
    return regexp_extract(text, r"^([0-9]{1,18})(\.0+)?\z", 1).try_cast("bigint")
