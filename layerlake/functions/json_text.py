"""SQL expression builders for strict JSON parsing.

By default Spark accepts single quotes and ``NaN``, ignores anything after the first value and
reformats numbers. That is too lenient to distinguish corrupt files from valid ones.
"""

from layerlake.functions.expressions import text_literal

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# A numeric member value that may not round-trip through a double: negative zero, an exponent,
# a trailing zero, a decimal below 0.001 or at least 1e7, or more digits than a double can hold.
_LOSSY_NUMBER_PATTERN = (
    r"(?=[-\d])(?=-0[\s,}]|-?(?:[\d.]++[eE]|\d++\.\d+0[\s,}]|0\.000|\d{8,}+\.|[\d.]{17}))"
    r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}])"
)

# Captures the text before the next lossy number, skipping string literals, and then the number.
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:[^":]++|{_STRING_PATTERN}|:(?!\s*+{_LOSSY_NUMBER_PATTERN}))*+):\s*+({_LOSSY_NUMBER_PATTERN})'

# A Unicode noncharacter marks escaped numbers. If the input already contains it, literally or as a
# JSON escape, that occurrence is temporarily suffixed with an exclamation mark.
_NUMBER_MARKER = "\ufdd0"
_ESCAPED_MARKER = f"{_NUMBER_MARKER}!"
_MARKER_PATTERN = rf"(?<!\\)((?:\\\\)*+)(?:{_NUMBER_MARKER}|\\u(?i:fdd0))"


def parse_json_sql(text: str, schema: str) -> str:
    """Return SQL that parses JSON text. Members that don't match the schema become null."""
    return f"from_json({text}, {text_literal(schema)}, {_STRICT_JSON_OPTIONS})"


def _checksum_sql(text: str) -> str:
    return f"""concat('{{"seal":', xxhash64({text}), '}}')"""


def _wrap_with_checksum_sql(text: str) -> str:
    """Return SQL that wraps the text in a JSON array, followed by a checksum object.

    The checksum is the second element only if the text is exactly one JSON value. Because it
    contains the hash of the text, the text cannot spoof it.
    """
    return f"concat('[', {text}, ',', {_checksum_sql(text)}, ']')"


def parse_with_checksum_sql(text: str, *member_schemas: str) -> str:
    """Return SQL that parses the given members of a JSON object into an array's first element.

    Validate the result with ``is_valid_object_sql``.
    """
    fields = ", ".join([*member_schemas, "seal: string"])
    return parse_json_sql(_wrap_with_checksum_sql(text), f"array<struct<{fields}>>")


def is_valid_object_sql(parsed: str, text: str) -> str:
    """Return SQL that checks the text is exactly one valid JSON object.

    ``parsed`` is the result of ``parse_with_checksum_sql`` for the same text.
    """
    return f"(get({parsed}, 1).seal <=> string(xxhash64({text})))"


def is_valid_json_sql(text: str) -> str:
    """Return SQL that checks the text is exactly one valid JSON value. SQL NULL is invalid."""
    elements_sql = parse_json_sql(_wrap_with_checksum_sql(text), "array<string>")
    # Fast path for objects: the parser can skip their members, but must copy any other value.
    return f"""if({text} RLIKE {text_literal(r"^\s*+[{]")},
        {is_valid_object_sql(parse_with_checksum_sql(text), text)}, get({elements_sql}, 1) <=> {_checksum_sql(text)})"""


def escape_numbers_sql(text: str) -> str:
    """Return SQL that rewrites lossy numbers in valid JSON as marker-prefixed strings."""
    escape_markers_sql = f"regexp_replace({text}, {text_literal(_MARKER_PATTERN)}, '$1{_ESCAPED_MARKER}')"
    marker_checks = (
        f"contains({text}, {text_literal(substring)})"
        for substring in (_NUMBER_MARKER, r"\uf", r"\uF")
    )
    sanitized_sql = f"if({' OR '.join(marker_checks)}, {escape_markers_sql}, {text})"
    replacement = text_literal(f'$1:"{_NUMBER_MARKER}$2"')
    escaped_sql = f"regexp_replace({sanitized_sql}, {text_literal(_NEXT_LOSSY_NUMBER_PATTERN)}, {replacement})"
    # Most inputs have no lossy numbers, and this precheck is cheaper than the full replacement.
    precheck_pattern = text_literal(rf":\s*+{_LOSSY_NUMBER_PATTERN}")
    return f"if({text} RLIKE {precheck_pattern}, {escaped_sql}, {sanitized_sql})"


def escape_member_name(name: str) -> str:
    """Return SQL that escapes a member name to match the output of ``escape_numbers_sql``."""
    return f"replace({name}, '{_NUMBER_MARKER}', '{_ESCAPED_MARKER}')"


def unescape_numbers_sql(value: str) -> str:
    """Return SQL that restores the original number literals in a value read from escaped JSON."""
    escaped_number_pattern = text_literal(
        f'^{_NUMBER_MARKER}(?!!)|"{_NUMBER_MARKER}(?!!)([^"]*)"'
    )
    unescaped_sql = f"replace(regexp_replace({value}, {escaped_number_pattern}, '$1'), '{_ESCAPED_MARKER}', '{_NUMBER_MARKER}')"
    return f"if(contains({value}, '{_NUMBER_MARKER}'), {unescaped_sql}, {value})"
