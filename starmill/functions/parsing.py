"""Strict casting of strings to typed values, and decoding of bytes to strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, substr, substring, translate, when

from starmill.schema import LOCAL_TIME, UUID

UTF8 = "utf-8"
UTF16LE = "utf-16le"
WINDOWS_1252 = "windows-1252"

_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_UUID_PATTERN = r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}"

# Types whose default cast is too lenient ('2014' as a date, 'NaN', '1f' or '1e400' as a number), each mapped to
# the regex that the input must match and the SQL template that converts it.
_STRICT_CAST_RULES = {
    "double": (
        _NUMBER_PATTERN,
        "if(abs(try_cast({0} AS double)) < double('inf'), try_cast({0} AS double), NULL)",
    ),
    "float": (
        _NUMBER_PATTERN,
        "if(abs(try_cast({0} AS float)) < float('inf'), try_cast({0} AS float), NULL)",
    ),
    "boolean": ("0|1|true|false", "try_cast({} AS boolean)"),
    "date": (_DATE_PATTERN + "Z?", "try_cast(left({}, 10) AS date)"),
    LOCAL_TIME: (
        _DATE_PATTERN + r"([ T]\d\d:\d\d:\d\d(\.\d+)?)?",
        "try_cast({} AS timestamp_ntz)",
    ),
    "binary": (r"(\\x)?(\p{XDigit}{2})*+", r"unhex(replace({}, r'\x', ''))"),
    UUID: (
        rf"{_UUID_PATTERN}|\{{{_UUID_PATTERN}\}}",
        "translate({}, 'ABCDEF{{}}', 'abcdef')",
    ),
}

# Windows-1252 differs from Latin-1 only in these bytes.
_WINDOWS_1252_SPECIAL_BYTES = bytes(range(0x80, 0xA0))


def safe_cast_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts the string expression ``expr`` to ``data_type``, returning null for invalid input.

    This operates on SQL strings because callers generate one expression per column of a wide table.
    """
    if data_type == "string":
        return expr
    if data_type not in _STRICT_CAST_RULES:
        return f"try_cast({expr} AS {data_type})"
    pattern, cast_template = _STRICT_CAST_RULES[data_type]
    return rf"CASE WHEN {expr} RLIKE r'\A(?:{pattern})\z' THEN {cast_template.format(expr)} END"


def has_byte_order_mark(content: Column, encoding: str) -> Column:
    """Check whether the bytes start with the byte-order mark (BOM) of a Unicode ``encoding``."""
    bom = "\ufeff".encode(encoding)
    return substring(content, 1, len(bom)) == lit(bom)


def is_valid_utf16(content: Column) -> Column:
    """Check whether ``decode`` can read the bytes as UTF-16LE, which requires all surrogates to be paired."""
    utf16_pattern = r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z"
    return F.decode(_trim_incomplete_utf16(content), "iso-8859-1").rlike(utf16_pattern)


def decode(content: Column, encoding: str) -> Column:
    """Decode a file's bytes to a string, stripping any byte-order mark."""
    if encoding == WINDOWS_1252:
        return _decode_windows_1252(content)
    if encoding not in (UTF8, UTF16LE):
        raise ValueError(f"Unsupported encoding {encoding!r}")
    start_pos = when(
        has_byte_order_mark(content, encoding), len("\ufeff".encode(encoding)) + 1
    )
    body = substr(content, start_pos.otherwise(1))
    return (
        body.cast("string")
        if encoding == UTF8
        else F.decode(_trim_incomplete_utf16(body), UTF16LE)
    )


def _decode_windows_1252(content: Column) -> Column:
    """Decode as Latin-1 and translate the characters that differ, since Spark has no Windows-1252 decoder."""
    latin1_text = F.decode(content, "iso-8859-1")
    replacements = "".join(
        bytes([byte]).decode(WINDOWS_1252, "ignore") or chr(byte)
        for byte in _WINDOWS_1252_SPECIAL_BYTES
    )
    return translate(
        latin1_text, _WINDOWS_1252_SPECIAL_BYTES.decode("iso-8859-1"), replacements
    )


def _trim_incomplete_utf16(content: Column) -> Column:
    """Drop an incomplete trailing character from a truncated file."""
    even_length = length(content) - length(content) % 2
    ends_with_high_surrogate = F.hex(substr(content, even_length, lit(1))).between(
        "D8", "DB"
    )
    return substr(
        content,
        lit(1),
        when(ends_with_high_surrogate, even_length - 2).otherwise(even_length),
    )
