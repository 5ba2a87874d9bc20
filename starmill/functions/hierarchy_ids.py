"""Decoding of hierarchy ids: binary-encoded tree positions that databases export as hex strings."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    lit,
    lpad,
    regexp_count,
    regexp_extract_all,
    rtrim,
    transform,
    when,
)


class _TokenEncoding(NamedTuple):
    prefix: str
    length: int
    value_bits: tuple[tuple[int, int], ...]
    offset: int


# Supported token encodings. Value bits are given as inclusive, 1-based position ranges.
_TOKEN_ENCODINGS = (
    _TokenEncoding("01", 5, ((3, 4),), 0),
    _TokenEncoding("100", 6, ((4, 5),), 4),
    _TokenEncoding("101", 7, ((4, 6),), 8),
    _TokenEncoding("110", 12, ((4, 5), (7, 7), (9, 11)), 16),
    _TokenEncoding("1110", 18, ((5, 7), (9, 11), (13, 13), (15, 17)), 80),
)


def hierarchy_bits(hex_id: Column) -> Column:
    """Convert a hex id to a bit string with the trailing zero padding removed.

    A node is an ancestor of another if and only if its bits are a proper prefix of the other's. A null or
    empty id is the root, which has no bits. Returns null if the input is not a sequence of complete hex bytes.
    """
    digits = coalesce(hex_id, lit(""))
    octets = regexp_extract_all(digits, lit(".."), 0)
    bits = array_join(
        transform(octets, lambda octet: lpad(conv(octet, 16, 2), 8, "0")), ""
    )
    return when(digits.rlike(r"\A(\p{XDigit}{2})*+\z"), rtrim(bits, lit("0")))


def hierarchy_path(hex_id: Column) -> Column:
    """Convert a hex id to a readable path: ``6B40`` becomes ``/2/2/`` and the root is ``/``."""
    token_pattern = "|".join(
        f"{enc.prefix}.{{{enc.length - len(enc.prefix)}}}" for enc in _TOKEN_ENCODINGS
    )
    tokens = regexp_extract_all(
        hierarchy_bits(hex_id), lit(rf"\G(?:{token_pattern})"), 0
    )
    return concat(lit("/"), array_join(transform(tokens, _decode_token), ""))


def path_depth(path: Column) -> Column:
    """Return the depth of a path, where the root has depth 0."""
    return regexp_count(path, lit("/")) - 1


def _decode_token(token: Column) -> Column:
    """Decode a token to its value, followed by ``/`` if it ends a level or ``.`` if the level's label continues."""
    values = []
    for enc in _TOKEN_ENCODINGS:
        bits = concat(
            *(token.substr(first, last - first + 1) for first, last in enc.value_bits)
        )
        values.append(
            when(
                token.startswith(enc.prefix), conv(bits, 2, 10).cast("int") + enc.offset
            )
        )
    return concat(
        coalesce(*values).cast("string"), when(token.endswith("1"), "/").otherwise(".")
    )
