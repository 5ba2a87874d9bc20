"""Parse legacy database exports, which are either tab-separated or use custom field and record delimiters."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from starmill.sources.delimited import FILE_ORDER, LINE_PATTERN, split_records

# The export format's custom field separator and record terminator.
FIELD_DELIMITER = "+|"
RECORD_DELIMITER = "&|"

# Prefixes that identify hex-encoded blobs: a GIF image and a geographic point.
BLOB_PREFIXES = ("474946383961", "E6100000010C")

_RECORD_END_PATTERN = rf"{re.escape(RECORD_DELIMITER)}(?:\r?\n|\z)"
_DELIMITED_RECORD_PATTERN = (
    rf"((?:[^&]++|(?!{_RECORD_END_PATTERN})&)*+){_RECORD_END_PATTERN}"
)


def read_export_records(text_df: DataFrame) -> DataFrame:
    """Parse rows of ``file_path`` and decoded ``text`` into records with ``record_no`` and a ``fields`` array.

    A file uses the custom delimiters if its first line contains ``FIELD_DELIMITER``. Its records may then span
    lines: an embedded CRLF becomes the two characters ``\\n``, and an unterminated last record is dropped.
    Quotes are treated as literal text, empty fields become null, and hex blobs are prefixed with ``\\x``.
    """
    has_custom_delimiters = col("marked")
    text_df = text_df.withColumn(
        "marked", substring_index("text", "\n", 1).contains(FIELD_DELIMITER)
    )
    records_df = split_records(
        text_df,
        when(has_custom_delimiters, _DELIMITED_RECORD_PATTERN).otherwise(LINE_PATTERN),
        in_file_order=True,
    )
    custom_fields = split(
        replace("record", lit("\r\n"), lit(r"\n")), re.escape(FIELD_DELIMITER)
    )
    tsv_fields = split(
        regexp_replace("record", rf"{re.escape(RECORD_DELIMITER)}\z", ""), "\t"
    )
    fields = transform(
        when(has_custom_delimiters, custom_fields).otherwise(tsv_fields),
        _normalize_field,
    )
    return records_df.select(*FILE_ORDER, fields.alias("fields"))


def write_tab_separated(records_df: DataFrame, folder: str) -> None:
    """Write UTF-8 tab-separated text with CSV quoting, partitioned by source file.

    Reading a partition's part files in name order yields the records in the order of ``records_df``.
    """
    line = array_join(transform("fields", _quote), "\t", "")
    lines_df = records_df.sortWithinPartitions(*FILE_ORDER).select("file_path", line)
    lines_df.write.partitionBy("file_path").text(folder)


def _normalize_field(field: Column) -> Column:
    is_blob = field.rlike(rf"\A(?:{'|'.join(BLOB_PREFIXES)})")
    return when(is_blob, concat(lit(r"\x"), field)).when(field != "", field)


def _quote(field: Column) -> Column:
    quoted_field = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(field.rlike('["\t\r\n]'), quoted_field).otherwise(field)
