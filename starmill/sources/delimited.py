"""Parse delimited text files into typed records, tracking each record's position in its file.

Each input file is a row with ``file_path`` and ``file_bytes``. Spark's CSV reader cannot parse such rows
and does not expose record numbers, which serial keys and quarantine reports both need. Files are instead
split with regular expressions in the JVM, in two stages so that large files are processed in parallel.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    is_valid_utf8,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substr,
    transform,
    when,
)

from starmill.functions.parsing import UTF8, decode, safe_cast_sql
from starmill.operators.joins import union_all
from starmill.schema import Field, quoted, sql_text
from starmill.scratch import materialize, stash

FILE_ORDER = ("file_path", "record_no")
RECORDS_PER_BLOCK = 2048
INVALID_UTF8_REASON = "invalid UTF-8"

# A record pattern matches one record with its terminator, and captures the record as group 1.
LINE_PATTERN = r"(?!\z)((?:[^\r\n]++|\r(?!\n))*+)(?:\r?\n)?"


@dataclass(frozen=True)
class Dialect:
    """Format options for a delimited feed. Lines end in LF or CRLF, and backslash is not an escape character.

    With ``quoting``, a double-quoted field may contain separators, line breaks and doubled quotes.
    Empty fields and ``null_markers`` are read as null, after trimming spaces if ``trim`` is set.
    """

    separator: str = ","
    header: bool = False
    quoting: bool = True
    encoding: str = UTF8
    trim: bool = False
    null_markers: Sequence[str] = ()

    @property
    def record_pattern(self) -> str:
        if not self.quoting:
            return LINE_PATTERN
        quoted_field = rf'(?<![^{re.escape(self.separator)}\n])(?:"[^"]*+")++'
        return rf'(?!\z)((?:[^"\r\n]++|{quoted_field}|"|\r(?!\n))*+)(?:\r?\n)?'

    def split(self, record: Column) -> Column:
        """Split a record into an array of unquoted fields."""
        separator = re.escape(self.separator)
        simple_split = F.split(record, separator)
        if not self.quoting:
            return simple_split
        field_pattern = lit(rf'((?:"[^"]*+")*+[^{separator}]*+){separator}')
        fields = regexp_extract_all(concat(record, lit(self.separator)), field_pattern)
        return when(record.contains('"'), transform(fields, _unquote)).otherwise(
            simple_split
        )

    def value_sql(self, field: str) -> str:
        """Return SQL that applies the dialect's trimming and null handling to the SQL expression ``field``."""
        expr = f"trim({field})" if self.trim else field
        return f"if({expr} IN ({', '.join(map(sql_text, ['', *self.null_markers]))}), NULL, {expr})"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder`` recursively, one row per file. Spark limits each file to 2 GB; see ``read_large_files``."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files_df.selectExpr(
        "path AS file_path",
        "CAST(modificationTime AS timestamp_ntz) AS delivered_at",
        "content AS file_bytes",
    )


def split_records(
    text_df: DataFrame, pattern: Column, in_file_order: bool = False
) -> DataFrame:
    """Explode each file's ``text`` into rows of ``record_no`` (1-based) and ``record``.

    The task that reads a file only splits it into blocks of ``RECORDS_PER_BLOCK`` records. The blocks are
    then shuffled and split into records in parallel, with record numbers derived from the block number.
    Text after the last complete record is dropped. ``in_file_order`` sorts the blocks, and therefore the
    records, by (file_path, record_no), at the cost of reading the files twice.
    """
    passthrough_columns = [column for column in text_df.columns if column != "text"]
    block_pattern = concat(lit(r"\G(?:"), pattern, lit(f"){{1,{RECORDS_PER_BLOCK}}}+"))
    blocks_df = text_df.select(
        *passthrough_columns,
        posexplode(regexp_extract_all("text", block_pattern, 0)).alias(
            "_block_no", "_block"
        ),
    )
    shuffle_blocks = blocks_df.orderBy if in_file_order else blocks_df.repartition
    exploded_records = posexplode(regexp_extract_all("_block", pattern, 1)).alias(
        "_index", "record"
    )
    record_no = col("_block_no").cast("bigint") * RECORDS_PER_BLOCK + col("_index") + 1
    records_df = shuffle_blocks("file_path", "_block_no").select(
        *passthrough_columns, "_block_no", exploded_records
    )
    return records_df.select(
        *passthrough_columns, record_no.alias("record_no"), "record"
    )


def read_fields(
    files_df: DataFrame, dialect: Dialect, in_file_order: bool = False
) -> DataFrame:
    """Split files into rows of ``record_no``, ``record`` and a ``fields`` array, skipping any header row.

    If the dialect has a header, its column names are added to every record as the ``header`` array. A record
    is flagged as ``garbled`` if its file is not valid UTF-8 and the record contains a replacement character.
    """
    text_df = files_df.withColumn(
        "text", decode(col("file_bytes"), dialect.encoding)
    ).drop("file_bytes")
    text_df = text_df.withColumn("garbled", ~is_valid_utf8("text"))
    if dialect.header:
        first_record = regexp_extract("text", dialect.record_pattern, 1)
        text_df = text_df.withColumn("header", first_record).withColumn(
            "header", dialect.split(col("header"))
        )
    records_df = split_records(text_df, lit(dialect.record_pattern), in_file_order)
    if dialect.header:
        records_df = records_df.withColumn("record_no", col("record_no") - 1).where(
            "record_no > 0"
        )
    has_invalid_utf8 = col("garbled") & col("record").contains(
        "\N{REPLACEMENT CHARACTER}"
    )
    return records_df.withColumns(
        {"garbled": has_invalid_utf8, "fields": dialect.split(col("record"))}
    )


def read_cells(
    files_df: DataFrame, dialect: Dialect, column_names: Sequence[str] = ()
) -> DataFrame:
    """Read schemaless records as a ``cells`` array of (``column_name``, ``value``) structs and a ``garbled`` flag.

    Column names come from ``column_names`` if given, and otherwise from each file's header.
    """
    if not column_names and not dialect.header:
        raise ValueError("Files without a header need column names")
    header_expr = (
        f"array({', '.join(map(sql_text, column_names))})" if column_names else "header"
    )
    value_expr = dialect.value_sql("get(fields, index)")
    cells_expr = f"transform({header_expr}, (name, index) -> struct(name AS column_name, {value_expr} AS value)) AS cells"
    return read_fields(files_df, dialect).selectExpr(*FILE_ORDER, cells_expr, "garbled")


def read_records(
    files_df: DataFrame,
    fields: Sequence[Field],
    dialect: Dialect,
    in_file_order: bool = False,
) -> DataFrame:
    """Parse files into the declared ``fields`` and materialize the result for reuse within a load.

    Every record produces a row. If it has invalid UTF-8, the wrong field count, or a missing, overlong or
    unparsable field, ``reject_reason`` is set and ``record`` retains the raw text.
    """
    return materialize(
        parse_fields(
            read_fields(files_df, dialect, in_file_order).drop("header"),
            fields,
            dialect,
        )
    )


def read_large_files(
    spark: SparkSession, folder: str, fields: Sequence[Field], dialect: Dialect
) -> DataFrame:
    """Parse a folder of UTF-8 files of any size, with one record per line, like ``read_records``.

    Spark reads each file in parallel splits. A record's number is its position within its split plus the
    number of lines in the file's earlier splits.
    """
    if dialect.encoding != UTF8:
        raise ValueError("Only UTF-8 files can be read in splits")
    lines_df = spark.read.text(folder, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS _split",
        "monotonically_increasing_id() AS _line",
        "value AS record",
        "NOT is_valid_utf8(value) AS garbled",
    )
    records_df = materialize(
        parse_fields(
            lines_df.withColumn("fields", dialect.split(col("record"))), fields, dialect
        )
    )
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy("file_path").orderBy("_split")
    )
    offsets_df = stash(
        records_df.groupBy("file_path", "_split").agg(
            (cumulative_count - F.max("_line")).alias("_shift")
        )
    )
    record_no = col("_line") + col("_shift") - int(dialect.header)
    numbered_df = (
        records_df.join(offsets_df, ["file_path", "_split"])
        .withColumn("_line", record_no)
        .where("_line > 0")
    )
    return numbered_df.withColumnRenamed("_line", "record_no").drop("_split", "_shift")


def flag_rejected(records_df: DataFrame, reason: Column) -> DataFrame:
    """Flag records as rejected where ``reason`` is not null, preserving any existing reject reason."""
    return records_df.withColumn("reject_reason", coalesce("reject_reason", reason))


def filter_accepted(records_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records_df.where("reject_reason IS NULL").drop("reject_reason", "record")


def filter_rejected(records_df: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their file position, reject reason and any parsed values."""
    return records_df.where("reject_reason IS NOT NULL")


def deduplicate_by_primary_key(
    records_df: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the first valid record per key in file order, and all other records with their reject reason."""
    accepted_df = filter_accepted(records_df)
    file_position = struct(*FILE_ORDER)
    # Most keys are unique, so only duplicate keys are joined back to the records.
    key_stats_df = accepted_df.groupBy(*key_columns).agg(
        F.min(file_position).alias("_first"), count("*").alias("_records")
    )
    duplicate_keys_df = stash(key_stats_df.where("_records > 1").drop("_records"))
    joined_df = accepted_df.join(duplicate_keys_df, list(key_columns), "left")
    is_duplicate = coalesce(file_position > col("_first"), lit(False))
    duplicates_df = (
        joined_df.where(is_duplicate)
        .withColumn("reject_reason", lit("duplicate key"))
        .drop("_first")
    )
    return joined_df.where(~is_duplicate).select(*accepted_df.columns), union_all(
        [filter_rejected(records_df), duplicates_df]
    )


def parse_fields(
    records_df: DataFrame, fields: Sequence[Field], dialect: Dialect
) -> DataFrame:
    """Replace the ``fields`` array from ``read_fields`` with typed columns and a ``reject_reason``."""
    passthrough_columns = [
        column
        for column in records_df.columns
        if column not in ("record", "fields", "garbled")
    ]
    raw_exprs = (
        f"{dialect.value_sql(f'get(fields, {i})')} AS {quoted(field.name)}"
        for i, field in enumerate(fields)
    )
    cast_exprs = (
        f"{safe_cast_sql(quoted(field.name), field.type)} AS {quoted(field.name)}"
        for field in fields
    )
    return (
        records_df.selectExpr(
            *passthrough_columns,
            "record",
            "garbled AS _garbled",
            "size(fields) AS _field_count",
            *raw_exprs,
        )
        .selectExpr(
            *passthrough_columns,
            *cast_exprs,
            f"{_build_reject_reason_sql(fields)} AS reject_reason",
            "record",
        )
        .withColumn("record", when(isnotnull("reject_reason"), col("record")))
    )


def _build_reject_reason_sql(fields: Sequence[Field]) -> str:
    reject_rules = {
        "_garbled": INVALID_UTF8_REASON,
        f"_field_count != {len(fields)}": "wrong field count",
    }
    for field in fields:
        column = quoted(field.name)
        if field.required and not field.default:
            reject_rules[f"{column} IS NULL"] = f"missing {field.name}"
        if field.max_length:
            reject_rules[f"length({column}) > {field.max_length}"] = (
                f"overlong {field.name}"
            )
        if field.form:
            anchored_pattern = sql_text(rf"\A(?:{field.form})\z")
            reject_rules[f"{column} NOT RLIKE {anchored_pattern}"] = (
                f"unparsable {field.name}"
            )
        if field.type != "string":
            is_unparsable = (
                f"{column} IS NOT NULL AND {safe_cast_sql(column, field.type)} IS NULL"
            )
            reject_rules[is_unparsable] = f"unparsable {field.name}"
    when_clauses = " ".join(
        f"WHEN {condition} THEN {sql_text(reason)}"
        for condition, reason in reject_rules.items()
    )
    return f"CASE {when_clauses} END"


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
