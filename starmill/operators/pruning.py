"""Data-skipping filters that prune the scan of a large, clustered table to a small batch's value ranges."""

from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, isnotnull, isnull, lit
from pyspark.sql.types import NumericType, StringType

from starmill.schema import quoted, sql_text

# Batch values are grouped into NUM_BUCKETS equal-width buckets, which are merged into at most MAX_RANGES ranges.
NUM_BUCKETS = 4096
MAX_RANGES = 64


def build_pruning_filter(batch: DataFrame, column: str) -> Column:
    """Build a filter that matches every value of ``column`` in ``batch``, including null, with few false positives.

    The filter is a set of ranges that excludes the widest gaps, so a late-arriving row adds a narrow range rather
    than all history since. The bounds are literals, which Parquet predicate pushdown needs to skip files and pages.
    ``column`` must be a numeric, string, date or timestamp column.
    """
    quoted_col = quoted(column)
    data_type = batch.schema[column].dataType

    def to_literal_sql(text: str) -> str:
        return f"CAST({sql_text(text)} AS {data_type.simpleString()})"

    bound_exprs = [
        F.expr(f"string({agg_name}({quoted_col}))") for agg_name in ("min", "max")
    ]
    min_value, max_value, has_null = batch.agg(
        *bound_exprs, bool_or(isnull(quoted_col))
    ).first()
    null_filter = isnull(quoted_col) if has_null else lit(False)
    if min_value is None:
        return null_filter

    def to_numeric_sql(expr: str) -> str:
        """Build SQL for a monotonically non-decreasing mapping of ``expr`` to a double."""
        if isinstance(data_type, NumericType):
            return f"double({expr})"
        if isinstance(data_type, StringType):
            prefix_length = len(commonprefix([min_value.encode(), max_value.encode()]))
            return f"double(conv(rpad(hex(substr(binary({expr}), {prefix_length + 1}, 6)), 12, '0'), 16, 10))"
        return f"double(timestampdiff(SECOND, {to_literal_sql(min_value)}, {expr}))"

    min_sql = to_numeric_sql(to_literal_sql(min_value))
    max_sql = to_numeric_sql(to_literal_sql(max_value))
    bucket_id = F.expr(
        f"floor(zeroifnull(try_divide({to_numeric_sql(quoted_col)} - {min_sql}, {max_sql} - {min_sql})) * {NUM_BUCKETS})"
    )
    buckets = sorted(
        batch.where(isnotnull(quoted_col))
        .groupBy(bucket_id)
        .agg(*bound_exprs)
        .collect()
    )
    gaps = {i: buckets[i][0] - buckets[i - 1][0] for i in range(1, len(buckets))}
    starts = [
        0,
        *sorted(
            sorted((i for i in gaps if gaps[i] > 1), key=gaps.get)[1 - MAX_RANGES :]
        ),
    ]
    stops = [*starts[1:], len(buckets)]
    ranges = [
        (to_literal_sql(buckets[start][1]), to_literal_sql(buckets[stop - 1][2]))
        for start, stop in zip(starts, stops, strict=True)
    ]
    return F.expr(_build_range_predicate(quoted_col, ranges)) | null_filter


def _build_range_predicate(quoted_col: str, ranges: Sequence[tuple[str, str]]) -> str:
    """Build a SQL predicate nested as a binary search, so each row is tested against only a few ranges."""
    bounds_check = f"{quoted_col} >= {ranges[0][0]} AND {quoted_col} <= {ranges[-1][1]}"
    if len(ranges) == 1:
        return bounds_check
    middle = len(ranges) // 2
    return f"{bounds_check} AND ({_build_range_predicate(quoted_col, ranges[:middle])} OR {_build_range_predicate(quoted_col, ranges[middle:])})"
