"""Order-dependent operators that avoid moving a whole table or large group into a single task."""

from collections.abc import Mapping, Sequence
from decimal import Context, localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    first,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    split,
    when,
    zeroifnull,
)

from starmill.schema import quoted
from starmill.scratch import materialize, stash

# Maximum number of rows from one group that a task sorts or generates as a unit.
BLOCK_ROWS = 1 << 16

# monotonically_increasing_id() stores the row index within the partition in the lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1

_MAX_DECIMAL_DIGITS = 38

# Sentinel block ID for null sequence values. Sorts before all other blocks and, unlike null, matches in an equi-join.
_NULL_BLOCK_ID = -(1 << 63)


def nulls_last(order_by: Sequence[str | Column]) -> list[Column]:
    """Return ascending sort expressions with nulls last (Spark defaults to nulls first)."""
    return [asc_nulls_last(column) for column in order_by]


def with_surrogate_key(
    df: DataFrame, key_col: str, order_by: Sequence[str | Column], start: int = 1
) -> DataFrame:
    """Prepend ``key_col``, a gapless sequence beginning at ``start`` in ``order_by`` order.

    ``order_by`` should define a total order, as ties are numbered arbitrarily. The result is globally
    sorted, and its keys are stable across repeated reads.
    """
    return with_row_index(
        materialize(df.orderBy(*nulls_last(order_by))), key_col, start
    )


def with_row_index(snapshot: DataFrame, index_col: str, start: int = 1) -> DataFrame:
    """Prepend ``index_col``, numbering the rows in storage order.

    ``snapshot`` must be materialized, or a filter or projection of a materialized DataFrame, so that
    partitioning and row order are deterministic. Only one count per partition is collected to the driver.
    """
    partition_id = spark_partition_id()
    offset = _compute_partition_offsets(
        snapshot, partition_id, {index_col: count("*")}
    )[index_col]
    index_in_partition = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return snapshot.select((offset + index_in_partition + start).alias(index_col), "*")


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Add global running totals; ``totals`` maps each output column to a non-null input column.

    ``order_by`` must define a total order. Each range partition is summed independently, then offset by
    the sum of the preceding partitions. Only one row per partition is collected to the driver.
    """
    sort_exprs = nulls_last(order_by)
    partitioned_df = materialize(
        df.repartitionByRange(*sort_exprs).withColumn("_range", spark_partition_id())
    )
    sums = {name: F.sum(input_col) for name, input_col in totals.items()}
    offsets = _compute_partition_offsets(partitioned_df, col("_range"), sums)
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*sort_exprs)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.withColumns(
        {name: offsets[name] + sums[name].over(running_window) for name in totals}
    ).drop("_range")


def number_lines(
    lines: DataFrame,
    headers: DataFrame,
    group_col: str,
    sequence_col: str,
    output_col: str,
    block_rows: int = BLOCK_ROWS,
    summed: Sequence[str] = (),
    keep_headerless: bool = False,
) -> DataFrame:
    """Join lines to their header on ``group_col`` and number each group's lines from 1 by ``sequence_col``.

    A group of up to ``block_rows`` lines is processed in one task. Larger groups are detected by an eager
    count and split into blocks to avoid skew: ``sequence_col`` must be a unique integer, so a range of
    ``block_rows`` IDs contains at most that many lines. Each block is joined to its header and offset by
    the number of preceding lines. The numbering and the join share a single sort.

    For each column in ``summed``, which must be non-null, adds ``<column>_so_far`` (the running total
    within the group, including the current line) and ``<column>_total``.

    Lines with a null ``group_col`` are dropped. A line with a null ``sequence_col`` is counted first in its group
    but is not joined to the header. ``keep_headerless`` keeps all lines of groups with no header, with null header columns.
    """
    blocked_lines = _with_block_id_for_large_groups(
        lines.where(isnotnull(group_col)), group_col, sequence_col, block_rows
    )
    offsets = stash(
        _compute_block_offsets(blocked_lines.where("_large"), group_col, summed)
    )
    block_headers = headers.join(offsets, group_col, "left")
    block_headers = block_headers.withColumns(
        {"_block": zeroifnull("_block"), "_header": lit(True)}
    )
    block_window = Window.partitionBy(group_col, "_block").orderBy(sequence_col)
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_exprs = {output_col: row_number().over(running_window)}
    group_exprs = {output_col: (zeroifnull("_before") + col(output_col)).cast("int")}
    for column in summed:
        block_exprs[f"{column}_so_far"] = F.sum(column).over(running_window)
        block_exprs[f"{column}_total"] = F.sum(column).over(full_window)
        group_exprs[f"{column}_so_far"] = zeroifnull(f"_before_{column}") + col(
            f"{column}_so_far"
        )
        group_exprs[f"{column}_total"] = coalesce(f"_total_{column}", f"{column}_total")
    return (
        blocked_lines.repartition(group_col, "_block")
        .withColumns(block_exprs)
        .join(
            block_headers, [group_col, "_block"], "left" if keep_headerless else "inner"
        )
        .where(isnotnull(sequence_col) | isnull("_header"))
        .withColumns(group_exprs)
        .drop("_large", "_header", *offsets.drop(group_col).columns)
    )


def consecutive_pairs(
    df: DataFrame,
    group_col: str,
    sequence_col: str,
    value_col: str,
    next_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``group_col``, ``value_col`` and the next value, ``next_col``, for consecutive rows by ``sequence_col``.

    ``value_col`` must not be null. Rows are paired within blocks (see ``number_lines``), then the last
    row of each block is paired with the first row of the group's next block.
    """
    block_window = Window.partitionBy(group_col, "_block").orderBy(sequence_col)
    block_pairs = (
        _with_block_id(
            df.select(group_col, sequence_col, value_col), sequence_col, block_rows
        )
        .repartition(group_col, "_block")
        .withColumns(
            {
                next_col: lead(value_col).over(block_window),
                "_first": first(value_col).over(block_window),
            }
        )
    )
    next_block_first_value = lead("_first").over(
        Window.partitionBy(group_col).orderBy("_block")
    )
    boundary_pairs = block_pairs.where(isnull(next_col)).withColumn(
        next_col, next_block_first_value
    )
    return (
        block_pairs.unionByName(boundary_pairs)
        .where(isnotnull(next_col))
        .select(group_col, value_col, next_col)
    )


def explode_range(
    df: DataFrame,
    key_cols: Sequence[str],
    start_col: str,
    end_col: str,
    output_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Explode each row into one row per value from ``start_col`` to ``end_col`` inclusive, dropping empty ranges.

    ``df`` must be unique on ``key_cols``. Long ranges are split into blocks that are generated in parallel.
    """
    block_starts = sequence(start_col, end_col, lit(block_rows))
    block_end = least(end_col, col("_start") + (block_rows - 1))
    return (
        df.where(col(start_col) <= col(end_col))
        .withColumn("_start", explode(block_starts))
        .repartition(*key_cols, "_start")
        .withColumn(output_col, explode(sequence("_start", block_end)))
        .drop("_start", start_col, end_col)
    )


def _compute_partition_offsets(
    df: DataFrame, partition_id: Column, totals: Mapping[str, Column]
) -> dict[str, Column]:
    """For each exact aggregate in ``totals``, return a column with its sum over all preceding partitions."""
    summary = df.groupBy(partition_id).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    totals_by_partition = {row[0]: row for row in summary.collect()}
    partition_totals = [
        totals_by_partition.get(index)
        for index in range(max(totals_by_partition, default=0))
    ]
    offset_exprs = {}
    for name, data_type in summary.dtypes[1:]:
        with localcontext(Context(prec=_MAX_DECIMAL_DIGITS)):
            offsets = ",".join(
                map(
                    str,
                    accumulate(
                        (row[name] if row else 0 for row in partition_totals), initial=0
                    ),
                )
            )
        offset_exprs[name] = split(lit(offsets), ",").cast(f"array<{data_type}>")[
            partition_id
        ]
    return offset_exprs


def _compute_block_offsets(
    blocked_lines: DataFrame, group_col: str, summed: Sequence[str]
) -> DataFrame:
    """For each block, compute the line count and sums over the group's preceding blocks, plus the group totals."""
    group_window = Window.partitionBy(group_col).orderBy("_block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = [F.sum(count("*")).over(preceding_window).alias("_before")]
    for column in summed:
        offsets.append(
            F.sum(F.sum(column)).over(preceding_window).alias(f"_before_{column}")
        )
        offsets.append(F.sum(F.sum(column)).over(full_window).alias(f"_total_{column}"))
    return blocked_lines.groupBy(group_col, "_block").agg(*offsets)


def _with_block_id_for_large_groups(
    df: DataFrame, group_col: str, sequence_col: str, block_rows: int
) -> DataFrame:
    """Flag groups of more than ``block_rows`` rows as ``_large`` and split them into blocks; other groups get block 0.

    Large groups are rare. Materializing their keys gives Spark the size statistics to choose a broadcast join.
    """
    group_flags = df.groupBy(group_col).agg((count("*") > block_rows).alias("_large"))
    flagged_df = _with_block_id(df, sequence_col, block_rows).join(
        stash(group_flags.where("_large")), group_col, "left"
    )
    block_id = when(col("_large"), coalesce("_block", lit(_NULL_BLOCK_ID))).otherwise(0)
    return flagged_df.select(
        *map(quoted, df.columns), block_id.alias("_block"), "_large"
    )


def _with_block_id(df: DataFrame, sequence_col: str, block_rows: int) -> DataFrame:
    return df.withColumn("_block", col(sequence_col) - pmod(sequence_col, block_rows))
