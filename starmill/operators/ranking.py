"""Rank-based row selection: deduplication by key, top N with ties, and flagging of maximum values."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc_nulls_last,
    max_by,
    min_by,
    rank,
    struct,
)

from starmill.schema import quoted


def keep_first(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the smallest ``order_by`` values. Nulls sort lowest."""
    return _deduplicate_by_key(df, key, order_by, min_by)


def keep_last(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the largest ``order_by`` values. Nulls sort lowest."""
    return _deduplicate_by_key(df, key, order_by, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Deduplicate with an aggregate, not a window, so a hot key is reduced to one row per task before the shuffle."""
    non_key_cols = [quoted(column) for column in df.columns if column not in key]
    deduplicated_df = df.groupBy(*map(quoted, key)).agg(
        agg_func(struct(*non_key_cols), struct(*order_by)).alias("_row")
    )
    return deduplicated_df.select("*", "_row.*").select(*map(quoted, df.columns))


def top_n_with_ties(
    df: DataFrame, value_col: str, n: int, within: Sequence[str]
) -> DataFrame:
    """Return the top ``n`` rows of each group by ``value_col``, including ties."""
    return _filter_by_rank(df, rank(), value_col, n, within)


def filter_latest_periods(
    df: DataFrame, period_col: str, n: int, within: Sequence[str]
) -> DataFrame:
    """Return the rows in the latest ``n`` distinct periods of each group."""
    return _filter_by_rank(df, dense_rank(), period_col, n, within)


def _filter_by_rank(
    df: DataFrame, rank_expr: Column, value_col: str, n: int, within: Sequence[str]
) -> DataFrame:
    """Keep rows ranked ``n`` or better. Spark applies the rank limit in each task, pruning groups before the shuffle."""
    window_spec = Window.partitionBy(*within).orderBy(desc_nulls_last(value_col))
    return (
        df.withColumn("_rank", rank_expr.over(window_spec))
        .where(col("_rank") <= n)
        .drop("_rank")
    )


def flag_max_rows(df: DataFrame, value_col: str, flag_col: str) -> DataFrame:
    """Add the boolean column ``flag_col``, true where ``value_col`` equals its global maximum."""
    # Selecting the whole row prevents column pruning in the subquery, so both branches reuse one shuffle.
    max_value_df = df.select(max_by(struct("*"), value_col)[value_col])
    return df.withColumn(flag_col, col(value_col) == max_value_df.scalar())
