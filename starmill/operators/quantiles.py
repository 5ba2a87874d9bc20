"""Exact and approximate quantile bin boundaries."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    percentile_approx,
    posexplode,
    when,
)

from starmill.operators.numbering import with_running_totals


def exact_bin_upper_bounds(df: DataFrame, column: str, bins: int) -> list[Any]:
    """Return the values at ranks ceil(N * i / bins) among the N non-null values, or all None if N is 0.

    Spark's ``percentile`` collects every distinct value in one task. To avoid that, this counts each
    value and finds the ranks with a distributed running total.
    """
    values = df.select(column).where(isnotnull(column))
    ranked = with_running_totals(
        values.groupBy(column).count(), [column], {"_position": "count"}
    )
    ranked = ranked.withColumn("_size", values.select(count("*")).scalar())
    quantile_conditions = (
        col("_position") * bins >= col("_size") * bin_no for bin_no in range(1, bins)
    )
    return list(
        ranked.agg(
            *(F.min(when(condition, col(column))) for condition in quantile_conditions)
        ).first()
    )


def approximate_bin_upper_bounds(
    df: DataFrame,
    column: str,
    bins: int,
    within: Sequence[str],
    relative_error: float = 0.0001,
) -> DataFrame:
    """Return ``bin_no``, its approximate upper bound ``bin_limit`` and the exact ``row_count`` for each group.

    Each bound is a value from the group, with a rank error of at most ``relative_error`` times the group
    size. Only mergeable quantile sketches are shuffled, not raw values, so a single scan is enough.
    """
    upper_bounds = percentile_approx(
        column, [bin_no / bins for bin_no in range(1, bins)], round(1 / relative_error)
    )
    group_stats = df.groupBy(*within).agg(
        upper_bounds.alias("_limits"), count("*").alias("row_count")
    )
    exploded = group_stats.select(
        "*", posexplode("_limits").alias("_index", "bin_limit")
    )
    return exploded.select(
        *within, (col("_index") + 1).alias("bin_no"), "bin_limit", "row_count"
    )
