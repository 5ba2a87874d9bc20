"""Joins and unions with the guarantees that warehouse loads need.

No broadcast hints are used: Spark broadcasts a side that is small enough, and otherwise shuffles
and splits skewed partitions at runtime.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnotnull,
    lit,
    struct,
    when,
)

from starmill.operators.ranking import keep_last


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # Each union analyses both input plans, so a balanced tree is much faster than a linear chain.
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in ``other``, using null-safe equality."""
    return _join_null_safe(df, other.select(*key_cols), key_cols, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other``. Null-safe equality keeps reruns idempotent."""
    return _join_null_safe(df, other.select(*key_cols), key_cols, "left_anti")


def lookup_surrogate_key(
    df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    key_col: str,
) -> DataFrame:
    """Add the surrogate key ``key_col`` from the matching dimension row, or null if there is no match.

    ``on`` lists the full natural key, or maps its column names in ``df`` to those in ``dim_df``. The join is
    null-safe. ``dim_df`` must be unique on that key to avoid fan-out; ``prepare_lookup_table`` ensures this.
    """
    key_mapping = (
        dict(on) if isinstance(on, Mapping) else {column: column for column in on}
    )
    return _join_null_safe(
        df,
        dim_df.select(key_col, *key_mapping.values()).toDF(key_col, *key_mapping),
        list(key_mapping),
        "left",
    )


def coalesce_sources(
    sources: Sequence[DataFrame], key_col: str, value_col: str
) -> DataFrame:
    """For each key, return the smallest non-null ``value_col`` from the first of ``sources`` that has one."""
    candidates = union_all(
        source.select(key_col, value_col, lit(rank).alias("_rank"))
        for rank, source in enumerate(sources)
    )
    preferred_value = F.min(struct("_rank", value_col))[value_col]
    return (
        candidates.where(isnotnull(value_col))
        .distinct()
        .groupBy(key_col)
        .agg(preferred_value.alias(value_col))
    )


def left_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], suffix: str
) -> DataFrame:
    """Left join, appending ``suffix`` to the non-key columns of ``other`` that also exist in ``df``."""
    overlapping_cols = set(df.columns).intersection(other.columns).difference(on)
    return df.join(
        other.withColumnsRenamed({name: name + suffix for name in overlapping_cols}),
        list(on),
        "left",
    )


def full_outer_lookup(
    df: DataFrame, dim_df: DataFrame, foreign_key: str, key_col: str
) -> DataFrame:
    """Full outer join ``df`` to a dimension, many-to-one. The inputs must not share any column names.

    Spark supports neither broadcast nor skew optimization for full outer joins, so hot keys would concentrate
    the rows in a few tasks. A left join unioned with the unmatched dimension rows avoids both problems.
    """
    join_condition = col(foreign_key) == col(key_col)
    unmatched_df = dim_df.join(
        df.select(foreign_key).distinct(), join_condition, "left_anti"
    )
    return union_all([df.join(dim_df, join_condition, "left"), unmatched_df])


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns in the rows that match ``condition``. All expressions use the pre-update values."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def update_from(
    df: DataFrame, updates: DataFrame, key_cols: Sequence[str], matched_col: str
) -> DataFrame:
    """Overwrite matching rows with the non-key columns of ``updates``, including nulls.

    ``updates`` must be unique on ``key_cols``. Adds a boolean ``matched_col`` that flags the updated rows.
    """
    update_cols = [column for column in updates.columns if column not in key_cols]
    joined = left_join(df, updates.withColumn(matched_col, lit(True)), key_cols, "_new")
    result = update_where(
        joined, col(matched_col), {name: col(f"{name}_new") for name in update_cols}
    )
    return result.select(*df.columns, isnotnull(matched_col).alias(matched_col))


def upsert_rows(
    df: DataFrame, updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``df``, replacing rows with matching keys and inserting the rest."""
    return df.join(updates, list(key_cols), "left_anti").unionByName(updates)


def prepare_lookup_table(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    types: Mapping[str, str] | None = None,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Cast columns, fill nulls with defaults and deduplicate, keeping the last row per key by ``order_by``."""
    typed_df = df.withColumns(
        {name: col(name).cast(type_) for name, type_ in (types or {}).items()}
    )
    fill_exprs = {
        name: coalesce(name, lit(value)) for name, value in (defaults or {}).items()
    }
    return keep_last(typed_df.withColumns(fill_exprs), key_cols, order_by)


def _join_null_safe(
    df: DataFrame, other: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {column: f"_other_{column}" for column in key_cols}
    join_condition = reduce(
        and_, (equal_null(left, right) for left, right in key_aliases.items())
    )
    return df.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
