"""DataFrame helpers for adding columns without name collisions and for joining on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from starmill.scratch import stash

# Number of salt buckets per key: one for each bit of a long, so a set of buckets fits in a bitmask.
NUM_SALT_BUCKETS = 64


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def composite_key(*cols: Column | str) -> Column:
    """Combine columns into a null-safe struct key. Null fields compare as equal, including in joins."""
    columns = (F.col(col) if isinstance(col, str) else col for col in cols)
    return F.struct(
        *(column.alias(f"part{index}") for index, column in enumerate(columns))
    )


def document_key(*extra_cols: Column | str) -> Column:
    """Build a key that distinguishes documents even when ``doc_id`` is null or shared by different texts."""
    return composite_key("doc_id", xxhash64("text"), *extra_cols)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns."""
    struct_col = unique_column_name(df, "fields")
    # The explode blocks predicate pushdown, which would evaluate the struct a second time.
    return _flatten_struct(
        df.withColumn(struct_col, explode(array(struct))), struct_col
    )


def join_on_key(
    df: DataFrame, key: Column, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the expression ``key`` to the ``key`` column of ``lookup``, adding its other columns to ``df``."""
    key_col = unique_column_name(df, "key")
    struct_col = unique_column_name(df, "found")
    packed = lookup.select(
        F.col("key").alias(key_col),
        F.struct(*lookup.drop("key").columns).alias(struct_col),
    )
    return _flatten_struct(
        df.withColumn(key_col, key).join(packed, key_col, how).drop(key_col), struct_col
    )


def flag_skewed_ids(docs: DataFrame, flag_col: str, threshold: int) -> DataFrame:
    """Add ``flag_col``, true if more than ``threshold`` rows share the row's doc_id. Null counts as one id."""
    id_flags = docs.groupBy(composite_key("doc_id").alias("key")).agg(
        (count("*") > threshold).alias(flag_col)
    )
    skewed_ids = stash(id_flags.where(F.col(flag_col)))
    if skewed_ids.isEmpty():
        return docs.withColumn(flag_col, lit(False))
    return join_on_key(docs, composite_key("doc_id"), skewed_ids).withColumn(
        flag_col, isnotnull(flag_col)
    )


def sort_merge_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join instead of a broadcast, for inputs that both grow with the corpus.

    Spark estimates an input's size from its compressed files and ignores the rows that an explode adds.
    Without the hint, it would collect and broadcast gigabytes of data expanded from a few megabytes.
    """
    return left.join(right.hint("merge"), on, how)


def salt_bucket(salt: Column | str) -> Column:
    """Hash ``salt`` to a salt bucket number."""
    return pmod(xxhash64(salt), lit(NUM_SALT_BUCKETS)).cast("int")


def collect_salt_buckets(salt: Column | str) -> Column:
    """Aggregate the salt buckets used by a group's rows into a bitmask column named ``lanes``."""
    return bit_or(
        call_function("shiftleft", lit(1).cast("long"), salt_bucket(salt))
    ).alias("lanes")


def explode_salt_buckets(groups: DataFrame) -> DataFrame:
    """Explode the ``lanes`` bitmask into one row per salt bucket, with the bucket number in ``lane``."""
    used_buckets = F.filter(
        lit(list(range(NUM_SALT_BUCKETS))), lambda bucket: bit_get("lanes", bucket) == 1
    )
    single_bucket = array(bit_count(F.col("lanes") - 1))
    buckets = when(
        (bit_count("lanes") == 1) & (F.col("lanes") > 0), single_bucket
    ).otherwise(used_buckets)
    return groups.withColumn("lane", explode(buckets)).drop("lanes")


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    on: Sequence[str],
    salt: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Salt ``df`` and join it to ``groups``, which must include ``collect_salt_buckets(salt)`` over ``df``.

    A group is replicated only to the salt buckets that its rows use, so rare keys add no overhead.
    Neither side is broadcast.
    """
    salted = df.withColumn("lane", salt_bucket(salt))
    return sort_merge_join(
        salted, explode_salt_buckets(groups), [*on, "lane"], how
    ).drop("lane")


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.withColumns(
        {name: F.col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)
