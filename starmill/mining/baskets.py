"""Build and encode baskets. A basket is a sorted, deduplicated array stored in an ``items`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    expr,
    lit,
    rpad,
    sort_array,
    transform,
)

from starmill.operators.joins import lookup_surrogate_key
from starmill.operators.numbering import with_surrogate_key
from starmill.schema import quoted, sql_text
from starmill.scratch import stash


def basket_from_columns(columns: Sequence[str], qualify: bool = True) -> Column:
    """Build a basket of 'column=value' items from ``columns``, skipping nulls.

    If ``qualify`` is false, the column prefix is omitted, so equal values in different columns become one item.
    """
    items = (
        f"concat({sql_text(f'{name}=' if qualify else '')}, string({quoted(name)}))"
        for name in columns
    )
    return _normalize_basket(array(*map(expr, items)))


def basket_from_cells(cells: Column) -> Column:
    """Build a basket like ``basket_from_columns``, from an array of (``column_name``, ``value``) structs."""
    return _normalize_basket(
        transform(
            cells, lambda cell: concat(cell["column_name"], lit("="), cell["value"])
        )
    )


def collect_baskets(
    basket_items: DataFrame, basket_key: Sequence[str], allowed_items: DataFrame
) -> DataFrame:
    """Aggregate distinct rows of ``basket_key`` columns and ``item`` into one row per basket.

    Only ``allowed_items`` are collected, which bounds the basket size. A basket with no allowed items
    is kept with an empty array, because it still counts towards the denominator of support.
    """
    flagged_items = basket_items.join(
        stash(allowed_items.select("item")).withColumn("_wanted", col("item")),
        "item",
        "left",
    )
    return flagged_items.groupBy(*basket_key).agg(
        sort_array(collect_list("_wanted")).alias("items")
    )


def fit_vocabulary(baskets: DataFrame) -> DataFrame:
    """Return each distinct ``item`` with its 1-based ``position`` in code point order."""
    return with_surrogate_key(
        baskets.select(explode("items").alias("item")).distinct(), "position", ["item"]
    )


def with_one_hot(baskets: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``one_hot``, a string with a '1' or '0' for each vocabulary item.

    Each distinct basket is encoded once. Unknown items are ignored, and a null basket is treated as empty.
    """
    exploded_items = (
        baskets.select("items").distinct().withColumn("item", explode_outer("items"))
    )
    positions = sort_array(collect_list("position"))
    bit_string = aggregate(
        positions,
        lit(""),
        lambda acc, position: concat(rpad(acc, position - 1, "0"), lit("1")),
    )
    vectors = exploded_items.join(vocabulary, "item", "left").groupBy("items")
    vectors = vectors.agg(rpad(bit_string, vocabulary.count(), "0").alias("one_hot"))
    # Materialize first: Spark can split a skewed basket key when joining to a stored table, but not to an aggregate.
    return lookup_surrogate_key(baskets, stash(vectors), ["items"], "one_hot")


def _normalize_basket(items: Column) -> Column:
    return sort_array(array_distinct(array_compact(items)))
