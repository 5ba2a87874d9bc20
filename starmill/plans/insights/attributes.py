"""Association rule mining on customer attributes, treating each customer as a basket of 'column=value' items."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, expr, size

from starmill.mining import itemsets
from starmill.mining.baskets import (
    basket_from_cells,
    fit_vocabulary,
    basket_from_columns,
    with_one_hot,
)
from starmill.mining.rules import format_rules, association_rules
from starmill.mining.thresholds import ratio_at_least, widen_count
from starmill.operators.profiling import infer_types
from starmill.scratch import stash
from starmill.sources.delimited import Dialect, read_cells
from starmill.sources.inferred import read_latest_by_key
from starmill.sources.tables import Sources
from starmill.sources.warehouse import Warehouse

CUSTOMER_ATTRIBUTES = (
    "gender",
    "maritalstatus",
    "totalchildren",
    "education",
    "occupation",
    "houseownerflag",
    "numbercarsowned",
    "commutedistance",
)
ITEM_SEPARATOR = " | "
MIN_SUPPORT = 0.2

BANK_TYPES = {"age": "int"}
BANK_DEFAULTS = {"age": 0}


def customer_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one basket per person. The basket is empty if all attributes are null."""
    return Sources(spark, data_dir)["persons"].select(
        "businessentityid", basket_from_columns(CUSTOMER_ATTRIBUTES).alias("items")
    )


def basket_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct attribute values with their positions in the one-hot vectors."""
    return fit_vocabulary(customer_baskets(spark, data_dir))


def one_hot_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each person's attribute values as a one-hot vector over ``basket_vocabulary``."""
    baskets_df = customer_baskets(spark, data_dir)
    return with_one_hot(baskets_df, fit_vocabulary(baskets_df)).select(
        "businessentityid",
        array_join("items", ITEM_SEPARATOR).alias("basket"),
        size("items").alias("item_count"),
        "one_hot",
    )


def frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    strong_support: float = 0.3,
) -> DataFrame:
    """Mine frequent itemsets of customer attribute values and flag the pairs that meet ``strong_support``."""
    item_count = size("items")
    is_strong = ratio_at_least(
        widen_count("baskets"), widen_count("total"), strong_support
    )
    return itemsets.frequent_itemsets(
        customer_baskets(spark, data_dir), min_support
    ).select(
        array_join("items", ITEM_SEPARATOR).alias("itemset"),
        item_count.alias("item_count"),
        "baskets",
        expr("baskets / total AS support"),
        ((item_count == 2) & is_strong).alias("is_strong_pair"),
    )


def rules_by_lift(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_lift: float = 1,
) -> DataFrame:
    """Mine association rules between customer attribute values with a lift of at least ``min_lift``."""
    frequent_itemsets_df = itemsets.frequent_itemsets(
        customer_baskets(spark, data_dir), min_support
    )
    return format_rules(
        association_rules(frequent_itemsets_df, min_lift=min_lift), ITEM_SEPARATOR
    )


def bank_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type and the missing values of each column in the bank customer files."""
    return infer_types(_read_bank_records(spark, data_dir).selectExpr("inline(cells)"))


def bank_keyed_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    key: Sequence[str] = ("id",),
    types: Mapping[str, str] = BANK_TYPES,
    defaults: Mapping[str, object] = BANK_DEFAULTS,
    column_names: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the bank customer table with the latest record per key, inferring types not given in ``types``.

    The files have no schema. If ``column_names`` is provided, they are assumed to have no header row.
    """
    files = Sources(spark, data_dir).feed("bank")
    dialect = Dialect(header=not column_names)
    customers_df, rejected_df = read_latest_by_key(
        files, dialect, key, types, defaults, column_names
    )
    tables = {"bank_customers": customers_df, "rejected_bank_records": rejected_df}
    return Warehouse(spark, warehouse_dir).replace_all(tables)["bank_customers"]


def bank_rule_mining(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = 0.7,
) -> DataFrame:
    """Mine association rules from the bank customer files, and write their column profile and malformed records."""
    attribute_cells = F.filter("cells", lambda cell: cell["column_name"] != "id")
    records_df = stash(
        _read_bank_records(spark, data_dir).withColumn(
            "items", basket_from_cells(attribute_cells)
        )
    )
    valid_df = records_df.where("NOT garbled")
    profile_df = infer_types(valid_df.selectExpr("inline(cells)"))
    malformed_df = records_df.where("garbled").drop("garbled", "items")
    Warehouse(spark, warehouse_dir).replace_all(
        {"bank_column_profile": profile_df, "garbled_bank_records": malformed_df}
    )
    frequent_itemsets_df = itemsets.frequent_itemsets(valid_df, min_support)
    return format_rules(
        association_rules(frequent_itemsets_df, min_confidence), ", "
    ).selectExpr(
        "antecedents",
        "consequents",
        "concat(antecedents, ' => ', consequents) AS rule_text",
        "support",
        "confidence",
        "lift",
    )


def _read_bank_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cells(Sources(spark, data_dir).feed("bank"), Dialect(header=True))
