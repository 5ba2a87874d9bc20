"""Product descriptions per culture."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rtrim

from starmill.functions.cleaning import recode, strip
from starmill.operators.constraints import assert_no_violations
from starmill.operators.loading import MaterializedView, append_new_rows
from starmill.sources.tables import Sources
from starmill.sources.warehouse import Warehouse

# Supported description languages, keyed by culture ID.
CULTURE_NAMES = {
    "en": "English",
    "fr": "French",
    "ar": "Arabic",
    "he": "Hebrew",
    "th": "Thai",
    "zh-cht": "Traditional Chinese",
}
FACT_TABLE = "fact_product_description"
_UNMAPPED_CULTURE_MESSAGE = "Some descriptions have an unknown culture"


def get_translated_descriptions(products_df: DataFrame) -> DataFrame:
    """Return the distinct (``productkey``, ``culturename``, ``productdescription``) rows for mapped cultures."""
    mapped_df = _explode_descriptions(products_df).where("culturename IS NOT NULL")
    return mapped_df.selectExpr(
        "productid AS productkey", "culturename", "description AS productdescription"
    ).distinct()


def unmapped_descriptions(products_df: DataFrame) -> DataFrame:
    """Return descriptions with an unmapped culture, including their 1-based array position and raw culture ID."""
    return (
        _explode_descriptions(products_df)
        .where("culturename IS NULL")
        .drop("culturename")
    )


def build_description_view(
    warehouse: Warehouse, read_products: Callable[[], DataFrame]
) -> MaterializedView:
    """Build a materialized view with one description per culture and product, for products with a model.

    ``read_products`` is called on every refresh. Duplicate keys are resolved by keeping the minimum
    description, and are indicated by ``entries`` greater than 1.
    """

    def build_query() -> DataFrame:
        product_columns = ("productid", "productname", "modelname")
        descriptions_df = (
            read_products()
            .where("modelname IS NOT NULL")
            .selectExpr(*product_columns, "inline(descriptions)")
        )
        grouped = descriptions_df.where("cultureid IS NOT NULL").groupBy(
            rtrim("cultureid").alias("cultureid"), *product_columns
        )
        return grouped.agg(
            F.min("description").alias("description"), count("*").alias("entries")
        )

    return MaterializedView(
        warehouse, "product_descriptions", ("cultureid", "productid"), build_query
    )


def product_description_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append new descriptions to the fact table and return the full table.

    Descriptions with an unmapped culture are quarantined or, if ``strict``, fail the job before any write.
    """
    products_df = Sources(spark, data_dir)["products"]
    warehouse = Warehouse(spark, warehouse_dir)
    descriptions_df = get_translated_descriptions(products_df)
    unmapped_df = unmapped_descriptions(products_df)
    if strict:
        assert_no_violations(unmapped_df, _UNMAPPED_CULTURE_MESSAGE)
    with warehouse.load():
        warehouse.replace("unmapped_descriptions", unmapped_df)
        append_new_rows(warehouse, FACT_TABLE, descriptions_df, descriptions_df.columns)
    return warehouse.read(FACT_TABLE)


def product_description_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the materialized view of product descriptions per culture."""
    return build_description_view(
        Warehouse(spark, warehouse_dir), lambda: Sources(spark, data_dir)["products"]
    ).refresh()


def check_culture_mapping(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List descriptions with an unmapped culture; if ``strict``, fail when any are found."""
    unmapped_df = unmapped_descriptions(Sources(spark, data_dir)["products"]).drop(
        "description"
    )
    if strict:
        assert_no_violations(unmapped_df, _UNMAPPED_CULTURE_MESSAGE)
    return unmapped_df


def _explode_descriptions(products_df: DataFrame) -> DataFrame:
    exploded_df = products_df.selectExpr(
        "productid", "posexplode(descriptions) AS (index, entry)"
    )
    exploded_df = exploded_df.selectExpr(
        "productid", "index + 1 AS entry_no", "entry.*"
    )
    return exploded_df.withColumn(
        "culturename", recode(strip(col("cultureid")), CULTURE_NAMES)
    )
