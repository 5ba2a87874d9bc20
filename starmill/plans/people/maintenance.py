"""Jobs that rewrite the persons table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmill.operators.joins import update_from
from starmill.operators.numbering import with_surrogate_key
from starmill.operators.ranking import keep_last
from starmill.scratch import stash
from starmill.sources.tables import Sources
from starmill.sources.warehouse import Warehouse

SORT_ORDER = (
    "gender",
    "birthdate",
    "maritalstatus",
    "yearlyincome",
    "totalchildren",
    "houseownerflag",
    "commutedistance",
)


def sorted_table_copy(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a copy of persons sorted by customer attributes to enable data skipping on those columns.

    Returns each person's sort position along with the sort columns.
    """
    persons_df = Sources(spark, data_dir)["persons"]
    sorted_df = with_surrogate_key(
        persons_df, "sort_position", [*SORT_ORDER, "businessentityid"]
    )
    stored_df = Warehouse(spark, warehouse_dir).replace("persons_sorted", sorted_df)
    return stored_df.select("sort_position", "businessentityid", *SORT_ORDER)


def customer_territory_update(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write persons with the territory of their latest order, and return the old and new values.

    Persons with no orders keep their existing territory.
    """
    sources = Sources(spark, data_dir)
    orders_df = sources["order_headers"].selectExpr(
        "customerid AS businessentityid", "territoryid", "orderdate", "salesorderid"
    )
    latest_orders_df = keep_last(
        orders_df, ["businessentityid"], ["orderdate", "salesorderid"]
    )
    latest_orders_df = stash(latest_orders_df.select("businessentityid", "territoryid"))
    persons_df = sources["persons"].withColumn("old_territoryid", col("territoryid"))
    updated_df = update_from(
        persons_df, latest_orders_df, ["businessentityid"], "matched"
    )
    Warehouse(spark, warehouse_dir).replace(
        "persons", updated_df.drop("old_territoryid", "matched")
    )
    return updated_df.select(
        "businessentityid", "old_territoryid", "territoryid", "matched"
    )
