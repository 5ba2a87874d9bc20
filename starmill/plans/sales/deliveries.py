"""Ingest internet sales lines from pipe-delimited files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from starmill.functions.dates import date_of_key
from starmill.plans.sales.facts import LINE_KEY
from starmill.schema import MONEY, Field
from starmill.sources.delimited import (
    Dialect,
    read_records,
    flag_rejected,
    deduplicate_by_primary_key,
)
from starmill.sources.tables import Sources
from starmill.sources.warehouse import Warehouse

FEED = "warehouse"
DIALECT = Dialect(separator="|")
FIELDS = [
    Field("productkey", "bigint", required=True),
    Field("orderdatekey", "int", required=True),
    Field("customerkey", "bigint", required=True),
    Field("salesordernumber", required=True),
    Field("salesorderlinenumber", "int", required=True),
    Field("orderquantity", "int", required=True),
    Field("extendedamount", MONEY, required=True),
]
COLUMNS = (
    *LINE_KEY,
    "productkey",
    "orderdatekey",
    "orderdate",
    "customerkey",
    "orderquantity",
    "extendedamount",
)
FACT_TABLE = "fact_delivered_sales"
REJECTS_TABLE = "rejected_sales_records"


def parse_delivered_lines(files: DataFrame) -> DataFrame:
    """Parse the files and derive ``orderdate``, flagging records with an invalid date key as rejected."""
    records = read_records(files, FIELDS, DIALECT).withColumn(
        "orderdate", date_of_key(col("orderdatekey"))
    )
    return flag_rejected(records, when(isnull("orderdate"), "impossible orderdatekey"))


def warehouse_file_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the delivered sales fact table, keeping the first record per line key and quarantining the rest."""
    lines, rejects = deduplicate_by_primary_key(
        parse_delivered_lines(Sources(spark, data_dir).feed(FEED)), LINE_KEY
    )
    return Warehouse(spark, warehouse_dir).replace_all(
        {FACT_TABLE: lines.select(*COLUMNS), REJECTS_TABLE: rejects}
    )[FACT_TABLE]
