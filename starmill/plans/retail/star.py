"""Load the retail star schema. The source files have no keys, so each record is keyed by its position in its feed."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from starmill.operators.numbering import with_row_index
from starmill.schema import MONEY, Field, text_fields
from starmill.session import run_in_parallel
from starmill.sources.delimited import (
    Dialect,
    filter_accepted,
    read_records,
    flag_rejected,
    filter_rejected,
)
from starmill.sources.tables import Sources
from starmill.sources.warehouse import Warehouse


class Feed(NamedTuple):
    """A source feed definition: its name, surrogate key column, and fields in file order."""

    name: str
    key: str
    fields: tuple[Field, ...]

    def records(self, sources: Sources) -> DataFrame:
        """Read all records and assign sequential surrogate keys. Rejected records also consume a key."""
        records = read_records(
            sources.feed(self.name), self.fields, Dialect(), in_file_order=True
        )
        return with_row_index(records, self.key)

    def members(self, sources: Sources) -> DataFrame:
        """Return the dimension rows, including those with invalid values, since facts reference them by position."""
        return self.records(sources).select(
            self.key, *(field.name for field in self.fields)
        )


_LOCATION_FIELDS = text_fields("city", "state", "country")

STORE_FEED = Feed(
    "retail_store",
    "storeid",
    (*text_fields("storealtid", "storename", "storelocation"), *_LOCATION_FIELDS),
)
CUSTOMER_FEED = Feed(
    "retail_customer",
    "customerid",
    (*text_fields("customeraltid", "customername", "gender"),),
)
PRODUCT_FEED = Feed(
    "retail_product",
    "productkey",
    (
        *text_fields("productaltkey", "productname"),
        Field("productactualcost", MONEY),
        Field("productsalescost", MONEY),
    ),
)
SALESPERSON_FEED = Feed(
    "retail_salesperson",
    "salespersonid",
    (
        *text_fields("salespersonaltid", "salespersonname"),
        Field("storeid", "bigint"),
        *_LOCATION_FIELDS,
    ),
)

# Maps each foreign key column of the fact table to its dimension feed.
DIMENSION_FEEDS = {
    "storeid": STORE_FEED,
    "customerid": CUSTOMER_FEED,
    "productid": PRODUCT_FEED,
    "salespersonid": SALESPERSON_FEED,
}

SALES_FEED = Feed(
    "retail_fact",
    "transactionid",
    (
        *(
            Field(name, "bigint", required=True)
            for name in ("salesinvoicenumber", *DIMENSION_FEEDS)
        ),
        Field("quantity", "double"),
        Field("productactualcost", MONEY),
        Field("salestotalcost", MONEY),
        Field("deviation", "double"),
    ),
)

# Column order differs from the source files: salestotalcost comes before productactualcost.
SALES_COLUMNS = (
    SALES_FEED.key,
    "salesinvoicenumber",
    *DIMENSION_FEEDS,
    "quantity",
    "salestotalcost",
    "productactualcost",
    "deviation",
)


def load_retail_star(sources: Sources, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the four dimensions and the fact table in one load, and return them keyed by feed name.

    Fact rows that are malformed or have an unmatched foreign key are written to ``rejected_retail_facts``.
    """

    def prepare_feed(feed: Feed) -> DataFrame:
        return (
            feed.records(sources)
            if feed is SALES_FEED
            else warehouse.replace(feed.name, feed.members(sources))
        )

    with warehouse.load():
        dfs_by_feed = run_in_parallel(
            warehouse.spark, prepare_feed, [SALES_FEED, *DIMENSION_FEEDS.values()]
        )
        facts = dfs_by_feed.pop(SALES_FEED)
        for foreign_key, feed in DIMENSION_FEEDS.items():
            dimension_keys = dfs_by_feed[feed].select(col(feed.key).alias("_key"))
            facts = facts.join(dimension_keys, col(foreign_key) == col("_key"), "left")
            facts = flag_rejected(
                facts, when(isnull("_key"), f"unknown {foreign_key}")
            ).drop("_key")
        stored_tables = warehouse.replace_all(
            {
                SALES_FEED.name: filter_accepted(facts).select(*SALES_COLUMNS),
                "rejected_retail_facts": filter_rejected(facts),
            }
        )
    return {SALES_FEED.name: stored_tables[SALES_FEED.name]} | {
        feed.name: df for feed, df in dfs_by_feed.items()
    }


def retail_star_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the retail star schema, enforcing its four foreign keys, and return sales with dimension name columns."""
    tables = load_retail_star(Sources(spark, data_dir), Warehouse(spark, warehouse_dir))
    sales = tables[SALES_FEED.name]
    name_columns = ("storename", "customername", "productname", "salespersonname")
    for (foreign_key, feed), name_column in zip(
        DIMENSION_FEEDS.items(), name_columns, strict=True
    ):
        sales = sales.join(
            tables[feed.name]
            .select(feed.key, name_column)
            .toDF(foreign_key, name_column),
            foreign_key,
        )
    return sales.select(*SALES_COLUMNS, *name_columns)
