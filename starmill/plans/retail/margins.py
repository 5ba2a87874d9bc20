"""Cube reports on retail sales."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from starmill.cube import Cube, Star
from starmill.cube import measures as m
from starmill.functions.cleaning import recode
from starmill.plans.retail.star import (
    CUSTOMER_FEED,
    PRODUCT_FEED,
    SALES_FEED,
    STORE_FEED,
    load_retail_star,
)
from starmill.schema import Field
from starmill.sources.delimited import Dialect, filter_accepted, read_records
from starmill.sources.tables import Sources
from starmill.sources.warehouse import Warehouse

LOWER_COST_SCENARIO = "Lower actual cost"

# Unit cost overrides for the scenario, keyed by product alternate key.
LOWER_COSTS = {
    "ITM-001": 4.5,
    "ITM-002": 10,
    "ITM-003": 30,
    "ITM-004": 15,
    "ITM-005": 135,
}

_QUANTITY = m.total("quantity")

# Use prices from the product dimension, because the amounts in the fact table are often inconsistent with them.
_UNIT_MARGIN = m.single_value("product.productsalescost") - m.single_value(
    "product.productactualcost"
)
_MARGIN = m.sum_over(_QUANTITY * _UNIT_MARGIN, "product.productkey")


def retail_margin_report(
    spark: SparkSession, data_dir: str, costs: Mapping[str, float] = LOWER_COSTS
) -> DataFrame:
    """Compute per-product and total margin from the retail files, at base costs and with ``costs`` overrides.

    A sale is included if its product exists and its quantity is numeric. Its other fields are not validated.
    """
    sources = Sources(spark, data_dir)
    products = PRODUCT_FEED.members(sources)
    fields = [
        (
            Field(field.name, field.type, required=True)
            if field.name in ("productid", "quantity")
            else Field(field.name)
        )
        for field in SALES_FEED.fields
    ]
    sales = filter_accepted(
        read_records(sources.feed(SALES_FEED.name), fields, Dialect())
    )

    cube = Cube(
        Star("sale", sales).link(
            "product", products, on={"productid": PRODUCT_FEED.key}
        )
    )
    cube.hierarchies["Product"] = [PRODUCT_FEED.key, "productname"]
    cube.measures |= {"quantity": _QUANTITY, "margin": _MARGIN}
    scenario_cost = recode(
        col("productaltkey"), {key: Decimal(str(cost)) for key, cost in costs.items()}
    )
    scenario_products = products.withColumn("productactualcost", scenario_cost).where(
        "productactualcost IS NOT NULL"
    )
    cube.scenarios[LOWER_COST_SCENARIO] = {"product": scenario_products}
    cells = cube.query(
        list(cube.measures),
        ["productname"],
        where={PRODUCT_FEED.key: isnotnull},
        subtotals=True,
        scenarios=list(cube.scenarios),
        always_total=True,
    )
    return cells.where("depth != 1").drop("depth")


def retail_sales_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the retail star schema and roll up quantity, sales and margin by store location and customer gender."""
    tables = load_retail_star(Sources(spark, data_dir), Warehouse(spark, warehouse_dir))
    star = (
        Star("sale", tables[SALES_FEED.name], key=[SALES_FEED.key])
        .link("store", tables[STORE_FEED.name], on=STORE_FEED.key)
        .link("customer", tables[CUSTOMER_FEED.name], on=CUSTOMER_FEED.key)
        .link("product", tables[PRODUCT_FEED.name], on={"productid": PRODUCT_FEED.key})
    )
    cube = Cube(star)
    cube.hierarchies |= {
        "Store": ["country", "state", "city", "storename"],
        "Customer": ["gender"],
    }
    cube.measures |= {
        "quantity": _QUANTITY,
        "sales": m.total("salestotalcost"),
        "margin": _MARGIN,
    }
    return cube.query(list(cube.measures), ["storename", "gender"], subtotals=True)
