"""The sales cube over all order lines, and the queries that run against it."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, month, year, zeroifnull

from starmill.cube import BASE_SCENARIO, Cube, Star
from starmill.cube import measures as m
from starmill.functions.dates import fiscal_quarter, fiscal_year
from starmill.plans.sales.orders import LINE_TOTAL
from starmill.schema import DISCOUNTED_TOTAL
from starmill.sources.tables import Sources

LOWER_COST_SCENARIO = "Lower actual cost"
LOWER_COST_CATEGORY = "Bikes"
LOWER_COST_FACTOR = Decimal("0.9")

STORE_SALES_FILTER = {"onlineorderflag": False}

HIERARCHIES = {
    "Product": ("categoryname", "modelname", "productname"),
    "Assortment": ("categoryname", "subcategoryname"),
    "Store": ("store.country", "store.stateprovince", "store.city", "partnername"),
    "Territory": ("territorygroup", "countryregioncode", "territoryname"),
    "Customer": ("gender", "maritalstatus"),
    "Calendar": ("calendaryear", "calendarmonth"),
    "Fiscal": ("fiscalyear", "fiscalquarter"),
}

_QUANTITY = m.total("orderqty")


def _build_value_measure(price_column: str) -> m.Measure:
    """Build a measure that sums quantity times the product's ``price_column``. Unknown products contribute 0."""
    return m.formula(
        lambda value: zeroifnull(value).cast(DISCOUNTED_TOTAL),
        m.total("orderqty", times=price_column),
    )


_INCOME = _build_value_measure("listprice")
_COST = _build_value_measure("standardcost")

MEASURES = {
    "quantity": _QUANTITY,
    "sales": m.total("linetotal"),
    "line_count": m.count(),
    "mean_discount": m.mean("unitpricediscount"),
    "order_count": m.count_distinct("salesorderid", many_members=True),
    "customers": m.count_distinct("customerid", many_members=True),
    "listprice": m.single_value("listprice"),
    "productline": m.single_value("productline"),
    "income": _INCOME,
    "cost": _COST,
    "margin": m.formula(lambda margin: margin.cast(DISCOUNTED_TOTAL), _INCOME - _COST),
    "top_model": m.top_member(_QUANTITY, "product.modelname"),
}


def build_sales_cube(sources: Sources) -> Cube:
    """Build a cube over all order lines with order, customer, store, territory and product dimensions."""
    order_date = col("orderdate")
    period_columns = {
        "calendaryear": year(order_date),
        "calendarmonth": month(order_date),
        "fiscalyear": fiscal_year(order_date),
        "fiscalquarter": fiscal_quarter(order_date),
    }
    lines = sources["order_details"].withColumn("linetotal", expr(LINE_TOTAL))
    products = sources["products"]
    cube = Cube(
        Star("line", lines, key=["salesorderdetailid"])
        .link(
            "order",
            sources["order_headers"].withColumns(period_columns),
            on="salesorderid",
        )
        .link(
            "customer",
            sources["persons"],
            on={"customerid": "businessentityid"},
            parent="order",
        )
        .link("store", sources["partners"], on={"storeid": "partnerid"}, parent="order")
        .link("territory", sources["territories"], on="territoryid", parent="order")
        .link("product", products, on="productid")
    )
    cube.hierarchies |= HIERARCHIES
    cube.measures |= MEASURES
    scenario_products = products.where(col("categoryname") == LOWER_COST_CATEGORY)
    scenario_products = scenario_products.withColumn(
        "standardcost", col("standardcost") * LOWER_COST_FACTOR
    )
    cube.scenarios[LOWER_COST_SCENARIO] = {"product": scenario_products}
    return cube


def cube_auto_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum and mean of each numeric order line column, excluding IDs, per product subcategory."""
    sources = Sources(spark, data_dir)
    star = Star("line", sources["order_details"], key=["salesorderdetailid"])
    cube = Cube(
        star.link("product", sources["products"], on="productid")
    ).derive_measures()
    cube.hierarchies["Assortment"] = HIERARCHIES["Assortment"]
    for id_column in ("salesorderid", "productid"):
        del cube.measures[f"{id_column}_sum"], cube.measures[f"{id_column}_mean"]
    return cube.query(list(cube.measures), ["subcategoryname"])


def cube_slice_units(
    spark: SparkSession, data_dir: str, gender: str = "F"
) -> DataFrame:
    """Return units sold by store city and product name for customers of the given gender."""
    cube = build_sales_cube(Sources(spark, data_dir))
    cube.hierarchies["Product"] = ["productname"]
    return cube.query(
        ["quantity"],
        ["city", "productname"],
        where={**STORE_SALES_FILTER, "gender": gender},
    )


def cube_store_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up store sales by store, city, state and country, with a grand total."""
    cube = build_sales_cube(Sources(spark, data_dir))
    measures = ["quantity", "sales", "order_count", "customers"]
    return cube.query(
        measures,
        ["partnername"],
        where=STORE_SALES_FILTER,
        subtotals=True,
        always_total=True,
    )


def cube_single_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return list price and product line per category, model and product, where all its sales have the same value."""
    cube = build_sales_cube(Sources(spark, data_dir))
    cells = cube.query(
        ["quantity", "listprice", "productline"], ["productname"], subtotals=True
    )
    return cells.where("depth > 0")


def cube_margin_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare income, cost and margin by territory group and category in the base and lower bike cost scenarios."""
    cube = build_sales_cube(Sources(spark, data_dir))
    cube.hierarchies["Market"] = ["territorygroup", "categoryname"]
    measures = ["income", "cost", "margin"]
    levels = ["Market.categoryname"]
    return cube.query(
        measures,
        levels,
        subtotals=True,
        scenarios=list(cube.scenarios),
        always_total=True,
    )


def cube_adhoc_query(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = ("quantity", "sales", "margin"),
    levels: Sequence[str] = ("territorygroup", "country", "gender", "fiscalyear"),
    where: Mapping[str, Any] = STORE_SALES_FILTER,
    subtotals: bool = True,
    scenarios: Sequence[str] = (BASE_SCENARIO, LOWER_COST_SCENARIO),
) -> DataFrame:
    """Run an ad hoc query against the sales cube. See ``Cube.query`` for the arguments.

    By default, return store sales and margins by territory group, store country, customer gender
    and fiscal year, with all subtotals, for both scenarios.
    """
    return build_sales_cube(Sources(spark, data_dir)).query(
        measures, levels, where, subtotals, scenarios
    )
