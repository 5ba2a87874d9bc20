"""Sales, finance and inventory analytics that query only the snowflake-schema warehouse.

Each job reads the warehouse in ``warehouse_dir``. If none is given, it first loads the required tables from
the bulk files.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    max_by,
    sequence,
    zeroifnull,
)

from starmill.cube import Cube, Star
from starmill.cube import measures as m
from starmill.functions.cleaning import recode
from starmill.operators.joins import union_all
from starmill.operators.trees import build_closure_table, find_cycle_nodes
from starmill.plans.sales.mining_views import BASKET_YEAR
from starmill.plans.snowflake.installation import (
    ORDER_YEAR,
    SALES_FACTS,
    get_or_load_snowflake,
)
from starmill.schema import MONEY_TOTAL
from starmill.scratch import stash
from starmill.sources.warehouse import Warehouse

AMOUNT_COLUMNS = ("salesamount", "totalproductcost", "taxamt", "freight")

# Sign applied when an account rolls up to its parent, by operator. Accounts with any other operator do not roll up.
SIGNS = {"+": 1, "-": -1}


def build_snowflake_cube(warehouse: Warehouse) -> Cube:
    """Build a cube of internet and reseller sales with product, territory and order date dimensions."""
    common_cols = [
        "salesordernumber",
        "productkey",
        "salesterritorykey",
        "orderdatekey",
        ORDER_YEAR,
        "orderquantity",
    ]
    sales_df = union_all(
        warehouse.read(table).select(
            lit(channel).alias("channel"), *common_cols, *AMOUNT_COLUMNS
        )
        for channel, table in SALES_FACTS.items()
    )
    cube = Cube(
        Star("sale", sales_df)
        .link("day", warehouse.read("dimdate"), on={"orderdatekey": "datekey"})
        .link("territory", warehouse.read("dimsalesterritory"), on="salesterritorykey")
        .link("product", _build_product_hierarchy(warehouse), on="productkey")
    )
    cube.hierarchies |= {
        "Channel": ["channel"],
        "Product": ["category", "subcategory"],
        "Territory": ["salesterritorygroup", "salesterritorycountry"],
        "Fiscal": ["fiscalyear", "fiscalquarter"],
    }
    totals = {
        name: m.formula(zeroifnull, m.total(name))
        for name in ("orderquantity", *AMOUNT_COLUMNS)
    }
    totals["margin"] = totals["salesamount"] - totals["totalproductcost"]
    cube.measures["orderquantity"] = totals.pop("orderquantity")
    cube.measures |= {
        name: m.formula(lambda value: value.cast(MONEY_TOTAL), total)
        for name, total in totals.items()
    }
    cube.measures["order_count"] = m.count_distinct(
        "salesordernumber", many_members=True
    )
    return cube


def warehouse_sales_cube(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    fiscal_year: int = BASKET_YEAR,
) -> DataFrame:
    """Aggregate one fiscal year's sales per channel, at every level of the product and territory hierarchies."""
    warehouse = get_or_load_snowflake(
        spark, data_dir, warehouse_dir, list(SALES_FACTS.values())
    )
    dates_df = warehouse.read("dimdate").where(col("fiscalyear") == fiscal_year)
    min_year, max_year = dates_df.selectExpr(
        "min(datekey) div 10000", "max(datekey) div 10000"
    ).first()
    # The calendar year filter is redundant with the fiscal year filter, but enables partition pruning.
    filters = {
        "fiscalyear": fiscal_year,
        ORDER_YEAR: lambda year: year.between(min_year, max_year),
    }
    cube = build_snowflake_cube(warehouse)
    levels = ["channel", "subcategory", "salesterritorycountry"]
    cells_df = cube.query(list(cube.measures), levels, filters, subtotals=True)
    return cells_df.where("channel_depth = 1").select(
        "channel", *cells_df.drop("channel_depth", "channel").columns
    )


def finance_account_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up signed finance entries through the chart of accounts, per organisation, scenario and fiscal year.

    Accounts in a cycle do not roll up to their parents. Entries are pre-aggregated per account before the rollup.
    """
    warehouse = get_or_load_snowflake(spark, data_dir, warehouse_dir, ["factfinance"])
    accounts_df = warehouse.read("dimaccount")
    edges_df = accounts_df.select(
        col("accountkey").alias("node"),
        col("parentaccountkey").alias("ancestor"),
        recode(col("operator"), SIGNS).alias("factor"),
    ).where("ancestor IS NOT NULL")
    rollup_edges_df = edges_df.where("factor IS NOT NULL").join(
        find_cycle_nodes(edges_df), "node", "left_anti"
    )

    group_cols = ["organizationkey", "scenariokey", "fiscalyear"]
    fiscal_years_df = warehouse.read("dimdate").selectExpr(
        "datekey", "int(fiscalyear) AS fiscalyear"
    )
    grouped_entries = (
        warehouse.read("factfinance")
        .join(fiscal_years_df, "datekey")
        .groupBy(*group_cols, col("accountkey").alias("node"))
    )
    account_totals_df = stash(
        grouped_entries.agg(
            F.sum(col("amount").cast(MONEY_TOTAL)).alias("own"),
            count("*").alias("entries"),
        )
    )
    contributions_df = account_totals_df.join(
        build_closure_table(
            account_totals_df.select("node").distinct(), rollup_edges_df
        ),
        "node",
    )
    rollup_df = contributions_df.groupBy(
        *group_cols, col("ancestor").alias("accountkey")
    ).agg(
        expr("sum(if(factor < 0, -own, own)) AS amount"),
        expr("sum(if(node = ancestor, own, 0)) AS own_amount"),
        expr("sum(entries) AS entries"),
    )
    enriched_df = rollup_df.join(accounts_df, "accountkey").join(
        warehouse.read("dimscenario"), "scenariokey"
    )
    return enriched_df.select(
        *group_cols,
        "accountkey",
        "scenarioname",
        "accountdescription",
        "amount",
        "own_amount",
        "entries",
    )


def inventory_month_end(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute monthly units in, units out and closing stock per product, forward-filling stock over inactive months."""
    warehouse = get_or_load_snowflake(
        spark, data_dir, warehouse_dir, ["factproductinventory"]
    )
    movements_df = warehouse.read("factproductinventory")
    month_index = expr("datekey div 10000 * 12 + datekey div 100 % 100 - 1")
    active_months_df = movements_df.groupBy(
        "productkey", month_index.alias("moved")
    ).agg(
        *(F.sum(flow_col).alias(flow_col) for flow_col in ("unitsin", "unitsout")),
        *(
            max_by(closing_col, "datekey").alias(closing_col)
            for closing_col in ("unitsbalance", "unitcost")
        ),
    )
    next_active_month = lead("moved").over(
        Window.partitionBy("productkey").orderBy("moved")
    )
    intervals_df = active_months_df.withColumn(
        "until",
        coalesce(
            next_active_month - 1, movements_df.select(F.max(month_index)).scalar()
        ),
    )
    intervals_df = intervals_df.join(_build_product_hierarchy(warehouse), "productkey")
    monthly_df = intervals_df.withColumn("month", explode(sequence("moved", "until")))
    return monthly_df.selectExpr(
        "productkey",
        "int(month div 12 * 100 + month % 12 + 1) AS timeindex",
        "category",
        "if(month = moved, unitsin, 0) AS unitsin",
        "if(month = moved, unitsout, 0) AS unitsout",
        "bigint(unitsbalance) AS closing_units",
        f"CAST(unitsbalance * unitcost AS {MONEY_TOTAL}) AS closing_value",
    )


def _build_product_hierarchy(warehouse: Warehouse) -> DataFrame:
    """Return every product with its ``category`` and ``subcategory``, which are null if the foreign key is null."""
    return (
        warehouse.read("dimproduct")
        .join(warehouse.read("dimproductsubcategory"), "productsubcategorykey", "left")
        .join(warehouse.read("dimproductcategory"), "productcategorykey", "left")
        .select(
            "productkey", "englishproductcategoryname", "englishproductsubcategoryname"
        )
        .toDF("productkey", "category", "subcategory")
    )
