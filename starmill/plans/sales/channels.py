"""Build the internet and reseller sales fact tables and their dimensions from the operational order tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, isnotnull, isnull, lit, when

from starmill.functions.cleaning import case_when
from starmill.functions.dates import date_key, fiscal_year
from starmill.operators.constraints import enforce_constraints, assert_no_violations
from starmill.operators.joins import lookup_surrogate_key, union_all, update_where
from starmill.operators.numbering import number_lines, with_surrogate_key
from starmill.operators.profiling import reconcile
from starmill.operators.xml import shred_xml
from starmill.plans.people.documents import STORE_FIELDS
from starmill.plans.sales.dimensions import ORDER_DATE_COLUMNS, build_date_dimension
from starmill.plans.sales.facts import LINE_KEY, LINE_NUMBER
from starmill.plans.sales.mining_views import MAILING_ATTRIBUTES
from starmill.plans.sales.orders import (
    LINE_AMOUNT,
    LINE_DISCOUNT,
    LINE_TOTAL,
    ORDER_NUMBER,
)
from starmill.schema import MONEY, MONEY_TOTAL, ForeignKey, Table
from starmill.scratch import stash
from starmill.session import unsorted_writes
from starmill.sources.tables import Sources
from starmill.sources.warehouse import Warehouse

INTERNET = "fact_internet_sales"
RESELLER = "fact_reseller_sales"
REJECTS = "rejected_order_lines"
MISSING_HEADER_REASON = "no header"

DIMENSION_KEYS = {
    "dim_date": "datekey",
    "dim_product": "productkey",
    "dim_sales_territory": "salesterritorykey",
    "dim_geography": "geographykey",
    "dim_customer": "customerkey",
    "dim_employee": "employeekey",
    "dim_reseller": "resellerkey",
}
DATE_KEYS = tuple(f"{date}key" for date in ORDER_DATE_COLUMNS)
ALLOCATED_AMOUNTS = ("taxamt", "freight")
MEASURES = (
    "orderqty",
    "unitprice",
    "extendedamount",
    "discountamount",
    "salesamount",
    "totalproductcost",
)

_GEOGRAPHY_COLUMNS = ("country", "stateprovince", "city", "postalcode")


def build_sales_dimensions(sources: Sources) -> dict[str, DataFrame]:
    """Build the seven dimensions. Geography gets a surrogate key; the others use their natural keys.

    Geography covers all person and partner addresses, plus each partner's business location.
    Customers reference their first address, and resellers reference their business location.
    """
    persons = sources["persons"]
    partners = sources["partners"].withColumn("postalcode", lit(None).cast("string"))
    addresses = [df.select(inline("addresses")) for df in (persons, partners)]
    geography = (
        union_all(df.select(*_GEOGRAPHY_COLUMNS) for df in (*addresses, partners))
        .dropna(how="all")
        .distinct()
    )
    geography = with_surrogate_key(geography, "geographykey", _GEOGRAPHY_COLUMNS)
    first_address_exprs = (
        f"get(addresses, 0).{column} AS {column}" for column in _GEOGRAPHY_COLUMNS
    )
    customers = persons.selectExpr(
        "businessentityid AS customerkey",
        "birthdate",
        *MAILING_ATTRIBUTES,
        *first_address_exprs,
    )
    resellers = partners.selectExpr(
        "partnerid AS resellerkey",
        "partnername",
        "partnertype",
        "demographics",
        *_GEOGRAPHY_COLUMNS,
    )
    names = persons.select("businessentityid", "firstname", "middlename", "lastname")
    employees = (
        sources["employees"]
        .drop("org", "assignments", "resume")
        .join(names, "businessentityid", "left")
    )
    products = sources["products"].drop(
        "descriptions", "catalogdescription", "instructions"
    )

    def with_geography_key(df: DataFrame) -> DataFrame:
        return lookup_surrogate_key(
            df, geography, _GEOGRAPHY_COLUMNS, "geographykey"
        ).drop(*_GEOGRAPHY_COLUMNS)

    return {
        "dim_date": build_date_dimension(
            [sources["order_headers"].select(*ORDER_DATE_COLUMNS)]
        ),
        "dim_product": products.withColumnRenamed("productid", "productkey"),
        "dim_sales_territory": sources["territories"].withColumnRenamed(
            "territoryid", "salesterritorykey"
        ),
        "dim_geography": geography,
        "dim_customer": with_geography_key(customers),
        "dim_employee": employees.withColumnRenamed("businessentityid", "employeekey"),
        "dim_reseller": with_geography_key(
            shred_xml(resellers, "demographics", STORE_FIELDS)
        ),
    }


def build_sales_lines(
    headers: DataFrame, details: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return all order lines with keys and measures, setting ``reject_reason`` if the header or a key is missing.

    Tax and freight are allocated pro rata by absolute line amount, or equally if all amounts are 0. Each line gets
    its rounded cumulative allocation minus the previous line's, so allocations sum exactly to the order's amount.
    Lines without a header have a null line number, discount, cost and allocations.
    """
    weighted_details = details.selectExpr(
        "*",
        "CAST(abs(unitprice * orderqty) * 10000 AS decimal(28)) AS weight",
        "1 AS one",
    )
    orders = _add_dimension_keys(headers, dimensions)
    lines = number_lines(
        weighted_details,
        orders,
        "salesorderid",
        "salesorderdetailid",
        LINE_NUMBER,
        summed=["weight", "one"],
        keep_headerless=True,
    )

    def build_allocation_sql(amount: str, weight: str) -> str:
        scaled_amount = f"CAST({amount} * 10000 AS decimal(19))"
        return f"({scaled_amount} * {weight}_so_far) div {weight}_total - ({scaled_amount} * ({weight}_so_far - {weight})) div {weight}_total"

    allocation_exprs = (
        f"CAST(if(weight_total = 0, {build_allocation_sql(name, 'one')}, {build_allocation_sql(name, 'weight')}) * 0.0001 AS {MONEY}) AS {name}"
        for name in ALLOCATED_AMOUNTS
    )
    costs = dimensions["dim_product"].select("productkey", "standardcost")
    lines = lines.join(costs, expr("productid = productkey"), "left").selectExpr(
        f"{ORDER_NUMBER} AS salesordernumber",
        LINE_NUMBER,
        "salesorderdetailid",
        *orders.drop("salesorderid", "order_fault", *ALLOCATED_AMOUNTS).columns,
        "productid AS productkey",
        "int(orderqty) AS orderqty",
        "unitprice",
        f"{LINE_AMOUNT} AS extendedamount",
        f"{LINE_DISCOUNT} AS discountamount",
        f"{LINE_TOTAL} AS salesamount",
        f"CAST(standardcost * orderqty AS {MONEY_TOTAL}) AS totalproductcost",
        *allocation_exprs,
        "coalesce(order_fault, if(productkey IS NULL, 'unknown product', NULL)) AS reject_reason",
    )
    null_overrides = dict.fromkeys(
        [LINE_NUMBER, "discountamount", "totalproductcost"], lit(None)
    )
    return update_where(
        lines,
        isnull("channel"),
        {**null_overrides, "reject_reason": lit(MISSING_HEADER_REASON)},
    )


def sales_fact_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild both sales fact tables and their dimensions, and return all loaded or rejected lines that have a header.

    The load is published only if all key constraints hold and the fact and reject tables reconcile with the source.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    headers = sources["order_headers"]
    details = sources["order_details"]
    source_lines = details.selectExpr(
        "*", f"{LINE_AMOUNT} AS extendedamount", f"{LINE_TOTAL} AS salesamount"
    )
    target_table = case_when(
        {REJECTS: isnotnull("reject_reason"), INTERNET: col("channel") == "internet"},
        RESELLER,
    )
    with warehouse.load(), unsorted_writes(spark):
        tables = warehouse.replace_all(build_sales_dimensions(sources))
        lines = stash(
            build_sales_lines(headers, details, tables).withColumn(
                "target", target_table
            ),
            partition_by=["target"],
        )

        def filter_by_target(table: str) -> DataFrame:
            return lines.where(col("target") == table).drop("target")

        facts = {
            INTERNET: filter_by_target(INTERNET).drop(
                "reject_reason", "resellerkey", "employeekey"
            ),
            RESELLER: filter_by_target(RESELLER).drop("reject_reason", "customerkey"),
        }
        rejects = filter_by_target(REJECTS)
        tables |= warehouse.replace_all(
            {**facts, REJECTS: rejects}, dict.fromkeys(facts, ["orderfiscalyear"])
        )
        enforce_constraints(
            [_build_fact_constraints(name, tables[name]) for name in facts], tables
        )
        stored_lines = union_all(tables[name] for name in (*facts, REJECTS))
        assert_no_violations(
            reconcile(
                _compute_control_totals(source_lines),
                _compute_control_totals(stored_lines),
            ),
            "Stored lines differ from the source",
        )
    return stored_lines.where(
        ~col("reject_reason").eqNullSafe(MISSING_HEADER_REASON)
    ).selectExpr(
        *LINE_KEY,
        "channel",
        "reject_reason IS NULL AS loaded",
        "productkey AS productid",
        *DATE_KEYS,
        *MEASURES,
        *ALLOCATED_AMOUNTS,
    )


def _add_dimension_keys(
    headers: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    dimension_by_column = {
        "territoryid": "dim_sales_territory",
        "customerid": "dim_customer",
        "storeid": "dim_reseller",
        "salespersonid": "dim_employee",
    }
    for column, table in dimension_by_column.items():
        key = DIMENSION_KEYS[table]
        headers = headers.join(
            dimensions[table].select(key), col(column) == col(key), "left"
        )
    is_online = col("onlineorderflag")
    reject_conditions = {
        "not shipped": isnull("shipdate"),
        "unknown territory": isnull("salesterritorykey"),
        "unknown customer": is_online & isnull("customerkey"),
        "unknown store": ~is_online & isnull("resellerkey"),
        "unknown salesperson": ~is_online & isnull("employeekey"),
    }
    return headers.select(
        "salesorderid",
        when(is_online, "internet").otherwise("reseller").alias("channel"),
        *(DIMENSION_KEYS[table] for table in dimension_by_column.values()),
        *(date_key(col(date)).alias(f"{date}key") for date in ORDER_DATE_COLUMNS),
        fiscal_year(col("orderdate")).alias("orderfiscalyear"),
        *ALLOCATED_AMOUNTS,
        case_when(reject_conditions, None).alias("order_fault"),
    )


def _build_fact_constraints(table_name: str, df: DataFrame) -> Table:
    foreign_keys = [
        ForeignKey(table, {key: key})
        for table, key in DIMENSION_KEYS.items()
        if key in df.columns
    ]
    foreign_keys += [ForeignKey("dim_date", {key: "datekey"}) for key in DATE_KEYS]
    return Table(table_name, [], primary_key=LINE_KEY, foreign_keys=foreign_keys)


def _compute_control_totals(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "count(*) AS lines",
        "sum(extendedamount) AS extended",
        "sum(salesamount) AS sales",
    )
