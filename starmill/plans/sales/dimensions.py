"""Department group, sales territory and date dimensions of the sales warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    dayofweek,
    explode,
    lit,
    month,
    quarter,
    year,
)

from starmill.functions.cleaning import recode
from starmill.functions.dates import date_key, fiscal_quarter, fiscal_year
from starmill.operators.joins import union_all
from starmill.operators.numbering import with_surrogate_key
from starmill.sources.csv_exports import export_csv
from starmill.sources.tables import Sources
from starmill.sources.warehouse import Warehouse

# Maps territory country codes to country names.
COUNTRY_NAMES = {
    "US": "United States",
    "CA": "Canada",
    "GB": "United Kingdom",
    "AU": "Australia",
    "DE": "Germany",
    "FR": "France",
}
NOT_AVAILABLE = "NA"
ORDER_DATE_COLUMNS = ("orderdate", "duedate", "shipdate")


def build_department_group_dimension(employees: DataFrame) -> DataFrame:
    """Return the distinct department groups from all assignments, with keys in name order and null parent keys."""
    names = employees.selectExpr(
        "explode(assignments.groupname) AS departmentgroupname"
    )
    groups = names.where("departmentgroupname IS NOT NULL").distinct()
    groups = groups.selectExpr(
        "CAST(NULL AS bigint) AS parentdepartmentgroupkey", "departmentgroupname"
    )
    return with_surrogate_key(groups, "departmentgroupkey", ["departmentgroupname"])


def build_territory_dimension(territories: DataFrame) -> DataFrame:
    """Return the territories with country names, plus a final 'NA' unknown member for facts without a territory."""
    country_code = col("countryregioncode")
    attributes = {
        "salesterritoryregion": col("territoryname"),
        "salesterritorycountry": recode(
            country_code, COUNTRY_NAMES, otherwise=country_code
        ),
        "salesterritorygroup": col("territorygroup"),
    }
    unknown_member = territories.sparkSession.range(1).select(
        *(lit(NOT_AVAILABLE).alias(name) for name in attributes)
    )
    members = union_all([territories.withColumns(attributes), unknown_member])
    return with_surrogate_key(members, "salesterritorykey", ["territoryid"]).selectExpr(
        "salesterritorykey",
        "coalesce(territoryid, salesterritorykey) AS salesterritoryalternatekey",
        *attributes
    )


def build_date_dimension(date_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return one row per day of every calendar year that occurs in any column of ``date_dfs``."""
    years = union_all(
        df.select(explode(array(*map(year, df.columns))).alias("year"))
        for df in date_dfs
    )
    days = years.distinct().selectExpr(
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS day"
    )
    day = col("day")
    return days.select(
        date_key(day).alias("datekey"),
        day.alias("fulldate"),
        dayofweek(day).alias("dayofweek"),
        month(day).alias("calendarmonth"),
        quarter(day).alias("calendarquarter"),
        year(day).alias("calendaryear"),
        fiscal_quarter(day).alias("fiscalquarter"),
        fiscal_year(day).alias("fiscalyear"),
    )


def department_group_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the department group dimension."""
    groups = build_department_group_dimension(Sources(spark, data_dir)["employees"])
    return Warehouse(spark, warehouse_dir).replace("dim_department_group", groups)


def sales_territory_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the sales territory dimension, including its unknown member, and export it as CSV."""
    territories = build_territory_dimension(Sources(spark, data_dir)["territories"])
    export_csv(Warehouse(spark, warehouse_dir), "dim_sales_territory", territories)
    return territories


def dim_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the date dimension with calendar and fiscal periods for every year with an order, due or ship date."""
    days = build_date_dimension(
        [Sources(spark, data_dir)["order_headers"].select(*ORDER_DATE_COLUMNS)]
    )
    return Warehouse(spark, warehouse_dir).replace("dim_date", days)
