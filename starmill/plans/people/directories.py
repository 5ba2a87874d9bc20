"""Directories of people and partners.

A directory has one row per combination of an entity's addresses, phones and emails, and is not
deduplicated. Addresses with a null state or country are filtered out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull

from starmill.operators.joins import union_all
from starmill.operators.loading import MaterializedView
from starmill.sources.tables import Sources
from starmill.sources.warehouse import Warehouse

NAME_COLUMNS = ("title", "firstname", "middlename", "lastname", "suffix")
ADDRESS_COLUMNS = (
    "addressline1",
    "addressline2",
    "city",
    "stateprovince",
    "postalcode",
    "country",
)
CONTACT_COLUMNS = ("phonenumber", "phonenumbertype", "emailaddress")
PARTNER_COLUMNS = ("partnerid", "partnertype", "partnername")
STATE_COLUMNS = ("stateprovince", "country")


def explode_addresses(df: DataFrame) -> DataFrame:
    """Explode ``addresses`` into one row per valid address, replacing any existing address columns."""
    exploded_df = df.drop(*ADDRESS_COLUMNS).selectExpr("*", "inline(addresses)")
    return exploded_df.where("stateprovince IS NOT NULL AND country IS NOT NULL")


def explode_contacts(persons_df: DataFrame) -> DataFrame:
    """Explode into one row per phone and email combination; a null or empty array yields one null entry."""
    return persons_df.selectExpr("*", "inline_outer(phones)").selectExpr(
        "*", "explode_outer(emails) AS emailaddress"
    )


def individual_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers not linked to a store, with every address, phone and email."""
    customers_df = Sources(spark, data_dir)["persons"].where(
        r"persontype RLIKE r'(?i)\AIN\z' AND partnerid IS NULL"
    )
    return explode_contacts(explode_addresses(customers_df)).select(
        "businessentityid",
        *NAME_COLUMNS,
        "emailpromotion",
        "addresstype",
        *ADDRESS_COLUMNS,
        *CONTACT_COLUMNS
    )


def employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List employees with their territory, sales quota and every address, phone and email."""
    sources = Sources(spark, data_dir)
    employees_df = _join_employee_details(sources).join(
        sources["territories"], "territoryid", "left"
    )
    job_columns = (
        "jobtitle",
        "salespersonflag",
        "salesquota",
        "territoryname",
        "territorygroup",
    )
    return explode_contacts(explode_addresses(employees_df)).select(
        "businessentityid",
        *NAME_COLUMNS,
        *job_columns,
        *ADDRESS_COLUMNS,
        *CONTACT_COLUMNS
    )


def salesperson_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the employee directory to salespeople."""
    return (
        employee_directory(spark, data_dir)
        .where("salespersonflag")
        .drop("salespersonflag")
    )


def employee_department_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List assignments with a non-null department and shift, flagging those with no end date as current."""
    employees_df = _join_employee_details(Sources(spark, data_dir))
    history_df = employees_df.selectExpr(
        "businessentityid", *NAME_COLUMNS, "jobtitle", "inline(assignments)"
    )
    return history_df.where("department IS NOT NULL AND shift IS NOT NULL").withColumn(
        "is_current", isnull("enddate")
    )


def current_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List current department assignments; an employee may have zero or more."""
    return (
        employee_department_history(spark, data_dir)
        .where("is_current")
        .drop("enddate", "is_current")
    )


def partner_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List store and vendor contacts with every phone and email."""
    sources = Sources(spark, data_dir)
    contacts_df = sources["persons"].join(
        sources["partners"].select(*PARTNER_COLUMNS), "partnerid"
    )
    return explode_contacts(contacts_df).select(
        *PARTNER_COLUMNS,
        "contacttype",
        *NAME_COLUMNS,
        "emailpromotion",
        *CONTACT_COLUMNS
    )


def partner_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stores and vendors with each of their postal addresses."""
    return explode_addresses(Sources(spark, data_dir)["partners"]).select(
        *PARTNER_COLUMNS, "addresstype", *ADDRESS_COLUMNS
    )


def state_country_view(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the materialized view of states and their countries from person and partner addresses."""
    sources = Sources(spark, data_dir)
    return MaterializedView(
        Warehouse(spark, warehouse_dir),
        "states",
        STATE_COLUMNS,
        lambda: _build_states(sources),
    ).refresh()


def _build_states(sources: Sources) -> DataFrame:
    addresses_df = explode_addresses(
        union_all(
            sources[table].select("addresses") for table in ("persons", "partners")
        )
    )
    states_df = addresses_df.groupBy(*STATE_COLUMNS).agg(count("*").alias("addresses"))
    return states_df.selectExpr(
        *STATE_COLUMNS,
        "count(*) OVER (PARTITION BY country) = 1 AS is_only_state",
        "addresses"
    )


def _join_employee_details(sources: Sources) -> DataFrame:
    """Join employees to persons, taking ``territoryid`` from the employee record."""
    return sources["employees"].join(
        sources["persons"].drop("territoryid"), "businessentityid"
    )
