"""Source table schemas and readers. Each table is a ``<name>.parquet`` file or folder in the data directory."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmill.schema import LOCAL_TIME, MONEY, Field, Table, text_fields

_ADDRESSES_TYPE = (
    "array<struct<addresstype string, addressline1 string, addressline2 string, city string, "
    "stateprovince string, postalcode string, country string>>"
)
_ASSIGNMENTS_TYPE = "array<struct<department string, groupname string, shift string, startdate date, enddate date>>"

MEDAL_FIELDS = text_fields(
    "discipline_title",
    "slug_game",
    "event_title",
    "event_gender",
    "medal_type",
    "participant_type",
    "participant_title",
    "athlete_url",
    "athlete_full_name",
    "country_name",
    "country_code",
    "country_3_letter_code",
)

MEDAL_RESULTS = Table(
    "medal_results",
    [Field("medal_id", "bigint"), *MEDAL_FIELDS],
    primary_key=["medal_id"],
    comment="One staged row per medal and winner.",
)

GAMES_HOSTS = Table(
    "games_hosts",
    [
        Field("game_slug"),
        Field("game_end_date", "timestamp"),
        Field("game_start_date", "timestamp"),
        *text_fields("game_location", "game_name", "game_season"),
        Field("game_year", "int"),
    ],
    comment="The Games and their host countries; a row may be repeated.",
)

COUNTRY_SOURCES = Table(
    "country_sources",
    [
        *text_fields("country_name", "source_name", "region", "country_3_letter_code"),
        Field("report_year", "int"),
        Field("indicator_value", MONEY),
    ],
    comment="The country list, life expectancies and economic figures, stacked.",
)

ORDER_HEADERS = Table(
    "order_headers",
    [
        Field("salesorderid", "bigint", comment="Identifies the order."),
        Field("revisionnumber", "smallint", comment="Counts the changes to the order."),
        Field("orderdate", LOCAL_TIME, comment="When the order was placed."),
        Field("duedate", LOCAL_TIME, comment="When the customer expects it."),
        Field("shipdate", LOCAL_TIME, comment="When it left; null if unshipped."),
        Field("orderstatus", "smallint", comment="Processing state, 0 to 8."),
        Field(
            "onlineorderflag",
            "boolean",
            comment="True for an internet sale, false for a store's order.",
        ),
        Field("customerid", "bigint", comment="The person who ordered."),
        Field("storeid", "bigint", comment="The ordering store, if any."),
        Field(
            "salespersonid",
            "bigint",
            comment="The employee who took the order, if any.",
        ),
        Field("territoryid", "bigint", comment="Where the sale was made."),
        Field("subtotal", MONEY, comment="Sum of the line totals."),
        Field("taxamt", MONEY, comment="Tax charged."),
        Field("freight", MONEY, comment="Delivery charge."),
        Field("totaldue", MONEY, comment="Subtotal, tax and freight together."),
        Field(
            "salesreasons", "array<int>", comment="Codes for why the customer bought."
        ),
        Field("ordercomment", comment="Free text."),
        Field("modifieddate", LOCAL_TIME, comment="Time of the last change."),
    ],
    primary_key=["salesorderid"],
    comment="One row per sales order.",
)

ORDER_DETAILS = Table(
    "order_details",
    [
        Field(
            "salesorderdetailid",
            "bigint",
            comment="Identifies the line; rises in order of entry.",
        ),
        Field("salesorderid", "bigint", comment="The line's order."),
        Field("carriertrackingnumber", comment="The carrier's parcel number."),
        Field("orderqty", "smallint", comment="Units ordered."),
        Field("productid", "bigint", comment="What was ordered."),
        Field("unitprice", MONEY, comment="Price of one unit before discount."),
        Field(
            "unitpricediscount", MONEY, comment="Discount as a fraction of the price."
        ),
        Field("modifieddate", LOCAL_TIME, comment="Time of the last change."),
    ],
    primary_key=["salesorderdetailid"],
    comment="One row per order line.",
)

PRODUCTS = Table(
    "products",
    [
        Field("productid", "bigint", comment="Identifies the product."),
        Field("productname", comment="Display name; several products may share it."),
        Field("productnumber", comment="Article number."),
        Field("modelname", comment="The design that it is a variant of."),
        Field("categoryname", comment="Top level of the assortment."),
        Field("subcategoryname", comment="Second level of the assortment."),
        Field("standardcost", MONEY, comment="Cost of making one unit."),
        Field("listprice", MONEY, comment="Catalog price of one unit."),
        Field("productline", comment="S, T, M or R, padded with a space."),
        Field("sellstartdate", LOCAL_TIME, comment="When it went on sale."),
        Field("sellenddate", LOCAL_TIME, comment="When it went off sale, if it has."),
        Field("assemblyid", "bigint", comment="The product that it is built into."),
        Field("perassemblyqty", "int", comment="How many go into that product."),
        Field(
            "descriptions",
            "array<struct<cultureid string, description string>>",
            comment="Texts by language.",
        ),
        Field("catalogdescription", comment="Catalog entry, as XML."),
        Field("instructions", comment="Manufacturing steps, as XML."),
    ],
    primary_key=["productid"],
    comment="One row per product, with its model's texts.",
)

PERSONS = Table(
    "persons",
    [
        Field("businessentityid", "bigint", comment="Identifies the person."),
        Field(
            "persontype", comment="IN: customer; SC, VC, GC: contacts; EM, SP: staff."
        ),
        Field("title", comment="Form of address."),
        Field("firstname", comment="Given name."),
        Field("middlename", comment="Further given names or initials."),
        Field("lastname", comment="Family name."),
        Field("suffix", comment="What follows the family name."),
        Field(
            "emailpromotion",
            "int",
            comment="Which advertising the person accepts, 0 to 2.",
        ),
        Field("territoryid", "bigint", comment="The person's sales territory."),
        Field(
            "partnerid",
            "bigint",
            comment="The store or vendor whose contact the person is.",
        ),
        Field("contacttype", comment="The person's role at that partner."),
        Field("birthdate", "date", comment="Day of birth."),
        Field("gender", comment="F or M."),
        Field("maritalstatus", comment="M: married; S: single."),
        Field("yearlyincome", MONEY, comment="Income per year."),
        Field("totalchildren", "int", comment="Children, at home or not."),
        Field("education", comment="Highest qualification."),
        Field("occupation", comment="Kind of work."),
        Field(
            "houseownerflag", "boolean", comment="True if the person owns their home."
        ),
        Field("numbercarsowned", "int", comment="Cars in the household."),
        Field("commutedistance", comment="Way to work, as a range."),
        Field("addresses", _ADDRESSES_TYPE, comment="Postal addresses."),
        Field(
            "phones",
            "array<struct<phonenumber string, phonenumbertype string>>",
            comment="Telephone numbers.",
        ),
        Field("emails", "array<string>", comment="E-mail addresses."),
        Field(
            "additionalcontactinfo", comment="Further ways to reach the person, as XML."
        ),
        Field("demographics", comment="The household's questionnaire, as XML."),
    ],
    primary_key=["businessentityid"],
    comment="One row per customer, contact or employee.",
)

EMPLOYEES = Table(
    "employees",
    [
        Field("businessentityid", "bigint", comment="The employee's id as a person."),
        Field("loginid", comment="Account name."),
        Field(
            "org",
            comment="Place in the organisation, as a hex hierarchy id; null for the root.",
        ),
        Field("jobtitle", comment="Name of the post."),
        Field("hiredate", "date", comment="First day of employment."),
        Field("vacationhours", "smallint", comment="Holiday balance."),
        Field("sickleavehours", "smallint", comment="Sick leave balance."),
        Field("salespersonflag", "boolean", comment="True for salespeople."),
        Field("territoryid", "bigint", comment="A salesperson's territory."),
        Field("salesquota", MONEY, comment="A salesperson's target."),
        Field(
            "assignments",
            _ASSIGNMENTS_TYPE,
            comment="Department history; no end date means current.",
        ),
        Field("resume", comment="The employee's résumé, as XML."),
    ],
    primary_key=["businessentityid"],
    comment="One row per employee.",
)

PARTNERS = Table(
    "partners",
    [
        Field("partnerid", "bigint", comment="Identifies the partner."),
        Field("partnertype", comment="store or vendor."),
        Field("partnername", comment="Trading name; the branches of a chain share it."),
        Field(
            "salespersonid",
            "bigint",
            comment="The employee who looks after the partner.",
        ),
        Field("city", comment="The city where it trades."),
        Field("stateprovince", comment="That city's state."),
        Field("country", comment="That city's country."),
        Field("addresses", _ADDRESSES_TYPE, comment="Postal addresses."),
        Field("demographics", comment="A store's questionnaire, as XML."),
    ],
    primary_key=["partnerid"],
    comment="One row per store or vendor.",
)

TERRITORIES = Table(
    "territories",
    [
        Field("territoryid", "bigint", comment="Identifies the territory."),
        Field("territoryname", comment="Display name."),
        Field("countryregioncode", comment="Two-letter code of its country."),
        Field("territorygroup", comment="The part of the world that it belongs to."),
    ],
    primary_key=["territoryid"],
    comment="One row per sales territory.",
)

CURRENCY_RATES = Table(
    "currency_rates",
    [
        Field("currencyrateid", "bigint"),
        Field("currencyratedate", LOCAL_TIME),
        *text_fields("fromcurrencycode", "tocurrencycode", "tocurrencyname"),
        Field("averagerate", MONEY),
        Field("endofdayrate", MONEY),
        Field("modifieddate", LOCAL_TIME),
    ],
    comment="One row per delivered quote; rows with one id are copies.",
)

EXPORT_FILES = Table(
    "export_files",
    [
        *text_fields("file_path", "feed"),
        Field("delivered_at", LOCAL_TIME),
        Field("file_bytes", "binary"),
    ],
    primary_key=["file_path"],
    comment="One row per delivered file, with its whole content.",
)

POPULATION_FILES = replace(
    EXPORT_FILES,
    name="population_files",
    comment="One row per delivered population file.",
)
SNOWFLAKE_FILES = replace(
    EXPORT_FILES,
    name="snowflake_files",
    comment="One row per bulk file of the snowflake.",
)

SOURCE_TABLES = {
    table.name: table
    for table in (
        MEDAL_RESULTS,
        GAMES_HOSTS,
        COUNTRY_SOURCES,
        ORDER_HEADERS,
        ORDER_DETAILS,
        PRODUCTS,
        PERSONS,
        EMPLOYEES,
        PARTNERS,
        TERRITORIES,
        CURRENCY_RATES,
        EXPORT_FILES,
        POPULATION_FILES,
        SNOWFLAKE_FILES,
    )
}


@dataclass(frozen=True)
class Sources:
    """Reads the source tables in ``data_dir`` by name, using their declared schemas."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SOURCE_TABLES[name].ddl).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def feed(self, feed_name: str) -> DataFrame:
        """Return the delivered files for the given feed."""
        return get_feed_files(self["export_files"], feed_name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(SOURCE_TABLES[name].ddl)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The file stream source rejects a path to a single file, so wrap the name in braces to make it a glob.
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")


def get_feed_files(export_files_df: DataFrame, feed_name: str) -> DataFrame:
    """Return ``file_path``, ``delivered_at`` and ``file_bytes`` for each file in the given feed."""
    return export_files_df.where(col("feed") == feed_name).drop("feed")
