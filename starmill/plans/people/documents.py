"""Typed views over the XML columns of persons, employees and stores."""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.xml import XmlField, XmlRows, shred_xml
from starmill.schema import MONEY
from starmill.sources.tables import Sources

# Read only the first phone, address and email in a document; missing fields do not fall back to later ones.
CONTACT_FIELDS = [
    XmlField("telephonenumber", "telephoneNumber[1]/number"),
    XmlField("telephone_instructions", "telephoneNumber[1]/SpecialInstructions"),
    XmlField("street", "homePostalAddress[1]/Street"),
    XmlField("city", "homePostalAddress[1]/City"),
    XmlField("stateprovince", "homePostalAddress[1]/StateProvince"),
    XmlField("postalcode", "homePostalAddress[1]/PostalCode"),
    XmlField("countryregion", "homePostalAddress[1]/CountryRegion"),
    XmlField("address_instructions", "homePostalAddress[1]/SpecialInstructions"),
    XmlField("emailaddress", "eMail[1]/eMailAddress"),
    XmlField("email_instructions", "eMail[1]/SpecialInstructions"),
    XmlField(
        "email_telephonenumber", "eMail[1]/SpecialInstructions/telephoneNumber/number"
    ),
]

HOUSEHOLD_FIELDS = [
    XmlField("totalpurchaseytd", "TotalPurchaseYTD", MONEY),
    XmlField("datefirstpurchase", "DateFirstPurchase", "date"),
    XmlField("birthdate", "BirthDate", "date"),
    XmlField("maritalstatus", "MaritalStatus", max_length=1),
    XmlField("yearlyincome", "YearlyIncome", max_length=30),
    XmlField("gender", "Gender", max_length=1),
    XmlField("totalchildren", "TotalChildren", "int"),
    XmlField("numberchildrenathome", "NumberChildrenAtHome", "int"),
    XmlField("education", "Education", max_length=30),
    XmlField("occupation", "Occupation", max_length=30),
    XmlField("homeownerflag", "HomeOwnerFlag", "boolean"),
    XmlField("numbercarsowned", "NumberCarsOwned", "int"),
]

STORE_FIELDS = [
    XmlField("annualsales", "AnnualSales", MONEY),
    XmlField("annualrevenue", "AnnualRevenue", MONEY),
    XmlField("bankname", "BankName", max_length=50),
    XmlField("businesstype", "BusinessType", max_length=5),
    XmlField("yearopened", "YearOpened", "int"),
    XmlField("specialty", "Specialty", max_length=50),
    XmlField("squarefeet", "SquareFeet", "int"),
    XmlField("brands", "Brands", max_length=30),
    XmlField("internet", "Internet", max_length=30),
    XmlField("numberemployees", "NumberEmployees", "int"),
]


def _build_location_fields(
    prefix: str, parent_path: str, max_length: int | None = None
) -> list[XmlField]:
    """Build the country, state and city fields shared by all resume locations."""
    tags_by_suffix = {
        "country": "Loc.CountryRegion",
        "state": "Loc.State",
        "city": "Loc.City",
    }
    return [
        XmlField(
            f"{prefix}_{suffix}", f"{parent_path}/Location/{tag}", max_length=max_length
        )
        for suffix, tag in tags_by_suffix.items()
    ]


RESUME_FIELDS = [
    *(
        XmlField(f"name_{part.lower()}", f"Name/Name.{part}", max_length=30)
        for part in ("Prefix", "First", "Middle", "Last", "Suffix")
    ),
    XmlField("skills", "Skills"),
    XmlField("addr_type", "Address/Addr.Type", max_length=30),
    *_build_location_fields("addr", "Address/Addr.Location", max_length=100),
    XmlField("addr_postalcode", "Address/Addr.PostalCode", max_length=20),
    XmlField("email", "EMail"),
    XmlField("website", "WebSite"),
]

EMPLOYMENT_ROWS = XmlRows(
    "Employment",
    "entry_no",
    [
        XmlField("startdate", "Emp.StartDate", "date"),
        XmlField("enddate", "Emp.EndDate", "date"),
        XmlField("orgname", "Emp.OrgName", max_length=100),
        XmlField("jobtitle", "Emp.JobTitle", max_length=100),
        XmlField("responsibility", "Emp.Responsibility"),
        XmlField("functioncategory", "Emp.FunctionCategory"),
        XmlField("industrycategory", "Emp.IndustryCategory"),
        *_build_location_fields("loc", "Emp.Location"),
    ],
)

EDUCATION_ROWS = XmlRows(
    "Education",
    "entry_no",
    [
        XmlField("edu_level", "Edu.Level", max_length=50),
        XmlField("startdate", "Edu.StartDate", "date"),
        XmlField("enddate", "Edu.EndDate", "date"),
        XmlField("degree", "Edu.Degree", max_length=50),
        XmlField("major", "Edu.Major", max_length=50),
        XmlField("minor", "Edu.Minor", max_length=50),
        XmlField("gpa", "Edu.GPA", max_length=5),
        XmlField("gpascale", "Edu.GPAScale", max_length=5),
        XmlField("school", "Edu.School", max_length=100),
        *_build_location_fields("loc", "Edu.Location", max_length=100),
    ],
)


def additional_contact_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first phone, postal address and email from each person's additional contact info."""
    persons_df = Sources(spark, data_dir)["persons"].select(
        "businessentityid",
        "firstname",
        "middlename",
        "lastname",
        "additionalcontactinfo",
    )
    return shred_xml(persons_df, "additionalcontactinfo", CONTACT_FIELDS)


def person_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each person's household demographics XML into typed columns."""
    persons_df = Sources(spark, data_dir)["persons"].where("demographics IS NOT NULL")
    return shred_xml(
        persons_df.select("businessentityid", "demographics"),
        "demographics",
        HOUSEHOLD_FIELDS,
    )


def store_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each store's demographics XML into typed columns."""
    stores_df = Sources(spark, data_dir)["partners"].where(
        "partnertype = 'store' AND demographics IS NOT NULL"
    )
    return shred_xml(
        stores_df.select("partnerid", "partnername", "demographics"),
        "demographics",
        STORE_FIELDS,
    )


def resume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract name, skills, address, email and website from each employee's resume."""
    return shred_xml(_read_resumes(spark, data_dir), "resume", RESUME_FIELDS)


def resume_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten resumes into one typed row per employment entry."""
    return shred_xml(_read_resumes(spark, data_dir), "resume", [], EMPLOYMENT_ROWS)


def resume_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten resumes into one typed row per education entry."""
    return shred_xml(_read_resumes(spark, data_dir), "resume", [], EDUCATION_ROWS)


def _read_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir)["employees"].select("businessentityid", "resume")
