"""Typed views over the XML columns of products."""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.xml import XmlField, XmlRows, shred_xml
from starmill.sources.tables import Sources

_HOURS_TYPE = "decimal(9,4)"

CATALOG_FIELDS = [
    XmlField("summary", "Summary/p"),
    XmlField("manufacturer", "Manufacturer/Name"),
    XmlField("copyright", "Manufacturer/Copyright", max_length=30),
    XmlField("producturl", "Manufacturer/ProductURL", max_length=256),
    XmlField("warrantyperiod", "Features/Warranty/WarrantyPeriod", max_length=256),
    XmlField("warrantydescription", "Features/Warranty/Description", max_length=256),
    XmlField("noofyears", "Features/Maintenance/NoOfYears", max_length=256),
    XmlField(
        "maintenancedescription", "Features/Maintenance/Description", max_length=256
    ),
    XmlField("wheel", "Features/wheel", max_length=256),
    XmlField("saddle", "Features/saddle", max_length=256),
    XmlField("pedal", "Features/pedal", max_length=256),
    XmlField("bikeframe", "Features/BikeFrame"),
    XmlField("crankset", "Features/crankset", max_length=256),
    XmlField("pictureangle", "Picture/Angle", max_length=256),
    XmlField("picturesize", "Picture/Size", max_length=256),
    XmlField("productphotoid", "Picture/ProductPhotoID", max_length=256),
    XmlField("material", "Specifications/Material", max_length=256),
    XmlField("color", "Specifications/Color", max_length=256),
    XmlField("productline", "Specifications/ProductLine", max_length=256),
    XmlField("style", "Specifications/Style", max_length=256),
    XmlField("riderexperience", "Specifications/RiderExperience", max_length=1024),
]

WORK_LOCATIONS = XmlRows(
    "Location",
    "location_no",
    [
        XmlField("locationid", "@LocationID", "int"),
        XmlField("setuphours", "@SetupHours", _HOURS_TYPE),
        XmlField("machinehours", "@MachineHours", _HOURS_TYPE),
        XmlField("laborhours", "@LaborHours", _HOURS_TYPE),
        XmlField("lotsize", "@LotSize", "int"),
    ],
)
WORK_STEPS = XmlRows("step", "step_no", [XmlField("step_text", "", max_length=1024)])


def catalog_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product's catalog description XML into columns, skipping products without one."""
    products_df = Sources(spark, data_dir)["products"].where(
        "catalogdescription IS NOT NULL"
    )
    products_df = products_df.select("productid", "modelname", "catalogdescription")
    return shred_xml(products_df, "catalogdescription", CATALOG_FIELDS)


def manufacturing_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten manufacturing instructions into one row per product, work location and step."""
    products_df = Sources(spark, data_dir)["products"].select(
        "productid", "instructions"
    )
    return shred_xml(
        products_df,
        "instructions",
        [XmlField("instructions", "")],
        WORK_LOCATIONS,
        WORK_STEPS,
    )
