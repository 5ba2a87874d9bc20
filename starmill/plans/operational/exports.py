"""Load and convert files exported from the operational database in legacy encodings."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from starmill.functions.parsing import (
    UTF16LE,
    WINDOWS_1252,
    decode,
    has_byte_order_mark,
    is_valid_utf16,
)
from starmill.schema import LOCAL_TIME, UUID, Field, sql_text
from starmill.scratch import materialize
from starmill.sources.catalog import conform_to_schema
from starmill.sources.delimited import (
    FILE_ORDER,
    Dialect,
    read_records,
    deduplicate_by_primary_key,
)
from starmill.sources.legacy import read_export_records, write_tab_separated
from starmill.sources.tables import Sources
from starmill.sources.warehouse import Warehouse

ADDRESS_DIALECT = Dialect(separator="\t", quoting=False, encoding=WINDOWS_1252)
DEFAULT_LOAD_TIME = datetime.datetime(2015, 6, 30)


def build_address_fields(load_time: datetime.datetime) -> list[Field]:
    """Return the address table's field definitions, in file order."""
    return [
        Field("addressid", "bigint", required=True),
        Field("addressline1", required=True, max_length=60),
        Field("addressline2", max_length=60),
        Field("city", required=True, max_length=30),
        Field("stateprovinceid", "int", required=True),
        Field("postalcode", required=True, max_length=15),
        Field("location", "binary"),
        Field("rowguid", UUID, default="uuid()"),
        Field("modifieddate", LOCAL_TIME, default=sql_text(load_time.isoformat())),
    ]


def address_export_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime.datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Load the address exports, applying defaults and enforcing types, lengths and the primary key.

    Invalid records and later duplicates of an id are quarantined. Returns the stored addresses, with
    the binary ``location`` column replaced by its length in bytes.
    """
    fields = build_address_fields(load_time)
    records = read_records(
        Sources(spark, data_dir).feed("address"), fields, ADDRESS_DIALECT
    )
    valid_df, rejected_df = deduplicate_by_primary_key(records, ["addressid"])
    tables = {
        "addresses": conform_to_schema(valid_df, fields),
        "rejected_address_records": rejected_df,
    }
    addresses = Warehouse(spark, warehouse_dir).replace_all(tables)["addresses"]
    return addresses.withColumn("location", length("location")).withColumnRenamed(
        "location", "location_bytes"
    )


def legacy_export_convert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Convert address and legacy exports to UTF-8 tab-separated files, and return one row per field.

    A legacy file with no byte-order mark or with invalid UTF-16 is skipped and recorded in
    ``skipped_exports`` with the reason.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    content = col("file_bytes")
    skip_reason = when(~has_byte_order_mark(content, UTF16LE), "no byte-order mark")
    legacy_files = sources.feed("legacy").withColumn(
        "skip_reason", skip_reason.when(~is_valid_utf16(content), "invalid UTF-16")
    )
    decoded_files = legacy_files.where("skip_reason IS NULL").select(
        "file_path", decode(content, UTF16LE).alias("text")
    )
    decoded_files = decoded_files.union(
        sources.feed("address").select("file_path", decode(content, WINDOWS_1252))
    )
    records = materialize(read_export_records(decoded_files))
    with warehouse.load():
        write_tab_separated(records, warehouse.new_folder("tsv/exports"))
        warehouse.replace(
            "skipped_exports",
            legacy_files.where("skip_reason IS NOT NULL").drop("file_bytes"),
        )
    exploded_df = records.selectExpr(
        *FILE_ORDER, "posexplode(fields) AS (index, field_value)"
    )
    return exploded_df.selectExpr(*FILE_ORDER, "index + 1 AS field_no", "field_value")
