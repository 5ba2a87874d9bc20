"""CSV exports for reporting tools, written so that all values round-trip losslessly."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starmill.sources.warehouse import Warehouse

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable across tasks, so cap their size.
MAX_RECORDS_PER_FILE = 2_000_000


def export_csv(warehouse: Warehouse, name: str, df: DataFrame) -> str:
    """Replace the export ``name`` with CSV files that have headers, and return the output folder.

    Nulls are written as empty fields and empty strings as ``""``, as database bulk loaders expect.
    """
    with warehouse.load():
        folder = warehouse.new_folder(f"csv/{name}")
        df.write.options(maxRecordsPerFile=MAX_RECORDS_PER_FILE, **_CSV_OPTIONS).csv(
            folder
        )
    return folder


def get_export_folder(warehouse: Warehouse, name: str) -> str:
    """Return the folder containing the current version of the export ``name``."""
    folders = warehouse.folders(f"csv/{name}")
    if not folders:
        raise LookupError(f"No export {name} in {warehouse.folder.root}")
    return folders[0]


def read_export(warehouse: Warehouse, name: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, failing on any record that does not match ``schema``."""
    # Spark reads "" as null unless nullValue is set to a different string.
    options = {
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
        **_CSV_OPTIONS,
    }
    return (
        warehouse.spark.read.schema(schema)
        .options(**options)
        .csv(get_export_folder(warehouse, name))
    )
