"""Register declared tables and views in the Spark catalog so they can be queried with SQL."""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.constraints import enforce_constraints
from starmill.schema import Field, Table, quoted, sql_text
from starmill.sources.folders import Folder
from starmill.sources.warehouse import Warehouse

_PARTS_SCHEMA_SUFFIX = "_parts"


def conform_to_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select and cast the declared columns, filling missing columns and nulls with their defaults."""
    input_columns = set(df.columns)
    select_exprs = []
    for field in fields:
        expr = quoted(field.name) if field.name in input_columns else "NULL"
        expr = f"CAST({expr} AS {field.stored_type})"
        if field.default:
            expr = f"coalesce({expr}, CAST({field.default} AS {field.stored_type}))"
        select_exprs.append(f"{expr} AS {quoted(field.name)}")
    return df.selectExpr(*select_exprs)


def load_declared_tables(
    warehouse: Warehouse, tables: Sequence[Table], table_dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Atomically replace the declared tables with ``table_dfs``, publishing only if all constraints pass.

    Entries of ``table_dfs`` that are not declared in ``tables``, such as quarantined rows, are written unchanged.
    """
    conformed_dfs = {
        table.name: conform_to_schema(table_dfs[table.name], table.fields)
        for table in tables
    }
    partition_columns = {table.name: table.partition_by for table in tables}
    with warehouse.load():
        stored_dfs = warehouse.replace_all(
            {**table_dfs, **conformed_dfs}, partition_columns
        )
        enforce_constraints(tables, stored_dfs)
    return stored_dfs


def create_schema(warehouse: Warehouse, schema: str, comment: str) -> None:
    """Create a catalog schema and its companion ``<schema>_parts`` schema if they do not exist."""
    for name, description in {
        schema: comment,
        schema + _PARTS_SCHEMA_SUFFIX: f"The stored folders behind {schema}.",
    }.items():
        location = sql_text(warehouse.folder.path(f"_schemas/{name}"))
        warehouse.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(name)}{_build_comment_clause(description)} LOCATION {location}"
        )


def register_table(warehouse: Warehouse, schema: str, table: Table) -> str:
    """Register the table's current snapshot in the catalog and return its qualified name.

    Each folder is registered as an external table in ``<schema>_parts``, and the qualified name is a view
    that unions their declared columns. The view is updated atomically, so it stays available to readers.
    Dropping an external table deletes no files, but dropping a managed table would, so an existing
    managed table with the same name raises ``ValueError``.
    """
    spark = warehouse.spark
    qualified_name = f"{quoted(schema)}.{quoted(table.name)}"
    parts_schema = quoted(schema + _PARTS_SCHEMA_SUFFIX)
    existing_type = (
        spark.catalog.getTable(qualified_name).tableType
        if spark.catalog.tableExists(qualified_name)
        else None
    )
    if existing_type not in (None, "VIEW", "EXTERNAL"):
        raise ValueError(f"{qualified_name} exists and is not an external table")
    column_defs = {
        column: f"{quoted(column)} {data_type}"
        for column, data_type in warehouse.read(table.name).dtypes
    }
    column_defs |= {
        field.name: column_defs[field.name] + _build_comment_clause(field.comment)
        for field in table.fields
    }

    part_tables = {}
    for folder in warehouse.folders(table.name):
        part_name = (
            f"{table.name}__{hashlib.sha256(folder.encode()).hexdigest()[:16]}".lower()
        )
        part_tables[part_name] = f"{parts_schema}.{quoted(part_name)}"
        is_partitioned = table.partition_by and Folder(spark, folder).names(
            "", f"{table.partition_by[0]}="
        )
        partition_clause = (
            f" PARTITIONED BY ({', '.join(map(quoted, table.partition_by))})"
            if is_partitioned
            else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {part_tables[part_name]} ({', '.join(column_defs.values())}) "
            f"USING parquet{partition_clause} LOCATION {sql_text(folder)}"
        )
        if partition_clause:
            spark.catalog.recoverPartitions(part_tables[part_name])

    if existing_type == "EXTERNAL":
        spark.sql(f"DROP TABLE {qualified_name}")
    select_list = ", ".join(map(quoted, table.columns))
    query = " UNION ALL ".join(
        f"SELECT {select_list} FROM {part_table}" for part_table in part_tables.values()
    )
    create_or_alter_view(spark, qualified_name, query, table.comment)
    spark.sql(
        f"ALTER VIEW {qualified_name} SET TBLPROPERTIES ({_build_key_properties(table)})"
    )
    if existing_type:
        for row in spark.sql(
            f"SHOW TABLES IN {parts_schema} LIKE {sql_text(table.name + '__*')}"
        ).collect():
            if (
                row.tableName.rpartition("__")[0] == table.name.lower()
                and row.tableName not in part_tables
            ):
                _drop_if_external(spark, f"{parts_schema}.{quoted(row.tableName)}")
    return qualified_name


def create_or_alter_view(
    spark: SparkSession, view: str, query: str, comment: str | None = None
) -> None:
    """Create a view, or alter an existing one in place so that it stays available to readers."""
    if spark.catalog.tableExists(view):
        spark.sql(f"ALTER VIEW {view} AS {query}")
    else:
        spark.sql(f"CREATE VIEW {view}{_build_comment_clause(comment)} AS {query}")


def create_alias_view(
    spark: SparkSession, view: str, table: str, key_column: str
) -> None:
    """Create an alias view that selects ``key_column`` as ``id``, followed by all of the table's columns."""
    create_or_alter_view(
        spark, view, f"SELECT {quoted(key_column)} AS id, * FROM {table}"
    )


def _drop_if_external(spark: SparkSession, table: str) -> None:
    if spark.catalog.getTable(table).tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {table}")


def _build_comment_clause(comment: str | None) -> str:
    return f" COMMENT {sql_text(comment)}" if comment else ""


def _build_key_properties(table: Table) -> str:
    """Format primary and foreign keys as table properties, since the catalog does not support key constraints."""
    foreign_keys = (
        f"({', '.join(fk.on)}) -> {fk.parent}({', '.join(fk.on.values())})"
        for fk in table.foreign_keys
    )
    properties = {
        "primary_key": ", ".join(table.primary_key),
        "foreign_keys": "; ".join(foreign_keys),
    }
    return ", ".join(
        f"{sql_text(name)} = {sql_text(value)}" for name, value in properties.items()
    )
