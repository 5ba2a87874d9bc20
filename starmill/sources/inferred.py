"""Load delimited files using schema inference."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.parsing import safe_cast_sql
from starmill.operators.joins import prepare_lookup_table
from starmill.operators.profiling import infer_types
from starmill.schema import quoted, sql_text
from starmill.scratch import stash
from starmill.sources.delimited import (
    FILE_ORDER,
    INVALID_UTF8_REASON,
    Dialect,
    read_cells,
    filter_rejected,
)

MAX_COLUMNS = 2000


def read_latest_by_key(
    files_df: DataFrame,
    dialect: Dialect,
    key_columns: Sequence[str],
    type_overrides: Mapping[str, str] | None = None,
    defaults: Mapping[str, object] | None = None,
    column_names: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return the last record per key in file order as a typed row, and the rejected records with their reason.

    Column names come from ``column_names`` if given, and otherwise from each file's header. A column's type
    comes from ``type_overrides``, or is inferred as the first of bigint, double and string that fits all its
    values. Nulls are filled from ``defaults``. A record is rejected if it has invalid UTF-8, a null key column,
    or a value that cannot be cast to its type in ``type_overrides``.
    """
    type_overrides, defaults = type_overrides or {}, defaults or {}
    records_df = stash(read_cells(files_df, dialect, column_names))
    cells_df = records_df.where("NOT garbled").selectExpr(
        "posexplode(cells) AS (position, cell)"
    )
    cells_df = cells_df.select("position", "cell.*")
    positions_df = cells_df.groupBy("column_name").agg(
        F.min("position").alias("position")
    )
    profile_df = infer_types(cells_df, ["bigint", "double"]).join(
        positions_df, "column_name"
    )
    inferred_columns = profile_df.orderBy("position", "column_name").take(
        MAX_COLUMNS + 1
    )
    if len(inferred_columns) > MAX_COLUMNS:
        raise ValueError(
            f"The files name over {MAX_COLUMNS} columns; perhaps they have no header"
        )
    column_types = {row.column_name: row.data_type for row in inferred_columns}
    column_types |= {
        name: "string"
        for name in [*column_names, *key_columns, *defaults]
        if name not in column_types
    } | dict(type_overrides)

    cell_template = "get(cells, int(array_position(cells.column_name, {})) - 1).value"
    raw_exprs = {name: cell_template.format(sql_text(name)) for name in column_types}
    reject_rules = {"garbled": INVALID_UTF8_REASON} | {
        f"{raw_exprs[name]} IS NULL": f"missing {name}" for name in key_columns
    }
    for name, data_type in type_overrides.items():
        reject_rules[
            f"{raw_exprs[name]} IS NOT NULL AND {safe_cast_sql(raw_exprs[name], data_type)} IS NULL"
        ] = f"unparsable {name}"
    when_clauses = " ".join(
        f"WHEN {condition} THEN {sql_text(reason)}"
        for condition, reason in reject_rules.items()
    )
    validated_df = records_df.selectExpr(
        *FILE_ORDER, "cells", f"CASE {when_clauses} END AS reject_reason"
    )
    typed_df = validated_df.where("reject_reason IS NULL").selectExpr(
        *(
            f"{safe_cast_sql(raw_exprs[name], data_type)} AS {quoted(name)}"
            for name, data_type in column_types.items()
        ),
        f"struct({', '.join(FILE_ORDER)}) AS _place",
    )
    return prepare_lookup_table(
        typed_df, key_columns, ["_place"], defaults=defaults
    ).drop("_place"), filter_rejected(validated_df)
