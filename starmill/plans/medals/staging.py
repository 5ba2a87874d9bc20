"""Load raw medal and country files into staging tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, when

from starmill.functions.parsing import safe_cast_sql
from starmill.operators.numbering import with_row_index
from starmill.schema import MONEY, Field, text_fields
from starmill.sources.delimited import (
    FILE_ORDER,
    Dialect,
    filter_accepted,
    read_records,
    flag_rejected,
    filter_rejected,
)
from starmill.sources.tables import MEDAL_FIELDS, Sources
from starmill.sources.warehouse import Warehouse

MEDAL_DIALECT = Dialect(header=True)

# Statistical offices write '..' or 'no data' for a missing value.
INDICATOR_DIALECT = Dialect(header=True, trim=True, null_markers=("..", "no data"))
INDICATOR_LABELS = ("time_code", "country_name", "country_code")
INDICATOR_METRICS = ("poverty_share", "output_per_head", "infant_deaths")

POPULATION_YEARS = range(1980, 2029)
POPULATION_MILLIONS_TYPE = "decimal(10,4)"


def stage_medal_results(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``staged_medals`` with the valid records, assigning ids in file order, and return it."""
    records = read_records(
        files.select("file_path", "file_bytes"),
        MEDAL_FIELDS,
        MEDAL_DIALECT,
        in_file_order=True,
    )
    tables = {
        "staged_medals": with_row_index(filter_accepted(records), "medal_id"),
        "rejected_medal_records": filter_rejected(records),
    }
    return warehouse.replace_all(tables)["staged_medals"]


def stage_indicators(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``staged_indicators`` with the records that have seven fields and start with a year.

    A non-numeric metric is set to null and counted in ``bad_values``; its record is not rejected.
    """
    fields = [
        Field("report_year", "int", required=True),
        *text_fields(*INDICATOR_LABELS, *INDICATOR_METRICS),
    ]
    records = read_records(files, fields, INDICATOR_DIALECT)
    cast_exprs = {name: safe_cast_sql(name, MONEY) for name in INDICATOR_METRICS}
    bad_value_count_sql = " + ".join(
        f"int({name} IS NOT NULL AND {cast_expr} IS NULL)"
        for name, cast_expr in cast_exprs.items()
    )
    indicators = filter_accepted(records).selectExpr(
        *FILE_ORDER,
        "report_year",
        *INDICATOR_LABELS,
        *(f"{cast_expr} AS {name}" for name, cast_expr in cast_exprs.items()),
        f"{bad_value_count_sql} AS bad_values",
    )
    tables = {
        "staged_indicators": indicators,
        "rejected_indicator_records": filter_rejected(records),
    }
    return warehouse.replace_all(tables)["staged_indicators"]


def stage_population(
    files: DataFrame, warehouse: Warehouse, years: Sequence[int] = POPULATION_YEARS
) -> DataFrame:
    """Overwrite ``staged_population`` (wide, one column per year) and ``population`` (long, one row per year).

    A record needs a country and at least one non-null year. Non-numeric or out-of-range values, other than
    null markers, are set to null and flagged as ``bad_value``. Returns the long table.
    """
    year_columns = {year: f"population_{year}" for year in years}
    fields = [
        Field("country_name", required=True),
        *text_fields(*year_columns.values()),
    ]
    records = read_records(
        files.select("file_path", "file_bytes"), fields, Dialect(header=True, trim=True)
    )
    records = flag_rejected(
        records, when(coalesce(*year_columns.values()).isNull(), "no figures")
    )

    def parse_decimal_sql(value_expr: str) -> str:
        # Truncate to five decimal places: rounding needs no more, and the cast fails on very long strings.
        truncated_expr = rf"regexp_replace({value_expr}, r'(?<=\.\d{{5}})\d+', '')"
        return rf"if({value_expr} RLIKE r'\A-?(\d+\.?\d*|\.\d+)\z', try_cast({truncated_expr} AS {POPULATION_MILLIONS_TYPE}), NULL)"

    parsed_df = filter_accepted(records).selectExpr(
        *FILE_ORDER,
        "country_name",
        f"array({', '.join(map(INDICATOR_DIALECT.value_sql, year_columns.values()))}) AS texts",
        f"transform(texts, text -> {parse_decimal_sql('text')}) AS numbers",
    )
    years_array_sql = f"array({', '.join(map(str, years))})"
    wide_df = parsed_df.selectExpr(
        *FILE_ORDER,
        "country_name",
        *(
            f"numbers[{index}] AS {column}"
            for index, column in enumerate(year_columns.values())
        ),
        f"filter({years_array_sql}, (year, index) -> texts[index] IS NOT NULL AND numbers[index] IS NULL) AS bad_years",
    )
    stack_args = ", ".join(f"{year}, {column}" for year, column in year_columns.items())
    with warehouse.load():
        tables = warehouse.replace_all(
            {
                "staged_population": wide_df,
                "rejected_population_records": filter_rejected(records),
            }
        )
        long_df = tables["staged_population"].selectExpr(
            *FILE_ORDER,
            "country_name",
            "bad_years",
            f"stack({len(year_columns)}, {stack_args}) AS (report_year, population)",
        )
        flagged_df = long_df.withColumn(
            "bad_value", expr("array_contains(bad_years, report_year)")
        )
        return warehouse.replace("population", flagged_df.drop("bad_years"))


def population_file_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the population files, which have a column per year, and unpivot them to country and year."""
    return stage_population(
        Sources(spark, data_dir)["population_files"], Warehouse(spark, warehouse_dir)
    )


def medal_file_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the raw medal files with sequential ids, quarantining records with the wrong field count."""
    return stage_medal_results(
        Sources(spark, data_dir).feed("medals"), Warehouse(spark, warehouse_dir)
    )


def indicator_file_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the raw country indicator files, rejecting footer rows and converting null markers to null."""
    return stage_indicators(
        Sources(spark, data_dir).feed("indicators"), Warehouse(spark, warehouse_dir)
    )
