"""Data quality checks on the source tables. With ``strict``, any violation fails the job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmill.operators.constraints import (
    count_domain_violations,
    find_duplicate_keys,
    find_failed_checks,
    find_orphans,
    assert_no_violations,
)
from starmill.operators.joins import union_all
from starmill.operators.profiling import profile
from starmill.plans.quality.rules import (
    CHECKS,
    FOREIGN_KEYS,
    MAX_LENGTHS,
    NOT_NULL_COLUMNS,
    UNIQUE_KEYS,
)
from starmill.sources.tables import SOURCE_TABLES, Sources


def check_domains(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the violations of each not-null and maximum-length constraint."""
    sources = Sources(spark, data_dir)
    violation_counts_df = union_all(
        _add_table_name(
            table,
            count_domain_violations(
                sources[table], NOT_NULL_COLUMNS.get(table, ()), MAX_LENGTHS.get(table)
            ),
        )
        for table in NOT_NULL_COLUMNS | MAX_LENGTHS
    )
    if strict:
        assert_no_violations(
            violation_counts_df.where("violations > 0"),
            "Values are missing or too long",
        )
    return violation_counts_df


def check_unique_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find duplicate keys, returning their values as strings in ``key_1``, ``key_2`` and so on."""
    sources = Sources(spark, data_dir)
    max_key_columns = max(map(len, UNIQUE_KEYS.values()))

    def find_table_duplicates(table: str, key_columns: Sequence[str]) -> DataFrame:
        padded_columns = [
            *key_columns,
            *["NULL"] * (max_key_columns - len(key_columns)),
        ]
        key_exprs = (
            f"CAST({column} AS string) AS key_{position}"
            for position, column in enumerate(padded_columns, start=1)
        )
        return _add_table_name(
            table,
            find_duplicate_keys(sources[table], key_columns).selectExpr(
                *key_exprs, "occurrences"
            ),
        )

    violations_df = union_all(
        find_table_duplicates(table, key_columns)
        for table, key_columns in UNIQUE_KEYS.items()
    )
    if strict:
        assert_no_violations(violations_df, "Keys are not unique")
    return violations_df


def check_foreign_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find orphaned rows, whose foreign key has no match in the parent table."""
    sources = Sources(spark, data_dir)
    violations_df = union_all(
        find_orphans(
            sources[table], sources[foreign_key.parent], foreign_key.on
        ).selectExpr(
            f"'{constraint_name}' AS constraint_name", _build_row_id_expr(table)
        )
        for table, foreign_keys in FOREIGN_KEYS.items()
        for constraint_name, foreign_key in foreign_keys.items()
    )
    if strict:
        assert_no_violations(violations_df, "Rows refer to unknown parents")
    return violations_df


def check_rules(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Find rows that violate a range, allowed-values, date-order or cross-column check constraint."""
    sources = Sources(spark, data_dir)
    violations_df = union_all(
        find_failed_checks(sources[table], checks).selectExpr(
            "rule_name", _build_row_id_expr(table)
        )
        for table, checks in CHECKS.items()
    )
    if strict:
        assert_no_violations(violations_df, "Rows break their rules")
    return violations_df


def table_profile(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (
        "persons",
        "medal_results",
        "order_headers",
        "order_details",
    ),
) -> DataFrame:
    """Profile the columns of ``tables``, reporting data types, row counts and missing values."""
    sources = Sources(spark, data_dir)
    return union_all(
        _add_table_name(table, profile(sources[table])) for table in tables
    )


def _add_table_name(table: str, df: DataFrame) -> DataFrame:
    return df.select(lit(table).alias("table_name"), "*")


def _build_row_id_expr(table: str) -> str:
    return f"{SOURCE_TABLES[table].primary_key[0]} AS row_id"
