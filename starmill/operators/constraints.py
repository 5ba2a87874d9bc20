"""Constraint checks. Parquet does not enforce constraints, so each check is a query for violations."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from starmill.operators.joins import union_all
from starmill.schema import Table, quoted, sql_text

MAX_VIOLATION_EXAMPLES = 5


class ConstraintViolation(ValueError):
    """Raised when data violates a constraint that a load must enforce."""


def assert_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``ConstraintViolation`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(MAX_VIOLATION_EXAMPLES)
    if examples:
        raise ConstraintViolation(
            f"{message}, for example: {[row.asDict() for row in examples]}"
        )


def count_domain_violations(
    df: DataFrame,
    not_null: Sequence[str] = (),
    max_length: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return ``column_name``, ``rule_name``, ``rows_checked`` and ``violations`` per rule, in a single scan."""
    rules = [(column, "not_null", f"{quoted(column)} IS NULL") for column in not_null]
    for column, limit in (max_length or {}).items():
        rules.append((column, "max_length", f"length({quoted(column)}) > {limit}"))
    stack_args = ", ".join(
        f"{sql_text(column)}, '{rule_name}', count(*), count_if({violation_sql})"
        for column, rule_name, violation_sql in rules
    )
    return df.selectExpr(
        f"stack({len(rules)}, {stack_args}) AS (column_name, rule_name, rows_checked, violations)"
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``occurrences``. Keys containing a null are ignored."""
    counts = (
        _filter_not_null(df, key_cols)
        .groupBy(*key_cols)
        .agg(count("*").alias("occurrences"))
    )
    return counts.where("occurrences > 1")


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Return child rows with no parent; ``on`` maps child to parent columns. Keys containing a null are ignored."""
    return _filter_not_null(child_df, on).join(
        parent_df.select(*on.values()).toDF(*on), list(on), "left_anti"
    )


def serialize_key_sql(columns: Iterable[str]) -> str:
    """Build SQL that serializes key columns of any type into one string, which is null if any column is null."""
    *leading, last = (f"string({quoted(column)})" for column in columns)
    return (
        "concat("
        + "".join(f"length({expr}), ':', {expr}, " for expr in leading)
        + f"{last})"
    )


def explode_keys(
    df: DataFrame, keys_by_rule: Mapping[int, Iterable[str]], *passthrough_exprs: str
) -> DataFrame:
    """Unpivot each row's non-null keys into (``rule``, ``value``) rows, so one scan covers every key."""
    stack_args = ", ".join(
        f"{rule_id}, {serialize_key_sql(columns)}"
        for rule_id, columns in keys_by_rule.items()
    )
    return df.selectExpr(
        *passthrough_exprs, f"stack({len(keys_by_rule)}, {stack_args}) AS (rule, value)"
    ).where("value IS NOT NULL")


def find_failed_checks(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Return each row once per SQL check it fails, named in ``rule_name``. A check that evaluates to null passes."""
    failed_names_sql = ", ".join(
        f"if(NOT ({condition}), {sql_text(name)}, NULL)"
        for name, condition in checks.items()
    )
    any_failure = " OR ".join(f"NOT ({condition})" for condition in checks.values())
    exploded = df.where(any_failure).selectExpr(
        f"explode(array({failed_names_sql})) AS rule_name", "*"
    )
    return exploded.where("rule_name IS NOT NULL")


def count_constraint_violations(
    table: Table, dfs_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``constraint_name`` and ``violations`` for each violated constraint of ``table``.

    ``dfs_by_name`` must contain the data for that table and its parent tables.
    """
    return _find_violations([table], dfs_by_name).drop("table_name")


def enforce_constraints(
    tables: Sequence[Table], dfs_by_name: Mapping[str, DataFrame]
) -> None:
    """Validate all ``tables`` in one query and raise ``ConstraintViolation`` if any constraint is violated."""
    if constrained_tables := [table for table in tables if table.has_constraints]:
        assert_no_violations(
            _find_violations(constrained_tables, dfs_by_name), "Constraints are broken"
        )


def _find_violations(
    tables: Sequence[Table], dfs_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Count violations per constraint, using filters for row-level checks and one aggregation for all key checks."""
    violation_dfs, key_dfs, key_rules = [], [], []
    for table in tables:
        df, keys_by_rule = dfs_by_name[table.name], {}
        checks = {
            f"not_null({column})": f"{quoted(column)} IS NOT NULL"
            for column in table.required
        }
        for column, limit in table.max_lengths.items():
            checks[f"max_length({column})"] = f"length({quoted(column)}) <= {limit}"
        if checks := {**checks, **table.checks}:
            select_exprs = [
                f"{sql_text(table.name)} AS table_name",
                "rule_name AS constraint_name",
                "1L AS violations",
            ]
            violation_dfs.append(
                find_failed_checks(df, checks).selectExpr(*select_exprs)
            )
        for key_cols in filter(None, [table.primary_key, *table.unique]):
            keys_by_rule[len(key_rules)] = key_cols
            key_rules.append((table.name, f"unique({', '.join(key_cols)})", False))
        for foreign_key in table.foreign_keys:
            keys_by_rule[len(key_rules)] = foreign_key.on
            key_dfs.append(
                explode_keys(
                    dfs_by_name[foreign_key.parent],
                    {len(key_rules): foreign_key.on.values()},
                    "true AS is_parent",
                )
            )
            key_rules.append(
                (table.name, f"foreign_key({', '.join(foreign_key.on)})", True)
            )
        if keys_by_rule:
            key_dfs.append(explode_keys(df, keys_by_rule, "false AS is_parent"))
    if key_rules:
        rule_structs_sql = ", ".join(
            f"struct({sql_text(table_name)} AS table_name, {sql_text(name)} AS constraint_name, {is_foreign_key} AS is_link)"
            for table_name, name, is_foreign_key in key_rules
        )
        agg_exprs = [
            count_if(~col("is_parent")).alias("violations"),
            bool_or("is_parent").alias("has_parent"),
        ]
        key_counts = union_all(key_dfs).groupBy("rule", "value").agg(*agg_exprs)
        labeled_counts = key_counts.withColumn(
            "rule", F.expr(f"array({rule_structs_sql})[rule]")
        )
        key_violations = labeled_counts.where(
            "if(rule.is_link, NOT has_parent, violations > 1)"
        )
        violation_dfs.append(
            key_violations.select(
                "rule.table_name", "rule.constraint_name", "violations"
            )
        )
    return (
        union_all(violation_dfs)
        .groupBy("table_name", "constraint_name")
        .agg(F.sum("violations").alias("violations"))
    )


def _filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.where(" AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns))
