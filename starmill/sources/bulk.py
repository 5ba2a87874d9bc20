"""Bulk-load related tables from delimited files, enforcing primary, unique and foreign key constraints."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from starmill.operators.constraints import serialize_key_sql, explode_keys
from starmill.operators.joins import union_all
from starmill.operators.trees import find_roots
from starmill.schema import ForeignKey, Table
from starmill.scratch import make_scratch_path, stash
from starmill.session import run_in_parallel
from starmill.sources.delimited import (
    FILE_ORDER,
    Dialect,
    filter_accepted,
    parse_fields,
    read_fields,
    filter_rejected,
)

MALFORMED, DUPLICATE, ORPHANED = FAULTS = ("malformed", "duplicate", "orphaned")

Tables = Mapping[str, DataFrame]

# Returns the file position and violated ``rule`` of each invalid row, and appends each rule's reject reason to a list.
_ViolationFinder = Callable[[Sequence[Table], Tables, list[str]], DataFrame]

_POSITION_COLUMNS = list(FILE_ORDER)
_CONSTRAINT_KEY = ["rule", "value"]


def validate_files(
    files_df: DataFrame, table_defs: Sequence[Table], dialect: Dialect
) -> tuple[Tables, DataFrame]:
    """Return the valid rows of each table and all rejected records, matching files to tables by ``feed``.

    Rejects have ``feed``, their file position, the raw ``record``, a ``reject_reason`` and their first ``fault``:
    malformed; duplicate, if an earlier well-formed record has the same primary or unique key; or orphaned, if
    a foreign key matches no valid row. Orphan rejection cascades to any depth; cycles of valid rows are kept.

    Dependencies between tables must be acyclic, and each table may have one self-referencing foreign key. Files
    are split into records once, and keys are checked on narrow projections of many tables at a time.
    """
    spark = files_df.sparkSession
    tables = {table.name: table for table in table_defs}
    table_files_df = files_df.where(col("feed").isin(list(tables))).select(
        "feed", "file_path", "file_bytes"
    )
    raw_records_df = read_fields(table_files_df, dialect).drop("fields", "header")
    staging_path = make_scratch_path(spark, "records")
    raw_records_df.write.parquet(staging_path, partitionBy="feed")
    records_df = spark.read.schema(raw_records_df.schema).parquet(staging_path)

    def parse_table(name: str) -> DataFrame:
        table_records_df = (
            records_df.where(col("feed") == name)
            .drop("feed")
            .withColumn("fields", dialect.split(col("record")))
        )
        return stash(parse_fields(table_records_df, tables[name].fields, dialect))

    parsed_dfs = run_in_parallel(spark, parse_table, tables)
    malformed_df = union_all(
        filter_rejected(df).select(*_POSITION_COLUMNS, "reject_reason")
        for df in parsed_dfs.values()
    )
    fault_dfs = [malformed_df.withColumn("fault", lit(MALFORMED))]
    valid_dfs = {name: filter_accepted(df) for name, df in parsed_dfs.items()}

    def reject_violations(
        find_violations: _ViolationFinder, fault: str, tables_to_check: Sequence[Table]
    ) -> None:
        if tables_to_check:
            reasons = []
            violations_df = stash(
                find_violations(tables_to_check, valid_dfs, reasons)
                .groupBy(*_POSITION_COLUMNS)
                .agg(F.min("rule").alias("rule"))
            )
            reason = lit(reasons)[col("rule")]
            fault_dfs.append(
                violations_df.select(
                    *_POSITION_COLUMNS,
                    reason.alias("reject_reason"),
                    lit(fault).alias("fault"),
                )
            )
            valid_dfs.update(
                {
                    table.name: valid_dfs[table.name].join(
                        violations_df, _POSITION_COLUMNS, "left_anti"
                    )
                    for table in tables_to_check
                }
            )

    reject_violations(
        _find_duplicates,
        DUPLICATE,
        [table for table in table_defs if table.primary_key or table.unique],
    )
    for dependency_level in _sort_topologically(tables):
        reject_violations(
            _orphans,
            ORPHANED,
            [
                table
                for table in dependency_level
                if _get_foreign_keys(table, to_itself=False)
            ],
        )
        reject_violations(
            _find_transitive_orphans,
            ORPHANED,
            [
                table
                for table in dependency_level
                if _get_foreign_keys(table, to_itself=True)
            ],
        )
    rejects_df = records_df.drop("garbled").join(
        stash(union_all(fault_dfs)), _POSITION_COLUMNS
    )
    return {
        name: df.select(tables[name].columns) for name, df in valid_dfs.items()
    }, rejects_df


def resolve_table_dependencies(
    table_defs: Sequence[Table], names: Sequence[str]
) -> list[Table]:
    """Return the named tables and their transitive foreign key dependencies."""
    tables, required_names = {table.name: table for table in table_defs}, set(names)
    while (
        new_parents := {
            fk.parent for name in required_names for fk in tables[name].foreign_keys
        }
        - required_names
    ):
        required_names |= new_parents
    return [table for table in table_defs if table.name in required_names]


def _sort_topologically(tables: Mapping[str, Table]) -> Iterator[list[Table]]:
    parents = {
        name: {fk.parent for fk in table.foreign_keys} - {name}
        for name, table in tables.items()
    }
    sorter = TopologicalSorter(parents)
    sorter.prepare()
    while ready := sorter.get_ready():
        yield [tables[name] for name in ready]
        sorter.done(*ready)


def _get_foreign_keys(table: Table, to_itself: bool) -> list[ForeignKey]:
    return [fk for fk in table.foreign_keys if (fk.parent == table.name) == to_itself]


def _register_foreign_key_rules(
    foreign_keys: Sequence[ForeignKey], reasons: list[str]
) -> dict[int, ForeignKey]:
    rules = dict(enumerate(foreign_keys, len(reasons)))
    reasons.extend(f"{', '.join(fk.on)} not in {fk.parent}" for fk in foreign_keys)
    return rules


def _find_duplicates(
    tables: Sequence[Table], rows: Tables, reasons: list[str]
) -> DataFrame:
    key_dfs = []
    for table in tables:
        keys = dict(
            enumerate(filter(None, [table.primary_key, *table.unique]), len(reasons))
        )
        reasons.extend(f"repeated {', '.join(key)}" for key in keys.values())
        key_dfs.append(explode_keys(rows[table.name], keys, *_POSITION_COLUMNS))
    all_keys_df = union_all(key_dfs)
    position = struct(*_POSITION_COLUMNS)
    duplicate_keys_df = (
        all_keys_df.groupBy(*_CONSTRAINT_KEY)
        .agg(F.min(position).alias("first"), count("*").alias("uses"))
        .where("uses > 1")
    )
    return all_keys_df.join(stash(duplicate_keys_df), _CONSTRAINT_KEY).where(
        position > col("first")
    )


def _orphans(tables: Sequence[Table], rows: Tables, reasons: list[str]) -> DataFrame:
    """Find rows whose foreign key has no match in the parent table.

    Keys are first reduced to the distinct missing values, so a skewed key adds no extra cost.
    """
    child_key_dfs, parent_key_dfs = [], []
    for table in tables:
        fk_rules = _register_foreign_key_rules(
            _get_foreign_keys(table, to_itself=False), reasons
        )
        child_key_dfs.append(
            explode_keys(
                rows[table.name],
                {rule: fk.on for rule, fk in fk_rules.items()},
                *_POSITION_COLUMNS,
            )
        )
        parent_key_dfs += [
            explode_keys(rows[fk.parent], {rule: fk.on.values()})
            for rule, fk in fk_rules.items()
        ]
    all_child_keys_df = union_all(child_key_dfs)
    return all_child_keys_df.join(
        stash(
            all_child_keys_df.select(*_CONSTRAINT_KEY)
            .distinct()
            .join(union_all(parent_key_dfs), _CONSTRAINT_KEY, "left_anti")
        ),
        _CONSTRAINT_KEY,
    )


def _find_transitive_orphans(
    tables: Sequence[Table], rows: Tables, reasons: list[str]
) -> DataFrame:
    """Find rows in self-referencing tables that have a missing ancestor."""
    node_dfs = []
    for table in tables:
        ((rule, fk),) = _register_foreign_key_rules(
            _get_foreign_keys(table, to_itself=True), reasons
        ).items()
        node_sql, parent_sql = (
            f"concat('{rule}:', {serialize_key_sql(key)})"
            for key in (fk.on.values(), fk.on)
        )
        select_exprs = [
            f"{rule} AS rule",
            f"{node_sql} AS node",
            f"{parent_sql} AS parent",
            "1 AS weight",
        ]
        node_dfs.append(rows[table.name].selectExpr(*_POSITION_COLUMNS, *select_exprs))
    all_nodes_df = stash(union_all(node_dfs))
    return all_nodes_df.join(
        find_roots(all_nodes_df, "node", "parent", "weight").where(
            "outcome = 'orphan'"
        ),
        "node",
        "left_semi",
    )
