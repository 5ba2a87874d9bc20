"""Idempotent warehouse loads: insert-only merges, upserts and materialized views."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starmill.operators.constraints import find_duplicate_keys, assert_no_violations
from starmill.operators.joins import null_safe_semi_join, union_all, null_safe_anti_join
from starmill.operators.numbering import nulls_last, with_surrogate_key
from starmill.operators.pruning import build_pruning_filter
from starmill.operators.ranking import keep_last
from starmill.scratch import stash
from starmill.sources.warehouse import Warehouse


def filter_new_rows(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    key_cols: Sequence[str],
    pruning_filter: Column | None = None,
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in the table, or all rows if the table does not exist yet.

    ``pruning_filter`` limits the table scan; it must be true for every existing row that could match.
    """
    if not warehouse.exists(table):
        return df
    existing_df = warehouse.read(table)
    return null_safe_anti_join(
        df,
        existing_df if pruning_filter is None else existing_df.where(pruning_filter),
        key_cols,
    )


def append_new_rows(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    key_cols: Sequence[str],
    cluster_by: str | None = None,
) -> DataFrame:
    """Append and return the rows whose key is not yet in the table. ``df`` must be unique on ``key_cols``.

    If ``cluster_by`` names one of the key columns, the table scan is pruned to the batch's value ranges.
    """
    pruning_filter = (
        build_pruning_filter(df, cluster_by)
        if cluster_by and warehouse.exists(table)
        else None
    )
    return warehouse.append(
        table,
        filter_new_rows(warehouse, table, df, key_cols, pruning_filter),
        cluster_by,
    )


def load_incrementally(
    warehouse: Warehouse,
    table: str,
    load_fn: Callable[[DataFrame, int], None],
    history_df: DataFrame,
    full_df: DataFrame,
) -> DataFrame:
    """Incrementally load an append-only table and return its contents.

    ``load_fn(df, load_no)`` must append the rows missing from the table, tagged with that ``load_no``.
    A new table is first backfilled with ``history_df`` as load 1, which persists even if the next load fails.
    """
    last_load_no = 1
    if warehouse.exists(table):
        last_load_no = (
            warehouse.read(table).agg(F.max("load_no")).first()[0] or last_load_no
        )
    else:
        load_fn(history_df, last_load_no)
    load_fn(full_df, last_load_no + 1)
    return warehouse.read(table)


def extend_dimension(
    warehouse: Warehouse,
    table: str,
    members: DataFrame,
    key_col: str,
    natural_key: Sequence[str] = (),
) -> DataFrame:
    """Insert new ``members`` with the next available surrogate keys, and return all input members with their keys.

    Keys are assigned in ``natural_key`` order (all columns by default). Other columns must be functionally
    dependent on the natural key and are never updated. The dimension is clustered by the natural key's last column
    and its maximum key is stored in a separate table, so a batch reads only the pages that could contain its members.
    """
    members, natural_key = members.distinct(), list(natural_key or members.columns)
    max_key_table = f"_last_keys/{table}"
    cluster_by = natural_key[-1]
    with warehouse.load():
        matched_dfs, max_key = [], 0
        if warehouse.exists(table):
            existing_df = warehouse.read(table)
            matched_dfs = [
                stash(
                    null_safe_semi_join(
                        existing_df.where(build_pruning_filter(members, cluster_by)),
                        members,
                        natural_key,
                    )
                )
            ]
            members = null_safe_anti_join(members, matched_dfs[0], natural_key)
            max_key_df = (
                warehouse.read(max_key_table)
                if warehouse.exists(max_key_table)
                else existing_df.agg(F.max(key_col))
            )
            max_key = max_key_df.first()[0] or 0
        inserted_df = warehouse.append(
            table,
            with_surrogate_key(members, key_col, natural_key, max_key + 1),
            cluster_by,
        )
        warehouse.replace(
            max_key_table, inserted_df.agg((count("*") + max_key).alias(key_col))
        )
    return union_all([inserted_df, *matched_dfs])


@dataclass(frozen=True)
class MergeOnReadTable:
    """A merge-on-read table that keeps the row with the highest ``version`` for each non-null ``key``.

    Small batches are appended as deltas and deduplicated on read. The table is compacted only once the
    deltas exceed ``merge_share`` of the base size, so upsert cost scales with the batch rather than the
    table. Looking up a batch's keys scales the same way if the table is clustered by a key column in
    which a batch spans few value ranges, such as a date.
    """

    warehouse: Warehouse
    name: str
    key: Sequence[str]
    version: Sequence[str]
    merge_share: float = 0.25
    cluster_by: str | None = None

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Insert new keys and replace rows with an older version; return the latest row per key in ``batch``."""
        with self.warehouse.load():
            deduplicated_batch = self.warehouse.append(
                self.name, keep_last(batch, self.key, self.version), self.cluster_by
            )
            base_size, *delta_sizes = self.warehouse.folder_sizes(self.name)
            if sum(delta_sizes) > base_size * self.merge_share:
                self.warehouse.replace(
                    self.name, self.read(), cluster_by=self.cluster_by
                )
        return deduplicated_batch

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in ``matching``."""
        df = self.warehouse.read(self.name)
        if matching is not None:
            lookup_keys = stash(matching.select(*self.key).distinct())
            pruned_df = (
                df.where(build_pruning_filter(lookup_keys, self.cluster_by))
                if self.cluster_by
                else df
            )
            df = null_safe_semi_join(pruned_df, lookup_keys, self.key)
        is_compacted = len(self.warehouse.folders(self.name)) == 1
        return df if is_compacted else keep_last(df, self.key, self.version)


@dataclass(frozen=True)
class MaterializedView:
    """The stored result of ``query``, unique on ``key`` and sorted by it; stale until refreshed."""

    warehouse: Warehouse
    name: str
    key: Sequence[str]
    query: Callable[[], DataFrame]

    def refresh(self) -> DataFrame:
        """Recompute the view. If the key uniqueness check fails, readers still see the previous version."""
        with self.warehouse.load():
            refreshed_df = self.warehouse.replace(
                self.name, self.query().orderBy(*nulls_last(self.key))
            )
            assert_no_violations(
                find_duplicate_keys(refreshed_df, self.key),
                f"{self.name} repeats a key",
            )
        return refreshed_df

    def read(self) -> DataFrame:
        """Return the rows as of the last refresh."""
        return self.warehouse.read(self.name)
