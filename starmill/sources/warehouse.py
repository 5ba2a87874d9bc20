"""A file-based warehouse of Parquet tables with atomic loads."""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from starmill.schema import quoted
from starmill.scratch import make_scratch_path
from starmill.session import run_in_parallel
from starmill.sources.folders import Folder

_PUBLISHED_MARKER = "_published"
_REPLACE_MODE = "replace"
_APPEND_MODE = "append"
_MERGED_FROM_PREFIX = "from"

# Minimum number of similarly sized append folders that triggers a compaction.
FOLDERS_PER_MERGE = 8

# Writes are sharded into subfolders of this size, so resolving the current snapshot avoids listing the full history.
WRITES_PER_SHELF = 256
_SHARD_PREFIX = "shelf"

# Keep Parquet pages small in clustered tables so that predicate pushdown can skip more data.
CLUSTERED_PAGE_ROWS = 2048


class Warehouse:
    """Parquet table storage that follows the write-audit-publish pattern.

    Every write goes to a new folder, ``<table>/<number>-<replace or append>-<load_id>``, and becomes visible
    once the marker ``_published/<load_id>`` exists. A table's snapshot is its last published replace plus any
    later appends; a folder ``<number>-from<first>-<load_id>`` compacts the appends from ``first`` onward.
    Nothing is overwritten, renamed or deleted, so a load can read the table it replaces, and a failed load
    leaves the previous state intact. Concurrent writers are not supported.

    If ``root`` is omitted, the warehouse uses a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or make_scratch_path(spark, "warehouse"))
        self._open_load: str | None = None
        self._published: set[str] = set()
        self._schemas: dict[str, StructType] = {}

    @contextmanager
    def load(self) -> Iterator[None]:
        """Publish all writes in the block atomically, unless it raises. The block can read its own writes."""
        if self._open_load:
            yield
            return
        self._open_load = uuid.uuid4().hex
        try:
            yield
            self.folder.touch(f"{_PUBLISHED_MARKER}/{self._open_load}")
        finally:
            self._open_load = None

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        cluster_by: str | None = None,
    ) -> DataFrame:
        """Replace the table's schema and data, and return the stored rows with partition columns last."""
        return self._write(table, df, _REPLACE_MODE, partition_by, cluster_by)

    def replace_all(
        self,
        table_dfs: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> dict[str, DataFrame]:
        """Replace several tables in one load, writing them in parallel."""

        def replace_table(table: str) -> DataFrame:
            return self.replace(
                table, table_dfs[table], (partition_by or {}).get(table, ())
            )

        with self.load():
            return run_in_parallel(self.spark, replace_table, table_dfs)

    def append(
        self, table: str, df: DataFrame, cluster_by: str | None = None
    ) -> DataFrame:
        """Append rows, matching columns by name, and return the appended rows as stored.

        ``cluster_by`` sorts the rows within and across files, enabling data skipping for filters on that
        column. Small appends are compacted as they accumulate, so both the folder count and the write
        amplification grow only logarithmically with table size.
        """
        if self.exists(table):
            existing_df = self.read(table)
            if set(df.columns) != set(existing_df.columns):
                raise ValueError(
                    f"{table} has the columns {existing_df.columns}, not {df.columns}"
                )
            df = df.to(existing_df.schema)
        with self.load():
            appended_df = self._write(table, df, _APPEND_MODE, cluster_by=cluster_by)
            self._merge_appends(table, cluster_by)
        return appended_df

    def compact(self, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Rewrite the whole table into one folder."""
        return self.replace(table, self.read(table), partition_by)

    def exists(self, table: str) -> bool:
        return bool(self.folders(table))

    def read(self, table: str) -> DataFrame:
        """Read the table's current snapshot; later loads do not affect the returned DataFrame."""
        folders = self.folders(table)
        if not folders:
            raise LookupError(f"No table {table} in {self.folder.root}")
        return self._read(*folders)

    def folders(self, table: str) -> list[str]:
        """Return the folders in the table's current snapshot, oldest first."""
        return [
            self.folder.path(write_path) for write_path in self._current_writes(table)
        ]

    def folder_sizes(self, table: str) -> list[int]:
        """Return the size in bytes of each of the table's current folders."""
        return [
            self.folder.size(write_path) for write_path in self._current_writes(table)
        ]

    def unused_folders(self, table: str) -> list[str]:
        """Return the folders left by superseded or failed writes, for a retention job to delete between loads."""
        all_folders = (
            self.folder.path(write_path)
            for shard in self._shelves(table)
            for write_path in self._writes(table, shard)
        )
        return sorted(set(all_folders).difference(self.folders(table)))

    def new_folder(self, table: str, mode: str = _REPLACE_MODE) -> str:
        """Return the output path for the table's next write, in any file format. Requires an open load."""
        if not self._open_load:
            raise RuntimeError(
                "A new folder belongs to a load; ask for it inside Warehouse.load()"
            )
        latest_write = next(
            (
                write_path
                for shard in self._shelves(table)
                for write_path in self._writes(table, shard)
            ),
            None,
        )
        write_number = 1 + (_parse_write_name(latest_write)[0] if latest_write else 0)
        shard_folder = _get_shard_folder(table, write_number // WRITES_PER_SHELF)
        return self.folder.path(
            f"{shard_folder}/{write_number:010d}-{mode}-{self._open_load}"
        )

    def _shelves(self, table: str) -> list[int]:
        """Return the table's shard numbers, newest first."""
        subfolder_shards = [
            int(name.removeprefix(_SHARD_PREFIX))
            for name in self.folder.names(table, starting=_SHARD_PREFIX)
        ]
        return [*reversed(subfolder_shards), 0]

    def _writes(self, table: str, shard: int) -> list[str]:
        """Return the relative paths of the writes in a shard, newest first."""
        folder = _get_shard_folder(table, shard)
        return [
            f"{folder}/{name}"
            for name in reversed(self.folder.names(folder))
            if name[0].isdigit()
        ]

    def _current_writes(self, table: str) -> list[str]:
        current_writes, superseded_from = [], math.inf
        for shard in self._shelves(table):
            if max(shard * WRITES_PER_SHELF, 1) >= superseded_from:
                continue
            for write_path in self._writes(table, shard):
                write_number, mode, load_id = _parse_write_name(write_path)
                if write_number < superseded_from and self._is_visible(load_id):
                    current_writes.append(write_path)
                    superseded_from = _get_first_superseded_number(write_number, mode)
        return current_writes[::-1]

    def _merge_appends(self, table: str, cluster_by: str | None) -> None:
        """Compact the newest append folders, starting from the oldest that is no larger than all later ones combined."""
        appends = [
            write_path
            for write_path in self._current_writes(table)
            if _parse_write_name(write_path)[1] != _REPLACE_MODE
        ]
        if len(appends) < FOLDERS_PER_MERGE:
            return
        sizes = [self.folder.size(write_path) for write_path in appends]
        writes_to_merge = next(
            (
                appends[i:]
                for i, size in enumerate(sizes)
                if size <= sum(sizes[i + 1 :])
            ),
            [],
        )
        if len(writes_to_merge) >= FOLDERS_PER_MERGE:
            first_number = _get_first_superseded_number(
                *_parse_write_name(writes_to_merge[0])[:2]
            )
            self._write(
                table,
                self._read(*map(self.folder.path, writes_to_merge)),
                f"{_MERGED_FROM_PREFIX}{first_number}",
                (),
                cluster_by,
            )

    def _is_visible(self, load_id: str) -> bool:
        if load_id not in self._published and self.folder.exists(
            f"{_PUBLISHED_MARKER}/{load_id}"
        ):
            self._published.add(load_id)
        return load_id in self._published or load_id == self._open_load

    def _write(
        self,
        table: str,
        df: DataFrame,
        mode: str,
        partition_by: Sequence[str] = (),
        cluster_by: str | None = None,
    ) -> DataFrame:
        writer = df.write
        if cluster_by:
            # Break ties with a row hash so that a skewed value is spread across multiple files.
            sorted_df = df.orderBy(cluster_by, xxhash64(*map(quoted, df.columns)))
            writer = sorted_df.write.option(
                "parquet.page.row.count.limit", CLUSTERED_PAGE_ROWS
            )
        with self.load():
            folder = self.new_folder(table, mode)
            writer.parquet(folder, partitionBy=list(partition_by) or None)
            if partition_by and not Folder(self.spark, folder).names(
                "", starting=f"{partition_by[0]}="
            ):
                # An empty partitioned write produces no data files, so write an empty one to preserve the schema.
                df.limit(0).write.parquet(folder, mode="append")
        self._schemas[folder] = df.schema
        return self._read(folder)

    def _read(self, base_folder: str, *append_folders: str) -> DataFrame:
        # Folders are immutable, so cache the schema to avoid a schema inference job.
        if base_folder not in self._schemas:
            self._schemas[base_folder] = self.spark.read.parquet(base_folder).schema
        reader = self.spark.read.schema(self._schemas[base_folder])
        # Only the base folder can be partitioned, and a single scan cannot mix partition layouts.
        return (
            reader.parquet(base_folder).unionByName(reader.parquet(*append_folders))
            if append_folders
            else reader.parquet(base_folder)
        )


def _get_shard_folder(table: str, shard: int) -> str:
    """Return the relative path of a shard. Shard 0 is the table's root folder."""
    return f"{table}/{_SHARD_PREFIX}{shard:08d}" if shard else table


def _parse_write_name(write_path: str) -> tuple[int, str, str]:
    write_number, mode, load_id = write_path.rpartition("/")[2].split("-")
    return int(write_number), mode, load_id


def _get_first_superseded_number(write_number: int, mode: str) -> int:
    """Return the lowest write number that this write supersedes, or its own number for a plain append."""
    if mode.startswith(_MERGED_FROM_PREFIX):
        return int(mode.removeprefix(_MERGED_FROM_PREFIX))
    return 0 if mode == _REPLACE_MODE else write_number
