"""Helpers for building small test data directories from in-memory rows."""

import datetime
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.sources.tables import SOURCE_TABLES


def add_rows(data_dir: Path, table: str, rows: Iterable[Mapping]) -> str:
    """Append one Parquet file to a source table and return the data directory. Omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SOURCE_TABLES[table].ddl))
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_arriving")
    (table_dir / "_arriving").rename(part_path)
    return str(data_dir)


def add_feed_files(
    data_dir: Path,
    feed: str,
    files: Mapping[str, bytes | str],
    day: int = 1,
    table="export_files",
) -> str:
    """Add ``files`` (name to content) to a feed, delivered on ``day`` of January 2024, and return the data directory."""
    rows = (
        {
            "file_path": f"{feed}/{name}",
            "feed": feed,
            "delivered_at": datetime.datetime(2024, 1, day),
            "file_bytes": content.encode() if isinstance(content, str) else content,
        }
        for name, content in files.items()
    )
    return add_rows(data_dir, table, rows)


def read_source(data_dir: str, table: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table}.parquet")


def copy_sources(
    source_dir: str, data_dir: Path, transform: Callable[[str, list[dict]], list[dict]]
) -> str:
    """Copy all source tables, applying ``transform`` to each table's rows, and return the new data directory."""
    for table in SOURCE_TABLES:
        add_rows(
            data_dir,
            table,
            transform(table, read_source(source_dir, table).to_pylist()),
        )
    return str(data_dir)
