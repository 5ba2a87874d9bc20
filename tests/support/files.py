"""Reference parsers that read feed files record by record with Python's ``csv`` module."""

import csv
import datetime
import io
from collections.abc import Callable, Iterator
from decimal import Decimal

import pyarrow.parquet as pq


def read_feed_files(
    data_dir: str, feed: str, table: str = "export_files"
) -> list[dict]:
    """Return the feed's files, sorted by path."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return sorted(
        (row for row in rows if row["feed"] == feed), key=lambda row: row["file_path"]
    )


def records(
    data_dir: str,
    feed: str,
    header=False,
    encoding="utf-8",
    table="export_files",
    **csv_options,
) -> Iterator[tuple[dict, int, list]]:
    """Yield the source file, record number and fields of each record. Empty fields become None."""
    for feed_file in read_feed_files(data_dir, feed, table):
        rows = list(
            csv.reader(
                io.StringIO(feed_file["file_bytes"].decode(encoding), newline=""),
                **csv_options,
            )
        )
        for record_number, fields in enumerate(rows[header:], start=1):
            yield feed_file, record_number, [field or None for field in fields]


def cast_fields(fields: list, *types: Callable) -> list | None:
    """Cast each field to its type. Return None if the field count is wrong or any cast fails."""
    try:
        return [
            None if field is None else convert(field)
            for field, convert in zip(fields, types, strict=True)
        ]
    except (ValueError, ArithmeticError):
        return None


def read_valid_sales_lines(data_dir: str) -> Iterator[tuple[dict, int, tuple]]:
    """Yield the valid records of the warehouse feed, with the columns of the delivered sales fact table."""
    for feed_file, record_number, fields in records(
        data_dir, "warehouse", delimiter="|"
    ):
        values = cast_fields(fields, int, int, int, str, int, int, Decimal)
        if values and None not in values:
            product, date_key, customer, order, line, quantity, amount = values
            parsed_date = cast_fields(
                [date_key],
                lambda key: datetime.date(key // 10000, key // 100 % 100, key % 100),
            )
            if parsed_date and date_key >= 10_000_000:
                yield feed_file, record_number, (
                    order,
                    line,
                    product,
                    date_key,
                    *parsed_date,
                    customer,
                    quantity,
                    amount,
                )
