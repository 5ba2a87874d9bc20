"""Parse the snowflake schema's table definitions from the layout file delivered with the bulk files."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Row

from starmill.schema import LOCAL_TIME, MONEY, Field, ForeignKey, Table
from starmill.sources.delimited import Dialect, parse_fields, read_fields
from starmill.sources.tables import get_feed_files

LAYOUT_FEED = "layout"
MAX_DECLARED_FIELDS = 100_000

_LAYOUT_DIALECT = Dialect(separator="|", header=True)
_LAYOUT_FIELDS = [
    Field("table_name", required=True),
    Field("column_no", "int", required=True),
    Field("column_name", required=True),
    Field("data_type", required=True),
    Field("max_length", "int"),
    *(
        Field(flag, "boolean", required=True)
        for flag in ("required", "primary_key", "unique_key")
    ),
    Field("refers_to"),
]

_INTEGER_PATTERN = r"-?\d+"
_DECIMAL_PATTERN = r"-?\d+(\.\d{1,4})?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"

# Maps each layout type name to its Spark type and the regex that raw values must match.
_TYPES = {
    "text": ("string", None),
    "smallint": ("smallint", _INTEGER_PATTERN),
    "int": ("int", _INTEGER_PATTERN),
    "bigint": ("bigint", _INTEGER_PATTERN),
    "money": (MONEY, _DECIMAL_PATTERN),
    "float": ("float", _DECIMAL_PATTERN),
    "double": ("double", _DECIMAL_PATTERN),
    "boolean": ("boolean", "[01]"),
    "date": ("date", _DATE_PATTERN),
    "ntz": (LOCAL_TIME, _DATE_PATTERN + r" \d\d:\d\d:\d\d"),
    "hex": ("binary", r"\p{XDigit}+"),
}


def parse_layout(files_df: DataFrame) -> list[Table]:
    """Parse table definitions from the layout file in ``files_df``. Raise an error if it is missing or invalid."""
    records_df = read_fields(
        get_feed_files(files_df, LAYOUT_FEED), _LAYOUT_DIALECT
    ).select("record", "fields", "garbled")
    entries = parse_fields(records_df, _LAYOUT_FIELDS, _LAYOUT_DIALECT).take(
        MAX_DECLARED_FIELDS + 1
    )
    if not 0 < len(entries) <= MAX_DECLARED_FIELDS:
        raise ValueError(
            f"The bulk files need a layout of 1 to {MAX_DECLARED_FIELDS} fields"
        )
    for entry in entries:
        if entry.reject_reason or entry.data_type not in _TYPES:
            raise ValueError(f"The layout has a bad record: {entry}")
    entries_by_table = defaultdict(list)
    for entry in sorted(set(entries), key=lambda entry: entry[:2]):
        entries_by_table[entry.table_name].append(entry)
    primary_keys = {
        name: [entry.column_name for entry in table_entries if entry.primary_key]
        for name, table_entries in entries_by_table.items()
    }
    return [
        Table(
            name,
            [_build_field(entry) for entry in table_entries],
            primary_key=primary_keys[name],
            unique=list(
                filter(
                    None,
                    [
                        [
                            entry.column_name
                            for entry in table_entries
                            if entry.unique_key
                        ]
                    ],
                )
            ),
            foreign_keys=list(_build_foreign_keys(table_entries, primary_keys)),
        )
        for name, table_entries in entries_by_table.items()
    ]


def _build_field(entry: Row) -> Field:
    data_type, pattern = _TYPES[entry.data_type]
    return Field(
        entry.column_name,
        data_type,
        entry.required or entry.primary_key,
        entry.max_length,
        form=pattern,
    )


def _build_foreign_keys(
    entries: Sequence[Row], primary_keys: Mapping[str, Sequence[str]]
) -> Iterator[ForeignKey]:
    """Split the columns that reference each parent table into foreign keys the length of its primary key."""
    for parent in dict.fromkeys(
        entry.refers_to for entry in entries if entry.refers_to
    ):
        child_cols = [
            entry.column_name for entry in entries if entry.refers_to == parent
        ]
        parent_key = primary_keys[parent]
        for start in range(0, len(child_cols), len(parent_key)):
            yield ForeignKey(
                parent,
                dict(
                    zip(
                        child_cols[start : start + len(parent_key)],
                        parent_key,
                        strict=True,
                    )
                ),
            )
