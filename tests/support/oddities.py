"""Inject synthetic data quality issues into the source tables: nulls, edge-case strings, duplicates and key skew."""

import random
from itertools import takewhile

_NON_NULLABLE_COLUMNS = {
    "medal_results": "medal_id",
    "games_hosts": "game_slug game_location game_year",
    "country_sources": "source_name",
    "order_headers": "salesorderid revisionnumber orderdate duedate orderstatus onlineorderflag customerid "
    "subtotal taxamt freight modifieddate",
    "order_details": "salesorderdetailid salesorderid orderqty productid unitprice unitpricediscount modifieddate",
    "products": "productid productname productnumber standardcost listprice sellstartdate",
    "persons": "businessentityid persontype firstname lastname emailpromotion",
    "employees": "businessentityid loginid jobtitle hiredate vacationhours sickleavehours salespersonflag",
    "partners": "partnerid partnertype partnername",
    "territories": "territoryid territoryname countryregioncode territorygroup",
    "currency_rates": "currencyrateid currencyratedate fromcurrencycode tocurrencycode averagerate endofdayrate "
    "modifieddate",
}
_SKEWED_COLUMNS = {
    "medal_results": ["athlete_full_name"],
    "order_headers": ["customerid"],
    "order_details": ["salesorderid", "productid"],
    "products": ["assemblyid"],
    "employees": ["org"],
}
_TABLES_ALLOWING_DUPLICATES = ("games_hosts", "currency_rates")
_EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    "two\r\nlines",
    "back\\slash",
    "it's",
    "Ünï",
    "ｚ",
    "𠀋",
    "- -",
]


def with_oddities(table: str, rows: list[dict]) -> list[dict]:
    """Return the rows corrupted and in random order, while preserving the table's constraints."""
    if table.endswith("_files"):
        return _make_corrupt_files(rows, random.Random(table))
    rng = random.Random(table)
    required_columns = _NON_NULLABLE_COLUMNS[table].split()
    if table in _TABLES_ALLOWING_DUPLICATES:
        rows = list({next(iter(row.values())): row for row in rows}.values())
    hot_keys = {
        column: next(row[column] for row in rows if row[column])
        for column in _SKEWED_COLUMNS.get(table, [])
    }
    rows = [row | hot_keys if rng.random() < 1 / 3 else row for row in rows]
    rows = [
        {
            name: _corrupt_value(value, rng, name not in required_columns)
            for name, value in row.items()
        }
        for row in rows
    ]
    rows += (
        rng.sample(rows, len(rows) // 3) if table in _TABLES_ALLOWING_DUPLICATES else []
    )
    rng.shuffle(rows)
    return rows


def _make_corrupt_files(files: list[dict], rng: random.Random) -> list[dict]:
    """Add a duplicate file, a file truncated at a random line and followed by a malformed record, and an empty file."""
    extra_files = []
    for file in {
        file["feed"]: file
        for file in files
        if file["feed"] != "layout" and file["file_bytes"]
    }.values():
        lines = file["file_bytes"].splitlines(keepends=True)
        truncated = b"".join(
            takewhile(
                lambda line: b'"' not in line, lines[: rng.randint(1, len(lines))]
            )
        )
        for suffix, content in {
            "again": file["file_bytes"],
            "cut": truncated + b"junk\n",
            "empty": b"",
        }.items():
            extra_files.append(
                file
                | {"file_path": f"{file['file_path']}.{suffix}", "file_bytes": content}
            )
    return rng.sample(files + extra_files, len(files) + len(extra_files))


def _corrupt_value(value: object, rng: random.Random, nullable: bool = True) -> object:
    if nullable and rng.random() < 0.05:
        return None
    if isinstance(value, dict):
        return {name: _corrupt_value(field, rng) for name, field in value.items()}
    if isinstance(value, list):
        return [
            _corrupt_value(element, rng)
            for element in value * rng.choice([0, 1, 1, 1, 2])
        ]
    return (
        rng.choice(_EDGE_CASE_STRINGS)
        if isinstance(value, str) and rng.random() < 0.05
        else value
    )
