"""Test the file ingestion jobs against row-by-row Python reference implementations."""

import csv
import datetime
import re
import uuid
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from urllib.parse import unquote

import pytest

from starmill import streaming
from starmill.plans import insights, medals, operational, retail, sales
from starmill.sources.csv_exports import read_export
from tests.support import files, mining
from tests.support.compare import assert_rows_equal, database, collect_sorted_rows
from tests.support.tables import add_feed_files


def test_medal_files_load_in_file_order(spark, large_data, warehouse):
    records = list(files.records(large_data, "medals", header=True))
    valid_rows = [
        (file["file_path"], record_no, *fields)
        for file, record_no, fields in records
        if len(fields) == 12
    ]
    loaded_df = medals.medal_file_load(spark, large_data, warehouse.folder.root)
    assert_rows_equal(
        loaded_df,
        [(medal_id, *row) for medal_id, row in enumerate(valid_rows, start=1)],
    )
    assert_rows_equal(
        warehouse.read("rejected_medal_records").select(
            "file_path", "record_no", "reject_reason"
        ),
        [
            (file["file_path"], record_no, "wrong field count")
            for file, record_no, fields in records
            if len(fields) != 12
        ],
    )


def test_indicator_load_drops_footers_and_nullifies_missing_value_markers(
    spark, large_data
):
    expected = []
    for file, record_no, fields in files.records(large_data, "indicators", header=True):
        fields = [(field or "").strip(" ") for field in fields]
        fields = [None if field in ("", "..", "no data") else field for field in fields]
        if len(fields) == 7 and (fields[0] or "").isdigit():
            cast_results = [files.cast_fields([field], Decimal) for field in fields[4:]]
            values = [result and result[0] for result in cast_results]
            expected.append(
                (
                    file["file_path"],
                    record_no,
                    int(fields[0]),
                    *fields[1:4],
                    *values,
                    cast_results.count(None),
                )
            )
    assert_rows_equal(medals.indicator_file_load(spark, large_data), expected)


def test_sales_load_deduplicates_keeping_first_record(spark, large_data, warehouse):
    first_by_key = {}
    for _, _, line in files.read_valid_sales_lines(large_data):
        first_by_key.setdefault(line[:2], line)
    assert_rows_equal(
        sales.warehouse_file_load(spark, large_data, warehouse.folder.root),
        first_by_key.values(),
    )
    record_count = sum(1 for _ in files.records(large_data, "warehouse"))
    assert warehouse.read("rejected_sales_records").count() == record_count - len(
        first_by_key
    )


def test_daily_totals_use_latest_record_per_order_line(spark, large_data):
    records = sorted(
        files.read_valid_sales_lines(large_data),
        key=lambda record: record[0]["delivered_at"],
    )
    measures_by_day = defaultdict(list)
    for line in {line[:2]: line for _, _, line in records}.values():
        measures_by_day[line[3]].append((1, *line[6:]))
    expected = [
        (day, *map(sum, zip(*measures, strict=True)))
        for day, measures in measures_by_day.items()
    ]
    assert_rows_equal(streaming.stream_file_intake(spark, large_data), expected)


def test_invalid_sales_records_get_reject_reasons(spark, tmp_path, warehouse):
    # Synthetic records, most of them intentionally invalid.
    lines = [
        "1|20240229|7|SO1|1|2|3.50",
        "1|20240229|7|SO1|1|9|9.00",
        "1|20230229|7|SO2|1|2|3.50",
        "1|240229|7|SO3|1|2|3.50",
        "1|20240229|7||1|2|3.50",
        "1|20240229|7|SO4|1|2.5|3.50",
        "",
    ]
    data_dir = add_feed_files(
        tmp_path, "warehouse", {"a": "\n".join(lines) + "\n", "empty": ""}
    )
    loaded_df = sales.warehouse_file_load(spark, data_dir, warehouse.folder.root)
    assert_rows_equal(
        loaded_df,
        [("SO1", 1, 1, 20240229, datetime.date(2024, 2, 29), 7, 2, Decimal("3.5"))],
    )
    assert collect_sorted_rows(
        warehouse.read("rejected_sales_records").select("record_no", "reject_reason")
    ) == [
        (2, "duplicate key"),
        (3, "impossible orderdatekey"),
        (4, "impossible orderdatekey"),
        (5, "missing salesordernumber"),
        (6, "unparsable orderquantity"),
        (7, "wrong field count"),
    ]


def test_address_load_enforces_types_lengths_defaults_and_primary_key(
    spark, large_data, warehouse
):
    types = (
        int,
        str,
        str,
        str,
        int,
        str,
        bytes.fromhex,
        uuid.UUID,
        datetime.datetime.fromisoformat,
    )
    records = list(
        files.records(
            large_data,
            "address",
            encoding="cp1252",
            delimiter="\t",
            quoting=csv.QUOTE_NONE,
        )
    )
    valid_by_id = {}
    for values in filter(
        None, (files.cast_fields(fields, *types) for _, _, fields in records)
    ):
        has_required_fields = None not in values[:2] + values[3:6]
        if has_required_fields and all(
            len(values[i] or "") <= limit
            for i, limit in {1: 60, 2: 60, 3: 30, 5: 15}.items()
        ):
            valid_by_id.setdefault(values[0], values)

    loaded_df = operational.address_export_load(
        spark, large_data, warehouse.folder.root
    )
    guids = dict(loaded_df.select("addressid", "rowguid").collect())
    expected = [
        (
            *values,
            location and len(location),
            str(guid or guids[values[0]]),
            modified_at or datetime.datetime(2015, 6, 30),
        )
        for *values, location, guid, modified_at in valid_by_id.values()
    ]
    assert_rows_equal(loaded_df, expected)
    assert len({uuid.UUID(guid) for guid in guids.values()}) == len(valid_by_id)
    assert dict(warehouse.read("addresses").dtypes)["location"] == "binary"
    assert warehouse.read("rejected_address_records").count() == len(records) - len(
        valid_by_id
    )


def parse_export_records(text: str) -> list[list[str | None]]:
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    has_custom_delimiter = bool(lines) and "+|" in lines[0]
    records, buffer = [], ""
    for line in lines:
        content = re.sub(r"\r?\n\Z", "", line)
        if not has_custom_delimiter:
            records.append(content.removesuffix("&|").split("\t"))
        elif content.endswith("&|"):
            records.append((buffer + content[:-2]).replace("\r\n", r"\n").split("+|"))
            buffer = ""
        else:
            buffer += line
    blob_prefixes = ("474946383961", "E6100000010C")
    return [
        [
            rf"\x{field}" if field.startswith(blob_prefixes) else field or None
            for field in fields
        ]
        for fields in records
    ]


@pytest.fixture(params=["delivered", "odd"])
def exports_dir(request, spark, large_data, tmp_path):
    if request.param == "delivered":
        return large_data
    # Synthetic exports with delimiters inside fields, bare CR or LF characters and truncated records.
    texts = {
        "marks": 'a+|b\r\nc&|x\nd+|"q"\t&|\n&|\r\n+|E6100000010CAB+|&|\r\nlast+|cut',
        "no final line end": "a+|b&|",
        "tabs": "a\t\t&|\r\n\nb+|c\rd\t474946383961",
        "only the mark": "",
    }
    add_feed_files(tmp_path, "address", {"marks": "€+|Œ&|\r\n".encode("cp1252")})
    add_feed_files(
        tmp_path, "legacy", {"empty": b"", "unmarked": "a\tb".encode("utf-16le")}
    )
    return add_feed_files(
        tmp_path,
        "legacy",
        {name: f"\ufeff{text}".encode("utf-16le") for name, text in texts.items()},
    )


def test_legacy_exports_round_trip_through_tsv(spark, exports_dir, warehouse):
    address_files = files.read_feed_files(exports_dir, "address")
    texts = {
        file["file_path"]: file["file_bytes"].decode("cp1252") for file in address_files
    }
    skipped = []
    for file in files.read_feed_files(exports_dir, "legacy"):
        if file["file_bytes"].startswith(b"\xff\xfe"):
            texts[file["file_path"]] = file["file_bytes"].decode("utf-16")
        else:
            skipped.append((file["file_path"],))
    expected = {
        path: parse_export_records(text)
        for path, text in texts.items()
        if parse_export_records(text)
    }

    fields_df = operational.legacy_export_convert(
        spark, exports_dir, warehouse.folder.root
    )
    assert_rows_equal(
        fields_df,
        [
            (path, record_no, field_no, value)
            for path, records in expected.items()
            for record_no, record in enumerate(records, start=1)
            for field_no, value in enumerate(record, start=1)
        ],
    )
    assert_rows_equal(warehouse.read("skipped_exports").select("file_path"), skipped)
    written_rows = defaultdict(list)
    for part_file in sorted(Path(warehouse.folders("tsv/exports")[0]).glob("*/part-*")):
        with part_file.open(encoding="utf-8", newline="") as text:
            rows = (
                [field or None for field in row or [""]]
                for row in csv.reader(text, delimiter="\t")
            )
            written_rows[
                unquote(part_file.parent.name.removeprefix("file_path="))
            ] += rows
    assert written_rows == expected


def read_retail_dimension(data_dir: str, name: str) -> dict[int, list]:
    return {
        key: fields
        for key, (_, _, fields) in enumerate(
            files.records(data_dir, f"retail_{name}"), start=1
        )
    }


def read_valid_retail_sales(data_dir: str) -> list[tuple]:
    """Return the key, parsed values and four matching dimension rows of each valid fact record."""
    dimensions = [
        read_retail_dimension(data_dir, name)
        for name in ("store", "customer", "product", "salesperson")
    ]
    valid_facts = []
    for key, fields in read_retail_dimension(data_dir, "fact").items():
        values = files.cast_fields(
            fields, int, int, int, int, int, float, Decimal, Decimal, float
        )
        if values and values[0] is not None:
            dimension_rows = [
                dimension.get(value)
                for dimension, value in zip(dimensions, values[1:5], strict=True)
            ]
            if all(dimension_rows):
                valid_facts.append((key, values, dimension_rows))
    return valid_facts


def test_retail_star_load_enforces_foreign_keys(spark, large_data, warehouse):
    expected = [
        (
            key,
            *values[:6],
            values[7],
            values[6],
            values[8],
            *(row[1] for row in dimension_rows),
        )
        for key, values, dimension_rows in read_valid_retail_sales(large_data)
    ]
    assert_rows_equal(
        retail.retail_star_load(spark, large_data, warehouse.folder.root), expected
    )
    rejected_df = warehouse.read("rejected_retail_facts")
    assert rejected_df.count() == len(read_retail_dimension(large_data, "fact")) - len(
        expected
    )
    assert ("unknown productid",) in collect_sorted_rows(
        rejected_df.select("reject_reason").distinct()
    )


def test_retail_summary_aggregates_every_rollup_level(spark, medium_data):
    groups = defaultdict(list)
    for _, values, (store, customer, product, _) in read_valid_retail_sales(
        medium_data
    ):
        hierarchy = [store[5], store[4], store[3], store[1]]
        quantity = values[5]
        margin = (
            None
            if quantity is None
            else quantity * (float(product[3]) - float(product[2]))
        )
        for depth in range(5):
            for by_gender in (0, 1):
                group_key = (
                    depth,
                    by_gender,
                    *hierarchy[:depth],
                    *[None] * (4 - depth),
                    customer[2] if by_gender else None,
                )
                groups[group_key].append((quantity, values[7], margin))

    def sum_non_null(values):
        non_null = [value for value in values if value is not None]
        return sum(non_null) if non_null else None

    expected = [
        (*group_key, *map(sum_non_null, zip(*facts, strict=True)))
        for group_key, facts in groups.items()
    ]
    assert_rows_equal(retail.retail_sales_summary(spark, medium_data), expected)


def test_retail_margins_use_product_dimension_prices(spark, large_data):
    products = read_retail_dimension(large_data, "product")
    units = Counter()
    for fields in read_retail_dimension(large_data, "fact").values():
        values = len(fields) == 9 and files.cast_fields(
            [fields[3], fields[5]], int, float
        )
        if values and values[0] in products and values[1] is not None:
            units[values[0]] += values[1]
    lower_costs = {
        "ITM-001": 4.5,
        "ITM-002": 10,
        "ITM-003": 30,
        "ITM-004": 15,
        "ITM-005": 135,
    }
    expected = []
    for scenario, costs in {"Base": {}, "Lower actual cost": lower_costs}.items():
        rows = []
        for key, quantity in units.items():
            code, name, cost, price = products[key]
            rows.append(
                (
                    scenario,
                    key,
                    name,
                    quantity,
                    quantity * (float(price) - costs.get(code, float(cost))),
                )
            )
        expected += [
            *rows,
            (scenario, None, None, sum(units.values()), sum(row[4] for row in rows)),
        ]
    assert_rows_equal(retail.retail_margin_report(spark, large_data), expected)


def test_retail_margin_totals_match_known_values_in_both_scenarios(spark, tmp_path):
    prices = [(5.5, 6.5), (22.5, 24), (42, 43.5), (18, 20), (135, 139)]
    products_csv = "".join(
        f"ITM-00{key},Soap,{cost},{price}\n"
        for key, (cost, price) in enumerate(prices, start=1)
    )
    facts_csv = "".join(
        f"1,x,,{key},1,{units},0,0,0\n"
        for key, units in enumerate([7, 8, 7, 18, 3, 50], start=1)
    )
    add_feed_files(tmp_path, "retail_product", {"all": products_csv})
    report_df = retail.retail_margin_report(
        spark, add_feed_files(tmp_path, "retail_fact", {"a": facts_csv})
    )
    totals_df = report_df.where("productkey IS NULL")
    assert_rows_equal(
        totals_df,
        [
            ("Base", None, None, 43.0, 77.5),
            ("Lower actual cost", None, None, 43.0, 322.5),
        ],
    )
    assert report_df.count() == 12


def test_bank_association_rules_and_column_profile(spark, large_data, warehouse):
    columns = [
        "id",
        "age",
        "income",
        "area",
        "card",
        "saver",
        "loan",
        "online",
        "insured",
    ]
    records = [
        dict(zip(columns, fields, strict=True))
        for _, _, fields in files.records(large_data, "bank", header=True)
    ]
    baskets = [
        [f"{name}={record[name]}" for name in columns[1:] if record[name]]
        for record in records
    ]
    expected = [
        (
            ", ".join(lhs),
            ", ".join(rhs),
            f"{', '.join(lhs)} => {', '.join(rhs)}",
            *map(float, metrics),
        )
        for lhs, rhs, *metrics in mining.rules(baskets, "0.2")
        if metrics[1] * 10 >= 7
    ]
    assert_rows_equal(
        insights.bank_rule_mining(spark, large_data, warehouse.folder.root), expected
    )
    types = {"age": "bigint", "income": "double"}
    profile = [
        (
            name,
            types.get(name, "string"),
            len(records),
            sum(not row[name] for row in records),
        )
        for name in columns
    ]
    assert_rows_equal(warehouse.read("bank_column_profile"), profile)
    assert_rows_equal(insights.bank_column_profile(spark, large_data), profile)


def test_medal_warehouse_pipeline_end_to_end(spark, large_data, warehouse):
    db = database(large_data)
    seasons = dict(db.sql("SELECT game_slug, game_season FROM games_hosts").fetchall())
    regions_query = "SELECT country_name, min(region) FROM country_sources WHERE source_name = 'list' GROUP BY 1"
    regions = dict(db.sql(regions_query).fetchall())
    groups = defaultdict(list)
    for fields in (
        fields
        for _, _, fields in files.records(large_data, "medals", header=True)
        if len(fields) == 12
    ):
        discipline, slug, event, _, medal, _, _, _, name, country = fields[:10]
        is_complete = all(
            [discipline, event, medal, name, country]
        ) and not name.startswith("- ")
        if is_complete and slug in seasons and country in regions:
            groups[regions[country], seasons[slug]].append((slug, discipline, country))

    def most_frequent(values):
        return min(Counter(values).items(), key=lambda entry: (-entry[1], entry[0]))[0]

    expected = []
    for group_key, wins in groups.items():
        slugs, disciplines, countries = zip(*wins, strict=True)
        expected.append(
            (
                *group_key,
                len(wins),
                len(set(slugs)),
                most_frequent(disciplines),
                most_frequent(countries),
            )
        )
    report_df = medals.medal_warehouse_run(spark, large_data, warehouse.folder.root)
    assert_rows_equal(report_df, expected)
    assert_rows_equal(
        read_export(warehouse, "regional_report", report_df.schema), expected
    )
    for table in (
        "dim_country",
        "dim_athlete",
        "dim_event",
        "dim_time",
        "dim_host",
        "fact_medal_wins",
    ):
        stored_df = warehouse.read(table)
        assert_rows_equal(
            read_export(warehouse, table, stored_df.schema), stored_df.collect()
        )


def test_legacy_conversion_skips_and_reports_corrupt_files(spark, tmp_path, warehouse):
    # Deliberately corrupted with unpaired UTF-16 surrogates.
    texts = {"high": "a\ud800b", "low": "a\udc00", "good": "x\t𠀋" * 50_000}
    contents = {
        name: f"\ufeff{text}".encode("utf-16le", "surrogatepass")
        for name, text in texts.items()
    }
    fields_df = operational.legacy_export_convert(
        spark, add_feed_files(tmp_path, "legacy", contents), warehouse.folder.root
    )
    assert_rows_equal(fields_df.groupBy("file_path").count(), [("legacy/good", 50_001)])
    skipped_df = warehouse.read("skipped_exports").select("file_path", "skip_reason")
    assert_rows_equal(
        skipped_df,
        [("legacy/high", "invalid UTF-16"), ("legacy/low", "invalid UTF-16")],
    )


def read_population_rows(data_dir):
    for file, record_no, fields in files.records(
        data_dir, "population", header=True, table="population_files"
    ):
        country, *raw_values = [(field or "").strip(" ") for field in fields or [None]]
        for year, text in enumerate(
            raw_values if country and len(raw_values) == 49 and any(raw_values) else [],
            start=1980,
        ):
            is_number = re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", text) and abs(
                Decimal(text)
            ) < Decimal("999999.99995")
            value = (
                Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
                if is_number
                else None
            )
            yield file[
                "file_path"
            ], record_no, country, year, value, not is_number and text not in (
                "",
                "..",
                "no data",
            )


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_population_files_unpivot_to_one_row_per_year(spark, request, warehouse, data):
    data_dir = request.getfixturevalue(data)
    expected = list(read_population_rows(data_dir))
    assert_rows_equal(
        medals.population_file_load(spark, data_dir, warehouse.folder.root), expected
    )
    wide_df = warehouse.read("staged_population")
    assert (
        wide_df.count() * 49 == len(expected)
        and ("population_2028", "decimal(10,4)") in wide_df.dtypes
    )


def test_population_load_handles_numeric_edge_cases(spark, tmp_path):
    raw_values = [
        "999999.99994",
        "999999.99995",
        "-1.00005",
        ".5",
        "7.",
        "+1",
        "1e3",
        "No Data",
        "0." + "3" * 60,
    ]
    lines = [
        "header",
        ",".join(["Aland", *raw_values, *[""] * 40]),
        "Bland" + ", .." * 49,
        "Cland" + ", " * 49,
    ]
    data_dir = add_feed_files(
        tmp_path, "population", {"a": "\n".join(lines)}, table="population_files"
    )
    expected = list(read_population_rows(data_dir))
    assert len(expected) == 98 and sum(row[-1] for row in expected) == 4
    assert_rows_equal(medals.population_file_load(spark, data_dir), expected)


def test_bank_keyed_load_infers_types_and_is_idempotent(spark, large_data, warehouse):
    latest_by_key = {}
    for _, _, (key, age, income, *other_fields) in files.records(
        large_data, "bank", header=True
    ):
        if key and (numbers := files.cast_fields([age, income], int, float)):
            latest_by_key[key] = (key, numbers[0] or 0, numbers[1], *other_fields)
    for _ in range(2):
        stored_df = insights.bank_keyed_load(spark, large_data, warehouse.folder.root)
        assert stored_df.dtypes[:4] == [
            ("id", "string"),
            ("age", "int"),
            ("income", "double"),
            ("area", "string"),
        ]
        assert_rows_equal(stored_df, latest_by_key.values())


def test_bank_keyed_load_supports_headerless_files(spark, tmp_path, warehouse):
    data_dir = add_feed_files(
        tmp_path,
        "bank",
        {"a": "1,5,2, x\n2,old,2,y\n,7,2,z", "b": "3,,0.5,\n1,6,,X", "c": ""},
    )
    options = {
        "key": ["no"],
        "types": {"n": "int"},
        "defaults": {"n": -1},
        "column_names": ["no", "n", "a.b", "c"],
    }
    stored_df = insights.bank_keyed_load(
        spark, data_dir, warehouse.folder.root, **options
    )
    assert stored_df.dtypes == [
        ("no", "bigint"),
        ("n", "int"),
        ("a.b", "double"),
        ("c", "string"),
    ]
    assert_rows_equal(stored_df, [(1, 6, None, "X"), (3, -1, 0.5, None)])
    rejected_df = warehouse.read("rejected_bank_records").select(
        "record_no", "reject_reason"
    )
    assert_rows_equal(rejected_df, [(2, "unparsable n"), (3, "missing no")])
