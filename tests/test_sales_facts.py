"""Test the sales fact tables built from operational orders against a per-order Python reference."""

from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from starmill.operators.constraints import ConstraintViolation
from starmill.plans import people, sales
from starmill.plans.sales.channels import INTERNET, REJECTS, RESELLER
from starmill.sources.warehouse import Warehouse
from tests.support.compare import assert_rows_equal
from tests.support.counters import counting
from tests.support.tables import copy_sources, read_source


@pytest.fixture(scope="module")
def data_dir(odd_data, tmp_path_factory):
    """Copy the dirty dataset, setting some orders' prices to zero and spreading line IDs over many blocks."""

    def transform_rows(table, rows):
        for row in rows if table == "order_details" else []:
            row["salesorderdetailid"] *= 1001
            row["unitprice"] *= row["salesorderid"] % 17 > 0
        return rows

    return copy_sources(odd_data, tmp_path_factory.mktemp("orders"), transform_rows)


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    warehouse = Warehouse(spark)
    return warehouse, sales.sales_fact_load(spark, data_dir, warehouse.folder.root)


def read_rows_by_key(data_dir, table):
    return {
        next(iter(row.values())): row
        for row in read_source(data_dir, table).to_pylist()
    }


def test_order_lines_have_expected_keys_measures_and_allocations(data_dir, loaded):
    tables = (
        "order_headers",
        "products",
        "persons",
        "employees",
        "partners",
        "territories",
    )
    headers, products, persons, employees, partners, territories = (
        read_rows_by_key(data_dir, name) for name in tables
    )
    lines_by_order = defaultdict(list)
    for _, line in sorted(read_rows_by_key(data_dir, "order_details").items()):
        if line["salesorderid"] in headers:
            lines_by_order[line["salesorderid"]].append(line)
    actual_rows = loaded[1].collect()
    rows_by_key = {row[:2]: row for row in actual_rows}
    assert len(actual_rows) == sum(map(len, lines_by_order.values()))
    assert [dtype for _, dtype in loaded[1].dtypes[9:]] == [
        f"decimal({precision_scale})"
        for precision_scale in ("19,4", "38,4", "38,8", "38,8", "38,4", "19,4", "19,4")
    ]
    for order_id, lines in lines_by_order.items():
        order, rows = headers[order_id], [
            rows_by_key[f"SO{order_id}", index + 1] for index in range(len(lines))
        ]
        has_reseller_keys = (
            order["storeid"] in partners and order["salespersonid"] in employees
        )
        has_keys = (
            order["customerid"] in persons
            if order["onlineorderflag"]
            else has_reseller_keys
        ) and bool(order["shipdate"])
        date_keys = [
            order[name] and int(f"{order[name]:%Y%m%d}")
            for name in ("orderdate", "duedate", "shipdate")
        ]
        for line, row in zip(lines, rows, strict=True):
            product = products.get(line["productid"])
            quantity = line["orderqty"]
            price = line["unitprice"]
            discount = quantity * price * line["unitpricediscount"]
            assert row.channel == (
                "internet" if order["onlineorderflag"] else "reseller"
            )
            assert row.loaded == (
                has_keys and product is not None and order["territoryid"] in territories
            )
            assert row[4:12] == (
                line["productid"],
                *date_keys,
                quantity,
                price,
                quantity * price,
                discount,
            )
            assert row[12:14] == (
                quantity * price - discount,
                product and quantity * product["standardcost"],
            )
        weights = [Fraction(abs(row.extendedamount)) for row in rows]
        weights = weights if any(weights) else [Fraction(1)] * len(rows)
        for column in ("taxamt", "freight"):
            rate = Fraction(order[column]) / sum(weights)
            assert sum(row[column] for row in rows) == order[column]
            errors = (
                abs(Fraction(row[column]) - rate * weight)
                for row, weight in zip(rows, weights, strict=True)
            )
            assert max(errors) < Decimal("0.0001")


def test_every_line_is_loaded_or_quarantined(data_dir, loaded):
    outputs = (
        loaded[0].read(table).select("salesorderdetailid").collect()
        for table in (INTERNET, RESELLER, REJECTS)
    )
    assert sorted(row[0] for rows in outputs for row in rows) == sorted(
        read_rows_by_key(data_dir, "order_details")
    )
    assert loaded[0].read(REJECTS).where("reject_reason IS NULL").isEmpty()


def copy_sources_with_extra_lines(source_dir, target_dir, *overrides):
    """Copy the source tables, appending one variant of the first order line per dict in ``overrides``."""

    def append_lines(table, rows):
        return (
            rows + [rows[0] | override for override in overrides]
            if table == "order_details"
            else rows
        )

    return copy_sources(source_dir, target_dir, append_lines)


def test_order_lines_are_not_rescanned_per_output_table(spark, small_data, tmp_path):
    extra_lines = [{"salesorderdetailid": 10**9 + n} for n in range(5000)]
    rows_read = []
    for source_dir in (
        small_data,
        copy_sources_with_extra_lines(small_data, tmp_path, *extra_lines),
    ):
        with counting(spark) as metrics:
            sales.sales_fact_load(spark, source_dir)
        rows_read.append(metrics["rows_read"])
    # Six reads per line: two for numbering, one for the write, one for its keys, and one per reconciliation side.
    assert 0 < round((rows_read[1] - rows_read[0]) / len(extra_lines)) <= 6


def test_lines_without_header_are_quarantined_with_source_values(
    spark, small_data, tmp_path, warehouse
):
    line = {
        "salesorderid": -7,
        "orderqty": 2,
        "unitprice": Decimal(5),
        "unitpricediscount": Decimal("0.1"),
    }
    line_ids = [-1, -1, None]
    source_dir = copy_sources_with_extra_lines(
        small_data,
        tmp_path / "data",
        *(line | {"salesorderdetailid": line_id} for line_id in line_ids),
    )
    assert (
        sales.sales_fact_load(spark, source_dir, warehouse.folder.root)
        .where("salesordernumber = 'SO-7'")
        .isEmpty()
    )
    rejects_df = (
        warehouse.read(REJECTS)
        .where("salesordernumber = 'SO-7'")
        .drop("salesordernumber")
    )
    populated_cols = [
        "salesorderdetailid",
        "productkey",
        "orderqty",
        "unitprice",
        "extendedamount",
        "salesamount",
    ]
    product_id = read_source(small_data, "order_details")["productid"][0].as_py()
    assert_rows_equal(
        rejects_df.select(*populated_cols),
        [(line_id, product_id, 2, 5, 10, 9) for line_id in line_ids],
    )
    assert [set(row) for row in rejects_df.drop(*populated_cols).collect()] == [
        {None, "no header"}
    ] * len(line_ids)


@pytest.mark.parametrize("key", ["salesorderid", "salesorderdetailid"])
def test_null_line_key_aborts_load_and_restores_session_config(
    spark, small_data, tmp_path, warehouse, key
):
    with pytest.raises(ConstraintViolation, match="differ from the source"):
        sales.sales_fact_load(
            spark,
            copy_sources_with_extra_lines(small_data, tmp_path / "data", {key: None}),
            warehouse.folder.root,
        )
    assert not warehouse.exists(INTERNET)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_dimensions_contain_all_addresses_employee_names_and_store_demographics(
    spark, data_dir, loaded
):
    warehouse = loaded[0]
    geo_cols = ("country", "stateprovince", "city", "postalcode")
    persons = read_rows_by_key(data_dir, "persons")
    partners = read_rows_by_key(data_dir, "partners")
    addresses = [
        addr
        for row in [*persons.values(), *partners.values()]
        for addr in row["addresses"] or []
        if addr
    ]
    locations = {
        tuple(row.get(col) for col in geo_cols)
        for row in [*addresses, *partners.values()]
    } - {(None,) * 4}
    assert_rows_equal(warehouse.read("dim_geography").select(*geo_cols), locations)
    last_names = [
        (key, persons.get(key, {}).get("lastname"))
        for key in read_rows_by_key(data_dir, "employees")
    ]
    assert_rows_equal(
        warehouse.read("dim_employee").select("employeekey", "lastname"), last_names
    )
    stores_df = warehouse.read("dim_reseller").where(
        "partnertype = 'store' AND annualsales IS NOT NULL"
    )
    demographics_df = people.store_demographics(spark, data_dir).where(
        "annualsales IS NOT NULL"
    )
    assert_rows_equal(
        stores_df.select("resellerkey", "annualsales"),
        demographics_df.select("partnerid", "annualsales").collect(),
    )
