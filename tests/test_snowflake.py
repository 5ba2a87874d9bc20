"""Test the snowflake schema's installation and reports against a record-by-record Python load of the bulk files."""

import datetime
import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product

import pytest

from starmill.plans import snowflake
from starmill.plans.sales.mining_views import MODEL_CODES
from starmill.plans.snowflake.installation import BULK_DIALECT, REJECTS_TABLE
from starmill.schema import Field, ForeignKey, Table
from starmill.sources.bulk import validate_files
from starmill.sources.folders import Folder
from starmill.sources.tables import Sources
from starmill.sources.warehouse import Warehouse
from tests.support import files
from tests.support.compare import assert_rows_equal
from tests.support.tables import add_feed_files


def make_int_parser(bits):
    return lambda text: int.from_bytes(
        int(text).to_bytes(bits // 8, "big", signed=True), "big", signed=True
    )


TYPE_PARSERS = {
    "text": str,
    "smallint": make_int_parser(16),
    "int": make_int_parser(32),
    "bigint": make_int_parser(64),
    "money": lambda text: Decimal(text).quantize(Decimal("0.0001")),
    "double": float,
    "float": float,
    "boolean": lambda text: bool("01".index(text)),
    "date": datetime.date.fromisoformat,
    "ntz": datetime.datetime.fromisoformat,
    "hex": bytes.fromhex,
}


class ReferenceSnowflake:
    """Reference loader that tracks each table's valid rows and reject categories by file path and record number."""

    def __init__(self, data_dir):
        self.layout = defaultdict(list)
        self.rows = defaultdict(dict)
        self.faults = {}
        for *_, (table, _, *column) in files.records(
            data_dir, "layout", True, table="snowflake_files", delimiter="|"
        ):
            self.layout[table].append(column)
        for table in self.layout:
            self._read(
                table,
                files.records(data_dir, table, table="snowflake_files", delimiter="|"),
            )
        while orphans := [
            orphan for table in self.layout for orphan in self._orphans(table)
        ]:
            for table, record_id in orphans:
                self.faults[(table, *record_id)] = "orphaned"
                self.rows[table].pop(record_id, None)

    def key(self, table, flag_index=4):
        return [column[0] for column in self.layout[table] if column[flag_index] == "1"]

    def members(self, table):
        return defaultdict(
            dict, {row[self.key(table)[0]]: row for row in self.rows[table].values()}
        )

    def assortment(self):
        subcategories = self.members("dimproductsubcategory")
        categories = self.members("dimproductcategory")
        subcategory_by_product = {
            key: subcategories[row["productsubcategorykey"]]
            for key, row in self.members("dimproduct").items()
        }
        return {
            key: (
                categories[row.get("productcategorykey")].get(
                    "englishproductcategoryname"
                ),
                row.get("englishproductsubcategoryname"),
            )
            for key, row in subcategory_by_product.items()
        }

    def _read(self, table, records):
        columns, seen_keys = self.layout[table], set()
        for file, record_no, fields in records:
            record_id = (file["file_path"], record_no)
            values = files.cast_fields(
                fields, *(TYPE_PARSERS[column[1]] for column in columns)
            )
            if not values or any(
                (required == "1" and text is None)
                or (max_length and len(text or "") > int(max_length))
                for text, (_, _, max_length, required, *_) in zip(
                    fields, columns, strict=True
                )
            ):
                self.faults[(table, *record_id)] = "malformed"
                continue
            row = dict(zip((column[0] for column in columns), values, strict=True))
            keys = {
                (flag_index, *(row[name] for name in self.key(table, flag_index)))
                for flag_index in (4, 5)
            }
            keys = {key for key in keys if len(key) > 1 and None not in key}
            if keys & seen_keys:
                self.faults[(table, *record_id)] = "duplicate"
            else:
                self.rows[table][record_id] = row
            seen_keys |= keys

    def _orphans(self, table):
        for name, *_, parent in self.layout[table]:
            if parent:
                key_cols = self.key(parent)
                parent_keys = {
                    tuple(row[col] for col in key_cols)
                    for row in self.rows[parent].values()
                } | {(None,)}
                for record_id, row in self.rows[table].items():
                    if (
                        tuple(
                            row[col]
                            for col in (key_cols if len(key_cols) > 1 else [name])
                        )
                        not in parent_keys
                    ):
                        yield table, record_id


@pytest.fixture(scope="module")
def plain(odd_data):
    return ReferenceSnowflake(odd_data)


@pytest.fixture(scope="module")
def installed(spark, odd_data):
    warehouse = Warehouse(spark)
    summary_df = snowflake.sales_warehouse_install(
        spark, odd_data, warehouse.folder.root, "snow"
    )
    return warehouse, {row[0]: row[1:] for row in summary_df.collect()}


def test_every_record_is_loaded_or_quarantined_with_reject_category(
    spark, plain, installed
):
    warehouse, summary = installed
    rejects_df = warehouse.read(REJECTS_TABLE)
    assert_rows_equal(
        rejects_df.select("feed", "file_path", "record_no", "fault"),
        [(*key, fault) for key, fault in plain.faults.items()],
    )
    assert rejects_df.where("record IS NULL OR reject_reason IS NULL").isEmpty()
    fault_counts = Counter(
        (table, fault) for (table, *_), fault in plain.faults.items()
    )
    assert len(plain.layout) == 28 and len(summary) == 33
    for table, columns in plain.layout.items():
        rows = plain.rows[table].values()
        null_count = sum(value is None for row in rows for value in row.values())
        money_total = sum(
            row[name] or 0
            for row in rows
            for name, dtype, *_ in columns
            if dtype == "money"
        )
        reject_counts = (
            fault_counts[table, fault]
            for fault in ("malformed", "duplicate", "orphaned")
        )
        assert summary[table] == (len(rows), *reject_counts, null_count, money_total)
    for table in ("dimaccount", "dimemployee", "dimproduct", "factresellersales"):
        assert_rows_equal(
            spark.table(f"snow.{table}"),
            [tuple(row.values()) for row in plain.rows[table].values()],
        )


def test_views_are_consistent_with_loaded_tables(spark, plain, installed):
    categories = plain.assortment()
    products = plain.members("dimproduct")
    dates = plain.members("dimdate")
    customers, geographies, territories = map(
        plain.members, ("dimcustomer", "dimgeography", "dimsalesterritory")
    )
    sales, time_series = [], Counter()
    for sale in plain.rows["factinternetsales"].values():
        territory = territories[
            geographies[customers[sale["customerkey"]]["geographykey"]].get(
                "salesterritorykey"
            )
        ]
        product_row = products[sale["productkey"]]
        date_row = dates[sale["orderdatekey"]]
        if territory and categories[sale["productkey"]][0]:
            sales.append(
                (sale["salesordernumber"], sale["customerkey"], date_row["fiscalyear"])
            )
            if model_code := MODEL_CODES.get(
                product_row["modelname"] or product_row["englishproductname"]
            ):
                model_region = (
                    territory["salesterritorygroup"]
                    and f"{model_code} {territory['salesterritorygroup']}"
                )
                time_series[
                    model_region,
                    date_row["calendaryear"] * 100 + date_row["monthnumberofyear"],
                ] += sale["orderquantity"]
    fy2013_sales = [sale for sale in sales if sale[2] == 2013]
    views = {
        "vdmprep": sales,
        "vtargetmail": {sale[1] for sale in sales},
        "vtimeseries": time_series,
    }
    for view, rows in (
        views
        | {"vassocseqlineitems": fy2013_sales, "vassocseqorders": set(fy2013_sales)}
    ).items():
        assert rows and installed[1][view] == (len(rows), None, None, None, None, None)
    monthly_df = spark.table("snow.vtimeseries").select(
        "modelregion", "timeindex", "quantity"
    )
    assert_rows_equal(
        monthly_df, [(*key, quantity) for key, quantity in time_series.items()]
    )
    assert [
        len(spark.table(f"snow.{view}").columns) for view in ("vdmprep", "vtargetmail")
    ] == [13, 32]


def test_sales_cube_aggregates_one_fiscal_year_with_partition_pruning(
    spark, plain, installed, configure, capsys
):
    categories = plain.assortment()
    dates = plain.members("dimdate")
    territories = plain.members("dimsalesterritory")
    sales_by_cell = defaultdict(list)
    for channel, i, j in product(("internet", "reseller"), range(3), range(3)):
        for sale in plain.rows[f"fact{channel}sales"].values():
            territory = [
                territories[sale["salesterritorykey"]][f"salesterritory{level}"]
                for level in ("group", "country")
            ]
            if dates[sale["orderdatekey"]]["fiscalyear"] == 2012:
                members = (
                    *categories[sale["productkey"]][:i],
                    *[None] * (2 - i),
                    *territory[:j],
                    *[None] * (2 - j),
                )
                sales_by_cell[(channel, i, j, *members)].append(sale)
    expected = []
    for cell, sales in sales_by_cell.items():
        measures = (
            "orderquantity",
            "salesamount",
            "totalproductcost",
            "taxamt",
            "freight",
        )
        sums = [sum(sale[name] or 0 for sale in sales) for name in measures]
        expected.append(
            (
                *cell,
                *sums,
                sums[1] - sums[2],
                len({sale["salesordernumber"] for sale in sales}),
            )
        )
    result_df = snowflake.warehouse_sales_cube(
        spark, "unused", installed[0].folder.root, fiscal_year=2012
    )
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    result_df.explain()
    assert (
        len(
            re.findall(
                r"PartitionFilters: \[[^]]*orderyear#\d+ >= 2011",
                capsys.readouterr().out,
            )
        )
        == 2
    )
    assert_rows_equal(result_df, expected)


def test_finance_entries_roll_up_the_account_hierarchy(spark, plain, installed):
    accounts, dates, scenarios = map(
        plain.members, ("dimaccount", "dimdate", "dimscenario")
    )

    def is_in_cycle(start_key):
        key = start_key
        for _ in range(len(accounts)):
            key = accounts[key].get("parentaccountkey")
            if key in (start_key, None):
                return key == start_key

    totals = defaultdict(lambda: (0, 0, 0))
    for entry in plain.rows["factfinance"].values():
        key, amount = entry["accountkey"], Decimal(f"{entry['amount']:.4f}")
        group_key = (
            entry["organizationkey"],
            entry["scenariokey"],
            dates[entry["datekey"]]["fiscalyear"],
        )
        while key is not None:
            cell = (
                *group_key,
                key,
                scenarios[group_key[1]]["scenarioname"],
                accounts[key]["accountdescription"],
            )
            rollup_total, direct_total, entry_count = totals[cell]
            totals[cell] = (
                rollup_total + amount,
                direct_total + amount * (key == entry["accountkey"]),
                entry_count + 1,
            )
            sign = {"+": 1, "-": -1}.get(accounts[key]["operator"], 0)
            key, amount = (
                accounts[key]["parentaccountkey"]
                if sign and not is_in_cycle(key)
                else None
            ), amount * sign
    result_df = snowflake.finance_account_rollup(
        spark, "unused", installed[0].folder.root
    )
    assert_rows_equal(result_df, [(*cell, *sums) for cell, sums in totals.items()])


def test_closing_stock_is_forward_filled_for_months_without_movements(
    spark, odd_data, plain, installed
):
    categories = plain.assortment()
    movements_by_product = defaultdict(list)
    expected = []
    movements = sorted(
        plain.rows["factproductinventory"].values(),
        key=lambda movement: movement["datekey"],
    )
    for movement in movements:
        movements_by_product[movement["productkey"]].append(movement)
    months = [
        month
        for month in range(200001, movements[-1]["datekey"] // 100 + 1)
        if 1 <= month % 100 <= 12
    ]
    for (key, product_movements), month in product(
        movements_by_product.items(), months
    ):
        if rows_to_date := [
            row for row in product_movements if row["datekey"] // 100 <= month
        ]:
            month_rows = [row for row in rows_to_date if row["datekey"] // 100 == month]
            unit_totals = (
                sum(row[col] for row in month_rows) for col in ("unitsin", "unitsout")
            )
            balance = rows_to_date[-1]["unitsbalance"]
            expected.append(
                (
                    key,
                    month,
                    categories[key][0],
                    *unit_totals,
                    balance,
                    balance * rows_to_date[-1]["unitcost"],
                )
            )
    assert_rows_equal(
        snowflake.inventory_month_end(spark, "unused", installed[0].folder.root),
        expected,
    )
    assert_rows_equal(snowflake.inventory_month_end(spark, odd_data), expected)


def test_install_is_atomic_and_idempotent(spark, odd_data, installed, monkeypatch):
    warehouse, summary = installed
    folders_before = warehouse.folders("factinternetsales")

    def raise_interrupted(folder, marker):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "touch", raise_interrupted)
        snowflake.sales_warehouse_install(
            spark, odd_data, warehouse.folder.root, "snow"
        )
    assert warehouse.folders("factinternetsales") == folders_before
    rerun_df = snowflake.sales_warehouse_install(
        spark, odd_data, warehouse.folder.root, "snow"
    )
    assert {row[0]: row[1:] for row in rerun_df.collect()} == summary


def test_key_constraints_are_enforced_in_order_and_orphan_rejection_cascades(
    spark, tmp_path
):
    fields = [Field("id", "int", required=True), Field("up", "int"), Field("code")]
    parent_table = Table(
        "node", fields, ["id"], [["code"]], [ForeignKey("node", {"up": "id"})]
    )
    child_table = Table(
        "leaf", fields[:2], foreign_keys=[ForeignKey("node", {"up": "id"})]
    )
    orphan_chain = "".join(f"{n}|{n - 1}|\n" for n in range(100, 140))
    node_records = '1||"two\nlines"\nx||a\n01||b\n2||b\n3|4|\n4|3|\n5|3|a\n6|2|\n'
    add_feed_files(tmp_path, "node", {"a": node_records, "b": orphan_chain})
    files_df = Sources(
        spark, add_feed_files(tmp_path, "leaf", {"a": "1|5\n2|139\n3|\n1|5"})
    )["export_files"]
    valid_dfs, rejects_df = validate_files(
        files_df, [child_table, parent_table], BULK_DIALECT
    )
    assert_rows_equal(
        valid_dfs["node"],
        [(1, None, "two\nlines"), (3, 4, None), (4, 3, None), (5, 3, "a")],
    )
    assert_rows_equal(valid_dfs["leaf"], [(1, 5), (1, 5), (3, None)])
    expected = [("x||a", "malformed"), ("01||b", "duplicate"), ("2||b", "duplicate")]
    expected += [
        (record, "orphaned") for record in ["6|2|", "2|139", *orphan_chain.split()]
    ]
    assert_rows_equal(rejects_df.select("record", "fault"), expected)
