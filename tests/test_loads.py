"""Test the output of the load jobs and that reruns are idempotent, even after an interruption."""

import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmill.operators.constraints import ConstraintViolation
from starmill.plans import medals, operational, people, products, quality, sales
from starmill.plans.medals.wins import MedalStaging
from starmill.schema import Field, Table
from starmill.sources import catalog
from starmill.sources.tables import Sources
from tests.support.compare import assert_rows_equal
from tests.support.tables import add_rows


def test_incremental_load_picks_up_late_arriving_order_lines(
    spark, tmp_path, warehouse
):
    header = {
        "salesorderid": 7,
        "orderdate": datetime.datetime(2014, 5, 1),
        "salesreasons": [3, None, 3],
    }
    data_dir = add_rows(tmp_path, "order_headers", [header])
    for line_id, discount in enumerate(["0.1", "0.3"]):
        detail = {
            "salesorderdetailid": line_id,
            "salesorderid": 7,
            "unitpricediscount": Decimal(discount),
        }
        add_rows(tmp_path, "order_details", [detail])
        reasons_df = sales.sales_reason_load(spark, data_dir, warehouse.folder.root)
        enriched_df = sales.order_enrichment_load(
            spark, data_dir, warehouse.folder.root
        )
    assert_rows_equal(reasons_df, [("SO7", 1, 3, 2), ("SO7", 2, 3, 3)])
    assert_rows_equal(
        enriched_df, [("SO7", 1, 0.1, None, 0, 2), ("SO7", 2, 0.2, None, 0, 3)]
    )


def test_every_medal_is_in_fact_table_or_quarantined(spark, odd_data, warehouse):
    fact_df = medals.medal_star_build(spark, odd_data, warehouse.folder.root)
    stored_ids_df = fact_df.select("medal_id").union(
        warehouse.read("rejected_medals").select("medal_id")
    )
    assert_rows_equal(
        stored_ids_df,
        Sources(spark, odd_data)["medal_results"].select("medal_id").collect(),
    )


@pytest.mark.parametrize(
    "load",
    [medals.medal_star_build, medals.medal_star_increment],
    ids=lambda job: job.__name__,
)
def test_reports_from_stored_star_schema_match_staging(
    spark, odd_data, warehouse, load
):
    load(spark, odd_data, warehouse.folder.root)
    for report in (
        medals.cube_level_catalog,
        medals.cube_scoped_measures,
        medals.hosting_impact,
    ):
        assert_rows_equal(
            report(spark, warehouse.folder.root), report(spark, odd_data).collect()
        )


def test_placeholder_athlete_retains_medals_missing_athlete_name(spark, odd_data):
    staging = MedalStaging.read(spark, odd_data)
    missing_name_only_df = staging.rejects().where(
        "NOT (no_country OR no_event OR no_games OR no_medal_type)"
    )
    placeholder_wins_df = (
        staging.with_placeholder_athlete()
        .wins()
        .where("athlete_full_name = 'Team Event'")
    )
    assert_rows_equal(
        placeholder_wins_df.select("medal_id"),
        missing_name_only_df.select("medal_id").collect(),
    )


def test_order_header_and_lines_are_accepted_or_quarantined_together(
    spark, medium_data, warehouse
):
    outcomes_df = quality.validated_order_load(
        spark, medium_data, warehouse.folder.root
    )
    outcome_by_order = dict(outcomes_df.drop("line_count").collect())
    for table in ("order_headers", "order_details"):
        rows = [
            (*row, outcome_by_order[row.salesorderid])
            for row in Sources(spark, medium_data)[table].collect()
        ]
        assert_rows_equal(
            warehouse.read(table), [row[:-1] for row in rows if row[-1] == "accepted"]
        )
        assert_rows_equal(
            warehouse.read(f"rejected_{table}"),
            [row for row in rows if row[-1] != "accepted"],
        )


def test_unknown_cultures_are_quarantined_or_fail_before_writing(
    spark, medium_data, warehouse
):
    with pytest.raises(ConstraintViolation):
        products.check_culture_mapping(spark, medium_data, strict=True)
    with pytest.raises(ConstraintViolation):
        products.product_description_load(
            spark, medium_data, warehouse.folder.root, strict=True
        )
    assert not Path(warehouse.folder.root).exists()
    products.product_description_load(spark, medium_data, warehouse.folder.root)
    unmapped_rows = products.check_culture_mapping(spark, medium_data).collect()
    assert_rows_equal(
        warehouse.read("unmapped_descriptions").drop("description"), unmapped_rows
    )


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        (people.sorted_table_copy, "persons_sorted", ["sort_position"]),
        (people.state_country_view, "states", ["stateprovince", "country"]),
        (
            products.product_description_refresh,
            "product_descriptions",
            ["cultureid", "productid"],
        ),
    ],
)
def test_table_is_sorted_within_and_across_files(
    spark, medium_data, warehouse, many_partitions, job, table, key
):
    job(spark, medium_data, warehouse.folder.root)
    part_files = sorted(Path(warehouse.folders(table)[0]).glob("part-*"))
    stored_keys = [
        tuple(row.values())
        for path in part_files
        for row in pq.read_table(path, columns=key).to_pylist()
    ]
    assert len(part_files) > 1 and stored_keys == sorted(stored_keys)


def test_territory_update_changes_one_column_and_is_idempotent(
    spark, medium_data, warehouse, tmp_path
):
    sources = Sources(spark, medium_data)
    changes_df = people.customer_territory_update(
        spark, medium_data, warehouse.folder.root
    )
    stored_df = warehouse.read("persons")
    assert_rows_equal(
        stored_df.drop("territoryid"), sources["persons"].drop("territoryid").collect()
    )
    assert_rows_equal(
        stored_df.select("businessentityid", "territoryid"),
        [(row[0], row[2]) for row in changes_df.collect()],
    )
    stored_df.write.parquet(f"{tmp_path}/persons.parquet")
    sources["order_headers"].write.parquet(f"{tmp_path}/order_headers.parquet")
    assert (
        people.customer_territory_update(spark, str(tmp_path))
        .where("NOT old_territoryid <=> territoryid")
        .isEmpty()
    )


def test_operational_schema_install_adds_comments_and_preserves_data(spark, small_data):
    operational.operational_schema_install(spark, small_data)
    persons = Sources(spark, small_data)["persons"].collect()
    assert_rows_equal(
        spark.table("pe.p"), [(row.businessentityid, *row) for row in persons]
    )
    assert (
        spark.catalog.getTable("sales.order_details").description
        == "One row per order line."
    )
    assert all(
        column.description
        for column in spark.catalog.listColumns("sales.order_details")
    )


def test_register_table_does_not_drop_managed_table(spark, warehouse):
    catalog.create_schema(warehouse, "guarded", "Holds a managed table.")
    spark.range(3).write.saveAsTable("guarded.numbers")
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_table(
            warehouse, "guarded", Table("numbers", [Field("id", "bigint")])
        )
    assert spark.table("guarded.numbers").count() == 3


def test_load_declared_tables_fills_defaults_and_rejects_duplicate_keys(
    spark, warehouse
):
    table = Table(
        "t", [Field("id", "int"), Field("state", default="'new'")], primary_key=["id"]
    )
    assert_rows_equal(
        catalog.load_declared_tables(warehouse, [table], {"t": spark.range(1)})["t"],
        [(0, "new")],
    )
    with pytest.raises(ConstraintViolation, match=r"unique\(id\)"):
        catalog.load_declared_tables(
            warehouse, [table], {"t": spark.range(2).selectExpr("5 AS id")}
        )
    assert_rows_equal(warehouse.read("t"), [(0, "new")])
