"""Test publishing, appending to, upserting into and refreshing warehouse tables."""

import pytest
from pyspark.sql.functions import raise_error

from starmill.operators.constraints import ConstraintViolation
from starmill.operators.loading import (
    MergeOnReadTable,
    MaterializedView,
    append_new_rows,
    extend_dimension,
)
from starmill.operators.pruning import MAX_RANGES, build_pruning_filter
from starmill.schema import Field, Table
from starmill.sources import catalog
from starmill.sources import warehouse as warehouses
from starmill.sources.folders import Folder
from starmill.sources.warehouse import Warehouse
from tests.support.compare import assert_rows_equal


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.folder.root)


def test_table_can_be_replaced_from_itself(spark, warehouse):
    original_df = warehouse.replace("t", spark.range(2))
    warehouse.replace("t", original_df.selectExpr("string(id + 5) AS text"))
    assert_rows_equal(reopen_warehouse(warehouse).read("t"), [("5",), ("6",)])
    assert_rows_equal(original_df, [(0,), (1,)])
    assert len(warehouse.unused_folders("t")) == 1


def test_append_matches_columns_by_name(spark, warehouse):
    warehouse.append("t", spark.sql("SELECT 1L AS a, 'x' AS b"))
    warehouse.append("t", spark.sql("SELECT 'y' AS b, 2 AS a"))
    assert_rows_equal(reopen_warehouse(warehouse).read("t"), [(1, "x"), (2, "y")])
    assert_rows_equal(warehouse.compact("t"), [(1, "x"), (2, "y")])
    assert len(warehouse.folders("t")) == 1
    with pytest.raises(ValueError, match="columns"):
        warehouse.append("t", spark.sql("SELECT 3 AS a"))


def test_load_commits_writes_atomically(spark, warehouse):
    with warehouse.load():
        warehouse.replace_all({"a": spark.range(1), "b": spark.range(2)})
        warehouse.append("a", warehouse.read("b"))
        with pytest.raises(LookupError):
            reopen_warehouse(warehouse).read("a")
    assert reopen_warehouse(warehouse).read("a").count() == 3


def test_failed_load_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.replace("a", spark.range(1))
    failing_df = spark.range(1).select(
        raise_error("made-up failure").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace_all({"a": spark.range(9), "b": failing_df})
    assert_rows_equal(warehouse.read("a"), [(0,)])
    assert not warehouse.exists("b")


def test_append_new_rows_skips_existing_keys(spark, warehouse):
    append_new_rows(warehouse, "t", spark.range(5), ["id"])
    batch_df = spark.range(3, 7)
    assert_rows_equal(
        append_new_rows(warehouse, "t", batch_df, ["id"], cluster_by="id"), [(5,), (6,)]
    )
    assert warehouse.read("t").count() == 7


def test_dimension_surrogate_keys_are_sequential_and_stable(spark, warehouse):
    for names in (["m", None, "m"], ["z", "a", "m", None], ["a"]):
        members_df = spark.createDataFrame([(name,) for name in names], "name string")
        keyed_df = extend_dimension(warehouse, "dim", members_df, "key")
    assert_rows_equal(keyed_df, [(3, "a")])
    assert_rows_equal(warehouse.read("dim"), [(1, "m"), (2, None), (3, "a"), (4, "z")])


@pytest.mark.parametrize(
    ("merge_share", "per_merge", "folders"), [(0, 9, 1), (99, 9, 4), (99, 3, 2)]
)
def test_upsert_keeps_latest_version_regardless_of_compaction(
    spark, warehouse, monkeypatch, merge_share, per_merge, folders
):
    monkeypatch.setattr(warehouses, "FOLDERS_PER_MERGE", per_merge)
    table = MergeOnReadTable(
        warehouse, "t", ["key"], ["version"], merge_share, cluster_by="key"
    )
    for batch in (
        [("a", 2), ("a", 1), ("b", 1)],
        [("a", 1), ("c", 1)],
        [("b", 3)],
        [("b", 3), ("b", 2)],
    ):
        table.upsert(spark.createDataFrame(batch, "key string, version int"))
    assert_rows_equal(table.read(), [("a", 2), ("b", 3), ("c", 1)])
    assert_rows_equal(table.read(matching=spark.sql("SELECT 'b' AS key")), [("b", 3)])
    assert len(warehouse.folders("t")) == folders


def test_view_is_stale_until_refreshed_and_unchanged_by_failed_refresh(
    spark, warehouse
):
    view = MaterializedView(warehouse, "view", ["id"], lambda: warehouse.read("source"))
    warehouse.append("source", spark.range(2))
    view.refresh()
    warehouse.append("source", spark.range(2, 3))
    assert view.read().count() == 2
    assert view.refresh().count() == 3
    warehouse.append("source", spark.range(1))
    with pytest.raises(ConstraintViolation):
        view.refresh()
    assert_rows_equal(view.read(), [(0,), (1,), (2,)])


def test_partitioned_table_supports_appends(spark, warehouse):
    warehouse.replace(
        "t", spark.sql("SELECT 2013 AS year, 'a' AS name"), partition_by=["year"]
    )
    reopen_warehouse(warehouse).append(
        "t", spark.sql("SELECT 2014 AS year, 'b' AS name")
    )
    assert_rows_equal(reopen_warehouse(warehouse).read("t"), [("a", 2013), ("b", 2014)])


def test_register_table_includes_all_loads_and_updates_on_reregistration(
    spark, warehouse
):
    table = Table("t", [Field("name"), Field("year", "int")], partition_by=["year"])
    catalog.create_schema(warehouse, "grown", "Holds a table of several loads.")
    warehouse.replace(
        "t", spark.sql("SELECT 2013 AS year, 'a' AS name"), partition_by=["year"]
    )
    warehouse.append("t", spark.sql("SELECT 2014 AS year, 'b' AS name"))
    assert_rows_equal(
        spark.table(catalog.register_table(warehouse, "grown", table)),
        [("a", 2013), ("b", 2014)],
    )
    warehouse.replace("t", warehouse.read("t").limit(0), partition_by=["year"])
    assert_rows_equal(
        spark.table(
            catalog.register_table(reopen_warehouse(warehouse), "grown", table)
        ),
        [],
    )
    assert spark.sql("SHOW TABLES IN grown_parts").where("NOT isTemporary").count() == 1


def test_small_appends_keep_folder_count_and_listing_size_bounded(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouses, "FOLDERS_PER_MERGE", 3)
    monkeypatch.setattr(warehouses, "WRITES_PER_SHELF", 4)
    warehouse.append("t", spark.range(100, 50_000))
    (backfill_folder,) = warehouse.folders("t")
    for i in range(30):
        warehouse.append("t", spark.range(i, i + 1, numPartitions=1))
        assert len(warehouse.folders("t")) <= 2 + (i + 1).bit_length()
    assert warehouse.folders("t")[0] == backfill_folder
    assert_rows_equal(
        reopen_warehouse(warehouse).read("t").where("id < 100"),
        [(i,) for i in range(30)],
    )

    listings, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *args, **kwargs: listings.append(original_names(*args, **kwargs))
        or listings[-1],
    )
    reopen_warehouse(warehouse).folders("t")
    assert (
        sum(name[0].isdigit() for listing in listings for name in listing)
        <= 4 * len(warehouse.folders("t"))
        < 30
    )


@pytest.mark.parametrize(
    "value",
    [
        "id",
        "id * 0.5",
        "concat('it''s \\\\é', 100000 + id)",
        "date'1990-01-01' + int(id)",
        "timestamp_seconds(id)",
    ],
)
def test_late_row_does_not_widen_pruning_range(spark, value):
    table_df = spark.range(-1, 30_000).selectExpr(
        "id", f"if(id < 0, NULL, {value}) AS value"
    )
    batch_df = table_df.where("id IN (-1, 7) OR id >= 29900")
    assert_rows_equal(
        table_df.where(build_pruning_filter(batch_df, "value")), batch_df.collect()
    )
    sparse_df = table_df.where(f"id % {30_000 // (3 * MAX_RANGES)} = 0")
    assert (
        sparse_df.where(build_pruning_filter(sparse_df, "value")).count()
        == sparse_df.count()
    )
    assert table_df.where(build_pruning_filter(batch_df.limit(0), "value")).isEmpty()
