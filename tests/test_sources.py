"""Tests for delimited file readers, CSV exports and the shared scratch directory."""

import csv
import datetime
import io
import logging
import random
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from starmill.schema import Field, Table, text_fields
from starmill.scratch import get_scratch_dir
from starmill.sources import delimited
from starmill.sources.csv_exports import export_csv, read_export
from tests.support.compare import assert_rows_equal

# Synthetic values that tend to break delimited formats.
EDGE_CASE_STRINGS = [
    "",
    " ",
    " x ",
    "a,b",
    "a|b",
    '"',
    '""',
    'q"q',
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    '\\"',
    "#c",
    "é𠀋",
    "null",
]


def create_files_df(spark, *contents):
    rows = [
        (f"file-{index}", content.encode()) for index, content in enumerate(contents)
    ]
    return spark.createDataFrame(rows, "file_path string, file_bytes binary")


@pytest.mark.parametrize("separator", [",", "|", "\t"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_from_csv_writer_is_parsed_across_partitions(
    spark, many_partitions, separator, line_end
):
    rng, buffer = random.Random(4), io.StringIO()
    records = [
        rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(1, 5))
        for _ in range(3 * delimited.RECORDS_PER_BLOCK)
    ]
    csv.writer(buffer, delimiter=separator, lineterminator=line_end).writerows(
        [["a", "b,\n"], *records]
    )
    files_df = create_files_df(spark, buffer.getvalue().removesuffix(line_end))
    parsed_df = delimited.read_fields(
        files_df, delimited.Dialect(separator, header=True), in_file_order=True
    )
    rows = parsed_df.select(
        "record_no", "fields", "header", spark_partition_id()
    ).collect()
    assert [row[:3] for row in rows] == [
        (n, fields, ["a", "b,\n"]) for n, fields in enumerate(records, start=1)
    ]
    assert len({row[3] for row in rows}) > 1


def test_parses_unbalanced_quotes_blank_lines_and_large_fields(spark):
    large_field = 'x"\n' * 200_000
    files_df = create_files_df(
        spark,
        'a"b,c\n\n5",d\n"open,e\nf\n',
        "",
        '"' + large_field.replace('"', '""') + '"',
    )
    fields = [
        row.fields
        for row in delimited.read_fields(
            files_df, delimited.Dialect(), in_file_order=True
        ).collect()
    ]
    assert fields == [
        ['a"b', "c"],
        [""],
        ['5"', "d"],
        ['"open', "e"],
        ["f"],
        [large_field],
    ]


def test_read_cells_maps_values_by_per_file_header(spark):
    cells_df = delimited.read_cells(
        create_files_df(spark, "a,b\n1,\n", "b,a\n2,3\n", "a,b\n"),
        delimited.Dialect(header=True),
    )
    assert [dict(row.cells) for row in cells_df.collect()] == [
        {"a": "1", "b": None},
        {"a": "3", "b": "2"},
    ]


def test_read_folder_ingests_files_recursively(spark, tmp_path):
    (tmp_path / "later").mkdir()
    (tmp_path / "a.csv").write_text("1,x\n2,too long\n")
    (tmp_path / "later" / "b.csv").write_text("3,y")
    fields = [Field("id", "int"), Field("name", max_length=3)]
    records_df = delimited.read_records(
        delimited.read_folder(spark, str(tmp_path)), fields, delimited.Dialect()
    )
    assert_rows_equal(
        delimited.filter_accepted(records_df).select("id", "name"), [(1, "x"), (3, "y")]
    )
    assert_rows_equal(
        delimited.filter_rejected(records_df).select("record", "reject_reason"),
        [("2,too long", "overlong name")],
    )


def test_split_read_matches_whole_file_read(spark, tmp_path, configure):
    for name, count in {"a": 3000, "b": 7, "c": 0}.items():
        lines = (f'{n},"{name},{n}"' if n % 50 else "" for n in range(count))
        (tmp_path / name).write_text("\r\n".join(["id,name", *lines]))
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    fields = [Field("id", "int"), Field("name")]
    dialect = delimited.Dialect(header=True)
    split_df = delimited.read_large_files(spark, str(tmp_path), fields, dialect)
    whole_file_df = delimited.read_records(
        delimited.read_folder(spark, str(tmp_path)), fields, dialect
    )
    assert_rows_equal(split_df, whole_file_df.drop("delivered_at").collect())
    assert split_df.select(spark_partition_id()).distinct().count() > 8


def test_csv_export_round_trips_all_values(spark, warehouse):
    timestamp = datetime.datetime(2014, 3, 9, 2, 30, 0, 123456)
    rows = [
        (text, Decimal("-0.0001"), timestamp, text) for text in EDGE_CASE_STRINGS
    ] + [(None, None, None, None)]
    df = spark.createDataFrame(
        rows, "a string, b decimal(19,4), c timestamp_ntz, d string"
    )
    export_csv(warehouse, "values", df.limit(1))
    export_csv(warehouse, "values", df)
    assert_rows_equal(read_export(warehouse, "values", df.schema), rows)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_scratch_dir(configured_session) == "hdfs:///shared"


def test_invalid_utf8_records_are_quarantined(spark, tmp_path):
    # File "a" deliberately has two Latin-1 names. File "b" has a validly encoded replacement character (U+FFFD).
    (tmp_path / "a").write_bytes(b"Jos\xe9\nJos\xe8\nJos\xc3\xa9\n")
    (tmp_path / "b").write_text("\ufffd\n")
    fields = text_fields("name")
    dialect = delimited.Dialect()
    whole_file_df = delimited.read_records(
        delimited.read_folder(spark, str(tmp_path)), fields, dialect
    )
    for records_df in (
        whole_file_df,
        delimited.read_large_files(spark, str(tmp_path), fields, dialect),
    ):
        assert_rows_equal(
            delimited.filter_accepted(records_df).select("name"),
            [("José",), ("\ufffd",)],
        )
        rejects_df = delimited.filter_rejected(records_df).select(
            "record_no", "reject_reason"
        )
        assert_rows_equal(rejects_df, [(1, "invalid UTF-8"), (2, "invalid UTF-8")])


def test_out_of_range_numbers_are_rejected_as_unparsable(spark):
    fields = [Field("wide", "double"), Field("narrow", "float")]
    records_df = delimited.read_records(
        create_files_df(spark, "1e400,1\n1,-1e39\n1e300,2"), fields, delimited.Dialect()
    )
    assert_rows_equal(
        records_df.select("reject_reason"),
        [("unparsable wide",), ("unparsable narrow",), (None,)],
    )
