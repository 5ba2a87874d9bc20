"""Edge-case tests for the column functions."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr

from starmill.functions import cleaning, dates
from starmill.functions.parsing import (
    UTF8,
    UTF16LE,
    WINDOWS_1252,
    decode,
    safe_cast_sql,
)
from starmill.schema import LOCAL_TIME, MONEY, UUID, sql_text


def assert_function_outputs(spark, data_type, function, expected):
    df = spark.createDataFrame([(value,) for value in expected], f"x {data_type}")
    assert [row[0] for row in df.select(function(col("x"))).collect()] == list(
        expected.values()
    )


def test_recode_nullifies_keeps_or_replaces_unmapped_values(spark):
    assert_function_outputs(
        spark,
        "string",
        lambda x: cleaning.recode(x, {"a": "A"}),
        {"a": "A", "b": None, None: None},
    )
    assert_function_outputs(
        spark,
        "string",
        lambda x: cleaning.recode(x, {"a": "A"}, x),
        {"a": "A", "b": "b", None: None},
    )
    assert_function_outputs(
        spark,
        "string",
        lambda x: cleaning.recode(x, {"a": None, "c": "C"}, "?"),
        {"a": None, None: "?"},
    )


def test_nullify_matching_strip_and_flag(spark):
    assert_function_outputs(
        spark,
        "string",
        lambda x: cleaning.nullify_matching(x, "^- "),
        {"- -": None, "-x": "-x", None: None},
    )
    assert_function_outputs(
        spark, "string", cleaning.strip, {"\t a b\r\n": "a b", " ": "", None: None}
    )
    assert_function_outputs(
        spark, "int", lambda x: cleaning.flag(x > 1), {1: 0, 2: 1, None: 0}
    )


def test_bin_upper_bounds_are_inclusive(spark):
    expected = {1: "low", 2: "middle", 5: "middle", 6: "high", None: None}
    assert_function_outputs(
        spark,
        "int",
        lambda x: cleaning.bin_by_upper_bounds(x, [1, 5], ["low", "middle", "high"]),
        expected,
    )


def test_converts_dates_to_and_from_date_keys(spark):
    leap_day = datetime.date(2024, 2, 29)
    assert_function_outputs(
        spark, "date", dates.date_key, {leap_day: 20240229, None: None}
    )
    invalid_keys = dict.fromkeys(
        [20230229, 20241301, 20240100, 240229, -20240229, 2147483647, None]
    )
    assert_function_outputs(
        spark, "int", dates.date_of_key, {20240229: leap_day, **invalid_keys}
    )


def test_fiscal_year_starts_in_july(spark):
    june = datetime.datetime(2013, 6, 30, 23, 59, 59)
    july = datetime.datetime(2013, 7, 1)
    assert_function_outputs(
        spark, LOCAL_TIME, dates.fiscal_year, {june: 2013, july: 2014}
    )
    assert_function_outputs(spark, LOCAL_TIME, dates.fiscal_quarter, {june: 4, july: 1})
    assert_function_outputs(
        spark,
        LOCAL_TIME,
        lambda x: dates.in_fiscal_year(x, 2014),
        {june: False, july: True},
    )


def test_age_increments_on_birthday(spark):
    ages = {datetime.date(2000, 2, 28): 15, datetime.date(2000, 2, 29): 14, None: None}
    assert_function_outputs(
        spark, "date", lambda x: dates.age_on(x, datetime.date(2015, 2, 28)), ages
    )


def test_durations_ignore_daylight_saving_and_truncate_toward_zero(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    start = datetime.datetime(2014, 3, 9)
    seconds = {
        start + datetime.timedelta(seconds=offset): int(offset)
        for offset in (86400, 9000, 1.9, -1.9)
    }
    assert_function_outputs(
        spark,
        LOCAL_TIME,
        lambda x: dates.seconds_between(dates.start_of_day(start.date()), x),
        seconds,
    )


# Synthetic values; those that map to None are intentionally invalid.
@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        ("int", {"-7": -7, "007": 7, "1.0": None, "2147483648": None, "n/a": None}),
        ("double", {"0.5": 0.5, "1e3": 1000.0, "NaN": None, "1f": None}),
        (MONEY, {"1.23455": Decimal("1.2346"), "1,5": None, "1" * 16: None}),
        ("boolean", {"1": True, "false": False, "yes": None}),
        (
            "date",
            {
                "2003-09-01Z": datetime.date(2003, 9, 1),
                "2003": None,
                "2003-02-30": None,
                "2003-09-01 x": None,
            },
        ),
        (
            LOCAL_TIME,
            {
                "2013-03-15 07:53:50.1": datetime.datetime(
                    2013, 3, 15, 7, 53, 50, 100000
                ),
                "2013": None,
            },
        ),
        ("binary", {"0aFF": b"\x0a\xff", r"\x0a": b"\x0a", "abc": None, "zz": None}),
        (
            UUID,
            {
                "{ABCDEF00-0000-0000-0000-000000000001}": "abcdef00-0000-0000-0000-000000000001",
                "{abc}": None,
            },
        ),
    ],
)
def test_safe_cast_parses_strictly(spark, data_type, expected):
    assert_function_outputs(
        spark,
        "string",
        lambda _: expr(safe_cast_sql("x", data_type)),
        {**expected, None: None},
    )


def test_decode_handles_encodings_boms_and_truncated_input(spark):
    cp1252_text = bytes(range(256)).decode("cp1252", "ignore")
    assert_function_outputs(
        spark,
        "binary",
        lambda x: decode(x, WINDOWS_1252),
        {cp1252_text.encode("cp1252"): cp1252_text, b"": ""},
    )
    assert_function_outputs(
        spark,
        "binary",
        lambda x: decode(x, UTF8),
        {"é".encode("utf-8-sig"): "é", b"a": "a", b"": ""},
    )
    encoded = "a𠀋".encode("utf-16")
    truncated = {encoded[:-num_bytes]: "a" for num_bytes in (1, 2, 3)}
    assert_function_outputs(
        spark,
        "binary",
        lambda x: decode(x, UTF16LE),
        {encoded: "a𠀋", encoded[:2]: "", **truncated},
    )


@pytest.mark.parametrize(
    "text",
    ["it's", "back\\slash\\", "${system:user.name}", "{braces}", "a\nb", "100%_"],
)
def test_sql_literal_round_trips_special_characters(spark, text):
    assert spark.range(1).selectExpr(sql_text(text)).first()[0] == text
