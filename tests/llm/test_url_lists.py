"""Tests for point-in-time URL list matching, checked against a per-capture replay. All URLs are fictitious."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from starmill.llm.url_lists import ACTIONS, apply_url_lists, build_validity_intervals
from tests.llm.corpus import make_df
from tests.support.compare import assert_rows_equal

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
CAPTURE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "fetched_at": TIMESTAMP_TYPE}
)
LIST_ENTRY_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["list_name", "pattern", "action"], pa.string()),
        "effective_at": TIMESTAMP_TYPE,
        "expires_at": TIMESTAMP_TYPE,
    }
)


def day(offset):
    return datetime(1969, 12, 1, tzinfo=timezone.utc) + timedelta(days=offset)


def find_matching_entry(entries, url, fetched_at):
    host, *path = url.split("/")
    latest = {}
    for list_name, pattern, action, effective_at, expires_at in entries:
        pattern_host, *pattern_path = pattern.split("/")
        if (
            f".{host}".endswith(f".{pattern_host}")
            and path[: len(pattern_path)] == pattern_path
            and effective_at <= fetched_at
        ):
            entry = (
                effective_at,
                ACTIONS.index(action),
                expires_at or day(10**5),
                pattern_host.count("."),
                len(pattern_path),
            )
            latest[list_name, pattern] = max(
                latest.get((list_name, pattern), entry), entry
            )
    active = [
        (host_depth, path_depth, ACTIONS[action_rank], *entry_key)
        for entry_key, (
            _,
            action_rank,
            expires_at,
            host_depth,
            path_depth,
        ) in latest.items()
        if action_rank and fetched_at < expires_at
    ]
    return max(active)[2:] if active else (None, None, None)


@pytest.mark.parametrize("period_days", [1, 7, 1000])
def test_apply_url_lists_matches_reference(spark, period_days):
    rng = random.Random(period_days)
    hosts = ["a.test", "www.a.test", "m.www.a.test", "ba.test", "b.test"]
    urls = [host + path for host in hosts for path in ("", "/x", "/x/y", "/xy")]
    entries = []
    for _ in range(70):
        effective_day = rng.randrange(60)
        expires_at = rng.choice([None, day(effective_day + rng.randrange(-1, 20))])
        entries.append(
            (
                *map(rng.choice, ["pq", ["test", *urls], ACTIONS]),
                day(effective_day),
                expires_at,
            )
        )
    captures = [(n, rng.choice(urls), day(rng.randrange(-5, 90))) for n in range(500)]
    result_df = apply_url_lists(
        make_df(
            spark,
            [(n, f"https://{url}", fetched_at) for n, url, fetched_at in captures],
            CAPTURE_SCHEMA,
        ),
        make_df(spark, entries + entries[:9], LIST_ENTRY_SCHEMA),
        period_days=period_days,
    )
    matches = [
        (n, *find_matching_entry(entries, url, fetched_at))
        for n, url, fetched_at in captures
    ]
    expected = [(*row, row[1] == "block") for row in matches]
    assert_rows_equal(
        result_df.select("page_id", "action", "list_name", "pattern", "blocked"),
        expected,
    )


def test_handles_skewed_host_with_frequent_list_updates(spark):
    entries_df = spark.range(200_000).selectExpr(
        "'p' AS list_name",
        "'busy.test' AS pattern",
        "if(id % 2 = 0, 'block', 'remove') AS action",
        "timestamp_seconds(id * 60) AS effective_at",
    )
    captures_df = spark.range(300_000).selectExpr(
        "id AS page_id",
        "'https://www.busy.test/' AS url",
        "timestamp_seconds(id * 40) AS fetched_at",
    )
    result_df = apply_url_lists(captures_df, entries_df, period_days=30)
    assert_rows_equal(
        result_df.groupBy(expr("blocked = (page_id * 40 DIV 60 % 2 = 0)")).count(),
        [(True, 300_000)],
    )


def test_normalizes_urls_before_matching(spark):
    entries_df = make_df(
        spark,
        [("p", "HTTP://Bad.Test./ads/", " Block "), ("p", "[::1]", "block")],
        LIST_ENTRY_SCHEMA,
    )
    blocked = [
        "bad.test/ads",
        " https://u:p@WWW.BAD.test.:8080//ads/1?q#f",
        "//bad.test/ads?x",
        "http://[::1]:80/",
    ]
    allowed = [
        "https://bad.test/Ads",
        "https://bad.test@ok.test/ads",
        "ok.test/?u=@bad.test/ads",
        "",
        "::",
        None,
    ]
    allowed.append("https://" + "a." * 50_000 + "test" + "/b" * 50_000)
    captures_df = make_df(
        spark,
        [(n, url, day(0)) for n, url in enumerate(blocked + allowed)],
        CAPTURE_SCHEMA,
    )
    assert_rows_equal(
        apply_url_lists(captures_df, entries_df).select("url", "blocked"),
        [(u, u in blocked) for u in blocked + allowed],
    )


def test_handles_null_timestamps_duplicate_rows_and_column_name_collisions(spark):
    entries = [
        (None, "always.test", "block"),
        ("p", "once.test", "block", day(1)),
        ("p", "once.test", "remove", day(5)),
        ("p", "lately.test", "block", day(9)),
        ("p", None, "block", day(1)),
        ("p", "once.test", None, day(2)),
    ]
    entries = make_df(spark, entries, LIST_ENTRY_SCHEMA).drop("expires_at")
    assert build_validity_intervals(entries).count() == 3
    rows = [
        (None, "always.test", day(-900)),
        (1, "once.test", None),
        (1, "lately.test", None),
    ]
    rows += [(2, "once.test", day(1))] * 2 + [(2, "once.test", day(5))]
    captures_df = make_df(spark, rows, CAPTURE_SCHEMA).selectExpr(
        "*", "7 AS blocked", "7 AS key", "7 AS _key", "7 AS period"
    )
    result_df = apply_url_lists(captures_df, entries).select(
        "page_id", "blocked", "key", "_key", "period"
    )
    expected = [(None, True), (1, False), (1, True), (2, True), (2, True), (2, False)]
    assert_rows_equal(result_df, [(*row, 7, 7, 7) for row in expected])
    assert apply_url_lists(captures_df.limit(0), entries).count() == 0
    assert_rows_equal(
        apply_url_lists(captures_df, entries.limit(0)).select("blocked"), [(False,)] * 6
    )
