"""Point-in-time filtering of captures against the URL blocklists and allowlists in effect at fetch time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    first,
    floor,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    trim,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from starmill.llm.frames import (
    join_on_key,
    explode_salt_buckets,
    salted_join,
    composite_key,
    salt_bucket,
    collect_salt_buckets,
)
from starmill.scratch import stash

# Supported actions in ascending order of precedence, which breaks ties between entries with the same timestamp.
ACTIONS = ["remove", "allow", "block"]

_ENTRY_COLUMNS = ["action", "list_name", "pattern", "valid_from", "valid_to"]
_BUCKET_KEY = ["pattern", "period"]

_SCHEME_AND_USER_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
_HOST_AND_PATH_PATTERN = (
    _SCHEME_AND_USER_PATTERN + r"(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"
)


def build_validity_intervals(entries: DataFrame, period_days: int = 7) -> DataFrame:
    """Convert list entries to rows of ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to``.

    ``entries`` has ``list_name``, ``pattern``, ``action`` (one of ``ACTIONS``), ``effective_at`` and optionally
    ``expires_at``. A pattern is a host, which also matches its subdomains, plus an optional path prefix. An
    entry is valid from ``effective_at`` until it expires or is superseded by the same list's next entry for the
    pattern. ``valid_to`` is exclusive, and null if open-ended. A null ``effective_at`` means no lower bound.
    Entries are deduplicated, and those without a host or a known action are dropped. ``period_days`` only
    controls how long histories are partitioned across tasks.
    """
    expires_at = col("expires_at") if "expires_at" in entries.columns else lit(None)
    normalized_entries = entries.select(
        "list_name",
        _build_url_pattern(
            _extract_host_labels("pattern"), _extract_path_segments("pattern")
        ).alias("pattern"),
        col("effective_at").cast("timestamp").alias("valid_from"),
        array_position(lit(ACTIONS), lower(trim("action")))
        .cast("int")
        .alias("strictness"),
        expires_at.cast("timestamp").alias("expires_at"),
    ).where((col("strictness") > 0) & col("pattern").rlike("^[^/]"))
    strictest_entry = F.max(struct("strictness", isnull("expires_at"), "expires_at"))
    changes = normalized_entries.groupBy("list_name", "pattern", "valid_from").agg(
        strictest_entry.alias("entry")
    )
    intervals = _with_next_change(changes, period_days).select(
        "list_name",
        "pattern",
        element_at(lit(ACTIONS), col("entry.strictness")).alias("action"),
        "valid_from",
        least("next_change", "entry.expires_at").alias("valid_to"),
    )
    return intervals.where(
        (col("action") != "remove")
        & _true_if_unbounded(col("valid_from") < col("valid_to"))
    )


def apply_url_lists(
    captures: DataFrame,
    entries: DataFrame,
    capture_id: str = "page_id",
    period_days: int = 7,
) -> DataFrame:
    """Match each capture's ``url`` against the entries valid at ``fetched_at`` (see ``build_validity_intervals``).

    Adds ``blocked`` and the best match's ``action``, ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``,
    which are null if nothing matches. Precedence is longest host, then longest path, then block over allow, then
    the list name that sorts last. Matching ignores scheme, user, port, query, fragment and the host's case.

    A null URL or one without a host matches nothing. A capture with a null timestamp only matches open-ended
    entries. All input rows are preserved, including duplicates.

    The as-of join sorts captures and entries together, partitioned by pattern and ``period_days`` time bucket and
    salted by capture. This spreads a hot host across tasks and avoids cross joining its captures and entries.
    """
    intervals = stash(build_validity_intervals(entries, period_days))
    pattern_depths = [
        size(_extract_host_labels("pattern")),
        size(_extract_path_segments("pattern")),
    ]
    min_labels, max_labels, max_segments = intervals.agg(
        F.min(pattern_depths[0]), *map(F.max, pattern_depths)
    ).first()

    capture_key = composite_key(capture_id, xxhash64("url"), "fetched_at")
    fetched_at = col("fetched_at").cast("timestamp")
    parsed_urls = captures.select(
        capture_key.alias("key"),
        fetched_at.alias("at"),
        _extract_host_labels("url").alias("labels"),
        _extract_path_segments("url").alias("segments"),
    )
    probes = (
        parsed_urls.withColumn(
            "n_labels", _explode_depths("labels", min_labels or 1, max_labels or 0)
        )
        .withColumn("n_segments", _explode_depths("segments", 0, max_segments or 0))
        .select(
            "key",
            "at",
            _build_url_pattern(
                F.slice("labels", -col("n_labels"), "n_labels"),
                F.slice("segments", 1, "n_segments"),
            ),
            coalesce(_time_bucket("at", period_days), lit(2**63 - 1)).alias("period"),
        )
    )

    buckets = probes.groupBy(*_BUCKET_KEY).agg(collect_salt_buckets("key"))
    active_entries = _as_of_join(
        probes, stash(_join_overlapping_intervals(buckets, intervals, period_days))
    )
    best_matches = active_entries.groupBy("key").agg(
        F.max(struct(*pattern_depths, *_ENTRY_COLUMNS)).alias("entry")
    )
    annotated_captures = join_on_key(
        captures,
        capture_key,
        best_matches.select("key", *(f"entry.{name}" for name in _ENTRY_COLUMNS)),
    )
    return annotated_captures.withColumn("blocked", col("action").eqNullSafe("block"))


def _with_next_change(changes: DataFrame, period_days: int) -> DataFrame:
    """Add ``next_change``: the next ``valid_from`` in the same period, or else the first in the next non-empty one."""
    history_key = ["list_name", "pattern"]
    period_window = Window.partitionBy(*history_key, "period").orderBy("valid_from")
    changes_with_next = changes.withColumn(
        "period", _time_bucket("valid_from", period_days)
    ).withColumns(
        {
            "next_change": lead("valid_from").over(period_window),
            "opening": first("valid_from").over(period_window),
        }
    )
    is_last_in_period = isnull("next_change")
    next_period_first_change = lead("opening").over(
        Window.partitionBy(*history_key).orderBy("period")
    )
    return changes_with_next.where(~is_last_in_period).unionByName(
        changes_with_next.where(is_last_in_period).withColumn(
            "next_change", next_period_first_change
        )
    )


def _join_overlapping_intervals(
    buckets: DataFrame, intervals: DataFrame, period_days: int
) -> DataFrame:
    """Join each (pattern, period) bucket to the intervals for that pattern that overlap the period.

    Only intervals that cross a period boundary are compared with every bucket of their pattern. A list has at
    most one such interval per pattern and period, regardless of how often it changes.
    """
    first_period = _time_bucket("valid_from", period_days)
    last_period = _time_bucket("valid_to", period_days)
    period = col("period")
    is_multi_period = _true_if_unbounded(first_period < last_period)
    single_period_matches = buckets.join(
        intervals.where(~is_multi_period).withColumn("period", first_period),
        _BUCKET_KEY,
    )
    multi_period_candidates = buckets.join(intervals.where(is_multi_period), "pattern")
    return single_period_matches.unionByName(
        multi_period_candidates.where(
            _true_if_unbounded(first_period <= period)
            & _true_if_unbounded(period <= last_period)
        )
    )


def _as_of_join(probes: DataFrame, overlapping_intervals: DataFrame) -> DataFrame:
    """Return each probe's ``key`` with each list's latest entry as of the probe's timestamp, unless it has ended."""
    bucket_lists = overlapping_intervals.select(
        *_BUCKET_KEY, "list_name", "lanes"
    ).distinct()
    salted_probes = salted_join(probes, bucket_lists, _BUCKET_KEY, "key").withColumn(
        "lane", salt_bucket("key")
    )
    salted_entries = explode_salt_buckets(overlapping_intervals).select(
        *_BUCKET_KEY,
        "list_name",
        "lane",
        col("valid_from").alias("at"),
        struct(*_ENTRY_COLUMNS).alias("entry"),
    )
    # Null timestamps sort first for entries and last for probes. On a tie, entries sort before probes.
    is_probe = isnull("entry")
    as_of_window = Window.partitionBy(*_BUCKET_KEY, "list_name", "lane").orderBy(
        is_probe & isnull("at"), "at", is_probe
    )
    latest_entry = last("entry", ignorenulls=True).over(
        as_of_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = salted_probes.unionByName(
        salted_entries, allowMissingColumns=True
    ).withColumn("latest", latest_entry)
    is_active = isnotnull("latest") & _true_if_unbounded(
        col("at") < col("latest.valid_to")
    )
    return merged.where(is_probe & is_active).select("key", "latest.*")


def _extract_host_labels(url_col: str) -> Column:
    return array_remove(
        split(lower(regexp_extract(url_col, _HOST_AND_PATH_PATTERN, 1)), r"\."), ""
    )


def _extract_path_segments(url_col: str) -> Column:
    return array_remove(
        split(regexp_extract(url_col, _HOST_AND_PATH_PATTERN, 2), "/"), ""
    )


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments).alias("pattern")


def _explode_depths(parts_col: str, min_depth: int, max_depth: int) -> Column:
    """Generate one row per depth from ``min_depth`` to ``max_depth``, capped at the size of ``parts_col``."""
    capped_depth = least(zeroifnull(array_size(parts_col)), lit(max_depth))
    return explode(
        when(capped_depth >= min_depth, sequence(lit(min_depth), capped_depth))
    )


def _time_bucket(timestamp_col: str, days: int) -> Column:
    return floor(unix_seconds(timestamp_col) / (days * 86400))


def _true_if_unbounded(comparison: Column) -> Column:
    """Treat a comparison with a null (unbounded) interval endpoint as true."""
    return coalesce(comparison, lit(True))
