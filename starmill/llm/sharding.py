"""Cutting a corpus into shards such that the largest is as small as it can be. No row passes through Python."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exists,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    struct,
    unhex,
    zeroifnull,
)

from starmill.llm.frames import flag_skewed_ids, composite_key, unique_column_name
from starmill.operators.numbering import BLOCK_ROWS, with_running_totals
from starmill.scratch import stash

RECORD_OVERHEAD_BYTES = 8

# Group boundaries are fetched for this many units of size at a time, which bounds how many a fetch returns.
PAGE_SIZE = 1 << 18
_RANGES_PER_FETCH = 32

T = TypeVar("T")


def record_size() -> Column:
    """The UTF-8 bytes of ``text``, none if it is null, plus the overhead of a record."""
    return zeroifnull(octet_length("text")).cast("long") + RECORD_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    shards: int,
    group: Column | None = None,
    size: Column | None = None,
    page_size: int = PAGE_SIZE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, which counts each shard's rows from 0 without gaps.

    Rows are lined up by ``group`` and then doc_id, and the line is cut between groups only. The smallest
    feasible capacity is found by binary search with a greedy check. Within it, cuts are placed for even
    shares, and no shard is empty unless there are fewer groups than shards.

    By default a group is the digest of the text, so equal texts stay together (null with empty) and the
    order is a shuffle; the size is ``record_size``. Null is a group and an id like any other, a null size
    or one below 1 counts as 1, and repeated rows get a slot each. A large group is numbered by many tasks,
    and so is a row that is repeated over ``block_rows`` times.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    group = unhex(sha2(coalesce("text", lit("")), 256)) if group is None else group
    size = greatest((record_size() if size is None else size).cast("long"), lit(1))
    key = unique_column_name(docs, "key")
    found = unique_column_name(docs, "found")
    keyed = _with_tiebreaker(docs, key, block_rows).withColumn(
        key, composite_key(group, "doc_id", key)
    )
    order = keyed.schema[key].dataType.names

    units = keyed.groupBy(col(key).alias("key")).agg(
        F.sum(size).alias("size"), count("*").alias("rows")
    )
    lined_up = with_running_totals(
        units.select("key.*", "size", "rows"),
        order,
        {"stop": "size", "last_row": "rows"},
    )
    line = stash(
        lined_up.select(
            composite_key(*order).alias("key"),
            (col("stop") - col("size")).alias("start"),
            "stop",
            (col("last_row") - col("rows")).alias("rows_before"),
        )
    )
    extents = line.groupBy("key.part0").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    cuts = compute_shard_boundaries(
        stash(extents.select("start", "stop").orderBy("start")), shards, page_size
    )

    passed = F.filter(lit(cuts).cast("array<long>"), lambda cut: cut <= col("start"))
    line = line.withColumn("shard", F.size(passed))
    origins = line.groupBy("shard").agg(F.min("rows_before").alias("origin"))
    place = struct("shard", (col("rows_before") - col("origin")).alias("slot"))
    places = line.join(broadcast(origins), "shard").select(
        col("key").alias(key), place.alias(found)
    )
    repeat = row_number().over(Window.partitionBy(key).orderBy(key)) - 1
    # With a key of exactly the stored type, one shuffle of the texts serves both the join and the numbering of repeats.
    keyed = keyed.withColumn(key, col(key).cast(places.schema[key].dataType))
    placed = keyed.join(places, key).withColumns(
        {"shard": col(found).shard, "slot": col(found).slot + repeat}
    )
    return placed.drop(key, found)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet folder per shard under the new folder ``path``; each file holds a run of slots in order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def compute_shard_boundaries(
    groups: DataFrame, shards: int, page_size: int = PAGE_SIZE
) -> list[int]:
    """The offsets at which shards 1 and up begin, for groups that lie end to end from ``start`` to ``stop``."""
    size = col("stop") - col("start")
    total, largest = groups.agg(F.max("stop"), F.max(size)).first()
    if not total:
        return [0] * (shards - 1)
    line = _GroupBoundaryIndex(groups, total, page_size)
    even_share = -(-total // shards)

    def greedy_reach(capacity: int) -> int:
        reached = 0
        for _ in range(shards):
            reached = line.floor(reached + capacity)
        return reached

    capacities = range(max(even_share, largest), even_share + largest + 1)
    capacity = capacities[
        bisect_left(
            capacities, total, key=lambda each: line.settle(lambda: greedy_reach(each))
        )
    ]
    oversized = (
        groups.where(size > even_share).collect() if largest > even_share else []
    )
    return line.settle(
        lambda: _compute_balanced_boundaries(line, shards, capacity, oversized)
    )


def _with_tiebreaker(docs: DataFrame, name: str, block_rows: int) -> DataFrame:
    """Add ``name``: a number of its own for each row of an id that has over ``block_rows`` rows, else 0."""
    flagged = flag_skewed_ids(docs, name, block_rows)
    crowded = flagged.where(col(name))
    others = flagged.where(~col(name)).withColumn(name, lit(0).cast("long"))
    if crowded.isEmpty():
        return others
    # The numbers are stored, since a task that is run again might deal them out differently.
    return others.union(stash(crowded.withColumn(name, monotonically_increasing_id())))


class _GroupBoundaryIndex:
    """The offsets between groups. Only pages around the offsets asked for leave the cluster."""

    def __init__(self, groups: DataFrame, total: int, page_size: int):
        self.total = total
        self._groups, self._page_size = groups, page_size
        self._pages: dict[int, list[int]] = {}
        self._wanted: set[int] = set()

    def floor(self, offset: int) -> int:
        offset, known = self._near(offset)
        return known[bisect_right(known, offset) - 1]

    def ceiling(self, offset: int) -> int:
        offset, known = self._near(offset)
        return known[bisect_left(known, offset)]

    def settle(self, walk: Callable[[], T]) -> T:
        """The exact result of ``walk``.

        In a page that is not here yet, any offset passes for a boundary. One run thus names nearly all pages
        that the walk needs. They are fetched in one job, and it runs again until it has met none missing.
        """
        while True:
            self._wanted = set()
            result = walk()
            missing = sorted(self._wanted - self._pages.keys())
            if not missing:
                self._pages = {page: self._pages[page] for page in self._wanted}
                return result
            self._fetch(missing)

    def _near(self, offset: int) -> tuple[int, list[int]]:
        if not 0 < offset < self.total:
            return min(max(offset, 0), self.total), [0, self.total]
        page = offset // self._page_size
        self._wanted.add(page)
        return offset, self._pages.get(page, [offset])

    def _fetch(self, pages: list[int]) -> None:
        first, last = (
            expr(f"{edge} div {self._page_size}") for edge in ("start", "stop")
        )
        crosses = (last > first) & exists(
            lit(pages), lambda page: page.between(first, last)
        )
        # Plain ranges around the pages are what lets a scan of sorted groups skip all others.
        step = -(-len(pages) // _RANGES_PER_FETCH)
        runs = (pages[index : index + step] for index in range(0, len(pages), step))
        ranges = (
            f"stop >= {run[0] * self._page_size} AND start < {(run[-1] + 1) * self._page_size}"
            for run in runs
        )
        touching = (
            self._groups.where(" OR ".join(ranges))
            .where(first.isin(pages) | crosses)
            .collect()
        )
        offsets = sorted({offset for group in touching for offset in group})
        for page in pages:
            low = page * self._page_size
            high = (page + 1) * self._page_size
            self._pages[page] = offsets[
                bisect_right(offsets, low) - 1 : bisect_left(offsets, high) + 1
            ]


def _compute_balanced_boundaries(
    line: _GroupBoundaryIndex,
    shards: int,
    capacity: int,
    oversized: list[tuple[int, int]],
) -> list[int]:
    # With n shards to go, the rest fits from earliest[n] on, and has n groups up to latest[n].
    earliest, latest = [line.total], [line.total]
    for _ in range(1, shards):
        earliest.append(line.ceiling(earliest[-1] - capacity))
        latest.append(line.floor(latest[-1] - 1))
    cuts = [0]
    for to_go in range(shards - 1, 0, -1):
        begin = cuts[-1]
        alone = [stop - start for start, stop in oversized if start >= begin]
        goal = begin + (line.total - begin - sum(alone)) // max(
            to_go + 1 - len(alone), 1
        )
        below = line.floor(goal)
        above = line.ceiling(goal)
        nearest = below if goal - below <= above - goal else above
        cut = max(min(nearest, latest[to_go]), earliest[to_go], line.ceiling(begin + 1))
        cuts.append(min(cut, line.floor(begin + capacity)))
    return cuts[1:]
