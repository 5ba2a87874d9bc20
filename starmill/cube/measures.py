"""Measures define the values computed for each cube cell. They support ``+``, ``-``, ``*`` and ``/``.

There are three kinds. A ``Summary`` is an aggregate that can be merged from finer-grained cells; a
``ScopedMeasure`` is evaluated at a finer grain and then reduced; a ``CalculatedMeasure`` combines other
measures of the same cell.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)


class Measure:
    """Base class for all measures."""

    # Whether the measure defaults to 0 instead of null when there are no facts.
    is_count = False

    def inputs(self) -> Iterator[Measure]:
        """Yield the summaries and scoped measures that this measure depends on within a cell."""
        yield self

    def __add__(self, other: Measure | float) -> Measure:
        return _apply_binary_op(operator.add, self, other)

    def __sub__(self, other: Measure | float) -> Measure:
        return _apply_binary_op(operator.sub, self, other)

    def __mul__(self, other: Measure | float) -> Measure:
        return _apply_binary_op(operator.mul, self, other)

    def __truediv__(self, other: Measure | float) -> Measure:
        return _apply_binary_op(try_divide, self, other)

    __radd__ = __add__
    __rmul__ = __mul__


@dataclass(frozen=True)
class Summary(Measure):
    """A mergeable aggregate of a column, defined by SQL templates with ``{}`` as the argument placeholder.

    ``merge`` combines partial aggregates. If it is a sum, ``start`` is the contribution of a single fact
    row; otherwise ``start`` is the initial aggregate over the column. A sum may be weighted by the
    column ``factor`` from any table.
    """

    column: str | None
    start: str
    merge: str = "sum({})"
    factor: str | None = None
    is_count: bool = False

    @property
    def is_additive(self) -> bool:
        return self.merge == "sum({})"


@dataclass(frozen=True)
class ScopedMeasure(Measure):
    """A measure that evaluates ``inner`` per member of ``scope`` in a cell, then applies ``reduce(value, *members)``.

    With ``as_levels``, a level named in ``scope`` also includes its ancestor levels. ``counts_members``
    indicates that ``reduce`` only counts the members that contain no nulls.
    """

    inner: Measure
    scope: tuple[str, ...]
    reduce: Callable[..., Column]
    as_levels: bool = True
    many_members: bool = False
    is_count: bool = False
    counts_members: bool = False


@dataclass(frozen=True)
class CalculatedMeasure(Measure):
    """A measure computed by applying ``combine`` to the values of ``operands``."""

    combine: Callable[..., Column]
    operands: tuple[Measure, ...]

    def inputs(self) -> Iterator[Measure]:
        for operand in self.operands:
            yield from operand.inputs()


def formula(combine: Callable[..., Column], *operands: Measure) -> Measure:
    """Define a calculated measure from a column expression over other measures."""
    return CalculatedMeasure(combine, operands)


def count(column: str | None = None) -> Measure:
    """Count fact rows, or the non-null values of a fact column if one is given."""
    return Summary(column, "if({} IS NULL, 0L, 1L)" if column else "1L", is_count=True)


def total(column: str, times: str | None = None) -> Measure:
    """Sum a fact column, optionally multiplying each value by the column ``times`` from any table.

    ``total("units", times="price")`` equals ``sum_over(total("units") * single_value("price"), key)``,
    where ``key`` is the key of the price's table, but is much cheaper because it needs no cell per member.
    """
    return Summary(column, "{}", factor=times)


def mean(column: str) -> Measure:
    """Compute the unrounded mean of a fact column."""
    return formula(lambda value: value.cast("double"), total(column)) / count(column)


def minimum(column: str) -> Measure:
    """Compute the minimum of any column in the star schema."""
    return Summary(column, "min({})", "min({})")


def maximum(column: str) -> Measure:
    """Compute the maximum of any column in the star schema."""
    return Summary(column, "max({})", "max({})")


def single_value(column: str) -> Measure:
    """Return the column's value if it is the same for all facts in the cell, otherwise null. Nulls are ignored."""
    return formula(
        lambda min_value, max_value: when(min_value == max_value, min_value),
        minimum(column),
        maximum(column),
    )


def count_distinct(*columns: str, many_members: bool = False) -> Measure:
    """Compute the exact distinct count of ``columns``, excluding combinations that contain a null.

    Set ``many_members`` if the cardinality is high enough to keep the cluster busy, as with person IDs.
    Subtotals then sort each combination's rows instead of replicating them for every depth.
    """

    def count_members(_: Column, *members: Column) -> Column:
        return count_if(least(lit(True), *(isnotnull(member) for member in members)))

    return ScopedMeasure(
        count(),
        columns,
        count_members,
        as_levels=False,
        many_members=many_members,
        is_count=True,
        counts_members=True,
    )


def approximate_distinct(column: str, precision: int = 13) -> Measure:
    """Estimate the distinct count using HyperLogLog sketches with 2 ** ``precision`` registers.

    The standard error is about 1.04 / sqrt(registers), and small counts are nearly exact.
    """
    hash_template = "if({0} IS NULL, NULL, xxhash64({0}))"
    sketch = Summary(
        column, f"hll_sketch_agg({hash_template}, {precision})", "hll_union_agg({})"
    )
    return formula(
        lambda merged_sketch: zeroifnull(hll_sketch_estimate(merged_sketch)), sketch
    )


def sum_over(measure: Measure, *scope: str) -> Measure:
    """Evaluate ``measure`` for each member of ``scope`` in the cell, and sum the results."""
    return ScopedMeasure(measure, scope, lambda value, *_: F.sum(value))


def distinct_over(measure: Measure, *scope: str) -> Measure:
    """Evaluate ``measure`` for each member of ``scope`` in the cell, and count the distinct results."""
    return ScopedMeasure(
        measure, scope, lambda value, *_: F.count_distinct(value), is_count=True
    )


def max_over(measure: Measure, *scope: str) -> Measure:
    """Evaluate ``measure`` for each member of ``scope`` in the cell, and take the maximum."""
    return ScopedMeasure(measure, scope, lambda value, *_: F.max(value))


def top_member(measure: Measure, level: str) -> Measure:
    """Return the member of ``level`` with the highest ``measure`` in the cell; ties go to the smallest member."""

    def argmax(value: Column, member: Column) -> Column:
        return min_by(
            member, when(isnotnull(value), struct(-value, isnull(member), member))
        )

    return ScopedMeasure(measure, (level,), argmax)


def _apply_binary_op(
    op: Callable[..., Column], left: Measure, right: Measure | float
) -> Measure:
    if isinstance(right, Measure):
        return formula(op, left, right)
    return formula(lambda value: op(value, lit(right)), left)
