"""Column expressions for recoding, binning and cleaning values."""

import string
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, map_from_arrays, when


def case_when(cases: Mapping[Any, Column], otherwise: Any = None) -> Column:
    """Return the label of the first true condition in ``cases``. Null conditions are treated as false."""
    result = when(lit(False), None)
    for label, condition in cases.items():
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def recode(value: Column, mapping: Mapping[Any, Any], otherwise: Any = None) -> Column:
    """Replace values using ``mapping``. Unmapped values become ``otherwise``; pass ``value`` itself to keep them."""
    lookup = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return when(value.isin(list(mapping)), lookup[value]).otherwise(otherwise)


def nullify_matching(value: Column, pattern: str) -> Column:
    """Replace values that contain a match for the regular expression ``pattern`` with null."""
    return when(~value.rlike(pattern), value)


def strip(value: Column) -> Column:
    """Remove leading and trailing whitespace. Unlike ``trim``, this includes tabs and line breaks."""
    return btrim(value, lit(string.whitespace))


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def bin_by_upper_bounds(
    value: Column, upper_bounds: Sequence[Any], labels: Sequence[str]
) -> Column:
    """Return the bin label for ``value``, given inclusive ``upper_bounds`` in ascending order.

    The last label is used for values above every bound. Null values return null.
    """
    cases = {
        label: value <= bound
        for label, bound in zip(labels[:-1], upper_bounds, strict=True)
    }
    return case_when({**cases, labels[-1]: value.isNotNull()})
