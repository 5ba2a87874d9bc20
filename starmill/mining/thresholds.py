"""Ratio thresholds compared without floating-point error, so 7 of 100 baskets meets a threshold of 0.07."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import col


def min_count_for_fraction(total: int, fraction: float) -> int:
    """Return the smallest positive count that is at least ``fraction`` of ``total``."""
    return max(1, math.ceil(total * Fraction(str(fraction))))


def widen_count(count_col: str) -> Column:
    """Cast a count column to decimal so that multiplying two counts cannot overflow."""
    return col(count_col).cast("decimal(19,0)")


def ratio_at_least(numerator: Column, denominator: Column, threshold: float) -> Column:
    """Check whether ``numerator / denominator`` is at least ``threshold``, treated as an exact decimal."""
    fraction = Fraction(str(threshold))
    return numerator * fraction.denominator >= denominator * fraction.numerator
