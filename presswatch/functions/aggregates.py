"""Aggregates that are exact on constant input.

Summing across partitions introduces floating-point error: the mean of equal values can differ from them in the last
bit, and their standard deviation can be 1e-14 instead of 0. Dividing by it turns a stuck sensor's readings into noise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance for comparisons with computed bounds, so that rounding error does not affect boundary values.
TOLERANCE = 1e-9


def mean(value: str) -> Column:
    """Return the arithmetic mean."""
    return F.expr(f"if(min({value}) = max({value}), min({value}), avg({value}))")


def population_stddev(value: str) -> Column:
    """Return the population standard deviation."""
    return F.expr(f"if(min({value}) = max({value}), 0D, stddev_pop({value}))")


def sample_deviation(value: str) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    return F.expr(
        f"if(count({value}) > 1 AND min({value}) = max({value}), 0D, stddev_samp({value}))"
    )


def adjusted_skewness(value: str) -> Column:
    """Return the bias-adjusted sample skewness: null for fewer than three values and 0 for constant input."""
    n = f"double(count({value}))"
    return F.expr(
        f"CASE WHEN {n} < 3 THEN NULL WHEN min({value}) = max({value}) THEN 0D "
        f"ELSE skewness({value}) * sqrt({n} * ({n} - 1)) / ({n} - 2) END"
    )


def correlation(left: str, right: str) -> Column:
    """Return the Pearson correlation of two non-null columns; null if either is constant, where `corr` would raise."""
    return F.expr(
        f"if(min({left}) < max({left}) AND min({right}) < max({right}), "
        f"try_divide(covar_pop({left}, {right}), stddev_pop({left}) * stddev_pop({right})), NULL)"
    )


def round_half_even(value: Column) -> Column:
    """Round to the nearest integer, ties to even. Rounds to 6 decimals first so float error cannot break a tie."""
    return F.bround(F.round(value, 6), 0)
