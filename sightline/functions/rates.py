"""Rate formatting and statistics for comparing rates."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    format_string,
    get,
    instr,
    lit,
    rpad,
    sqrt,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
)

# Two-sided 95% quantile of the normal distribution.
Z_95 = 1.96


def format_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Format a ratio as a percentage such as ``33.33%``, rounded half up; null if not finite."""
    percent = try_divide(numerator, denominator) * 100
    return when(F.abs(percent) < float("inf"), format_string("%.2f%%", percent))


def format_unbounded_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio like ``format_percent``, supporting doubles of any magnitude.

    Java can print a very large double with more digits than are needed to round-trip it. Such
    values use the shortest round-trip representation, padded with zeros.
    """
    percent = try_divide(numerator, denominator) * 100

    def format_large_value(value: Column) -> Column:
        candidates = [
            format_string(f"%.{precision}e", value) for precision in (14, 15, 16)
        ]
        shortest = get(
            F.filter(array(*candidates), lambda x: x.cast("double") == value), 0
        )
        digits = translate(substring_index(shortest, "e", 1), ".", "")
        width = (
            substring_index(shortest, "e", -1).cast("int") + instr(shortest, ".") - 1
        )
        return concat(rpad(digits, width, lit("0")), lit(".00%"))

    is_large = F.abs(percent).between(1e16, sys.float_info.max)
    formatted = transform(array(percent), format_large_value)[0]
    return when(is_large, formatted).otherwise(format_percent(numerator, denominator))


def wilson_lower_bound(hits: Column, trials: Column, z: float = Z_95) -> Column:
    """Return the lower bound of the Wilson score interval, which penalizes small samples."""
    margin = z * sqrt(hits / trials * (trials - hits) + z * z / 4)
    return when(hits > 0, (hits + z * z / 2 - margin) / (trials + z * z)).otherwise(0.0)


def two_proportion_z(
    hits: Column, trials: Column, other_hits: Column, other_trials: Column
) -> Column:
    """Return the pooled two-proportion z statistic, or null where it is undefined."""
    pooled = try_divide(hits + other_hits, trials + other_trials)
    one = lit(1)
    variance = (
        pooled
        * (1 - pooled)
        * (try_divide(one, trials) + try_divide(one, other_trials))
    )
    difference = try_divide(hits, trials) - try_divide(other_hits, other_trials)
    return try_divide(difference, sqrt(variance))
