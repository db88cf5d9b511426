"""Column expressions for computing and formatting percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part, total) * 100


def total_count(
    positive: Column | str = "positive", negative: Column | str = "negative"
) -> Column:
    """Return the sum of two counts as a double, even if it overflows a 64-bit integer."""
    widened_sum = F.try_add(F.try_multiply(positive, F.lit(1.0)), negative)
    return F.coalesce(F.try_add(positive, negative).cast("double"), widened_sum)


def positive_percent(
    positive: Column | str = "positive", negative: Column | str = "negative"
) -> Column:
    """Return the positive count as a percentage of the positive and negative total."""
    return percent(positive, total_count(positive, negative))


def is_polarity_flipped(left_pct: Column, right_pct: Column) -> Column:
    """Return whether one percentage is above 50 and the other below; false if either is null."""
    return F.coalesce((left_pct - 50) * (right_pct - 50) < 0, F.lit(False))


def format_two_decimals(value: Column) -> Column:
    """Format a percentage with two decimal places and no thousands separators.

    The exact binary value is rounded half to even. Only ``format_number`` rounds that way, but it
    loses digits of very large doubles, which counts of opposite sign can produce. It is therefore
    applied only to the remainder modulo a power of two.
    """
    magnitude = F.abs(value)
    high_part = F.floor(magnitude / 512).cast("decimal(19,0)") * 512
    remainder = F.format_number(magnitude % 512, 2).cast("decimal(5,2)")
    sign = F.when(value.cast("string").startswith("-"), "-").otherwise("")
    return F.concat(sign, (high_part + remainder).cast("string"))
