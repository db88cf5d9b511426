"""Column expressions shared across operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def case_when(cases: Iterable[tuple[Column, object]], default: Column) -> Column:
    """Build a CASE WHEN expression that returns the first matching value, or ``default``."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return default if expr is None else expr.otherwise(default)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ``A`` to ``Z``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % n_folds == fold``. A null ID belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums, doubling the stride at each step to avoid quadratic time."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        last_step = F.log2(F.size(values) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, add_shifted)

    return let(numbers, scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open ``start, end`` spans and return them in order."""

    def merge_sorted(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: F.coalesce(F.get(ends, i - 1) < pos, F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: F.coalesce(pos < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    def sort_endpoints(input_spans: Column) -> Column:
        starts = F.sort_array(input_spans["start"])
        ends = F.sort_array(input_spans["end"])
        return F.struct(starts.alias("starts"), ends.alias("ends"))

    return let(let(spans, sort_endpoints), merge_sorted)
