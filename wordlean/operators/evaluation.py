"""Prevent Catalyst from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns like ``withColumns``, but block predicate pushdown on them.

    Pushing a filter below a projection inlines the projected expressions once per reference. A
    generator that yields exactly one row acts as a barrier to that optimization.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select(*passthrough_columns, F.inline(F.array(values)))
