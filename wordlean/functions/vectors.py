"""Column expressions for small numeric vectors stored as arrays."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_vector(size: int, sql_template: str) -> Column:
    """Build an array of ``size`` elements from ``sql_template``, where ``{i}`` is the index.

    Unrolling the array enables code generation for the arithmetic and allows aggregate elements.
    """
    return F.expr(
        f"array({', '.join(sql_template.format(i=index) for index in range(size))})"
    )


def constant_vector(values: Iterable[float], element_type: str = "double") -> Column:
    """Build an array literal in one JVM call, whereas ``lit`` makes several per element."""
    elements = ", ".join(f"'{value}'" for value in values)
    return F.expr(f"CAST(array({elements}) AS array<{element_type}>)")


def l2_norm(vector: Column | str) -> Column:
    """Return the Euclidean norm of an array of doubles."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
