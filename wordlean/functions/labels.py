"""Sentiment labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordlean.functions.text import trim_padding

POSITIVE = "positive"
NEGATIVE = "negative"
POLAR_LABELS = (POSITIVE, NEGATIVE)
ALL_LABELS = (POSITIVE, NEGATIVE, "neutral", "irrelevant")


def normalize_label(sentiment: Column | str) -> Column:
    """Normalize a raw sentiment value to a label by trimming and lowercasing it."""
    return F.lower(trim_padding(sentiment))


def label_sort_key(sentiment: Column | str) -> Column:
    """Return a case-insensitive sort key: positive first, then negative, then all other values."""
    label = F.lower(sentiment)
    return F.when(label == POSITIVE, 0).when(label == NEGATIVE, 1).otherwise(2)


def value_for_label(values: Mapping[str, Column | float]) -> Column:
    """Map each row's ``label`` to its entry in ``values``, or to null if there is none."""
    return F.coalesce(
        *[F.when(F.col("label") == label, value) for label, value in values.items()]
    )


def sum_by_label(
    value: Column | int = 1, labels: Sequence[str] = POLAR_LABELS, prefix: str = ""
) -> list[Column]:
    """Return one conditional sum of ``value`` per label, aliased as ``prefix + label``."""
    return [
        F.sum(F.when(F.col("label") == label, value).otherwise(0)).alias(prefix + label)
        for label in labels
    ]
