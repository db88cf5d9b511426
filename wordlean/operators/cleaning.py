"""From raw ``group_id,topic_name,sentiment,text`` lines to cleaned ``label,text`` lines.

Each transform works on the ``line`` column of one physical line, keeps the other columns and needs
no shuffle, so it applies to streams as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlean.functions.csv_fields import flatten_quotes
from wordlean.functions.text import extract_or_drop

# Raw lines that contain any of these substrings (case-sensitive) are dropped.
BLOCKLIST = ("Neutral", "Irrelevant")

# Matches a line of at least four fields; group 1 is everything after the second comma.
LABEL_AND_TEXT_PATTERN = r"(?s)^[^,]*+,[^,]*+,([^,]*+,.*)"


def is_blocked(line: Column, blocklist: Sequence[str] = BLOCKLIST) -> Column:
    """Return whether a line contains a blocked string in any field."""
    return reduce(or_, [line.contains(entry) for entry in blocklist], F.lit(False))


def drop_blocked_lines(
    lines: DataFrame, blocklist: Sequence[str] = BLOCKLIST
) -> DataFrame:
    """Drop the lines that contain a blocked string."""
    return lines.where(~is_blocked(F.col("line"), blocklist))


def normalize_quotes(lines: DataFrame) -> DataFrame:
    """Replace quoted commas with spaces and remove all double quotes."""
    return lines.withColumn("line", flatten_quotes(F.col("line")))


def drop_short_rows(lines: DataFrame) -> DataFrame:
    """Drop the lines that have fewer than four fields, counting empty fields."""
    return lines.where(F.col("line").rlike(LABEL_AND_TEXT_PATTERN))


def project_label_text(lines: DataFrame) -> DataFrame:
    """Remove the group and topic fields. The same regex match also drops short rows."""
    return lines.withColumn("line", extract_or_drop("line", LABEL_AND_TEXT_PATTERN))


def clean_lines(lines: DataFrame, blocklist: Sequence[str] = BLOCKLIST) -> DataFrame:
    """Apply all cleaning rules. Nothing is trimmed, and labels are validated during counting."""
    return project_label_text(normalize_quotes(drop_blocked_lines(lines, blocklist)))
