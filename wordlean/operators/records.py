"""From cleaned lines to ``sentiment, text`` records.

A record is a label in any case, optional padding, a comma or ASCII white space, then the text. The
form is chosen line by line, comma first, so one file may mix both.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlean.functions.labels import POLAR_LABELS
from wordlean.functions.text import PADDING, extract_or_drop, trim_padding

HEADER = "sentiment,text"

_PADDING_PATTERN = f"[{PADDING}]*+"
_COMMA_SEPARATOR = f"{_PADDING_PATTERN},"
# Whitespace is a delimiter only when text follows it: a label with only padding is not a record.
_SPACE_SEPARATOR = rf"[{PADDING}&&\S]*+\s{_PADDING_PATTERN}."


def _build_label_pattern(labels: Sequence[str]) -> str:
    """Build a regex prefix that captures the label, in its original case, as group 1."""
    return (
        f"(?is)^{_PADDING_PATTERN}({'|'.join(map(re.escape, labels))})(?![^{PADDING},])"
    )


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only padding."""
    return line.rlike(rf"^{_PADDING_PATTERN}\z")


def is_header(line: Column) -> Column:
    """Return whether a line is the header of a cleaned file, ignoring case."""
    return line.rlike(rf"(?i)^{_PADDING_PATTERN}{HEADER}{_PADDING_PATTERN}\z")


def dialect(line: Column, labels: Sequence[str] = POLAR_LABELS) -> Column:
    """Detect a line's delimiter: ``comma``, ``space``, or null if the line is not a record."""
    label_pattern = _build_label_pattern(labels)
    return F.when(line.rlike(label_pattern + _COMMA_SEPARATOR), "comma").when(
        line.rlike(label_pattern + _SPACE_SEPARATOR), "space"
    )


def extract_record_text(line: Column, labels: Sequence[str] = POLAR_LABELS) -> Column:
    """Extract the trimmed text from a record line."""
    return F.regexp_extract(
        line,
        f"{_build_label_pattern(labels)}{_PADDING_PATTERN},?+{_PADDING_PATTERN}(.*[^{PADDING}])?",
        2,
    )


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop header lines, wherever they appear."""
    return lines.where(~is_header(F.col("line")))


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop null and blank lines, and trim the rest."""
    return lines.where(~is_blank(F.col("line"))).withColumn(
        "line", trim_padding("line")
    )


def _with_sentiment(
    lines: DataFrame, labels: Sequence[str], separator: str
) -> DataFrame:
    pattern = f"{_build_label_pattern(labels)}(?:{separator})"
    return lines.withColumn("sentiment", extract_or_drop("line", pattern))


def _parse_records(
    lines: DataFrame, labels: Sequence[str], separator: str
) -> DataFrame:
    line = F.col("line")
    parsed_columns = {
        "text": extract_record_text(line, labels),
        "dialect": dialect(line, labels),
    }
    return (
        _with_sentiment(lines, labels, separator)
        .withColumns(parsed_columns)
        .drop("line")
    )


def parse_comma_records(
    lines: DataFrame, labels: Sequence[str] = POLAR_LABELS
) -> DataFrame:
    """Like ``parse_mixed_records``, accepting only comma-delimited records."""
    return _parse_records(lines, labels, _COMMA_SEPARATOR)


def parse_mixed_records(
    lines: DataFrame, labels: Sequence[str] = POLAR_LABELS
) -> DataFrame:
    """Replace ``line`` by ``sentiment, text, dialect``, keeping the label's spelling.

    Headers, blank lines, bare labels and other labels are not records and give no row.
    """
    return _parse_records(lines, labels, f"{_COMMA_SEPARATOR}|{_SPACE_SEPARATOR}")


def split_label_and_text(
    lines: DataFrame, labels: Sequence[str] = POLAR_LABELS
) -> DataFrame:
    """Like ``parse_mixed_records``, but return ``sentiment, label, text`` for word counting.

    The text is everything after the label. Its delimiter and padding contain no words, and trimming
    them would make counting take about 20% longer.
    """
    label_end = F.instr("line", F.col("sentiment")) + F.length("sentiment")
    parsed_columns = {
        "label": F.lower("sentiment"),
        "text": F.substr("line", label_end),
    }
    return (
        _with_sentiment(lines, labels, f"{_COMMA_SEPARATOR}|{_SPACE_SEPARATOR}")
        .withColumns(parsed_columns)
        .drop("line")
    )


def filter_labels(
    records: DataFrame, labels: Sequence[str] = POLAR_LABELS
) -> DataFrame:
    """Trim ``sentiment`` and keep the rows where it matches one of ``labels``, ignoring case."""
    pattern = rf"{_build_label_pattern(labels)}{_PADDING_PATTERN}\z"
    return records.withColumn("sentiment", extract_or_drop("sentiment", pattern))
