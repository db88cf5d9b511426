"""Validate the column layout of raw exports and report the lines each cleaning rule would drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlean.functions.csv_fields import flatten_quotes
from wordlean.functions.labels import ALL_LABELS, POLAR_LABELS, normalize_label
from wordlean.functions.shares import percent
from wordlean.functions.text import trim_padding
from wordlean.operators.cleaning import LABEL_AND_TEXT_PATTERN, is_blocked
from wordlean.operators.evaluation import with_columns_no_pushdown
from wordlean.operators.records import dialect, is_header

EXPORT_COLUMNS = ("group_id", "topic_name", "sentiment", "text")
COUNTED = "counted"


def _with_label(lines: DataFrame) -> DataFrame:
    """Add ``fields``, split as in cleaning, and the normalized ``label`` (third of four fields)."""
    n_fields = len(EXPORT_COLUMNS)
    fields = F.split(flatten_quotes(F.col("line")), ",", n_fields)
    label = F.when(F.size("fields") == n_fields, normalize_label(F.get("fields", 2)))
    return with_columns_no_pushdown(
        with_columns_no_pushdown(lines, fields=fields), label=label
    )


def validate_layout(lines: DataFrame) -> DataFrame:
    """Check whether each export has the column order that cleaning expects.

    ``is_usable`` is false if the first line is a reordered header, or if at most half of the lines
    have a known label in the third field.
    """
    files = (
        _with_label(lines)
        .groupBy("file_name")
        .agg(
            F.min_by("line", "line_id").alias("first_line"),
            F.count("*").alias("n_lines"),
            F.count_if(F.col("label").isin(*ALL_LABELS)).alias("n_labelled"),
        )
    )
    first_line = F.lower(trim_padding(F.regexp_replace("first_line", r"^\x{feff}", "")))
    header_state = (
        F.when(first_line == ",".join(EXPORT_COLUMNS), "ok")
        .when(
            F.sort_array(F.split(first_line, ",")) == F.lit(sorted(EXPORT_COLUMNS)),
            "reordered",
        )
        .otherwise("missing")
    )
    is_mostly_labelled = F.col("n_labelled") * 2 > F.col("n_lines")
    return files.select(
        "file_name", header_state.alias("header_state"), "n_lines", "n_labelled"
    ).withColumn(
        "is_usable", (F.col("header_state") != "reordered") & is_mostly_labelled
    )


def with_outcome(lines: DataFrame) -> DataFrame:
    """Add each raw line's ``outcome``: ``counted``, or the first rule that drops it.

    The rules are ``blocked``, ``short``, ``header`` and ``unlabelled``.
    """
    cleaned = F.col("cleaned")
    outcome = (
        F.when(cleaned.isNull(), "blocked")
        .when(cleaned == "", "short")
        .when(dialect(cleaned).isNotNull(), COUNTED)
        .when(is_header(cleaned), "header")
        .otherwise("unlabelled")
    )
    line = F.col("line")
    label_and_text = F.when(
        ~is_blocked(line),
        F.regexp_extract(flatten_quotes(line), LABEL_AND_TEXT_PATTERN, 1),
    )
    return with_columns_no_pushdown(
        with_columns_no_pushdown(lines, cleaned=label_and_text), outcome=outcome
    ).drop("cleaned")


def summarize_outcomes(lines: DataFrame) -> DataFrame:
    """Count lines and bytes per ``file_name`` and ``outcome``."""
    return lines.groupBy("file_name", "outcome").agg(
        F.count("*").alias("n_lines"), F.sum(F.octet_length("line")).alias("n_bytes")
    )


def blocklist_losses(lines: DataFrame) -> DataFrame:
    """Count the positive and negative lines per topic dropped for containing a blocked string."""
    return (
        _with_label(lines)
        .where(F.col("label").isin(*POLAR_LABELS))
        .groupBy(F.get("fields", 1).alias("topic_name"), "label")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_blocked(F.col("line"))).alias("n_lost"),
        )
        .withColumn("lost_pct", percent("n_lost", "n_lines"))
    )
