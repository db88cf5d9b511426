"""Read cleaned datasets, and read and write word count files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlean.operators.counts import format_count_line, parse_valid_counts
from wordlean.operators.records import parse_mixed_records
from wordlean.sources.lines import read_lines, write_lines


def read_labelled(spark: SparkSession, path: str) -> DataFrame:
    """The records of cleaned CSV or TXT datasets, as ``file_name, sentiment, text, dialect``."""
    return parse_mixed_records(read_lines(spark, path))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid rows of count files as ``file_name, sentiment, word, n``."""
    return parse_valid_counts(read_lines(spark, path))


def write_counts(
    counts: DataFrame, path: str, label_column: str = "sentiment"
) -> DataFrame:
    """Overwrite directory ``path`` with headerless ``label,word,count`` lines and return them.

    Sort order is preserved when the part files are read in file name order.
    """
    return write_lines(
        counts.select(format_count_line(label_column).alias("line")), path
    )
