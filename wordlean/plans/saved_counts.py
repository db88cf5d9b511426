"""Queries over ``count_lines``, the lines of count files saved by earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlean.jobs import saved_counts, word_index
from wordlean.operators.polarity import format_percentages
from wordlean.session import new_scratch_path
from wordlean.sources.tables import table_path

TABLE = "count_lines"


def validate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's validation outcome, with typed fields for valid lines."""
    output_path = new_scratch_path(spark, "validated-counts")
    validated_counts = saved_counts.validate_counts(
        spark,
        table_path(folder, TABLE),
        f"{output_path}/valid",
        f"{output_path}/quarantine",
    )
    return validated_counts.drop("file_name")


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the counts from all files by normalized label and word."""
    output_path = new_scratch_path(spark, "merged-counts")
    return saved_counts.merge_counts(spark, table_path(folder, TABLE), output_path)


def pivot_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each word's counts into positive and negative columns, keeping zero totals."""
    return saved_counts.load_saved_index(spark, table_path(folder, TABLE))


def word_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each word's positive and negative shares."""
    return saved_counts.word_polarity(spark, table_path(folder, TABLE))


def label_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Format each word's label percentages to two decimal places, as in lookup results."""
    return format_percentages(word_polarity(spark, folder))


def upsert_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a stored word index from the saved counts, then upsert the cleaned datasets' counts."""
    return word_index.upsert_word_index(
        spark,
        table_path(folder, "corpus_lines"),
        new_scratch_path(spark, "word-index"),
        saved_counts=table_path(folder, TABLE),
    )


def polarity_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Flag words that are new, missing or have flipped polarity since the counts were saved."""
    corpus_path = table_path(folder, "corpus_lines")
    return saved_counts.polarity_drift(spark, table_path(folder, TABLE), corpus_path)
