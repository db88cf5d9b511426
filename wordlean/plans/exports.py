"""Queries over ``export_lines``, the lines of raw CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlean.jobs import exports
from wordlean.jobs.staged import staged_run
from wordlean.operators import cleaning
from wordlean.session import new_scratch_path
from wordlean.sources.lines import read_lines, write_lines_per_file
from wordlean.sources.tables import read_table, table_path

TABLE = "export_lines"


def drop_blocked_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop raw lines that contain Neutral or Irrelevant."""
    return cleaning.drop_blocked_lines(read_table(spark, folder, TABLE))


def normalize_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Replace quoted commas with spaces and remove the quotes from each raw line."""
    return cleaning.normalize_quotes(read_table(spark, folder, TABLE))


def drop_short_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drop raw lines with fewer than four fields after quote normalization."""
    return cleaning.drop_short_rows(normalize_quotes(spark, folder))


def project_label_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the label and text from each complete raw line, without filtering by label."""
    return cleaning.project_label_text(normalize_quotes(spark, folder))


def clean_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all exports and return the lines written for the word count job."""
    return exports.clean_corpus(
        spark, table_path(folder, TABLE), new_scratch_path(spark, "cleaned")
    )


def write_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned lines as one text dataset per export and read them back."""
    output_path = new_scratch_path(spark, "cleaned")
    write_lines_per_file(
        cleaning.clean_lines(read_table(spark, folder, TABLE)), output_path
    )
    return read_lines(spark, output_path)


def raw_to_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each word's positive and negative shares directly from the raw exports."""
    return exports.raw_to_polarity(spark, table_path(folder, TABLE))


def raw_to_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent words per label (positive, negative) from the raw exports."""
    return exports.raw_to_top_words(spark, table_path(folder, TABLE))


def load_export_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports into a typed table, preserving quoted commas and multi-line tweets."""
    output_path = new_scratch_path(spark, "export-table")
    return exports.load_export_table(
        spark,
        table_path(folder, TABLE),
        f"{output_path}/tweets",
        f"{output_path}/quarantine",
    )


def validate_export_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each export has the required column order."""
    return exports.validate_export_layout(spark, table_path(folder, TABLE))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report line and byte totals per export and outcome (counted, or dropped by a given rule)."""
    quarantine_path = new_scratch_path(spark, "uncounted-lines")
    return exports.cleaning_audit(spark, table_path(folder, TABLE), quarantine_path)


def blocklist_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count blocklist false positives (incorrectly dropped lines) per topic and label."""
    return exports.blocklist_losses(spark, table_path(folder, TABLE))


def staged_run_with_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and count the exports in restartable stages, then return the matched lookups."""
    requests = read_table(spark, folder, "lookup_requests")
    return staged_run(
        spark, table_path(folder, TABLE), new_scratch_path(spark, "stages"), requests
    )
