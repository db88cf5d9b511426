"""Queries over ``corpus_lines``, the lines of cleaned CSV and TXT datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlean.jobs import corpora
from wordlean.operators import counts, records, tokens
from wordlean.session import new_scratch_path
from wordlean.sources import corpora as files
from wordlean.sources.tables import read_table, table_path

TABLE = "corpus_lines"


def drop_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Drop header lines from the corpus."""
    return records.drop_headers(read_table(spark, folder, TABLE))


def drop_blank_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop blank lines and trim the rest."""
    return records.drop_blank_lines(read_table(spark, folder, TABLE))


def parse_comma_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse comma-delimited records."""
    return records.parse_comma_records(read_table(spark, folder, TABLE)).drop("dialect")


def parse_mixed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse both comma- and whitespace-delimited records."""
    return records.parse_mixed_records(read_table(spark, folder, TABLE)).drop("dialect")


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each record's text to lowercase letters and whitespace."""
    return tokens.normalize_text(parse_mixed_records(spark, folder).drop("file_name"))


def explode_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per token of every record."""
    return tokens.explode_tokens(parse_mixed_records(spark, folder).drop("file_name"))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per token of every record, excluding stop words."""
    return tokens.remove_stop_words(explode_tokens(spark, folder))


def count_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return unsorted word counts per sentiment."""
    return corpora.count_corpus(spark, table_path(folder, TABLE))


def sort_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the word counts and add row numbers."""
    return counts.sort_counts(count_words(spark, folder))


def preview_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 20 rows of the frequency table."""
    return counts.preview_counts(count_words(spark, folder))


def write_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the frequency table to a count file and read its lines back."""
    sorted_counts = counts.order_counts(count_words(spark, folder))
    return files.write_counts(sorted_counts, new_scratch_path(spark, "counts"))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the word count job and return its frequency table with row numbers."""
    output_path = new_scratch_path(spark, "counts")
    return corpora.word_counts(spark, table_path(folder, TABLE), output_path).counts


def word_counts_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Build a frequency table for each dataset."""
    output_path = new_scratch_path(spark, "counts-per-file")
    return corpora.word_counts_per_file(spark, table_path(folder, TABLE), output_path)


def parse_labelled_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the parsed records to a typed table and return them with their dialect."""
    output_path = new_scratch_path(spark, "records")
    parsed_records = corpora.parse_labelled_records(
        spark, table_path(folder, TABLE), output_path
    )
    return parsed_records.drop("file_name")


def corpus_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each dataset."""
    return corpora.corpus_file_audit(spark, table_path(folder, TABLE))


def csv_to_txt(spark: SparkSession, folder: str) -> DataFrame:
    """Convert CSV-only datasets to TXT."""
    return corpora.csv_to_txt(
        spark, table_path(folder, TABLE), new_scratch_path(spark, "txt")
    )


def format_parity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the CSV and TXT versions of each dataset match."""
    return corpora.format_parity_check(spark, table_path(folder, TABLE))
