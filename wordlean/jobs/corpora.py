"""Jobs that process cleaned datasets. ``source`` is any path accepted by ``read_lines``."""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, Row, SparkSession

from wordlean.operators import corpus_audits
from wordlean.operators.counts import (
    format_count_line,
    count_words,
    preview_counts,
    sort_counts,
)
from wordlean.operators.ranking import renumber_within_groups
from wordlean.operators.records import parse_mixed_records, split_label_and_text
from wordlean.sources.corpora import write_counts
from wordlean.sources.lines import (
    read_lines,
    read_numbered_lines,
    write_empty_files,
    write_lines_per_file,
)
from wordlean.sources.paths import exists, qualify_path, require_disjoint_paths
from wordlean.sources.tables import write_table

log = logging.getLogger(__name__)

SOURCE_ENV_VAR = "SENTIMENT_DATASET"
OUTPUT_ENV_VAR = "SENTIMENT_OUTPUT"
DEFAULT_SOURCE = "datasets/cleaned.csv"


@dataclass(frozen=True)
class CountReport:
    """Paths and results of the word count job. ``str()`` returns a human-readable summary."""

    source: str
    output: str
    counts: DataFrame
    preview: list[Row]

    def __str__(self) -> str:
        lines = [f"{row.sentiment},{row.word},{row.n}" for row in self.preview]
        return "\n".join(
            [f"Input: {self.source}", f"Output: {self.output}", "Preview:", *lines]
        )


def _first_non_blank(*values: str | None) -> str:
    return next(value for value in values if value and value.strip())


def resolve_count_paths(source: str | None, output: str | None) -> tuple[str, str]:
    """Resolve missing paths from environment variables, falling back to defaults.

    The default output path is derived from the input file name.
    """
    source = _first_non_blank(source, os.environ.get(SOURCE_ENV_VAR), DEFAULT_SOURCE)
    default_output = f"output/{PurePosixPath(source).stem}_word_counts.csv"
    return source, _first_non_blank(
        output, os.environ.get(OUTPUT_ENV_VAR), default_output
    )


def count_corpus(spark: SparkSession, source: str) -> DataFrame:
    """Count words in cleaned datasets and return unsorted ``sentiment, word, n`` rows."""
    return count_words(split_label_and_text(read_lines(spark, source)))


def word_counts(
    spark: SparkSession, source: str | None = None, output: str | None = None
) -> CountReport:
    """Count words per sentiment, and write the sorted ``sentiment,word,count`` lines."""
    source, output = resolve_count_paths(source, output)
    require_disjoint_paths(spark, source, output)
    counts = sort_counts(count_corpus(spark, source))
    write_counts(counts, output)
    preview = preview_counts(counts).collect()
    report = CountReport(
        qualify_path(spark, source), qualify_path(spark, output), counts, preview
    )
    log.info("%s", report)
    return report


def word_counts_per_file(
    spark: SparkSession, source: str, output: str, root: str | None = None
) -> DataFrame:
    """Write a sorted frequency table per input file, preserving existing output for other files.

    To reprocess a single file in a nested directory tree, pass the base directory as ``root``.
    """
    require_disjoint_paths(spark, source, output)
    lines = read_lines(spark, source, root)
    counts = count_words(split_label_and_text(lines), ["file_name", "sentiment"])
    ranked = sort_counts(counts, ["file_name"])
    if exists(spark, output):
        # Clear stale output from earlier runs for files that no longer contain any words.
        file_names = lines.select("file_name").distinct()
        write_empty_files(
            file_names.subtract(ranked.select("file_name").distinct()), output
        )
    sorted_counts = ranked.sortWithinPartitions("file_name", "row_no")
    write_lines_per_file(sorted_counts.withColumn("line", format_count_line()), output)
    return renumber_within_groups(ranked, ["file_name"], "row_no")


def parse_labelled_records(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write cleaned datasets to a typed table, with each record's line number and format."""
    require_disjoint_paths(spark, source, output)
    return write_table(parse_mixed_records(read_numbered_lines(spark, source)), output)


def corpus_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Profile each cleaned dataset: size, line counts by type and word counts."""
    return corpus_audits.audit_files(read_lines(spark, source))


def csv_to_txt(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write a TXT version of each CSV-only dataset and return the converted lines."""
    require_disjoint_paths(spark, source, output)
    converted = corpus_audits.csv_to_txt(read_lines(spark, source))
    write_lines_per_file(converted, output)
    return converted


def format_parity_check(spark: SparkSession, source: str) -> DataFrame:
    """Verify that the CSV and TXT versions of each dataset produce the same word counts."""
    return corpus_audits.check_parity(read_lines(spark, source))
