"""Jobs that process raw CSV exports. ``source`` is any path accepted by ``read_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlean.operators import export_audits, export_records
from wordlean.operators.cleaning import clean_lines
from wordlean.operators.counts import DEFAULT_TOP_N, count_words, top_words
from wordlean.operators.polarity import build_word_index, label_shares
from wordlean.operators.records import split_label_and_text
from wordlean.sources.lines import read_lines, read_numbered_lines, write_lines
from wordlean.sources.paths import require_disjoint_paths
from wordlean.sources.tables import write_table


def clean_corpus(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Clean raw exports, write the ``label,text`` lines as text and return them."""
    require_disjoint_paths(spark, source, output)
    return write_lines(clean_lines(read_lines(spark, source)), output)


def _read_clean_records(spark: SparkSession, source: str) -> DataFrame:
    return split_label_and_text(clean_lines(read_lines(spark, source)))


def raw_to_polarity(spark: SparkSession, source: str) -> DataFrame:
    """Compute each word's positive/negative split from raw exports in one scan and one shuffle."""
    return label_shares(build_word_index(_read_clean_records(spark, source)))


def raw_to_top_words(
    spark: SparkSession, source: str, k: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``k`` most frequent words per label (positive or negative) in raw exports."""
    return top_words(
        count_words(_read_clean_records(spark, source), ["label"]), ["label"], k
    )


def load_export_table(
    spark: SparkSession, source: str, output: str, quarantine: str
) -> DataFrame:
    """Load raw exports into a typed table and quarantine lines that belong to no valid record."""
    require_disjoint_paths(spark, source, output, quarantine)
    lines = export_records.assign_records(read_numbered_lines(spark, source))
    tweets = export_records.parse_accepted_tweets(lines)
    write_table(export_records.get_rejected_lines(lines), quarantine)
    return write_table(tweets, output)


def validate_export_layout(spark: SparkSession, source: str) -> DataFrame:
    """Check that each raw export has the column order expected by the cleaning step."""
    return export_audits.validate_layout(read_numbered_lines(spark, source))


def cleaning_audit(spark: SparkSession, source: str, quarantine: str) -> DataFrame:
    """Summarize raw lines by file and outcome, and quarantine those excluded from word counts."""
    require_disjoint_paths(spark, source, quarantine)
    lines = export_audits.with_outcome(read_lines(spark, source))
    write_table(lines.where(F.col("outcome") != export_audits.COUNTED), quarantine)
    return export_audits.summarize_outcomes(lines)


def blocklist_losses(spark: SparkSession, source: str) -> DataFrame:
    """Count the positive and negative lines incorrectly dropped by the blocklist, per topic."""
    return export_audits.blocklist_losses(read_lines(spark, source))
