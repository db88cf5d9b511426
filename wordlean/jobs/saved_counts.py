"""Jobs that read saved count files. ``source`` is any path that ``read_lines`` accepts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlean.analytics import words
from wordlean.operators import counts, polarity
from wordlean.operators.joins import LookupTable
from wordlean.operators.records import split_label_and_text
from wordlean.session import pin, create_small_dataframe
from wordlean.sources.corpora import read_counts, write_counts
from wordlean.sources.lines import read_lines, read_numbered_lines
from wordlean.sources.paths import require_disjoint_paths
from wordlean.sources.tables import write_table


def as_requests(spark: SparkSession, terms: DataFrame | Sequence[str]) -> DataFrame:
    """Convert terms to ``request_id, term`` rows with IDs from 1. A DataFrame is returned as is."""
    if isinstance(terms, DataFrame):
        return terms
    return create_small_dataframe(
        spark, enumerate(terms, start=1), "request_id bigint, term string"
    )


def load_saved_index(spark: SparkSession, source: str) -> DataFrame:
    """Load saved counts as a word index. Malformed rows are skipped; a missing path is an error."""
    return polarity.pivot_labels(read_counts(spark, source))


def word_polarity(spark: SparkSession, source: str) -> DataFrame:
    """Compute each word's positive and negative shares from saved counts."""
    return polarity.label_shares(load_saved_index(spark, source))


def lookup_words(
    spark: SparkSession, source: str, terms: DataFrame | Sequence[str]
) -> DataFrame:
    """Look up terms in saved counts and format the percentages for display."""
    requests = as_requests(spark, terms)
    shares = word_polarity(spark, source)
    if not isinstance(terms, DataFrame):
        # A list of terms is small, so Spark pushes this semi join below the aggregation.
        shares = shares.join(
            polarity.get_distinct_requested_words(requests), "word", "left_semi"
        )
    return polarity.format_percentages(
        polarity.lookup_words(requests, LookupTable.of(shares))
    )


def merge_counts(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Merge count files from multiple runs into one that lookups can read instead."""
    require_disjoint_paths(spark, source, output)
    merged = pin(counts.merge_counts(read_counts(spark, source)))
    write_counts(merged, output, label_column="label")
    return merged


def validate_counts(
    spark: SparkSession, source: str, output: str, quarantine: str
) -> DataFrame:
    """Write valid count rows as a typed table, quarantine invalid rows, and return both."""
    require_disjoint_paths(spark, source, output, quarantine)
    validated = counts.validate_counts(read_numbered_lines(spark, source))
    is_valid = F.col("n").isNotNull()
    valid_df = write_table(validated.where(is_valid).drop("line"), output)
    invalid_df = write_table(
        validated.where(~is_valid).drop("sentiment", "word", "n"), quarantine
    )
    return valid_df.unionByName(invalid_df.drop("line"), allowMissingColumns=True)


def polarity_drift(spark: SparkSession, source: str, corpus: str) -> DataFrame:
    """Compare saved counts with counts recomputed from cleaned datasets."""
    records = split_label_and_text(read_lines(spark, corpus))
    return words.polarity_drift(
        load_saved_index(spark, source), polarity.build_word_index(records)
    )
