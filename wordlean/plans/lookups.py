"""Queries that answer ``lookup_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlean.analytics import lookups
from wordlean.jobs import saved_counts
from wordlean.sources.tables import read_requests, read_tweets, table_path


def lookup_words(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each requested word in the saved counts."""
    counts_path = table_path(folder, "count_lines")
    return saved_counts.lookup_words(spark, counts_path, read_requests(spark, folder))


def lookup_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Return unmatched terms with their request counts and a known word at edit distance 1."""
    index = saved_counts.load_saved_index(spark, table_path(folder, "count_lines"))
    return lookups.lookup_suggestions(index, read_requests(spark, folder))


def lookup_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three latest tweets per requested word and label (positive, negative)."""
    return lookups.lookup_examples(
        read_tweets(spark, folder), read_requests(spark, folder)
    )


def lookup_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Count the positive and negative tweets that contain each requested phrase."""
    return lookups.lookup_phrases(
        read_tweets(spark, folder), read_requests(spark, folder)
    )


def lookup_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Run point-in-time lookups against the tweets received as of each request's timestamp."""
    return lookups.lookup_as_of(
        read_tweets(spark, folder), read_requests(spark, folder)
    )
