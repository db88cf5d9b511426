"""File-based streaming jobs that resume from checkpoints stored under ``output``.

Without an ``interval``, a job processes all data available at ``source`` and returns its current
result, which suits scheduled runs. With an ``interval``, it runs until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlean.jobs.saved_counts import load_saved_index
from wordlean.sources.paths import require_disjoint_paths
from wordlean.sources.tables import REQUESTS_SCHEMA, TWEETS_SCHEMA
from wordlean.streaming import (
    cleaned_lines,
    hourly_sentiment,
    lookup_answers,
    weekly_top_words,
    word_counts,
    word_index,
)
from wordlean.streaming.runner import read_line_stream, read_stream


def clean_corpus(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean raw exports as they arrive, appending each line exactly once."""
    require_disjoint_paths(spark, source, output)
    lines = read_line_stream(spark, source, files_per_batch)
    cleaned_lines.start(lines, output, interval).awaitTermination()
    return cleaned_lines.read(spark, output)


def count_words(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running word counts per sentiment over a stream of cleaned lines."""
    require_disjoint_paths(spark, source, output)
    lines = read_line_stream(spark, source, files_per_batch)
    word_counts.start(lines, output, interval).awaitTermination()
    return word_counts.read(spark, output)


def update_index(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a word index from the tweet stream, ignoring redelivered tweets."""
    require_disjoint_paths(spark, source, output)
    tweets = read_stream(spark, source, TWEETS_SCHEMA, files_per_batch)
    word_index.start(tweets, output, interval).awaitTermination()
    return word_index.read(spark, output)


def answer_lookups(
    spark: SparkSession,
    source: str,
    counts: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Answer each incoming lookup request exactly once, using saved counts."""
    require_disjoint_paths(spark, source, output)
    requests = read_stream(spark, source, REQUESTS_SCHEMA, files_per_batch)
    lookup_answers.start(
        requests, load_saved_index(spark, counts), output, interval
    ).awaitTermination()
    return lookup_answers.read(spark, output)


def count_hourly(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count positive and negative tweets per topic and hour, quarantining late rows."""
    require_disjoint_paths(spark, source, output)
    tweets = read_stream(spark, source, TWEETS_SCHEMA, files_per_batch)
    hourly_sentiment.start(tweets, output, interval).awaitTermination()
    return hourly_sentiment.read(spark, output)


def rank_weekly(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the most frequent words for each seven-day sliding window."""
    require_disjoint_paths(spark, source, output)
    tweets = read_stream(spark, source, TWEETS_SCHEMA, files_per_batch)
    weekly_top_words.start(tweets, output, interval).awaitTermination()
    return weekly_top_words.read(spark, output)
