"""Queries that run a streaming job over all available rows of a table and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlean.jobs import streams
from wordlean.session import new_scratch_path
from wordlean.sources.tables import table_path


def stream_clean_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Clean export lines as they arrive and append them to the output."""
    output_path = new_scratch_path(spark, "cleaned-stream")
    return streams.clean_corpus(spark, table_path(folder, "export_lines"), output_path)


def stream_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running word counts per sentiment from the cleaned lines."""
    output_path = new_scratch_path(spark, "counts-stream")
    return streams.count_words(spark, table_path(folder, "corpus_lines"), output_path)


def stream_index_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert counts from the live feed into the word index, deduplicating redelivered tweets."""
    output_path = new_scratch_path(spark, "index-stream")
    return streams.update_index(spark, table_path(folder, "tweet_feed"), output_path)


def stream_lookup_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one lookup result per incoming request, using the saved counts."""
    requests_path = table_path(folder, "lookup_requests")
    counts_path = table_path(folder, "count_lines")
    return streams.answer_lookups(
        spark, requests_path, counts_path, new_scratch_path(spark, "answers-stream")
    )


def stream_hourly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Count positive and negative tweets per topic and hour, dropping late data."""
    output_path = new_scratch_path(spark, "hourly-stream")
    return streams.count_hourly(spark, table_path(folder, "tweet_feed"), output_path)


def stream_weekly_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent words per polar label and sliding seven-day window."""
    output_path = new_scratch_path(spark, "weekly-stream")
    return streams.rank_weekly(spark, table_path(folder, "tweet_feed"), output_path)
