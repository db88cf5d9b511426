"""Approximate queries over ``tweet_feed`` using sampling or fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlean.analytics import sketches
from wordlean.jobs import tweets
from wordlean.session import new_scratch_path
from wordlean.sources.tables import read_requests, read_tweets, table_path


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct word count per topic and label, and per label."""
    return sketches.approx_vocabulary_size(read_tweets(spark, folder))


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return each label's heavy-hitter words and their approximate counts."""
    return sketches.approx_frequent_words(read_tweets(spark, folder))


def approx_lookup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate upper-bound counts for the requested words from a saved fixed-size sketch."""
    sketch_path = new_scratch_path(spark, "word-summary")
    tweets.summarize_words(spark, table_path(folder, "tweet_feed"), sketch_path)
    return tweets.estimate_counts(spark, sketch_path, read_requests(spark, folder))


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of words per tweet, by topic and label."""
    return sketches.approx_length_quantiles(read_tweets(spark, folder))


def sampled_word_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate word polarity from a reproducible 10% random sample of the tweets."""
    return sketches.sampled_word_polarity(read_tweets(spark, folder))
