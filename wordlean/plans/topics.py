"""Queries that aggregate ``tweet_feed`` by topic, group or day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlean.analytics import similarity, topics, trends
from wordlean.sources.tables import read_tweets


def topic_sentiment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count tweets, words and distinct words by topic and label, with subtotals."""
    return topics.topic_sentiment_rollup(read_tweets(spark, folder))


def topic_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent words per topic and label (positive, negative)."""
    return topics.topic_top_words(read_tweets(spark, folder))


def topic_word_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each word's polarity within each topic to its polarity across all other topics."""
    return topics.topic_word_polarity(read_tweets(spark, folder))


def topic_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most distinctive words per topic, ranked by class-based TF-IDF."""
    return topics.topic_keywords(read_tweets(spark, folder))


def topic_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each topic's five nearest topics per polar label, by word count cosine similarity."""
    return similarity.topic_similarity(read_tweets(spark, folder))


def group_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each group's label counts, dominant sentiment and most frequent word."""
    return topics.group_sentiment(read_tweets(spark, folder))


def daily_topic_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each topic's daily and rolling seven-day positive share."""
    return trends.daily_topic_sentiment(read_tweets(spark, folder))


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 fastest-rising words per day and label (positive, negative)."""
    return trends.trending_words(read_tweets(spark, folder))
