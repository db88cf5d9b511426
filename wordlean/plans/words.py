"""Queries on the words and phrases of ``tweet_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlean.analytics import phrases, words
from wordlean.jobs import tweets
from wordlean.operators import counts, records
from wordlean.session import new_scratch_path
from wordlean.sources.tables import read_table, read_tweets, table_path


def filter_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the feed to positive and negative rows, trimming labels but preserving their case."""
    return records.filter_labels(read_tweets(spark, folder)).select(
        "tweet_id", "sentiment", "text"
    )


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent words per case variant of the positive and negative labels."""
    return counts.top_words(counts.count_words(filter_labels(spark, folder)))


def custom_stop_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count words per label, excluding user-defined stop words."""
    custom_stop_words = read_table(spark, folder, "custom_stop_words")
    return words.custom_stop_word_counts(read_tweets(spark, folder), custom_stop_words)


def tokenize_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a table of each tweet's normalized text and word list."""
    output_path = new_scratch_path(spark, "tokenized")
    return tweets.tokenize_tweets(spark, table_path(folder, "tweet_feed"), output_path)


def most_polar_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 words most reliably associated with each label."""
    return words.most_polar_words(read_tweets(spark, folder))


def balanced_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each word's positive share, adjusted for class imbalance."""
    return words.balanced_polarity(read_tweets(spark, folder))


def word_label_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the statistical dependence between each word's presence and the label."""
    return words.word_label_dependence(read_tweets(spark, folder))


def word_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tweets, groups and topics in which each word occurs."""
    return words.word_spread(read_tweets(spark, folder))


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each label's vocabulary and compute its cumulative coverage of the text."""
    return words.vocabulary_coverage(read_tweets(spark, folder))


def stop_word_review(spark: SparkSession, folder: str) -> DataFrame:
    """Report the sentiment signal in stop words and frequent words missing from the stop list."""
    return words.stop_word_review(read_tweets(spark, folder))


def phrase_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the polarity of recurring bigrams and trigrams."""
    return phrases.phrase_polarity(read_tweets(spark, folder))


def negated_word_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the negated and non-negated occurrences of each word."""
    return phrases.negated_word_polarity(read_tweets(spark, folder))


def tag_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the polarity of hashtags and mentions."""
    return phrases.tag_polarity(read_tweets(spark, folder))
