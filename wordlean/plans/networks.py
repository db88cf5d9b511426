"""Word co-occurrence and graph queries over ``tweet_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlean.analytics import associations, coverage, networks
from wordlean.sources.tables import read_tweets


def word_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-occurring word pairs and their lift per label (positive, negative)."""
    return associations.word_associations(read_tweets(spark, folder))


def word_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of the word co-occurrence graph and their positive share."""
    return associations.word_communities(read_tweets(spark, folder))


def word_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank on the word adjacency graph of each label (positive, negative)."""
    return networks.word_centrality(read_tweets(spark, folder))


def polarity_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Score each word's polarity by label propagation from the labelled tweets."""
    return networks.polarity_propagation(read_tweets(spark, folder))


def covering_words(spark: SparkSession, folder: str) -> DataFrame:
    """Select 20 keywords per label by greedy maximum coverage of its tweets."""
    return coverage.covering_words(read_tweets(spark, folder))
