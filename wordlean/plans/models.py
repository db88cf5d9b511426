"""Model training and scoring queries over ``tweet_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlean.jobs.saved_counts import load_saved_index
from wordlean.jobs.tweets import train_classifier
from wordlean.models import clusters, embeddings, lexicon, logistic, naive_bayes, themes
from wordlean.session import new_scratch_path
from wordlean.sources.tables import read_requests, read_tweets, table_path


def score_tweets_with_index(spark: SparkSession, folder: str) -> DataFrame:
    """Score and classify each tweet, using the saved counts as the lexicon."""
    index = load_saved_index(spark, table_path(folder, "count_lines"))
    return lexicon.score_tweets(read_tweets(spark, folder), index)


def naive_bayes_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute naive Bayes positive-class log odds for each tweet outside the training set."""
    return naive_bayes.naive_bayes_sentiment(read_tweets(spark, folder))


def cross_topic_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the polarity model with leave-one-topic-out cross-validation."""
    return naive_bayes.cross_topic_evaluation(read_tweets(spark, folder))


def four_label_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a four-class model, then classify held-out and unlabelled tweets."""
    output_path = new_scratch_path(spark, "classifier")
    return train_classifier(
        spark, table_path(folder, "tweet_feed"), output_path
    ).predictions


def logistic_word_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each word's logistic regression coefficient for the positive class."""
    return logistic.logistic_word_weights(read_tweets(spark, folder))


def complaint_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group negative tweets into 20 clusters by text similarity."""
    return clusters.complaint_clusters(read_tweets(spark, folder))


def sentiment_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Return latent themes with their top words and positive and negative tweet counts."""
    return themes.sentiment_themes(read_tweets(spark, folder))


def word_embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each requested word's five nearest embedding neighbours and their polarity."""
    requests = read_requests(spark, folder)
    return embeddings.word_embedding_neighbours(read_tweets(spark, folder), requests)
