"""Filter and deduplicate tweets.

The feed may deliver a tweet more than once; rows with the same ``tweet_id`` are exact duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlean.functions.labels import ALL_LABELS, POLAR_LABELS, normalize_label
from wordlean.operators.records import filter_labels


def with_label(tweets: DataFrame) -> DataFrame:
    """Add ``label``: one of the four known labels, or null for any other sentiment."""
    label = normalize_label("sentiment")
    return tweets.withColumn("label", F.when(label.isin(*ALL_LABELS), label))


def filter_labelled_tweets(
    tweets: DataFrame, labels: Sequence[str] = POLAR_LABELS
) -> DataFrame:
    """Keep the tweets whose sentiment is in ``labels``, and add it in lowercase as ``label``."""
    return filter_labels(tweets, labels).withColumn("label", F.lower("sentiment"))


def filter_not_null(tweets: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using filters that allow predicate pushdown."""
    for column in columns:
        tweets = tweets.where(F.col(column).isNotNull())
    return tweets


def deduplicate_tweets(tweets: DataFrame) -> DataFrame:
    """Deduplicate by ``tweet_id``. Duplicates are combined map-side, before the shuffle."""
    return tweets.dropDuplicates(["tweet_id"])


def select_distinct_tweets(tweets: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``tweet_id`` and ``columns``, using hash aggregation instead of a sort.

    Prefer ``deduplicate_tweets`` before a step keyed by ``tweet_id``, which can reuse its shuffle.
    """
    return tweets.select("tweet_id", *columns).distinct()


def deduplicate_with_counts(tweets: DataFrame) -> DataFrame:
    """Deduplicate by ``tweet_id``, adding each tweet's delivery count as ``copies``."""
    first_values = [
        F.first(name).alias(name) for name in tweets.columns if name != "tweet_id"
    ]
    return tweets.groupBy("tweet_id").agg(F.count("*").alias("copies"), *first_values)
