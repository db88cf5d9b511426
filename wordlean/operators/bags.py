"""Bag-of-words representation of tweets (distinct words only) and per-word aggregations."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlean.functions.text import words
from wordlean.operators.joins import LookupTable
from wordlean.operators.tweets import deduplicate_tweets
from wordlean.session import estimate_cache_partitions, cached


def cache_word_bags(
    tweets: DataFrame, *columns: Column | str
) -> AbstractContextManager[DataFrame]:
    """Deduplicate tweets and cache their ``tweet_id``, ``columns`` and distinct ``words``."""
    deduplicated = deduplicate_tweets(
        tweets.select("tweet_id", *columns, "text")
    ).coalesce(estimate_cache_partitions(tweets))
    return cached(
        deduplicated.withColumn("words", F.array_distinct(words("text"))).drop("text")
    )


def per_word(bags: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``n_tweets`` and ``aggregates`` for each ``word`` over the bags that contain it."""
    occurrences = bags.withColumn("word", F.explode("words")).drop("words")
    return occurrences.groupBy("word").agg(F.count("*").alias("n_tweets"), *aggregates)


def build_vocabulary(
    bags: DataFrame, min_tweets: int, *aggregates: Column, **totals: Column
) -> LookupTable:
    """Materialize ``per_word`` as a lookup table of the words in at least ``min_tweets`` bags."""
    frequent_words = per_word(bags, *aggregates).where(F.col("n_tweets") >= min_tweets)
    return LookupTable.of(frequent_words, **totals)
