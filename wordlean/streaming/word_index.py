"""Maintain a persistent word index from the tweet stream, counting each tweet exactly once.

A tweet can be redelivered at any time, so a watermark cannot bound the deduplication state. Seen
IDs are stored in a table instead, which uses no executor memory and lets bursts of duplicates be
deduplicated before the shuffle. Each batch commits its IDs first and its counts last, and is
complete only after the second commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordlean.functions.labels import POLAR_LABELS, sum_by_label
from wordlean.functions.shares import positive_percent
from wordlean.operators.tokens import explode_words
from wordlean.operators.tweets import deduplicate_tweets, filter_labelled_tweets
from wordlean.session import pin
from wordlean.sources.batch_table import BatchTable
from wordlean.streaming.runner import start_query

_SCHEMA = "word string, positive bigint, negative bigint, last_received_at timestamp"


def _aggregate_index(index: DataFrame) -> DataFrame:
    sums = [F.sum(label).alias(label) for label in POLAR_LABELS]
    return index.groupBy("word").agg(
        *sums, F.max("last_received_at").alias("last_received_at")
    )


def _index_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(spark, f"{output}/words", _SCHEMA, _aggregate_index)


def start(
    tweets: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts word counts from new tweets into the index under ``output``."""
    index = _index_table(tweets.sparkSession, output)
    seen_ids_table = BatchTable(
        index.spark, f"{output}/tweet_ids", "tweet_id bigint", sorted_by="tweet_id"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if index.has(batch_id):
            return
        new_tweets = pin(seen_ids_table.unseen(deduplicate_tweets(batch), batch_id))
        seen_ids_table.commit(batch_id, new_tweets.select("tweet_id"))
        last_received = F.max("received_at").alias("last_received_at")
        index.commit(
            batch_id,
            explode_words(new_tweets)
            .groupBy("word")
            .agg(*sum_by_label(), last_received),
        )

    labelled_tweets = filter_labelled_tweets(tweets).select(
        "tweet_id", "label", "text", "received_at"
    )
    return start_query(
        labelled_tweets.writeStream.foreachBatch(process_batch), output, interval
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read each word's current counts, positive percentage and last received timestamp."""
    positive_pct = positive_percent().alias("positive_pct")
    return (
        _index_table(spark, output)
        .read()
        .select("word", *POLAR_LABELS, positive_pct, "last_received_at")
    )
