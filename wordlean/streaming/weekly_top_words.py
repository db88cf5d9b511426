"""Maintain the most frequent words per seven-day sliding window from the tweet stream.

Counts are stored per day, which takes a seventh of the space of storing them per window. Each batch
updates the daily counts and re-ranks only the affected windows, regardless of their age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordlean.analytics.trends import DAYS_PER_WEEK, daily_word_counts
from wordlean.functions.times import utc_day
from wordlean.operators.counts import DEFAULT_TOP_N, top_words
from wordlean.operators.joins import LookupTable
from wordlean.operators.records import filter_labels
from wordlean.operators.tweets import filter_not_null
from wordlean.sources.batch_table import BatchTable
from wordlean.streaming.runner import start_query

_DAILY_COUNTS_SCHEMA = "label string, posted_day date, word string, n bigint"
_TOP_WORDS_SCHEMA = "window_start date, label string, word string, n bigint, word_rank int, batch_id bigint"


def _sum_daily_counts(days: DataFrame) -> DataFrame:
    return days.groupBy("label", "posted_day", "word").agg(F.sum("n").alias("n"))


def _get_latest_rankings(lists: DataFrame) -> DataFrame:
    latest_batch_id = F.max("batch_id").over(Window.partitionBy("window_start"))
    return (
        lists.withColumn("newest", latest_batch_id)
        .where("batch_id = newest")
        .drop("newest")
    )


def _top_words_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(spark, f"{output}/lists", _TOP_WORDS_SCHEMA, _get_latest_rankings)


def _explode_windows(days: DataFrame) -> DataFrame:
    """Explode each row into one per window containing ``posted_day``, adding ``window_start``."""
    window_starts = [
        F.date_sub("posted_day", offset) for offset in range(DAYS_PER_WEEK)
    ]
    return days.withColumn("window_start", F.explode(F.array(*window_starts)))


def _recompute_top_words(days: DataFrame, batch: DataFrame, k: int) -> DataFrame:
    """Recompute rankings for the windows affected by ``batch``, using only their daily counts."""
    affected_days = batch.select(utc_day("posted_at").alias("posted_day")).distinct()
    windows = LookupTable.of(
        _explode_windows(affected_days).select("window_start").distinct(),
        first_day=F.unix_date(F.min("window_start")),
        last_day=F.unix_date(F.max("window_start")) + DAYS_PER_WEEK - 1,
    )
    bounds = [
        F.date_from_unix_date(F.lit(windows.totals[name]))
        for name in ("first_day", "last_day")
    ]
    # Repartition before exploding to avoid shuffling each daily count seven times.
    daily_counts = days.where(F.col("posted_day").between(*bounds)).repartition(
        "label", "word"
    )
    keys = ["window_start", "label"]
    grouped = windows.join(
        _explode_windows(daily_counts), ["window_start"], "left_semi"
    ).groupBy(*keys, "word")
    return top_words(grouped.agg(F.sum("n").alias("n")), keys, k)


def start(
    tweets: DataFrame, output: str, interval: str | None = None, k: int = DEFAULT_TOP_N
) -> StreamingQuery:
    """Start a query that maintains the top ``k`` words per window and label under ``output``."""
    daily_table = BatchTable(
        tweets.sparkSession, f"{output}/days", _DAILY_COUNTS_SCHEMA, _sum_daily_counts
    )
    rankings_table = _top_words_table(tweets.sparkSession, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if rankings_table.has(batch_id):
            return
        daily_table.commit(batch_id, daily_word_counts(batch))
        rankings = _recompute_top_words(daily_table.read(before=batch_id + 1), batch, k)
        rankings_table.commit(
            batch_id, rankings.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )

    valid_tweets = filter_labels(filter_not_null(tweets, "posted_at")).select(
        "sentiment", "posted_at", "text"
    )
    return start_query(
        valid_tweets.writeStream.foreachBatch(process_batch), output, interval
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the current rankings for all windows."""
    return _top_words_table(spark, output).read().drop("batch_id")
