"""Sentiment and word trends over time. Tweets are grouped by the UTC date they were posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wordlean.functions.labels import sum_by_label
from wordlean.functions.shares import positive_percent
from wordlean.functions.times import utc_day
from wordlean.operators.counts import DEFAULT_TOP_N, count_words
from wordlean.operators.ranking import top_k
from wordlean.operators.tweets import filter_not_null, filter_labelled_tweets

DAYS_PER_WEEK = 7


def _with_posted_day(tweets: DataFrame) -> DataFrame:
    return filter_labelled_tweets(filter_not_null(tweets, "posted_at")).withColumn(
        "posted_day", utc_day("posted_at")
    )


def _daily_window(*partition_keys: str) -> WindowSpec:
    """Return a window over daily totals. Partitions hold one row per day, even for hot keys."""
    return Window.partitionBy(*partition_keys).orderBy(F.unix_date("posted_day"))


def daily_word_counts(tweets: DataFrame) -> DataFrame:
    """Count occurrences ``n`` per ``label, posted_day, word``."""
    return count_words(_with_posted_day(tweets), ["label", "posted_day"])


def daily_topic_sentiment(tweets: DataFrame) -> DataFrame:
    """Compute each topic's percentage of positive tweets, daily and over a trailing 7 days."""
    week = _daily_window("topic_name").rangeBetween(1 - DAYS_PER_WEEK, 0)
    rolling_pct = positive_percent(
        F.sum("n_positive").over(week), F.sum("n_negative").over(week)
    )
    return (
        _with_posted_day(filter_not_null(tweets, "topic_name"))
        .groupBy("topic_name", "posted_day")
        .agg(*sum_by_label(prefix="n_"))
        .withColumn("positive_pct", positive_percent("n_positive", "n_negative"))
        .withColumn("week_positive_pct", rolling_pct)
    )


def trending_words(tweets: DataFrame, k: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``k`` words per label and day, ranked by growth over the previous 7 days.

    ``rise`` is the day's count divided by (1 + the mean daily count of the previous 7 days).
    """
    previous_week = _daily_window("word", "label").rangeBetween(-DAYS_PER_WEEK, -1)
    scored = (
        daily_word_counts(tweets)
        .withColumn("n_before", F.coalesce(F.sum("n").over(previous_week), F.lit(0)))
        .withColumn(
            "rise", DAYS_PER_WEEK * F.col("n") / (F.col("n_before") + DAYS_PER_WEEK)
        )
    )
    # Ratios of very large counts can round to the same double. Long division orders them exactly.
    dividend = "shiftleft(n, 20)"
    divisor = f"(n_before + {DAYS_PER_WEEK})"
    sort_keys = [
        F.expr(f"{dividend} DIV {divisor}").desc(),
        F.expr(f"{dividend} % {divisor} / {divisor}").desc(),
    ]
    return top_k(scored, ["posted_day", "label"], [*sort_keys, "word"], k, "word_rank")
