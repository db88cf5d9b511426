"""Count positive and negative tweets per topic and hour from the tweet stream.

Lateness is determined per row from ``posted_at`` and ``received_at``. A watermark would make it
depend on micro-batch boundaries and would drop rows silently. Hourly windows are therefore never
finalized, and counts are stored in the output table to avoid unbounded streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordlean.functions.labels import POLAR_LABELS, sum_by_label
from wordlean.functions.times import SECONDS_PER_HOUR, utc_hour
from wordlean.operators.tweets import with_label
from wordlean.sources.batch_table import BatchTable
from wordlean.sources.tables import TWEETS_SCHEMA
from wordlean.streaming.runner import start_query

_SCHEMA = (
    "topic_name string, hour_start timestamp, n_positive bigint, n_negative bigint"
)


def _sum_hourly_counts(hours: DataFrame) -> DataFrame:
    sums = [F.sum(f"n_{label}").alias(f"n_{label}") for label in POLAR_LABELS]
    return hours.groupBy("topic_name", "hour_start").agg(*sums)


def _hourly_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(spark, f"{output}/hours", _SCHEMA, _sum_hourly_counts)


def _quarantine_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(spark, f"{output}/set_aside", TWEETS_SCHEMA)


def start(
    tweets: DataFrame,
    output: str,
    interval: str | None = None,
    max_delay_hours: int = 24,
) -> StreamingQuery:
    """Start a query that maintains hourly counts under ``output``.

    Late rows and rows with a missing timestamp go to a quarantine table, also under ``output``.
    """
    hourly_table = _hourly_table(tweets.sparkSession, output)
    quarantine_table = _quarantine_table(tweets.sparkSession, output)
    hour_start = utc_hour("posted_at").alias("hour_start")
    delay = F.unix_micros("received_at") - F.unix_micros("posted_at")
    is_on_time = delay.isNotNull() & (
        delay <= max_delay_hours * SECONDS_PER_HOUR * 1_000_000
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if hourly_table.has(batch_id):
            return
        quarantine_table.commit(batch_id, batch.where(~is_on_time).drop("label"))
        by_hour = batch.where(is_on_time).groupBy("topic_name", hour_start)
        hourly_table.commit(batch_id, by_hour.agg(*sum_by_label(prefix="n_")))

    polar_tweets = with_label(tweets).where(F.col("label").isin(*POLAR_LABELS))
    return start_query(
        polar_tweets.writeStream.foreachBatch(process_batch), output, interval
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the current counts per ``topic_name`` and ``hour_start``."""
    return _hourly_table(spark, output).read()


def read_quarantined_rows(spark: SparkSession, output: str) -> DataFrame:
    """Read the original rows that were quarantined as late or missing a timestamp."""
    return _quarantine_table(spark, output).read()
